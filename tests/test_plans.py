"""Plan shape: no nested-loop joins in the distance joins, no row-at-a-time Python,
and filters and column choices reaching the Parquet scans."""

import pytest

from tessera.plans import corpus, patents, series, spatial, wiki


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _full(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.mark.parametrize("query", [spatial.spatial_distance_join, spatial.neighbour_counts])
def test_distance_joins_are_equi_joins(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("query", [corpus.word_count, corpus.term_frequency_index,
                                   corpus.word_cooccurrence, patents.citation_lag_by_year,
                                   wiki.build_link_graph, series.hourly_web_traffic,
                                   spatial.spatial_distance_join])
def test_no_row_at_a_time_python(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    text = _full(patents.citation_lag_by_year(spark, sf0001))
    assert "ReadSchema: struct<patent:bigint,gyear:int>" in text
    assert "assignee" not in text.split("Physical Plan")[-1]
    points = _full(spatial.spatial_distance_join(spark, sf0001))
    assert "PushedFilters: [IsNotNull(tag), EqualTo(tag,FOO)" in points


def test_word_count_combines_map_side(spark, sf0001):
    plan = _plan(corpus.word_count(spark, sf0001))
    assert "partial_count" in plan
