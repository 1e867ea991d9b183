"""Queries whose answer is an estimate or a model, checked against their bounds."""

import math

from pyspark.sql import functions as F

from tessera.plans import citation_measures, corpus, learning, patents, series, wiki
from tests.duckdb_compare import duckdb_rows


def test_approx_distinct_cited_within_five_percent(spark, sf001):
    got = {r["gyear"]: r["distinct_cited"] for r in patents.approx_distinct_cited_by_year(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, """SELECT p.gyear, count(DISTINCT c.cited) FROM citations c
        JOIN patents p ON c.citing = p.patent GROUP BY 1""")
    assert got.keys() == {y for y, _ in exact}
    for year, n in exact:
        assert abs(got[year] - n) <= 0.05 * n


def test_approx_frequent_words_bounds(spark, sf001):
    got = {r["word"]: r["n"] for r in corpus.approx_frequent_words(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, corpus.WORD_COUNT_SQL)
    counts = dict(exact)
    total = sum(counts.values())
    assert {w for w, n in counts.items() if n >= 0.001 * total} <= got.keys()
    assert all(counts[w] >= 0.0005 * total for w in got)
    assert all(abs(got[w] - counts[w]) <= 0.0001 * total for w in got)


def test_quantiles_within_rank_error(spark, sf001):
    got = {r["sensor_id"]: (r["p50"], r["p99"]) for r in series.readings_approx_quantiles(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, "WITH" + series.CLEAN_READINGS_CTE + "SELECT sensor_id, value FROM r")
    by_sensor = {}
    for s, v in rows:
        by_sensor.setdefault(s, []).append(v)
    assert got.keys() == by_sensor.keys()
    for s, values in by_sensor.items():
        values.sort()
        m = len(values)
        for p, est in zip((0.5, 0.99), got[s]):
            lo, hi = math.floor((p - 0.01) * m), math.ceil((p + 0.01) * m)
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert any(lo <= pos <= hi for pos in positions)


def test_bloom_false_positive_rate(spark, sf001):
    row = patents.bloom_filter_false_positive_rate(spark, sf001).first()
    _, exact = duckdb_rows(sf001, """WITH m AS (SELECT DISTINCT patent FROM patents WHERE cat = 1)
        SELECT (SELECT count(*) FROM m), count(*) FROM (SELECT DISTINCT cited FROM citations)
        WHERE cited NOT IN (SELECT patent FROM m)""")
    members, probes = exact[0]
    assert (row["members"], row["probes"]) == (members, probes)
    expected = (1 - math.exp(-2 * members / 150000)) ** 2
    assert abs(row["rate"] - expected) <= 0.05


def test_components_law_and_labels(spark, sf001):
    comp = {r["node"]: r["component"] for r in patents.citation_components(spark, sf001).collect()}
    _, edges = duckdb_rows(sf001, "SELECT citing, cited FROM citations")
    for a, b in edges:
        assert comp[a] == comp[b]
    assert all(c <= n for n, c in comp.items())
    assert set(comp) == {x for e in edges for x in e}


def test_converged_pagerank_is_a_fixed_point(spark, sf001):
    conv = {r["page"]: r["rank"] for r in wiki.wiki_pagerank_converged(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, wiki._wiki_pagerank_sql(1) + " SELECT * FROM edges")
    out = {}
    for u, v in rows:
        out.setdefault(u, []).append(v)
    received = {}
    for u, targets in out.items():
        for v in targets:
            received[v] = received.get(v, 0.0) + conv[u] / len(targets)
    assert conv.keys() == set(out) | set(received)
    for page, rank in conv.items():
        assert abs(0.15 + 0.85 * received.get(page, 0.0) - rank) <= 1e-6 * rank


def test_rating_factorization_close_to_mean_baseline(spark, sf001):
    everything = learning.rating_matrix_factorization(spark, sf001)
    assert everything.count() == spark.read.parquet(sf001 + "/ratings.parquet").count()
    pred = everything.filter("held_out")
    rmse = pred.agg(F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2))).first()[0]
    mean = pred.agg(F.avg("rating")).first()[0]
    baseline = pred.agg(F.sqrt(F.avg((F.col("rating") - F.lit(mean)) ** 2))).first()[0]
    assert pred.filter(F.col("prediction").isNull()).count() == 0
    assert rmse <= baseline * 1.03


def test_category_classifier_predicts_valid_categories(spark, sf001):
    everything = learning.patent_category_classifier(spark, sf001)
    assert everything.count() == spark.read.parquet(sf001 + "/patents.parquet").count()
    pred = everything.filter("held_out")
    assert pred.count() > 0
    assert pred.filter(~F.col("prediction").between(1, 6)).count() == 0
    accuracy = pred.agg(F.avg((F.col("cat") == F.col("prediction")).cast("double"))).first()[0]
    assert accuracy >= 0.10


def test_saved_category_filter_is_reused(spark, sf0001):
    import tempfile
    path = tempfile.mkdtemp(prefix="category-filter-") + "/f"
    first = patents.bloom_semi_join_citations(spark, sf0001, filter_path=path).count()
    again = patents.bloom_semi_join_citations(spark, sf0001, filter_path=path).count()
    assert first == again


def test_bloom_false_positive_rate_combines_repeated_citations(spark, scratch):
    spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, 2)], "patent bigint, cat int").write.parquet(
        f"{scratch}/patents.parquet")
    spark.createDataFrame([(9, 1), (9, 3), (9, 3), (8, 3), (8, 7), (7, None)],
                          "citing bigint, cited bigint").write.parquet(
        f"{scratch}/citations.parquet")
    found = patents.bloom_filter_false_positive_rate(spark, scratch)
    row = found.first()
    assert (row["members"], row["probes"]) == (2, 3)
    # No join, which would bring all citations of a patent to one task.
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def _sorts_no_facts(found):
    """The rows of a large table are not sorted to look something up for them."""
    plan = found._jdf.queryExecution().executedPlan().toString()
    return "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_country_pairs_look_up_patents_without_sorting_citations(spark, sf0001):
    assert _sorts_no_facts(patents.citations_by_country_pair(spark, sf0001))


def test_citation_measures_look_patents_up_without_sorting_citations(spark, sf0001):
    assert _sorts_no_facts(citation_measures.patent_citation_measures(spark, sf0001))


def test_search_index_looks_ranks_up_without_sorting_texts(spark, sf0001):
    assert _sorts_no_facts(wiki.wiki_ranked_index(spark, sf0001))
