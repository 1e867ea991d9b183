"""Properties: results do not depend on partitioning, and generated inputs agree
with brute-force answers."""

import math

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from tessera.operators import graph, spatial
from tessera.operators.ordering import global_row_number
from tessera.operators.text import cooccurrence, word_count
from tessera.operators.timeseries import moving_average

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_results_do_not_depend_on_partitioning(spark):
    docs = spark.createDataFrame([(f"f{i}", f"a b{i % 4} c\na a{i % 3}") for i in range(30)],
                                 "file_name string, content string")
    series = spark.createDataFrame([(i % 3, i, float(i * 7 % 11)) for i in range(200)],
                                   "s bigint, seq bigint, value double")
    edges = spark.createDataFrame([(i % 17, (i * 5) % 23) for i in range(120)], "src bigint, dst bigint")
    results = []
    for parts in (1, 4, 9):
        d, s, e = docs.repartition(parts), series.repartition(parts), edges.repartition(parts)
        results.append((
            _rows(word_count(d), "word", "n"),
            _rows(cooccurrence(d, "content", 3), "word_a", "word_b", "n"),
            _rows(moving_average(s, "value", "seq", 4, ["s"], block_rows=13), "s", "seq", "moving_avg"),
            _rows(global_row_number(s, ["value", "seq"], num_partitions=parts), "seq", "rank"),
            _rows(graph.connected_components(e), "node", "component"),
        ))
    assert results[0] == results[1] == results[2]


coords = st.floats(min_value=-4, max_value=4, allow_nan=False).map(lambda v: round(v * 4) / 4)


@SETTINGS
@given(left=st.lists(st.tuples(coords, coords), max_size=25),
       right=st.lists(st.tuples(coords, coords), max_size=25),
       radius=st.sampled_from([1.0, 0.5, 2.0]))
def test_distance_join_equals_filtered_cross_product(spark, left, right, radius):
    lrows = [(i, x, y) for i, (x, y) in enumerate(left)]
    rrows = [(100 + i, x, y) for i, (x, y) in enumerate(right)]
    lf = spark.createDataFrame(lrows, "point_id bigint, x double, y double")
    rf = spark.createDataFrame(rrows, "point_id bigint, x double, y double")
    got = {(r["left_id"], r["right_id"]) for r in spatial.distance_join(lf, rf, radius).collect()}
    expect = {(a, b) for a, ax, ay in lrows for b, bx, by in rrows
              if (ax - bx) ** 2 + (ay - by) ** 2 < radius * radius}
    assert got == expect


@SETTINGS
@given(values=st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=60))
def test_global_row_number_is_a_stable_sort(spark, values):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v bigint, i bigint")
    got = {r["i"]: r["rank"] for r in global_row_number(df, ["v", "i"], num_partitions=3).collect()}
    order = sorted(range(len(values)), key=lambda i: (values[i], i))
    assert got == {i: pos + 1 for pos, i in enumerate(order)}


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), min_size=1, max_size=40))
def test_pagerank_round_matches_python(spark, edges):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    ranks = {r["node"]: r["rank"] for r in graph.pagerank(df, iterations=3).collect()}
    nodes = {x for e in edges for x in e}
    out = {}
    for s, d in edges:
        out.setdefault(s, []).append(d)
    r = {n: 1.0 for n in nodes}
    for _ in range(3):
        recv = {}
        for s, ds in out.items():
            for d in ds:
                recv[d] = recv.get(d, 0.0) + r[s] / len(ds)
        r = {n: 0.15 + 0.85 * recv.get(n, 0.0) for n in nodes}
    assert ranks.keys() == r.keys()
    assert all(math.isclose(ranks[n], r[n], rel_tol=1e-12) for n in r)
