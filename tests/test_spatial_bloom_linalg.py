import math
import random
import tempfile


from tessera.operators import bloom, linalg, spatial

POINTS = "point_id bigint, x double, y double"


def _brute(left, right, r):
    out = set()
    for li, lx, ly in left:
        for ri, rx, ry in right:
            if None in (lx, ly, rx, ry) or any(math.isnan(v) or math.isinf(v) for v in (lx, ly, rx, ry)):
                continue
            if (lx - rx) ** 2 + (ly - ry) ** 2 < r * r:
                out.add((li, ri))
    return out


def test_distance_join_fixture_crosses_cells_and_excludes_boundary(spark):
    left = spark.createDataFrame([(1, 0.9, 0.9), (2, 5.0, 5.0), (3, -0.1, 0.0), (4, 0.0, 0.0)], POINTS)
    right = spark.createDataFrame([(11, 1.1, 1.1), (12, 6.0, 5.0), (13, 0.2, 0.3)], POINTS)
    got = {(r["left_id"], r["right_id"]) for r in spatial.distance_join(left, right).collect()}
    assert got == {(1, 11), (1, 13), (3, 13), (4, 13)}
    assert (2, 12) not in got


def _random_points(rng, n, start):
    pts = []
    for i in range(n):
        x, y = rng.uniform(-5, 5), rng.uniform(-5, 5)
        if i % 17 == 0:
            x = float(round(x))
        pts.append((start + i, x, y))
    pts += [(start + n, None, 1.0), (start + n + 1, 1.0, float("nan")),
            (start + n + 2, 1e9, 0.0), (start + n + 3, float("inf"), 0.0)]
    return pts


def test_distance_join_and_bloom_variant_match_brute_force(spark):
    rng = random.Random(4)
    left, right = _random_points(rng, 300, 0), _random_points(rng, 120, 10_000)
    ldf, rdf = spark.createDataFrame(left, POINTS), spark.createDataFrame(right, POINTS)
    for r in (1.0, 0.7):
        expect = _brute(left, right, r)
        got = {(x["left_id"], x["right_id"]) for x in spatial.distance_join(ldf, rdf, r).collect()}
        assert got == expect
        salted = spatial.distance_join(ldf, rdf, r, hot_rows=2, buckets=5)
        assert {(x["left_id"], x["right_id"]) for x in salted.collect()} == expect
        path = tempfile.mkdtemp(prefix="cells-") + "/bloom"
        bloom.save_bloom(spatial.build_cell_bloom(rdf, r, 4096, 2), path, 4096, 2)
        pruned = spatial.distance_join_bloom(ldf, rdf, bloom.load_bloom(spark, path), r)
        assert {(x["left_id"], x["right_id"]) for x in pruned.collect()} == expect


def test_neighbour_counts_include_zero(spark):
    rng = random.Random(8)
    left, right = _random_points(rng, 200, 0), _random_points(rng, 80, 10_000)
    got = {r["point_id"]: r["n"] for r in spatial.neighbour_counts(
        spark.createDataFrame(left, POINTS), spark.createDataFrame(right, POINTS)).collect()}
    salted = {r["point_id"]: r["n"] for r in spatial.neighbour_counts(
        spark.createDataFrame(left, POINTS), spark.createDataFrame(right, POINTS),
        hot_rows=2, buckets=5).collect()}
    assert salted == got
    pairs = _brute(left, right, 1.0)
    usable = [p for p in left if p[1] is not None and p[2] is not None
              and not math.isnan(p[1]) and not math.isnan(p[2])]
    assert set(got) == {p[0] for p in usable}
    for pid, n in got.items():
        assert n == sum(1 for a, _ in pairs if a == pid)


def test_bloom_has_no_false_negatives_and_merges(spark):
    a = spark.createDataFrame([(f"k{i}",) for i in range(0, 300)], "key string")
    b = spark.createDataFrame([(f"k{i}",) for i in range(300, 500)], "key string")
    merged = bloom.merge_blooms(bloom.build_bloom(a, "key", 15000, 2),
                                bloom.build_bloom(b, "key", 15000, 2))
    path = tempfile.mkdtemp(prefix="bloom-") + "/f"
    bloom.save_bloom(merged, path, 15000, 2)
    f = bloom.load_bloom(spark, path)
    members = a.unionByName(b)
    assert bloom.bloom_prefilter(members, "key", f).count() == 500
    probes = spark.createDataFrame([(f"x{i}",) for i in range(5000)], "key string")
    rate = bloom.bloom_prefilter(probes, "key", f).count() / 5000
    expected = (1 - math.exp(-2 * 500 / 15000)) ** 2
    assert abs(rate - expected) < 0.02


def test_bloom_int_and_bigint_keys_agree(spark):
    ints = spark.createDataFrame([(i,) for i in range(100)], "k int")
    longs = spark.createDataFrame([(i,) for i in range(100)], "k bigint")
    path = tempfile.mkdtemp(prefix="bloom-") + "/f"
    bloom.save_bloom(bloom.build_bloom(ints, "k", 1000, 2), path, 1000, 2)
    assert bloom.bloom_prefilter(longs, "k", bloom.load_bloom(spark, path)).count() == 100


def test_matrix_products(spark):
    a = spark.createDataFrame([(1, 1, 1.0), (1, 2, 2.0), (2, 1, 3.0), (2, 2, 4.0)], "i bigint, j bigint, v double")
    b = spark.createDataFrame([(1, 1, 5.0), (1, 2, 6.0), (2, 1, 7.0), (2, 2, 8.0)], "i bigint, j bigint, v double")
    got = {(r["i"], r["j"]): r["v"] for r in linalg.matrix_multiply(a, b).collect()}
    assert got == {(1, 1): 19.0, (1, 2): 22.0, (2, 1): 43.0, (2, 2): 50.0}
    dup = a.unionByName(spark.createDataFrame([(1, 1, 1.0)], "i bigint, j bigint, v double"))
    assert {(r["i"], r["j"]): r["v"] for r in linalg.matrix_multiply(dup, b).collect()}[(1, 1)] == 24.0
    grid = linalg.matrix_multiply_dense(a.filter("i = 1"), b, 3).collect()
    assert sorted((r["j"], r["v"]) for r in grid) == [(1, 19.0), (2, 22.0), (3, 0.0)]


def test_matrix_vector_and_dot(spark):
    m = spark.createDataFrame([(1, 1, 2.0), (1, 2, 3.0), (2, 3, 4.0)], "i bigint, j bigint, v double")
    x = spark.createDataFrame([(1, 10.0), (2, 1.0)], "i bigint, v double")
    assert [tuple(r) for r in linalg.matrix_vector_multiply(m, x).collect()] == [(1, 23.0)]
    y = spark.createDataFrame([(5, 1.0)], "i bigint, v double")
    assert linalg.dot_product(x, y).first()["dot"] == 0.0
    z = spark.createDataFrame([(1, 690.23)], "i bigint, v double")
    w = spark.createDataFrame([(1, 200.0)], "i bigint, v double")
    assert abs(linalg.dot_product(z, w).first()["dot"] - 138046.0) < 1e-9
