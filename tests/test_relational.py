import pytest

from tessera.operators import relational as rel

PEOPLE = "id bigint, name string, age int, weight double"


@pytest.fixture()
def r(spark):
    return spark.createDataFrame([(1, "ann", 30, 55.5), (2, "bo li", 41, 80.0),
                                  (2, "bo li", 41, 80.0), (3, "cy", 30, 70.0),
                                  (5, "ed", None, 60.0)], PEOPLE)


@pytest.fixture()
def s(spark):
    return spark.createDataFrame([(1, "ann", 30, 55.5), (4, "di", 25, 60.0),
                                  (5, "ed", None, 60.0)], PEOPLE)


def test_select_equal_parses_literal(r):
    assert sorted(x["id"] for x in rel.select_equal(r, "age", "30").collect()) == [1, 3]
    assert sorted(x["id"] for x in rel.select_equal(r, 2, "30").collect()) == [1, 3]


def test_unknown_column_raises(r):
    with pytest.raises(ValueError):
        rel.select_equal(r, "height", "1")


def test_project_distinct_keeps_null(r):
    assert sorted((x["age"] is None, x["age"]) for x in rel.project_distinct(r, "age").collect()) \
        == [(False, 30), (False, 41), (True, None)]


def test_project_except_keeps_order_and_repeats(r):
    out = rel.project_except(r, "weight")
    assert out.columns == ["id", "name", "age"] and out.count() == 5


def test_natural_join_columns_and_cross_product(r, spark):
    b = spark.createDataFrame([(1, True, 1.65), (2, False, 1.8), (9, True, 1.7)],
                              "id bigint, gender boolean, height double")
    out = rel.natural_join(r, b, "id")
    assert out.columns == ["name", "age", "weight", "id", "gender", "height"]
    assert sorted(x["name"] for x in out.collect()) == ["ann", "bo li", "bo li"]
    clash = rel.natural_join(r, r, "id")
    assert clash.columns[-3:] == ["name_right", "age_right", "weight_right"]
    assert clash.filter("id = 2").count() == 4


def test_set_operations_are_null_safe_and_distinct(r, s):
    assert sorted(x["id"] for x in rel.intersection(r, s).collect()) == [1, 5]
    assert sorted(x["id"] for x in rel.difference(r, s).collect()) == [2, 3]


def test_low_activity_includes_zero_and_fact_only_keys(spark):
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    facts = spark.createDataFrame([(1,), (1,), (2,), (9,)], "user_id bigint")
    got = sorted(tuple(x) for x in rel.low_activity(users, facts, "user_id", 2).collect())
    assert got == [(2, 1), (3, 0), (9, 1)]
    hist = sorted(tuple(x) for x in rel.activity_histogram(users, facts, "user_id").collect())
    assert hist == [(0, 1), (1, 2), (2, 1)]


def test_two_hop_keeps_every_path(spark):
    e = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "d"), ("c", "d")],
                              "child string, parent string")
    got = [tuple(x) for x in rel.two_hop(e, "child", "parent").collect()]
    assert got == [("a", "d"), ("a", "d")]


def test_series_ratio_defaults(spark):
    rows = [("d1", "N", 10.0), ("d1", "D", 4.0), ("d2", "N", 6.0), ("d3", "D", 5.0),
            ("d4", "N", 3.0), ("d4", "D", 0.0), ("d5", "N", 9.0), ("d5", "N", 12.0)]
    df = spark.createDataFrame(rows, "date string, symbol string, close double")
    got = {x["date"]: x["ratio"] for x in rel.series_ratio(df, "date", "symbol", "close", "N", "D").collect()}
    assert got == {"d1": 2.5, "d2": 6.0, "d3": 0.0, "d4": None, "d5": 12.0}


def test_dedup_and_count_by(spark):
    a = spark.createDataFrame([("x",), ("y",), ("x",)], "line string")
    b = spark.createDataFrame([("y",), ("z",)], "line string")
    assert sorted(x["line"] for x in rel.dedup(a, b).collect()) == ["x", "y", "z"]
    assert sorted(tuple(x) for x in rel.count_by(a, 0).collect()) == [("x", 2), ("y", 1)]


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    import random
    rng = random.Random(1)
    left = [(0 if rng.random() < 0.4 else rng.randrange(50), i) for i in range(2000)]
    right = [(k, j) for k in range(0, 50, 3) for j in range(rng.randrange(1, 4))] + [(0, 7), (0, 8)]
    lf = spark.createDataFrame(left, "k bigint, a bigint")
    rf = spark.createDataFrame(right, "k2 bigint, b bigint")
    salted = rel.salted_join(lf, rf, "k", "k2", hot_rows=100, buckets=8)
    plain = lf.join(rf, lf["k"] == rf["k2"])
    assert sorted(tuple(r) for r in salted.select("k", "a", "b").collect()) == \
        sorted(tuple(r) for r in plain.select("k", "a", "b").collect())
    edges = spark.createDataFrame([(1, 9), (2, 9), (3, 9), (9, 5), (9, 6), (5, 1)], "src bigint, dst bigint")
    paths = sorted(tuple(r) for r in rel.two_hop(edges, hot_rows=2, buckets=4).collect())
    assert paths == [(1, 5), (1, 6), (2, 5), (2, 6), (3, 5), (3, 6), (5, 9), (9, 1)]


def test_spread_gives_a_large_table_more_tasks(spark):
    df = spark.range(1000)
    assert rel.spread(df, 1000, "id", rows_per_task=10).rdd.getNumPartitions() == 100
    assert rel.spread(df, 1000, "id").rdd.getNumPartitions() <= 8
