import random

from pyspark.sql import Window, functions as F

from tessera.operators.ordering import global_row_number


def test_global_row_number_fixture(spark):
    df = spark.createDataFrame([(70000,), (-3,), (5,), (5,)], "value bigint")
    got = sorted(tuple(r) for r in global_row_number(df, ["value"]).collect())
    assert [g[0] for g in got] == [-3, 5, 5, 70000]
    assert sorted(g[1] for g in got) == [1, 2, 3, 4]


def test_global_row_number_matches_window_with_skewed_and_null_groups(spark):
    rng = random.Random(11)
    rows = [(0 if rng.random() < 0.4 else rng.choice([1, 2, None]), i, rng.random())
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g bigint, seq bigint, v double")
    got = global_row_number(df, ["seq"], ["g"], name="r", num_partitions=7)
    w = Window.partitionBy("g").orderBy("seq")
    expect = df.withColumn("r", F.row_number().over(w))
    assert {r["seq"]: (r["g"], r["r"]) for r in got.collect()} == \
        {r["seq"]: (r["g"], r["r"]) for r in expect.collect()}
