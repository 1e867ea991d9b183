import random

from pyspark.sql import Window, functions as F

from tessera.operators.timeseries import approx_quantiles, hourly_counts, moving_average


def test_moving_average_full_windows_only(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 8)], "pos bigint").repartition(3) \
        .withColumn("value", F.col("pos").cast("double"))
    got = sorted((r["pos"], r["moving_avg"]) for r in moving_average(df, "value", "pos", 5).collect())
    assert got == [(5, 3.0), (6, 4.0), (7, 5.0)]
    short = spark.createDataFrame([(i, float(i)) for i in range(4)], "pos bigint, value double")
    assert moving_average(short, "value", "pos", 5).count() == 0


def test_moving_average_blocks_match_single_window(spark):
    rng = random.Random(2)
    rows = [(s, i, rng.random()) for s in (1, 2) for i in range(rng.randrange(30, 90))]
    df = spark.createDataFrame(rows, "sensor bigint, seq bigint, value double")
    got = moving_average(df, "value", "seq", 5, ["sensor"], block_rows=7)
    w = Window.partitionBy("sensor").orderBy("seq").rowsBetween(-4, 0)
    expect = (df.withColumn("m", F.avg("value").over(w)).withColumn("c", F.count("*").over(w))
              .filter("c = 5"))
    g = {(r["sensor"], r["seq"]): r["moving_avg"] for r in got.collect()}
    e = {(r["sensor"], r["seq"]): r["m"] for r in expect.collect()}
    assert g.keys() == e.keys()
    assert all(abs(g[k] - e[k]) < 1e-12 for k in e)


def test_hourly_counts_parse_twelve_hour_clock(spark):
    # Made-up log lines for the test.
    lines = ["Jun 16, 2012 12:05:00 AM org.example.A run", "Jun 16, 2012 5:20:54 PM x",
             "Jun 1, 2012 05:59:59 PM", "INFO: no date", "2012-06-16 17:00:00 ISO",
             "Jun 16, 2012 17:20:54 x", "Jun 16, 2012 13:05:00 PM x"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r["hour"]: r["n"] for r in hourly_counts(df).collect()}
    assert len(got) == 24 and got[0] == 1 and got[17] == 2 and sum(got.values()) == 3


def test_approx_quantiles_within_rank_error(spark):
    rng = random.Random(9)
    values = [rng.gauss(0, 1) for _ in range(5000)]
    df = spark.createDataFrame([(1, v) for v in values], "g bigint, value double")
    row = approx_quantiles(df, "value", "g", [0.5, 0.99], ["p50", "p99"]).first()
    ordered = sorted(values)
    for p, got in ((0.5, row["p50"]), (0.99, row["p99"])):
        pos = ordered.index(got) + 1
        assert abs(pos - p * len(values)) <= 0.01 * len(values) + 1
