"""Results that must not depend on sizes, retries or where files lie."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.functions.wiki import link_targets
from tessera.operators import bloom
from tessera.operators.bloom import bit_positions
from tessera.operators.ordering import sort_with_rank
from tessera.operators.relational import salted_join
from tessera.operators.text import cooccurrence
from tessera.operators.timeseries import moving_average
from tessera.plans import spatial
from tessera.sources.hadoop import write_sequence_file, write_sorted_kv
from tessera.stopwords import stopwords_frame


def test_moving_average_wider_than_a_block(spark):
    df = spark.range(20).select(F.col("id").cast("double").alias("v"), "id")
    assert moving_average(df, "v", "id", n=5, block_rows=3).count() == 16


def test_exports_refuse_nulls(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", None), ("c", 3)], "k string, v int")
    for write in (write_sequence_file, write_sorted_kv):
        with pytest.raises(Exception, match="has a NULL"):
            write(df, f"{scratch}/{write.__name__}", "k", "v")


def test_filter_positions_are_exact_sums(spark):
    """Positions equal (h1 + i * h2) mod bits as computed with unbounded integers."""
    bits, df = (1 << 40) - 87, spark.range(2000)
    positions = F.array(*bit_positions([F.col("id")], bits, 40))
    for h1, h2, got in df.select(F.xxhash64("id"), F.hash("id"), positions).collect():
        assert got == [(h1 + i * h2) % bits for i in range(40)]


def test_salts_depend_on_values_only(spark):
    left = spark.range(300).select((F.col("id") * 0).alias("k"), "id")
    right = spark.createDataFrame([(0, "x")], "r bigint, y string")
    joined = salted_join(left, right, "k", "r", hot_rows=10)
    assert "monotonically_increasing_id" not in joined._jdf.queryExecution().toString()
    assert joined.count() == 300


def test_a_saved_filter_of_another_radius_is_not_reused(spark, sf0001, scratch):
    near = spatial.spatial_join_bloom(spark, sf0001, 0.1, f"{scratch}/bloom").count()
    far = spatial.spatial_join_bloom(spark, sf0001, 2.0, f"{scratch}/bloom").count()
    assert far == spatial.spatial_distance_join(spark, sf0001, 2.0).count() > near


def test_links_across_line_ends(spark):
    df = spark.createDataFrame([("[[One\rtwo]] [[Three ]]",)], "body string")
    assert len(df.select(link_targets("body").alias("t")).first()["t"]) == 2


def test_wide_cooccurrence_windows(spark):
    df = spark.createDataFrame([(" ".join(f"w{chr(97 + i)}" for i in range(26)),)], "content string")
    assert cooccurrence(df, window=26).count() == 26 * 25 // 2


def test_stop_words_from_a_file(spark, scratch):
    spark.createDataFrame([("the  of",), ("",), ("a",)], "v string").write.text(f"{scratch}/words")
    assert {r[0] for r in stopwords_frame(spark, f"{scratch}/words").collect()} == {"the", "of", "a"}


def test_long_texts_pair_words_across_blocks(spark):
    words = [f"w{'abcdefg'[i * i % 7]}" for i in range(100)]
    df = spark.createDataFrame([(" ".join(words),), ("",), ("one",), (None,)], "content string")
    plain = Counter(tuple(sorted((words[i], words[j]))) for i in range(100)
                    for j in range(i + 1, min(i + 5, 100)))
    got = cooccurrence(df, window=5, block=7).collect()
    assert {(r["word_a"], r["word_b"]): r["n"] for r in got} == plain


def test_a_filter_of_a_billion_bits(spark, scratch):
    members = spark.range(2000).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("bits"))
    bloom.save_bloom(bloom.build_bloom(members, "k", 10**9, 4), f"{scratch}/bloom", 10**9, 4)
    probes = spark.range(1000, 30_000).select(
        F.when(F.col("id") != 5000, F.col("id").cast("string")).alias("k"), F.lit(1).alias("bits"))
    kept = bloom.bloom_prefilter(probes.union(probes), "k", bloom.load_bloom(
        spark, f"{scratch}/bloom"))
    assert kept.columns == ["k", "bits"]
    assert sorted(int(r["k"]) for r in kept.collect()) == sorted([*range(1000, 2000)] * 2)


def test_changed_points_get_a_new_filter(spark, scratch):
    def pairs(x):
        rows = [(1, "FOO", x, 0.0), (2, "BAR", x, 0.5)]
        spark.createDataFrame(rows, "point_id long, tag string, x double, y double").write.mode(
            "overwrite").parquet(f"{scratch}/points.parquet")
        return spatial.spatial_join_bloom(spark, scratch, 1.0, f"{scratch}/bloom").count()
    assert pairs(0.0) == pairs(5000.0) == 1


def test_ranking_a_table_shuffles_it_once(spark):
    ranked = sort_with_rank(spark.range(100), ["id"])
    plan = ranked._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [r["rank"] for r in ranked.orderBy("id").collect()] == list(range(1, 101))
