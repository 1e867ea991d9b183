"""Stages on repeated and missing ids and extra columns; all texts are made up."""

from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks, drop_near_duplicates, mask_personal_data

COPY = "one two three four five six seven eight nine ten eleven twelve"
OTHER = "red orange yellow green blue indigo violet black white grey brown pink"
CLEAN = "north east south west up down left right near far here there"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def test_near_duplicates_keep_one_row_of_each_group(spark):
    docs = documents(spark, [(1, COPY), (1, COPY), (1, CLEAN), (None, OTHER), (None, OTHER)])
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted([COPY, CLEAN, OTHER])


def test_benchmark_leaks_drop_only_the_rows_that_leak(spark, scratch):
    spark.createDataFrame([(7, COPY)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    docs = documents(spark, [(1, COPY), (1, CLEAN), (None, COPY), (None, OTHER)])
    kept = drop_benchmark_leaks(spark, docs, scratch)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, OTHER), (1, CLEAN)]


def test_personal_data_is_masked_and_other_columns_stay(spark):
    docs = documents(spark, [(1, "write to ann@example.org"), (None, None), (2, CLEAN)]).withColumn(
        "spans", F.lit("extra"))
    masked = mask_personal_data(spark, docs, "")
    assert masked.columns == docs.columns
    rows = {r["doc_id"]: r for r in masked.collect()}
    assert "ann@" not in rows[1]["text"] and rows[1]["n_chars"] == len(rows[1]["text"])
    assert rows[2]["text"] == CLEAN and {r["spans"] for r in rows.values()} == {"extra"}
