"""Batch merges into stored results: citation counts and a term-frequency index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tessera.operators.text import postings_index, term_frequencies
from tessera.streaming.tables import merge_batch, read_current

COUNT_SCHEMA = T.StructType([T.StructField("cited", T.LongType()),
                             T.StructField("n", T.LongType())])

POSTING = T.StructType([T.StructField("file", T.StringType()),
                        T.StructField("tf", T.LongType())])
INDEX_SCHEMA = T.StructType([T.StructField("term", T.StringType()),
                             T.StructField("postings", T.ArrayType(POSTING)),
                             T.StructField("total", T.LongType())])


def merge_citation_counts(spark: SparkSession, table: str, batch: DataFrame,
                          batch_id: int) -> bool:
    """Add a batch of citations to the stored per-patent counts (keyed by cited).

    The batch is counted first, so the merge joins one row per cited patent.
    Returns False when ``batch_id`` was merged before.
    """
    counts = batch.groupBy("cited").agg(F.count(F.lit(1)).alias("b"))

    def merge(current: DataFrame) -> DataFrame:
        both = current.join(counts, "cited", "full")
        return both.select("cited", (F.coalesce("n", F.lit(0)) + F.coalesce("b", F.lit(0)))
                           .cast("bigint").alias("n"))
    return merge_batch(spark, table, batch_id, COUNT_SCHEMA, merge)


def read_citation_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, COUNT_SCHEMA)


def merge_term_index(spark: SparkSession, table: str, files: DataFrame, batch_id: int,
                     stopwords: DataFrame, doc: str = "file_name",
                     text: str = "content") -> bool:
    """Merge newly arrived files into the stored index (keyed by term).

    A file arriving again under the same name replaces its earlier postings: the
    stored postings of every file in the batch are dropped before the batch's own
    postings are added.
    """
    fresh = term_frequencies(files, doc, text, stopwords)
    arrived = files.select(F.col(doc).alias("file")).distinct()

    def merge(current: DataFrame) -> DataFrame:
        flat = current.select("term", F.inline("postings"))
        kept = flat.join(arrived, "file", "left_anti")
        return postings_index(kept.unionByName(fresh.select("term", "file", "tf")))
    return merge_batch(spark, table, batch_id, INDEX_SCHEMA, merge)


def read_term_index(spark: SparkSession, table: str) -> DataFrame:
    return read_current(spark, table, INDEX_SCHEMA)
