"""From raw documents to packed training sequences, one written table per stage.

``STAGES`` lists the steps in order.  Each takes the documents that the step before it kept
and returns those it keeps, with the same columns; the last returns the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.decontamination import find_benchmark_leaks
from tessera.llm.documents import KEY, save, with_keys
from tessera.llm.near_dedup import near_duplicate_groups
from tessera.llm.packing import pack_documents
from tessera.llm.personal_data import find_personal_data, mask
from tessera.llm.quality import score_quality
from tessera.llm.queries import QUALITY_THRESHOLD, default_tokenizer, quality_weights
from tessera.sources.tables import read_table


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a key for each row, as ids may be repeated or missing."""
    return with_keys(docs, **{c: F.col(c) for c in docs.columns if c not in ("doc_id", "text")})


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model accepts."""
    scored = score_quality(docs, quality_weights(spark, sf_dir), name="quality_score")
    return scored.filter(F.col("quality_score") >= QUALITY_THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, 0.8)."""
    rows = _with_row_keys(docs)
    dropped = near_duplicate_groups(rows, doc_id=KEY).filter("NOT kept").select(
        F.col("doc_id").alias(KEY))
    return rows.join(dropped, KEY, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark question."""
    rows = _with_row_keys(docs)
    leaks = find_benchmark_leaks(rows, read_table(spark, sf_dir, "benchmark"), doc_id=KEY)
    leaking = leaks.select(F.col("doc_id").alias(KEY)).distinct()
    return rows.join(leaking, KEY, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with personal data replaced by its kind."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = find_personal_data(docs, row=F.struct(*others)).withColumn("text", mask("text", "spans"))
    kept = {c: F.col("row")[c] for c in others} | {
        "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return found.select(*(kept.get(c, F.col(c)).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
