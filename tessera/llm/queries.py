"""The document operators applied to the tables of one folder.

Each function reads whole tables and returns one row per document where the operator does,
with texts reduced to digests that are cheap to store and compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.byte_dedup import remove_repeated_bytes
from tessera.llm.decontamination import find_benchmark_leaks
from tessera.llm.near_dedup import near_duplicate_groups
from tessera.llm.order_fingerprints import edit_fingerprints
from tessera.llm.packing import pack_documents
from tessera.llm.passage_dedup import remove_repeated_passages
from tessera.llm.personal_data import FORMS, find_personal_data
from tessera.llm.quality import score_quality, train_quality
from tessera.llm.target_sampling import sample_like_target
from tessera.llm.token_lengths import token_length_histogram
from tessera.llm.token_records import index_token_records, token_positions, write_token_records
from tessera.llm.vector_codes import books_digest, compress_vectors, with_label_errors
from tessera.session import work_path
from tessera.sources.tables import read_table

#: Documents with at least this score are good enough to keep.
QUALITY_THRESHOLD = 0.3


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_tokenizer() -> str:
    """The vocabulary with word ends in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _digest(text: str | Column) -> Column:
    return F.sha2(F.col(text).cast("binary") if isinstance(text, str) else text, 256)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, by sets of two-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), width=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words seen earlier."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", _digest("text").alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, with the questions' ids."""
    return find_benchmark_leaks(read_table(spark, folder, "documents"),
                                read_table(spark, folder, "benchmark"))


def quality_weights(spark: SparkSession, folder: str):
    """A quality model of all labels but those held out: a fifth, by a checksum of the id."""
    labels = read_table(spark, folder, "labels").filter(~held_out("doc_id"))
    return train_quality(read_table(spark, folder, "documents"), labels)


def held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, and whether its label was kept from the model."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, quality_weights(spark, folder)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", _digest("kept").alias("kept_sha256"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The histogram of encoded lengths with what every context limit keeps."""
    return token_length_histogram(read_table(spark, folder, "documents"), default_tokenizer())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's personal data: counts by kind and where it stands."""
    docs = read_table(spark, folder, "documents")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "other")
    return find_personal_data(docs).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in FORMS],
        _digest(listed(base).cast("binary")).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in record files written from the whole table."""
    path = work_path(spark, "token-records")
    width = write_token_records(read_table(spark, folder, "documents"), path, default_tokenizer())
    return token_positions(index_token_records(spark, path, width)).select(
        F.col("doc_key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def text_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and the next document."""
    return edit_fingerprints(read_table(spark, folder, "documents")).select(
        "doc_id", "n_chars", _digest("edited_text").alias("edited_sha256"), "fingerprint",
        "edited_fingerprint", "near_edited", "near_next")


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn to read like the benchmark's texts."""
    return sample_like_target(read_table(spark, folder, "documents"),
                              read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's four-byte code, its error, and the error of its label."""
    coded, books = compress_vectors(read_table(spark, folder, "embeddings"))
    return with_label_errors(coded).select(
        "vec_id", F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
        .alias("code"), "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
