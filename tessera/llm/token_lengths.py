"""Exact token totals for every context limit from one histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.documents import save, with_keys
from tessera.llm.encoding import encoded_lengths

#: Neighbouring lengths whose sums are taken together; sums of blocks then add up.
_BLOCK = 1 << 12


def _suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add ``longer`` and ``longer_tokens``: documents above each length, and their tokens."""
    histogram = histogram.withColumn("block", F.expr(f"n_tokens DIV {_BLOCK}"))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = histogram.groupBy("block").agg(
        F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block", F.coalesce(F.sum("d").over(later), F.lit(0)).alias("d"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("t"))
    above = (Window.partitionBy("block").orderBy(F.desc("n_tokens"))
             .rowsBetween(Window.unboundedPreceding, -1))
    return histogram.join(blocks, "block").select(
        "n_tokens", "documents", "tokens",
        (F.coalesce(F.sum("documents").over(above), F.lit(0)) + F.col("d")).alias("longer"),
        (F.coalesce(F.sum("tokens").over(above), F.lit(0)) + F.col("t")).alias("longer_tokens"))


def token_length_histogram(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """One row for each encoded length in the corpus, with what a context limit there keeps.

    ``n_tokens``, ``documents`` and ``tokens`` (of documents this long), ``longer`` and
    ``longer_tokens`` (documents above this length and their tokens), ``truncated_tokens``
    (all tokens left when every document is cut to this length), ``whole_share`` (share of
    documents that fit, that is, the quantile at which this length lies).

    Null and empty texts have length 0; every row counts, repeated or not.
    """
    lengths = encoded_lengths(with_keys(docs, doc_id, text), tokenizer)
    histogram = save(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
                     .withColumn("tokens", F.col("n_tokens") * F.col("documents")),
                     "token-lengths")
    totals = histogram.agg(F.sum("documents").alias("all_documents"),
                           F.sum("tokens").alias("all_tokens")).first()
    return _suffix_sums(histogram).select(
        "*", (F.lit(totals["all_tokens"]) - F.col("longer_tokens")
              + F.col("longer") * F.col("n_tokens")).alias("truncated_tokens"),
        (1 - F.col("longer") / F.lit(totals["all_documents"])).alias("whole_share"))


def truncated_total(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``limit, tokens``: all tokens left when documents are cut to each limit.

    Works for any limit, also between the lengths that occur.
    """
    kept = [F.sum(F.least("n_tokens", F.lit(limit)) * F.col("documents")).alias(str(i))
            for i, limit in enumerate(limits)]
    pairs = F.array(*[F.struct(F.lit(limit).cast("long").alias("limit"), F.coalesce(
        F.col(str(i)), F.lit(0)).alias("tokens")) for i, limit in enumerate(limits)])
    return histogram.agg(*kept).select(F.inline(pairs))
