"""Draw documents that read like a target collection.

Every word run falls into a bucket by a checksum.  A bucket gains weight by how much more
often the target uses it than the corpus, a document weighs the mean gain of its runs, and
random noise (the Gumbel trick) makes the highest scores a draw in proportion to the weights.
The lowest drawn score is found by halving the range of scores, with one exact count a step.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.documents import KEY, save, with_keys
from tessera.llm.tokens import lower_ascii, text_chunks, words
from tessera.operators.ordering import global_row_number

#: Bytes that separate words: all ASCII characters but digits and letters.
_SEPARATES = np.zeros(256, bool)
_SEPARATES[:128] = True
_SEPARATES[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = False

#: Longer words are rare and get their checksum one by one.
_LONG_WORD = 64

_ALL_ONES = np.uint32(0xFFFFFFFF)


def _crc_steps() -> np.ndarray:
    """How each last byte changes a CRC-32, for the reversed polynomial EDB88320."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ np.where(steps & np.uint32(1), np.uint32(0xEDB88320),
                                                   np.uint32(0))
    return steps


_STEPS = _crc_steps()


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray,
              before: np.ndarray | None = None) -> np.ndarray:
    """CRC-32 of each word, or of the text whose checksum is ``before`` and then the word."""
    crc = np.zeros(len(start), np.uint32) if before is None else before.copy()
    size = end - start
    for i in np.flatnonzero(size > _LONG_WORD).tolist():
        crc[i] = zlib.crc32(data[start[i]:end[i]], int(crc[i]))
    live = np.flatnonzero(size <= _LONG_WORD)
    crc[live] ^= _ALL_ONES
    at, stop, value = start[live], end[live], crc[live]
    while len(live):
        more = at < stop
        crc[live[~more]] = value[~more] ^ _ALL_ONES
        live, at, stop, value = live[more], at[more], stop[more], value[more]
        value = _STEPS[(value ^ data[at]) & np.uint32(255)] ^ (value >> np.uint32(8))
        at = at + 1
    return crc


def _runs(data: np.ndarray, offsets: np.ndarray, buckets: int, longest: int
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and row of every run of up to ``longest`` words, and each row's words."""
    data = lower_ascii(data)
    start, end, firsts = words(data, offsets, _SEPARATES)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    crc = checksums(data, start, end)
    found, rows = [crc % np.uint32(buckets)], [row]
    space = np.full(1, ord(" "), np.uint8)
    for more in range(1, longest):
        crc = crc[:-1] if len(crc) else crc
        zero = np.zeros(len(crc), np.int64)
        crc = checksums(data, start[more:], end[more:], checksums(space, zero, zero + 1, crc))
        same = row[more:] == row[:len(crc)]
        found.append(crc[same] % np.uint32(buckets))
        rows.append(row[more:][same])
    return np.concatenate(found).astype(np.int64), np.concatenate(rows), np.diff(firsts)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = 10_000,
                  longest: int = 1) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; the result has ``buckets`` items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                counts += np.bincount(_runs(data, offsets, buckets, longest)[0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])],
                                         names=["bucket", "n"])
    total = np.zeros(buckets, np.int64)
    for r in (texts.select(F.col(text).cast("string")).mapInArrow(run, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        total[r["bucket"]] = r["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the corpus,
    rounded down; one is added to every count."""
    size = len(corpus)
    many, few = int(corpus.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1) * many / ((s + 1) * few)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_key, doc_id, n_words, n_features, weight`` of keyed documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                bucket, row, n_words = _runs(data, offsets, len(gains), longest)
                count = np.bincount(row, minlength=end - first)
                total = np.zeros(end - first, np.int64)
                np.add.at(total, row, gains[bucket])
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(KEY), rows.column("doc_id"), pa.array(n_words), pa.array(count),
                     pa.array(total // np.maximum(count, 1))],
                    names=[KEY, "doc_id", "n_words", "n_features", "weight"])
    names = [KEY, "doc_id", "n_words", "n_features", "weight"]
    return docs.mapInArrow(run, StructType([StructField(n, LongType()) for n in names]))


def _noise(doc_id: str, seed: str) -> Column:
    """Gumbel noise times 1000, rounded down, from a hash of the seed and the id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 2.0 ** 32))).cast("long")


def highest_threshold(values: DataFrame, wanted: int) -> int:
    """The largest number that at least ``wanted`` of the one column's values reach.

    ``values`` holds at least ``wanted`` numbers, and ``wanted`` is 1 or more.  Each step
    counts exactly and halves the range, so no values are sorted or sent to the driver.
    """
    value = F.col(values.columns[0])
    low, high = values.agg(F.min(value), F.max(value)).first()
    while low < high:
        middle = (low + high + 1) // 2
        if values.filter(value >= middle).count() >= wanted:
            low = middle
        else:
            high = middle - 1
    return low


def sample_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
                       buckets: int = 10_000, longest: int = 1, seed: str = "2024",
                       doc_id: str = "doc_id", text: str = "text",
                       target_text: str = "text") -> DataFrame:
    """``doc_key, doc_id, n_features, weight, score, rank`` of every document.

    ``rank`` numbers the drawn documents from the highest score on and is null for all
    others.  ``percent`` of the documents with ``min_words`` words or more are drawn, rounded
    down; equal scores go to the smaller id.  Features are the runs of up to ``longest``
    words, repeats included.

    A null or empty text has no features and weight 0.  Rows with a repeated or missing id
    are documents of their own (``doc_key``), and equal ids share their noise.  Without
    target texts, or with an empty corpus, the rules stay the same.  Other columns are left
    out.
    """
    docs = with_keys(docs, doc_id, text)
    gains = bucket_gains(bucket_counts(docs, "text", buckets, longest),
                         bucket_counts(target, target_text, buckets, longest))
    scored = save(_weigh(docs, gains, longest).withColumn(
        "score", F.col("weight") + _noise("doc_id", seed)), "sample-scores")
    eligible = scored.filter(F.col("n_words") >= min_words)
    wanted = eligible.count() * percent // 100
    columns = [KEY, "doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    lowest = highest_threshold(eligible.select("score"), wanted)
    rest = wanted - eligible.filter(F.col("score") > lowest).count()
    # Keys are unique; their complement turns the order around without overflow.
    tied = eligible.filter(F.col("score") == lowest).select(F.bitwise_not(KEY).alias("key"))
    last = ~highest_threshold(tied, rest)
    drawn = (F.col("n_words") >= min_words) & (
        (F.col("score") > lowest) | ((F.col("score") == lowest) & (F.col(KEY) <= last)))
    ranked = global_row_number(scored.filter(drawn).select(*columns),
                               [F.col("score").desc(), F.col(KEY)], name="rank")
    return ranked.unionByName(
        scored.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
