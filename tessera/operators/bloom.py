"""Bloom filters as bit tables: build, merge, save, load and probe.

A filter over ``num_bits`` bits is stored as a table ``word bigint, bits bigint`` with
one row per non-zero 64-bit word, so building it is an ordinary aggregation
(``bit_or`` per word, combined map-side) and merging filters is a union followed by
the same aggregation.  Bit positions use double hashing over two independent hashes
of the key (xxhash64 and Murmur3): position_i = (h1 + i * h2) mod num_bits.

A filter of up to ``MAX_PROBE_BITS`` is probed without a shuffle: its table has at most
ceil(num_bits / 64) rows, so it is collected once and embedded in the probe expression as
a literal array.  A larger filter stays a table, and keys are probed by joining it.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tessera import fs

MAX_PROBE_BITS = 1 << 24  # 2 MiB of words embedded in a probe expression


@dataclass(frozen=True)
class BloomFilter:
    """A loaded filter: its parameters, and its words (index -> bits) or, if it is too large
    to be embedded in an expression, its bit table."""
    words: tuple[int, ...] | None
    num_bits: int
    num_hashes: int
    table: DataFrame | None = None


def _key_columns(cols) -> list[Column]:
    cols = [cols] if isinstance(cols, (str, Column)) else list(cols)
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _normalised(df: DataFrame, cols) -> list[Column]:
    """Integral keys hash as bigint, so int and bigint keys give the same bits."""
    out = []
    for c in _key_columns(cols):
        out.append(c.cast("bigint") if _is_integral(df, c) else c)
    return out


def _is_integral(df: DataFrame, c: Column) -> bool:
    dtype = df.select(c).schema.fields[0].dataType
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def bit_positions(keys: list[Column], num_bits: int, num_hashes: int) -> list[Column]:
    h1 = F.xxhash64(*keys)
    h2 = F.hash(*keys).cast("bigint")
    # Both are reduced first, so that no sum or product leaves the 64-bit range.
    size = F.lit(num_bits).cast("bigint")
    return [F.pmod(F.pmod(h1, size) + F.lit(i) * F.pmod(h2, size), size)
            for i in range(num_hashes)]


def build_bloom(df: DataFrame, cols, num_bits: int = 150_000, num_hashes: int = 2) -> DataFrame:
    """``word, bits``: the filter of the distinct non-NULL keys of ``df``."""
    keys = _normalised(df, cols)
    present = F.lit(True)
    for k in keys:
        present = present & k.isNotNull()
    positions = F.array(*bit_positions(keys, num_bits, num_hashes))
    bits = df.filter(present).select(F.explode(positions).alias("pos"))
    return merge_blooms(bits.select(
        F.floor(F.col("pos") / 64).cast("bigint").alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("bigint"),
                        (F.col("pos") % 64).cast("int")).alias("bits")))


def merge_blooms(*tables: DataFrame) -> DataFrame:
    """OR several bit tables of the same size and hash count into one."""
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return union.groupBy("word").agg(F.bit_or("bits").alias("bits"))


def save_bloom(table: DataFrame, path: str, num_bits: int, num_hashes: int) -> None:
    """Save the bit table as Parquet plus a small parameter file (``path`` must be new)."""
    if num_bits <= MAX_PROBE_BITS:
        table = table.repartition(1)
    table.write.mode("errorifexists").parquet(f"{path}/bits")
    fs.write_text_file(table.sparkSession, f"{path}/params.json",
                       json.dumps({"num_bits": num_bits, "num_hashes": num_hashes}))


def load_bloom(spark: SparkSession, path: str) -> BloomFilter:
    """Read a saved filter for probing."""
    params = json.loads(fs.read_text_file(spark, f"{path}/params.json"))
    num_bits, num_hashes = int(params["num_bits"]), int(params["num_hashes"])
    table = spark.read.parquet(f"{path}/bits")
    if num_bits > MAX_PROBE_BITS:
        return BloomFilter(None, num_bits, num_hashes, table)
    n_words = (num_bits + 63) // 64
    words = [0] * n_words
    for r in table.collect():
        words[int(r["word"])] |= int(r["bits"])
    return BloomFilter(tuple(words), num_bits, num_hashes)


def might_contain(bloom: BloomFilter, df: DataFrame, cols) -> Column:
    """True when the key may be in the filter; never false for a member.

    Only for filters of up to ``MAX_PROBE_BITS``; ``bloom_prefilter`` takes any size.
    """
    if bloom.words is None:
        raise ValueError(f"a filter of {bloom.num_bits} bits is too large for an expression")
    keys = _normalised(df, cols)
    # One SQL array literal: a single call instead of one per word.
    words = F.expr("array(" + ", ".join(f"{w}L" for w in bloom.words) + ")")
    test = F.lit(True)
    for pos in bit_positions(keys, bloom.num_bits, bloom.num_hashes):
        word = F.element_at(words, (F.floor(pos / 64) + 1).cast("int"))
        bit = F.call_function("shiftright", word, (pos % 64).cast("int")).bitwiseAND(F.lit(1))
        test = test & (bit == F.lit(1))
    return test


def _probe_by_join(df: DataFrame, cols, bloom: BloomFilter) -> DataFrame:
    """Look up every distinct key's bits in the bit table, and keep the rows of keys whose
    bits are all set.  Bits are spread evenly by hashing, so no word is hot."""
    keys = _normalised(df, cols)
    names = [f"__key{i}" for i in range(len(keys))]
    distinct = df.select(*(k.alias(n) for k, n in zip(keys, names))).distinct()
    for n in names:
        distinct = distinct.filter(F.col(n).isNotNull())
    bits = F.array_distinct(F.array(*bit_positions(
        [F.col(n) for n in names], bloom.num_bits, bloom.num_hashes)))
    wanted = (distinct.withColumn("__bits", bits)
              .select(*names, F.size("__bits").alias("__wanted"), F.explode("__bits").alias("__bit"))
              .withColumn("word", F.floor(F.col("__bit") / 64).cast("bigint")))
    is_set = F.call_function("shiftright", F.col("bits"), (F.col("__bit") % 64).cast("int")) \
        .bitwiseAND(F.lit(1)) == 1
    found = (wanted.join(bloom.table, "word").filter(is_set).groupBy(*names, "__wanted")
             .agg(F.count(F.lit(1)).alias("__found")).filter("__found = __wanted"))
    rows = df.select("*", *(k.alias(n) for k, n in zip(keys, names)))
    return rows.join(found.select(*names), names, "left_semi").select(*df.columns)


def bloom_prefilter(df: DataFrame, cols, bloom: BloomFilter) -> DataFrame:
    """Keep rows whose key may be in the filter: an approximate semi-join with no
    false negatives.  Filters of up to ``MAX_PROBE_BITS`` need no shuffle."""
    if bloom.words is None:
        return _probe_by_join(df, cols, bloom)
    return df.filter(might_contain(bloom, df, cols))
