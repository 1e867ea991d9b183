"""Group near-duplicate documents with min-max hashing.

Each permutation of the shingles gives two signature values, the smallest and the largest,
so a signature costs half the hash evaluations that plain min-hashing needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.documents import KEY, save, with_keys
from tessera.llm.tokens import lower_ascii, mix, pair, text_chunks, word_hashes, words
from tessera.llm.windows import gram_hashes
from tessera.operators.graph import connected_components

#: Signature values in a band, and bands: 252 values from 126 permutations.  A pair with a
#: similarity of 0.8 shares no band in 3 of a million cases, one with 0.1 in all but 42.
ROWS, BANDS = 6, 42

_SEEDS = mix(np.arange(1, ROWS * BANDS + 1, dtype=np.uint64))
_FACTORS, _OFFSETS = _SEEDS[::2] | np.uint64(1), _SEEDS[1::2]


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct runs of ``width`` lower-cased words, sorted, and each row's first.

    A row with fewer words has one shingle of all its words; one without words has none.
    """
    data = lower_ascii(data)
    start, end, firsts = words(data, offsets)
    values = word_hashes(data, start, end)
    runs = gram_hashes(values, width)
    sizes = np.diff(firsts)
    parts = []
    for first, size in zip(firsts[:-1].tolist(), sizes.tolist()):
        if size >= width:
            part = np.sort(mix(runs[first:first + size - width + 1]))
            parts.append(part[np.append(True, part[1:] != part[:-1])])
        else:
            parts.append(mix(gram_hashes(values[first:first + size], size)) if size else
                         values[:0])
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _bands(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The band keys of each row; no row is empty."""
    signature = np.empty((len(firsts) - 1, ROWS * BANDS), np.uint64)
    for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
        permuted = shingles * factor
        permuted += offset
        signature[:, 2 * i] = np.minimum.reduceat(permuted, firsts[:-1])
        signature[:, 2 * i + 1] = np.maximum.reduceat(permuted, firsts[:-1])
    bands = signature.reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for i in range(ROWS):
        keys = pair(mix(bands[:, :, i]), keys)
    return mix(keys).view(np.int64)


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                shingles, firsts = shingle_sets(data, offsets, width)
                sizes = np.diff(firsts)
                full = sizes > 0
                starts = np.append(firsts[:-1][full], len(shingles))
                names = np.zeros((2, end - first), np.uint64)
                bands = np.zeros((0, BANDS), np.int64)
                if full.any():
                    names[0, full] = np.add.reduceat(mix(shingles), starts[:-1])
                    names[1, full] = np.add.reduceat(mix(~shingles), starts[:-1])
                    bands = _bands(shingles, starts)
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32),
                    pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(sizes.astype(np.int64)),
                     *(pa.array(x.view(np.int64)) for x in names), lists],
                    names=[KEY, "n_shingles", "set_a", "set_b", "bands"])
    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column(1)):
                shingles, firsts = shingle_sets(data, offsets, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.ListArray.from_arrays(
                        firsts.astype(np.int32), pa.array(shingles.view(np.int64)))],
                    names=[KEY, "shingles"])
    return run


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets overlap by ``percent`` or more."""
    pairs = save(pairs, "candidate-pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias(KEY)).distinct()
    sets = save(texts.join(named, KEY).mapInArrow(
        _shingles(width), f"{KEY} long, shingles array<long>"), "shingle-sets")
    both = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.select(F.col(KEY).alias("b"), F.col("shingles").alias("y")), "b")
            .join(sets.select(F.col(KEY).alias("a"), F.col("shingles").alias("x")), "a")
            .withColumn("both", both)
            .filter(F.col("both") * 100 >= (F.size("x") + F.size("y") - F.col("both")) * percent)
            .select("a", "b"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: groups of documents linked by likeness.

    Two documents are linked when their sets of ``width``-word shingles (A-Z lower-cased)
    have an intersection of at least ``percent`` hundredths of their union, and a group
    holds all that links reach.  ``component_id`` is the group's smallest id; only the
    document that bears it is ``kept``.  Use a ``percent`` of 80 or more: signatures find
    less similar pairs less surely.

    Documents with equal sets are one node from the start.  Then every node is compared
    with the first one in each of its bands, and only nodes that are still in different
    groups although they share a band are compared with each other, so a large group of
    copies costs one comparison per copy.

    Null and empty texts have no shingles, link to nothing and are kept.  Rows that repeat
    an id, or have none, are documents of their own.
    """
    docs = with_keys(docs, doc_id, text)
    texts = docs.select(KEY, "text")
    signed = save(texts.mapInArrow(
        _sign(width), f"{KEY} long, n_shingles long, set_a long, set_b long, "
                      "bands array<long>"), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    nodes = save(signed.filter("n_shingles > 0").groupBy(*same_set)
                 .agg(F.min(KEY).alias("node")), "distinct-sets")
    banded = signed.join(nodes.select(F.col("node").alias(KEY)), KEY).select(
        F.col(KEY).alias("node"), "n_shingles", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("node").alias("pivot"),
                                         F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("band", "pivot"))
    members = save(banded.join(shared, "band"), "shared-bands")
    stars = (members.filter("node != pivot")
             .select(F.col("pivot").alias("a"), F.col("node").alias("b")).distinct())
    links = save(_confirm(stars, texts, width, percent), "links")
    groups = save(connected_components(links, "a", "b"), "groups")

    labelled = (members.join(groups, "node", "left")
                .withColumn("group", F.coalesce("component", "node")))
    pivots = groups.select(F.col("node").alias("pivot"), F.col("component").alias("of_pivot"))
    labelled = save(labelled.join(pivots, "pivot", "left").select(
        "band", "node", "n_shingles", "group",
        F.coalesce("of_pivot", "pivot").alias("of_pivot")), "labelled-bands")
    outside = labelled.filter("group != of_pivot")
    like = (F.col("x.n_shingles") * 100 >= F.col("y.n_shingles") * percent) & (
        F.col("y.n_shingles") * 100 >= F.col("x.n_shingles") * percent)
    crossing = (outside.alias("x").join(labelled.alias("y"), "band")
                .filter((F.col("x.group") != F.col("y.group")) & like)
                .select(F.least("x.node", "y.node").alias("a"),
                        F.greatest("x.node", "y.node").alias("b")).distinct()
                .join(stars, ["a", "b"], "left_anti"))
    more = save(_confirm(crossing, texts, width, percent), "more-links")
    if not more.isEmpty():
        groups = save(connected_components(links.unionByName(more), "a", "b"), "groups")

    ids = docs.select(F.col(KEY).alias("component"), F.col("doc_id").alias("component_id"))
    return (signed.join(nodes, same_set, "left").join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node", KEY))
            .join(ids, "component").join(docs.select(KEY, "doc_id"), KEY)
            .select("doc_id", "n_shingles", "component_id",
                    (F.col(KEY) == F.col("component")).alias("kept")))
