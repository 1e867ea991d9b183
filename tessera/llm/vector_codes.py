"""Compress vectors to a few bytes: the nearest entry of a codebook for each part.

The codebooks are learnt by rounds of assigning all parts to their nearest entry and
replacing the entry by their mean, in whole numbers throughout.  The vectors are stored once
in flat blocks, each part in the order of a Hilbert curve, with the smallest box around every
block and the sum of its points.  In a round the box rules out most entries for the whole
block; a block left with one entry is settled by its sum.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StructField,
                               StructType)

from tessera.llm.documents import save

#: Vectors stored together, and points in a block of them.
_TOGETHER, _BLOCK = 16_384, 64

#: Bits of each coordinate that the Hilbert order looks at.
_CURVE_BITS = 4


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of integer points along a Hilbert curve through their bounding box.

    Turns the coordinates' bits into the curve's own, from the highest bit down: in each
    step a set bit reflects the first coordinate and a clear one swaps it with the current.
    """
    low, high = points.min(axis=0), points.max(axis=0)
    cells = ((points - low) * (1 << _CURVE_BITS) // (high - low + 1)).astype(np.int64).T.copy()
    for bit in range(_CURVE_BITS - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in cells:
            is_set = (axis >> bit & 1).astype(bool)
            swapped = np.where(is_set, 0, (cells[0] ^ axis) & below)
            cells[0] ^= np.where(is_set, below, swapped)
            axis ^= swapped
    for i in range(1, len(cells)):
        cells[i] ^= cells[i - 1]
    flip = np.zeros(len(points), np.int64)
    for bit in range(_CURVE_BITS - 1, 0, -1):
        flip ^= np.where(cells[-1] >> bit & 1, (1 << bit) - 1, 0)
    cells ^= flip
    planes = [cells >> bit & 1 for bit in range(_CURVE_BITS - 1, -1, -1)]
    keys = np.packbits(np.concatenate(planes).astype(np.uint8), axis=0)
    return np.lexsort(keys[::-1])


def _nearest(points: np.ndarray, boxes: np.ndarray, book: np.ndarray, need_all: bool
             ) -> Iterator[tuple[slice, np.ndarray | int, np.ndarray | None]]:
    """Each block's place, nearest entries and (with ``need_all``) squared distances.

    A block that lies nearest to one entry as a whole gives that entry's number instead.
    All values are whole numbers small enough to be exact in the type at hand.
    """
    norm = (book * book).sum(axis=1)
    middle = (boxes[:, 0] + boxes[:, 1]) / 2
    leader = (norm - 2 * (middle @ book.T)).argmin(axis=1)
    for b, (low, high, _) in enumerate(boxes):
        here = slice(b * _BLOCK, min((b + 1) * _BLOCK, len(points)))
        # How much nearer than the leader an entry can be, at the corner that suits it best.
        away = book - book[leader[b]]
        lead = norm[leader[b]] - norm + 2 * (np.maximum(away, 0) @ high + np.minimum(away, 0) @ low)
        short = np.flatnonzero(lead >= 0)
        if len(short) == 1 and not need_all:
            yield here, int(short[0]), None
            continue
        block = points[here]
        scores = norm[short] - 2 * (block @ book[short].T)
        best = scores.argmin(axis=1)
        error = scores[np.arange(len(block)), best] + (block * block).sum(axis=1)
        yield here, short[best], error


class _Blocks:
    """One stored row: vectors that share a task, part by part."""

    def __init__(self, row: dict, parts: int, books: np.ndarray):
        n = row["n"]
        flat = np.frombuffer(row["points"], np.int32).reshape(parts, n, -1)
        # Sums of products stay exact as doubles below 2**53, and as 64-bit integers always.
        most = max(int(np.abs(flat).max(initial=0)), int(np.abs(books).max(initial=0)))
        kind = np.float64 if 8 * flat.shape[2] * most * most < 1 << 53 else np.int64
        self.points, self.books = flat.astype(kind), books.astype(kind)
        self.boxes = np.frombuffer(row["boxes"], np.int64).reshape(
            parts, -1, 3, flat.shape[2]).astype(kind)
        self.order = np.frombuffer(row["places"], np.int32).reshape(parts, n)

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """For each part and entry, how many points are nearest to it and their sum."""
        parts, entries, width = self.books.shape
        count = np.zeros((parts, entries), np.int64)
        total = np.zeros((parts, entries, width), np.int64)
        for p in range(parts):
            for here, entry, _ in _nearest(self.points[p], self.boxes[p], self.books[p], False):
                if isinstance(entry, int):
                    count[p, entry] += here.stop - here.start
                    total[p, entry] += self.boxes[p, here.start // _BLOCK, 2].astype(np.int64)
                else:
                    count[p] += np.bincount(entry, minlength=entries)
                    np.add.at(total[p], entry, self.points[p, here].astype(np.int64))
        return count, total

    def codes(self) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's entries, one a part, and its squared distance from them."""
        parts, n = self.order.shape
        code, error = np.zeros((n, parts), np.int64), np.zeros(n, np.int64)
        for p in range(parts):
            for here, entry, away in _nearest(self.points[p], self.boxes[p], self.books[p], True):
                code[self.order[p, here], p] = entry
                error[self.order[p, here]] += away.astype(np.int64)
        return code, error


def _limit(width: int) -> int:
    """The largest size of a whole number whose squared distances fit 64 bits."""
    return min(math.isqrt((1 << 61) // max(width, 1)) // 2, (1 << 31) - 1)


def _whole_numbers(vectors: np.ndarray, scale: int, width: int) -> np.ndarray:
    limit = _limit(width)
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -limit, limit).astype(np.int64)


def _store(vectors: DataFrame, parts: int, scale: int, width: int) -> DataFrame:
    def block(ids: pa.Array, labels: pa.Array, values: np.ndarray) -> pa.RecordBatch:
        n = len(ids)
        whole = _whole_numbers(values, scale, width).reshape(n, parts, width).transpose(1, 0, 2)
        order = np.stack([hilbert_order(p) for p in whole])
        whole = np.take_along_axis(whole, order[:, :, None], axis=1)
        starts = np.arange(0, n, _BLOCK)
        boxes = np.stack([f.reduceat(whole, starts, axis=1)
                          for f in (np.minimum, np.maximum, np.add)], axis=2)

        def one(values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [pa.array([n]), one(ids), one(labels),
             *(pa.array([x.tobytes()]) for x in (order.astype(np.int32), whole.astype(np.int32),
                                                 boxes))],
            names=["n", "ids", "labels", "places", "points", "boxes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def together() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            ids, labels, vector = (table.column(i).combine_chunks() for i in range(3))
            ids, labels, vector = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x
                                   for x in (ids, labels, vector))
            values = vector.flatten().to_numpy(zero_copy_only=False)
            return block(ids, labels, values.reshape(len(ids), parts * width))
        for batch in batches:
            for start in range(0, batch.num_rows, _TOGETHER):
                waiting.append(batch.slice(start, _TOGETHER))
                if sum(b.num_rows for b in waiting) >= _TOGETHER:
                    yield together()
                    waiting.clear()
        if waiting:
            yield together()
    schema = StructType([
        StructField("n", LongType()), StructField("ids", ArrayType(vectors.schema["id"].dataType)),
        StructField("labels", ArrayType(vectors.schema["label"].dataType)),
        *(StructField(name, BinaryType()) for name in ("places", "points", "boxes"))])
    return save(vectors.mapInArrow(run, schema), "vector-blocks")


def _next_books(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the mean of the parts nearest to it, rounded down."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros((parts, entries), np.int64)
        total = np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                n, sums = _Blocks(batch.slice(i, 1).to_pylist()[0], parts, books).sums()
                count += n
                total += sums
        both = np.concatenate([count[:, :, None], total], axis=2).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(both))), pa.array(both)],
                                         names=["place", "total"])
    summed = np.zeros(parts * entries * (width + 1), np.int64)
    # As many rows as the codebooks have numbers, whatever the size of the input.
    for r in (blocks.select("n", "places", "points", "boxes")
              .mapInArrow(run, "place long, total long")
              .groupBy("place").agg(F.sum("total").alias("total")).collect()):
        summed[r["place"]] = r["total"]
    summed = summed.reshape(parts, entries, width + 1)
    count = summed[:, :, :1]
    return np.where(count > 0, summed[:, :, 1:] // np.maximum(count, 1), books)


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
                     label: str = "label", parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every usable vector, and the codebooks.

    ``code`` holds one entry number a part; ``error`` is the squared distance between the
    vector, times ``scale`` and rounded down, and its entries.  The codebooks are an array by
    part, entry and position.  They start as the parts of the vectors with the smallest ids
    and pass through ``rounds`` rounds; ties go to the lower entry, unused entries stay.

    Left out are null vectors and those with null, NaN or infinite components, and, as no
    codebook fits them, those whose length is not that of the usable vector with the smallest
    id, or not a multiple of ``parts``.  Null ids come last; of equal ids the smaller vector is
    first.  Whole numbers are held within what 64-bit squared distances allow, which
    concerns components beyond 80,000 in vectors of up to 256.  Without vectors both results
    are empty.
    """
    usable = vectors.select(
        F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")
    ).filter(F.col("vector").isNotNull() & (F.size("vector") > 0)
             & (F.size("vector") % parts == 0)
             & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    order = [F.col("id").asc_nulls_last(), F.col("vector")]
    first = usable.orderBy(*order).limit(1).collect()
    size = len(first[0]["vector"]) if first else parts
    width = size // parts
    usable = usable.filter(F.size("vector") == size)
    start = usable.orderBy(*order).limit(entries).select("vector").collect()
    books = _whole_numbers(np.array([r["vector"] for r in start]).reshape(-1, size), scale, width)
    books = books.reshape(-1, parts, width).transpose(1, 0, 2)
    blocks = _store(usable, parts, scale, width)
    for _ in range(rounds if start else 0):
        books = _next_books(blocks, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                code, error = _Blocks(row.select(["n", "places", "points", "boxes"])
                                      .to_pylist()[0], parts, books).codes()
                codes = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, code.size + 1, parts), pa.int32()),
                    pa.array(code.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [row.column("ids").flatten(), row.column("labels").flatten(), codes,
                     pa.array(error)], names=["vec_id", "label", "code", "error"])
    schema = StructType([StructField("vec_id", usable.schema["id"].dataType),
                         StructField("label", usable.schema["label"].dataType),
                         StructField("code", ArrayType(IntegerType())),
                         StructField("error", LongType())])
    return blocks.mapInArrow(run, schema), books


def with_label_errors(coded: DataFrame) -> DataFrame:
    """The rows of ``compress_vectors`` with ``label_error``, the error summed over all rows
    of the same label; null labels count as one."""
    coded = save(coded, "vector-codes")
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    # Sums are few or small: adaptive execution sends them to all tasks when their measured
    # size allows, and otherwise splits the rows of a frequent label.
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' numbers by part, entry and position, comma-joined."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
