"""Pack documents into training sequences of a fixed number of tokens, tightest fit first.

A sequence never holds two documents of one source, nor two of one duplicate cluster, so a
model sees varied text side by side.  Each open bin carries both sets as bitmaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.documents import KEY, save, with_keys
from tessera.llm.encoding import encoded_lengths

#: Pieces that are packed together.
_SHARD = 50_000


class Bins:
    """Open bins ordered by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        # room -> sources held -> bins, each with its number and clusters
        self.by_room: list[dict[int, list[tuple[int, int]]]] = [
            {} for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set where bins with r tokens of room exist

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a piece into the tightest bin without a conflict; its number and offset."""
        later = self.rooms >> size
        room = size - 1
        while later:
            step = (later & -later).bit_length()
            room, later = room + step, later >> step
            held = self.by_room[room]
            for sources, bins in held.items():
                if sources & source:
                    continue
                for i in range(len(bins) - 1, -1, -1):
                    number, clusters = bins[i]
                    if clusters & cluster:
                        continue
                    bins[i] = bins[-1]
                    bins.pop()
                    if not bins:
                        del held[sources]
                        if not held:
                            self.rooms &= ~(1 << room)
                    self._keep(number, room - size, sources | source, clusters | cluster)
                    return number, self.capacity - room
        self.count += 1
        self._keep(self.count - 1, self.capacity - size, source, cluster)
        return self.count - 1, 0

    def _keep(self, number: int, room: int, sources: int, clusters: int) -> None:
        if room:
            self.by_room[room].setdefault(sources, []).append((number, clusters))
            self.rooms |= 1 << room


class _Bits:
    """A bit for each value met.  Beyond ``size`` values some share a bit, which can only
    keep two pieces apart that might have met."""

    def __init__(self, size: int = 1024):
        self.size, self.seen = size, {None: 0}

    def __getitem__(self, value) -> int:
        return self.seen.setdefault(value, 1 << len(self.seen) % self.size)


def _pack(capacity: int):
    """Pack the pieces of each shard in the order in which they come."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            numbers, offsets = [], []
            for shard, size, source, cluster in zip(*(batch.column(name).to_pylist() for name in (
                    "shard", "n_tokens", "source", "cluster"))):
                if shard != current:
                    current = shard
                    bins, source_bit, cluster_bit = Bins(capacity), _Bits(), _Bits()
                number, offset = bins.place(size, source_bit[source], cluster_bit[cluster])
                numbers.append(shard << 32 | number)
                offsets.append(offset)
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("doc_id", "start", "n_tokens")),
                 pa.array(numbers, pa.int64()), pa.array(offsets, pa.int64())],
                names=["doc_id", "start", "n_tokens", "bin_id", "bin_offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048,
                   doc_id: str = "doc_id", text: str = "text", source: str = "source",
                   cluster: str | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, bin_id, bin_offset``: where every piece of text goes.

    Texts longer than ``capacity`` tokens are cut into pieces; ``start`` is a piece's first
    token in its document and ``bin_offset`` its first in the bin.  Pieces go longest first
    into the fullest bin that has room and shares neither source nor cluster with them,
    else into a new one.  ``cluster`` names a column of duplicate clusters; without it,
    documents of equal text form one.

    Pieces are dealt evenly over tasks, each of which packs bins of its own.  Every token
    is placed once.  Null and empty texts take no room: one row each, with null ``bin_id``
    and ``bin_offset``.  Null sources and null clusters never conflict.  Rows that repeat
    an id, or have none, are packed one by one.
    """
    keyed = with_keys(docs, doc_id, text, source=F.col(source).cast("string"),
                      cluster=(F.col(cluster) if cluster else F.xxhash64(text)).cast("string"))
    lengths = save(encoded_lengths(keyed, tokenizer, "doc_id", "source", "cluster"), "lengths")
    pieces = lengths.filter("n_tokens > 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(capacity))).alias("start"))
    shards = pieces.count() // _SHARD + 1
    packed = (pieces.withColumn("n_tokens", F.least(F.col("n_tokens") - F.col("start"),
                                                    F.lit(capacity)))
              .withColumn("shard", F.pmod(F.xxhash64(KEY, "start"), F.lit(shards)))
              .repartition(shards, "shard")
              .sortWithinPartitions("shard", F.desc("n_tokens"), KEY, "start")
              .mapInArrow(_pack(capacity), "doc_id long, start long, n_tokens long, "
                                           "bin_id long, bin_offset long"))
    empty = lengths.filter("n_tokens = 0").select(
        "doc_id", F.lit(0).cast("long").alias("start"), "n_tokens",
        F.lit(None).cast("long").alias("bin_id"), F.lit(None).cast("long").alias("bin_offset"))
    return packed.unionByName(empty)
