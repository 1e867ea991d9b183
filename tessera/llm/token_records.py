"""Store encoded documents as length-delimited binary records with an offset index.

A record file is a run of frames, in ascending document order from file to file:

    payload length    unsigned 64-bit
    masked checksum   of the length, unsigned 32-bit
    payload           document key (signed 64-bit), then its ids, two bytes each if the
                      vocabulary allows and else four
    masked checksum   of the payload, unsigned 32-bit
    line feed

All numbers are little-endian.  A checksum is the CRC-32, rotated right by 15 bits plus a
constant, so that checksums of data which holds checksums stay meaningful.  The index,
written as a table beside the records, tells where each record lies, so that readers can
fetch records in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.documents import KEY, with_keys
from tessera.llm.encoding import encoder, tokenizer_json
from tessera.llm.tokens import text_chunks

#: Bytes around a payload: before it, and after it.
_HEAD, _FOOT = 12, 5
_INDEX = (f"path string, offset long, size long, {KEY} long, n_tokens long, before long, "
          "ids_crc32 long")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record without the line feed, which the writer of the file adds."""
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked_crc(size)), payload,
                     struct.pack("<I", masked_crc(payload))))


def read_frames(data) -> Iterator[tuple[int, memoryview]]:
    """Offset and payload of every record in a buffer; a damaged one is an error.

    Payloads are views of the buffer, not copies.
    """
    data, at = memoryview(data).cast("B"), 0
    while at < len(data):
        size, size_crc = struct.unpack_from("<QI", data, at)
        if masked_crc(data[at:at + 8]) != size_crc:
            raise ValueError(f"damaged record length at byte {at}")
        payload = data[at + _HEAD:at + _HEAD + size]
        crc, end = struct.unpack_from("<Ic", data, at + _HEAD + size)
        if masked_crc(payload) != crc or end != b"\n":
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at += _HEAD + size + _FOOT


def write_token_records(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                        file_bytes: int = 64 << 20, doc_id: str = "doc_id",
                        text: str = "text") -> int:
    """Encode every text, append ``end_id``, and write record files to ``path``.

    Files hold about ``file_bytes`` of text each.  Returns the bytes that one id takes.
    A null text counts as empty.  Rows that repeat an id, or have none, are stored one by
    one under numbers that follow the order of id and text.
    """
    docs = with_keys(docs, doc_id, text)
    definition = tokenizer_json(tokenizer)
    top_id = max(encoder(definition).tokenizer.get_vocab_size() - 1, end_id)
    width = np.dtype("<u2" if top_id < 1 << 16 else "<u4")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, end, data, offsets in text_chunks(batch.column(1)):
                ids, firsts = encode(data, offsets)
                ids = ids.astype(width)
                stop = np.array([end_id], width).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([
                    frame(struct.pack("<q", keys[first + i])
                          + ids[firsts[i]:firsts[i + 1]].tobytes() + stop)
                    for i in range(end - first)], pa.binary())], names=["value"])

    (docs.select(KEY, "text").repartitionByRange(int(total // file_bytes) + 1, KEY)
     .sortWithinPartitions(KEY).mapInArrow(run, "value binary")
     .select(F.col("value").cast("string"))
     .write.option("lineSep", "\n").text(path))
    return width.itemsize


def index_path(path: str) -> str:
    """Where the index of the records under ``path`` is stored."""
    return f"{path.rstrip('/')}-index"


def index_token_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read all record files under ``path`` once, check them, and locate every record.

    The index is written to ``index_path(path)`` and returned as read from there.
    ``before`` counts the ids of earlier records in the same file; ``ids_crc32`` is the
    CRC-32 of the record's ids as 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker that has encoded texts still remembers their words; make room for files.
        encoder.cache_clear()
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, before = [], 0
                for at, payload in read_frames(content.as_buffer()):
                    ids = np.frombuffer(payload, f"<u{width}", offset=8)
                    rows.append((name, at, _HEAD + len(payload) + _FOOT,
                                 struct.unpack_from("<q", payload)[0], len(ids), before,
                                 zlib.crc32(ids.astype("<u4"))))
                    before += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in zip(*rows)],
                    names=["path", "offset", "size", KEY, "n_tokens", "before", "ids_crc32"])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    (files.filter("length > 0").select("path", "content").mapInArrow(run, _INDEX)
     .write.parquet(index_path(path)))
    return spark.read.schema(_INDEX).parquet(index_path(path))


def token_positions(index: DataFrame) -> DataFrame:
    """The index with ``start``: the ids of all documents before each record's own."""
    files = index.groupBy("path").agg(F.sum("n_tokens").alias("n"), F.min(KEY).alias("first"))
    # One row per file, so a single task orders them.
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("path", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n"))
    return index.join(files, "path").withColumn("start", F.col("n") + F.col("before")).drop("n")
