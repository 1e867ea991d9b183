import os
import re
import tempfile

from pyspark.sql import functions as F

from tessera.sources import hadoop


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as handle:
        handle.write(data)
    return path


def test_sequence_file_round_trip(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c d", 7)], "word string, n bigint")
    path = tempfile.mkdtemp(prefix="seq-") + "/out"
    hadoop.write_sequence_file(df, path, "word", "n")
    back = hadoop.read_sequence_file(spark, path, "string", "int", names=("word", "n"))
    assert sorted(tuple(r) for r in back.collect()) == [("a", 3), ("b", 1), ("c d", 7)]


def test_sorted_export_scans_back_in_key_order(spark):
    rows = [(k, f"v{k % 4}") for k in (50, 3, 17, 99, 1, 42, 8)]
    df = spark.createDataFrame(rows, "key bigint, value string").repartition(3)
    path = tempfile.mkdtemp(prefix="map-") + "/out"
    hadoop.write_sorted_kv(df, path, "key", "value", partitions=3)
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert parts and all(sorted(os.listdir(os.path.join(path, p)))[-2:] == ["data", "index"]
                         for p in parts)
    back = hadoop.read_sorted_kv(spark, path).orderBy("seq").collect()
    assert [r["key"] for r in back] == sorted(k for k, _ in rows)
    assert [r["seq"] for r in back] == list(range(1, 8))
    assert all(r["value"] == f"v{r['key'] % 4}" for r in back)


def test_counts_beyond_32_bits_make_the_round_trip(spark, scratch):
    rows = [("a", 3_000_000_000), ("b", 0), ("c", -1), ("d", -(1 << 63)), ("e", (1 << 63) - 1)]
    df = spark.createDataFrame(rows, "word string, n bigint")
    hadoop.write_sequence_file(df, f"{scratch}/seq", "word", "n")
    back = hadoop.read_sequence_file(spark, f"{scratch}/seq")
    assert sorted(tuple(r) for r in back.collect()) == rows
    hadoop.write_sorted_kv(df.withColumn("small", F.length("word")), f"{scratch}/map", "n", "small")
    back = hadoop.read_sorted_kv(spark, f"{scratch}/map", "long", "long").collect()
    assert [(r["key"], r["value"]) for r in back] == sorted((n, 1) for _, n in rows)


def _plain_offsets(data):
    at, out = 3 * data.startswith(b"\xef\xbb\xbf"), []
    for part in re.findall(rb"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+\Z", data[at:]):
        out.append((at, part.rstrip(b"\r\n").decode()))
        at += len(part)
    return out
