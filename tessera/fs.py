"""Small Hadoop FileSystem helpers, so state folders work on any shared storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def list_files(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Full paths of files directly under ``path`` whose names start with ``prefix``."""
    fs, jpath = _fs_and_path(spark, path)
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith(prefix):
            out.append(status.getPath().toString())
    return sorted(out)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file; an existing file is an error, never replaced."""
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def succeeded(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` committed (its _SUCCESS marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def state(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file under ``path``, or of the file itself."""
    fs, jpath = _fs_and_path(spark, path)
    files, out = fs.listFiles(jpath, True), []
    while files.hasNext():
        status = files.next()
        out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(out)
