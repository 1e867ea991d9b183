"""Hadoop binary key/value files: SequenceFiles and sorted, indexed MapFile exports.

Spark has no DataFrame source for these formats, so the rows cross to Hadoop's own
output formats through an RDD; sorting and partitioning stay in the DataFrame plan.
Columns of up to 32 bits are stored as ``IntWritable``; when one of the two is a bigint, all
integers of the file are stored as ``LongWritable``.
"""

from __future__ import annotations

import io
import pickle

from pyspark.serializers import AutoBatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tessera import fs

TEXT = "org.apache.hadoop.io.Text"
INT = "org.apache.hadoop.io.IntWritable"
LONG = "org.apache.hadoop.io.LongWritable"
SEQUENCE_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
MAP_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.MapFileOutputFormat"

_WRITABLE = {"string": TEXT, "int": INT, "long": LONG}
_SPARK_TYPE = {"string": T.StringType(), "int": T.LongType(), "long": T.LongType()}


class _WidePickler(pickle._Pickler):
    """Pickles every integer in the long form, which the JVM reads as a 64-bit number.

    The short form, used for small integers otherwise, would arrive as 32 bits.
    """

    def save_wide(self, value: int) -> None:
        data = pickle.encode_long(value)
        self.write(pickle.LONG1 + bytes([len(data)]) + data)

    dispatch = {**pickle._Pickler.dispatch, int: save_wide}


class _WideSerializer(CPickleSerializer):
    def dumps(self, obj) -> bytes:
        out = io.BytesIO()
        _WidePickler(out, protocol=4).dump(obj)
        return out.getvalue()


def _compression(compress: bool) -> dict[str, str]:
    if not compress:
        return {"mapreduce.output.fileoutputformat.compress": "false"}
    return {"mapreduce.output.fileoutputformat.compress": "true",
            "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
            "mapreduce.output.fileoutputformat.compress.codec":
                "org.apache.hadoop.io.compress.DefaultCodec"}


def _kind(df: DataFrame, col: str) -> str:
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return "int"
    if isinstance(dtype, T.LongType):
        return "long"
    raise TypeError(f"column {col} must be a string or an integer, not {dtype.simpleString()}")


def _required(col: str):
    """The column's value; a NULL, which the format cannot hold, stops the export."""
    return F.coalesce(F.col(col), F.raise_error(F.lit(
        f"column {col} has a NULL, which a key/value file cannot hold"))).alias(col)


def _save_pairs(df: DataFrame, path: str, output: str, key: str, value: str,
                compress: bool) -> None:
    kinds = [_kind(df, key), _kind(df, value)]
    rows = df.select(_required(key), _required(value)).rdd.map(tuple)
    if "long" in kinds:
        kinds = ["long" if kind == "int" else kind for kind in kinds]
        context = df.sparkSession.sparkContext
        wide = rows._reserialize(AutoBatchedSerializer(_WideSerializer()))
        context._jvm.PythonRDD.saveAsNewAPIHadoopFile(
            wide._jrdd, True, path, output, *(_WRITABLE[kind] for kind in kinds), None, None,
            context._jvm.java.util.HashMap(_compression(compress)))
    else:
        rows.saveAsNewAPIHadoopFile(path, output, *(_WRITABLE[kind] for kind in kinds),
                                    conf=_compression(compress))


def write_sequence_file(df: DataFrame, path: str, key: str, value: str,
                        compress: bool = True) -> None:
    """Write ``key, value`` as a block-compressed SequenceFile (text or integers).

    A NULL key or value is an error.
    """
    _save_pairs(df, path, SEQUENCE_OUTPUT, key, value, compress)


def read_sequence_file(spark: SparkSession, path: str, key_type: str = "string",
                       value_type: str = "long", names=("key", "value")) -> DataFrame:
    """Read a SequenceFile with declared key and value types ('string', 'int' or 'long')."""
    rdd = spark.sparkContext.sequenceFile(path, _WRITABLE[key_type], _WRITABLE[value_type])
    schema = T.StructType([T.StructField(names[0], _SPARK_TYPE[key_type]),
                           T.StructField(names[1], _SPARK_TYPE[value_type])])
    return spark.createDataFrame(rdd, schema)


def write_sorted_kv(df: DataFrame, path: str, key: str, value: str,
                    partitions: int | None = None, compress: bool = True) -> None:
    """Export ``key, value`` as MapFiles: range-partitioned so that every key of one
    file is below every key of the next, sorted within each file, each file with
    its key index.  A NULL key or value is an error."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.select(key, value).repartitionByRange(n, key).sortWithinPartitions(key))
    _save_pairs(ordered, path, MAP_OUTPUT, key, value, compress)


def read_sorted_kv(spark: SparkSession, path: str, key_type: str = "long",
                   value_type: str = "string", names=("key", "value")) -> DataFrame:
    """Scan a MapFile export in file-name order; ``seq`` is each record's 1-based
    position over the whole export."""
    parts = [p for p in fs.list_files(spark, path, "part-")]
    sc = spark.sparkContext
    rdds = [sc.sequenceFile(f"{p}/data", _WRITABLE[key_type], _WRITABLE[value_type])
            for p in parts]
    rows = sc.union(rdds).zipWithIndex().map(lambda kv_i: (kv_i[0][0], kv_i[0][1], kv_i[1] + 1))
    schema = T.StructType([T.StructField(names[0], _SPARK_TYPE[key_type]),
                           T.StructField(names[1], _SPARK_TYPE[value_type]),
                           T.StructField("seq", T.LongType())])
    return spark.createDataFrame(rows, schema)
