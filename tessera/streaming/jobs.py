"""Structured Streaming jobs over tables that arrive as files.

Each job reads its table's Parquet files as a stream, keeps its running state in
the checkpoint folder (so a restarted query neither loses nor double-counts input),
and publishes results to a versioned table (``tessera.streaming.tables``).  The
``*_stream`` functions run the stream until the available input is processed and
return the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tessera.functions.logstamp import stamp_hour
from tessera.functions.text import tokens
from tessera.session import work_path
from tessera.streaming.tables import commit, merged_batches, read_current


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<folder>/<name>*.parquet`` as a stream, schema taken from the data.

    Each match is a file or a folder of part files, as Spark writes tables.
    """
    pattern = f"{folder}/{name}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(pattern)


def _run(query_writer, checkpoint: str) -> None:
    q = (query_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _publish(changes: DataFrame, batch_id: int, table: str, write) -> None:
    """Call ``write(changes)`` unless this batch is already in the table.

    The batch is always read to its end, as Spark keeps a batch's running state only
    then; a stop between publishing and Spark's own commit needs that on restart.
    """
    if batch_id in merged_batches(changes.sparkSession, table):
        changes.write.format("noop").mode("overwrite").save()
        return
    changes = changes.persist()
    try:
        write(changes)
    finally:
        changes.unpersist()


def _upsert(table: str, keys: list[str], schema: T.StructType):
    """foreachBatch handler: replace the changed keys' rows in a versioned table.

    Each batch writes a complete new snapshot (unchanged rows are carried over), so
    the cost of a batch grows with the result table; a batch already published under
    its id is skipped, which makes a replay after a restart harmless.
    """
    def handle(changes: DataFrame, batch_id: int) -> None:
        def write(changes: DataFrame) -> None:
            current = read_current(changes.sparkSession, table, schema)
            changed = changes.select(*schema.fieldNames())
            merged = current.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
            commit(merged, table, batch_id)
        _publish(changes, batch_id, table, write)
    return handle


def _latest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    return read_current(spark, table, schema)


# --- word counts -------------------------------------------------------------------------

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                                  T.StructField("n", T.LongType())])


def word_count_updates(files: DataFrame) -> DataFrame:
    """Running ``word, n`` over a stream of ``content`` rows."""
    words = files.select(F.explode(tokens("content", "whitespace")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_stream(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                      table: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Corpus word counts kept current as text files arrive; changed counts are
    upserted into the result table after each batch."""
    base = work_path(spark, "word-count-stream")
    checkpoint, table = checkpoint or f"{base}/checkpoint", table or f"{base}/table"
    files = stream_table(spark, data_dir, "text_files", max_files_per_trigger)
    writer = (word_count_updates(files).writeStream.outputMode("update")
              .foreachBatch(_upsert(table, ["word"], WORD_COUNT_SCHEMA)))
    _run(writer, checkpoint)
    return _latest(spark, table, WORD_COUNT_SCHEMA)


# --- hourly log traffic ------------------------------------------------------------------

HOURLY_SCHEMA = T.StructType([T.StructField("hour", T.IntegerType()),
                              T.StructField("n", T.LongType())])


def _publish_hours(table: str):
    def handle(counts: DataFrame, batch_id: int) -> None:
        def write(counts: DataFrame) -> None:
            hours = counts.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
            full = hours.join(counts, "hour", "left").select(
                "hour", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            # A shuffle, as coalesce(1) would have one task hold every partition's running state.
            commit(full.repartition(1), table, batch_id)
        _publish(counts, batch_id, table, write)
    return handle


def hourly_web_traffic_stream(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                              table: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-hour-of-day entry counts maintained while log lines arrive; the 24-row
    result table is rewritten after each batch."""
    base = work_path(spark, "hourly-traffic-stream")
    checkpoint, table = checkpoint or f"{base}/checkpoint", table or f"{base}/table"
    lines = stream_table(spark, data_dir, "web_log", max_files_per_trigger)
    counts = (lines.select(stamp_hour("line").alias("hour")).filter(F.col("hour").isNotNull())
              .groupBy("hour").agg(F.count(F.lit(1)).alias("n")))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_publish_hours(table)),
         checkpoint)
    if not merged_batches(spark, table):
        empty = spark.createDataFrame([], "hour int, n bigint")
        _publish_hours(table)(empty, 0)
    return _latest(spark, table, HOURLY_SCHEMA)


# --- hourly sensor averages ----------------------------------------------------------------

READING_HOURS_SCHEMA = T.StructType([T.StructField("sensor_id", T.LongType()),
                                     T.StructField("window_start", T.TimestampNTZType()),
                                     T.StructField("n", T.LongType()),
                                     T.StructField("total", T.DoubleType())])


def readings_hourly_stream(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                           table: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each sensor's mean reading per clock hour, maintained as readings arrive.

    Resent readings are dropped across batches by keeping the (sensor_id, seq) keys
    seen so far in the query state, and no watermark is used, so a late reading
    still counts in its own hour however late it arrives.
    """
    base = work_path(spark, "readings-hourly-stream")
    checkpoint, table = checkpoint or f"{base}/checkpoint", table or f"{base}/table"
    rows = stream_table(spark, data_dir, "readings", max_files_per_trigger)
    valid = rows.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    fresh = valid.dropDuplicates(["sensor_id", "seq"])
    hours = (fresh.groupBy("sensor_id", F.window("ts", "1 hour").alias("w"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
             .select("sensor_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                     "n", "total"))
    writer = (hours.writeStream.outputMode("update")
              .foreachBatch(_upsert(table, ["sensor_id", "window_start"], READING_HOURS_SCHEMA)))
    _run(writer, checkpoint)
    out = _latest(spark, table, READING_HOURS_SCHEMA)
    return out.select("sensor_id", "window_start", "n",
                      (F.col("total") / F.col("n")).cast("double").alias("avg_value"))


# --- distinct citations --------------------------------------------------------------------

def citations_dedup_stream(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                           output: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each distinct (citing, cited) written once while citations arrive with resent
    rows; the file sink and the dedup state share one checkpoint, so a restart
    neither repeats nor loses a row."""
    base = work_path(spark, "citations-dedup-stream")
    checkpoint, output = checkpoint or f"{base}/checkpoint", output or f"{base}/output"
    rows = stream_table(spark, data_dir, "citations", max_files_per_trigger)
    fresh = rows.select("citing", "cited").dropDuplicates(["citing", "cited"])
    _run(fresh.writeStream.outputMode("append").format("parquet").option("path", output),
         checkpoint)
    return spark.read.schema("citing bigint, cited bigint").parquet(output)
