"""Sensor readings and application-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.logstamp import HEADER_STAMP, MONTHS
from tessera.operators.ordering import global_row_number
from tessera.operators.timeseries import (approx_quantiles, day_hour_counts, hourly_counts,
                                          fill_gaps, moving_average)
from tessera.sources.tables import read_table
from tessera.sources.text import read_delimited, write_lines


def clean_readings(df: DataFrame) -> DataFrame:
    """Readings with a real value, one row per (sensor_id, seq)."""
    valid = df.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return valid.dropDuplicates(["sensor_id", "seq"])


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(read_table(spark, data_dir, "readings"))


CLEAN_READINGS_CTE = """
r AS (SELECT DISTINCT sensor_id, seq, value FROM readings
      WHERE value IS NOT NULL AND (isfinite(value) OR isinf(value)))
"""

MOVING_AVERAGE_READINGS_SQL = "WITH" + CLEAN_READINGS_CTE + """,
w AS (SELECT sensor_id, seq, avg(value) OVER w5 AS a, count(*) OVER w5 AS c FROM r
      WINDOW w5 AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT sensor_id, seq, a::DOUBLE AS moving_avg FROM w WHERE c = 5
"""


def moving_average_readings(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each sensor's moving average over runs of n consecutive readings."""
    out = moving_average(readings(spark, data_dir), "value", "seq", n,
                         partition_by=["sensor_id"], name="moving_avg")
    return out.select("sensor_id", "seq", "moving_avg")


def moving_average_readings_job(spark: SparkSession, input_path: str, output_path: str,
                                n: int = 5) -> DataFrame:
    """Write ``sensor_id,seq<TAB>average`` lines for a readings table."""
    out = moving_average(clean_readings(spark.read.parquet(input_path)), "value", "seq", n,
                         partition_by=["sensor_id"], name="moving_avg")
    keyed = out.select(F.concat_ws(",", "sensor_id", "seq").alias("key"), "moving_avg")
    write_lines(keyed, output_path, ["key", "moving_avg"])
    return out


SORT_READINGS_WITH_RANK_SQL = "WITH" + CLEAN_READINGS_CTE + """
SELECT row_number() OVER (ORDER BY value, sensor_id, seq)::BIGINT AS rank, value, sensor_id, seq FROM r
"""


def sort_readings_with_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readings by value, numbered 1 to N globally."""
    ranked = global_row_number(readings(spark, data_dir),
                               ["value", "sensor_id", "seq"], name="rank")
    return ranked.select("rank", "value", "sensor_id", "seq")


def readings_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's median and 99th percentile within a 1% rank error."""
    return approx_quantiles(readings(spark, data_dir), "value", "sensor_id",
                            [0.5, 0.99], ["p50", "p99"], accuracy=10_000)


# --- application log ---------------------------------------------------------------

_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in MONTHS) + "]"
STAMP_CTE = f"""
m AS (SELECT regexp_extract(line, '{HEADER_STAMP}', 4)::INT AS h,
             regexp_extract(line, '{HEADER_STAMP}', 7) AS ap,
             regexp_extract(line, '{HEADER_STAMP}', 1) AS mon,
             regexp_extract(line, '{HEADER_STAMP}', 2)::INT AS d,
             regexp_extract(line, '{HEADER_STAMP}', 3)::INT AS y
      FROM web_log WHERE regexp_matches(line, '{HEADER_STAMP}')),
s AS (SELECT (h % 12) + CASE WHEN ap = 'PM' THEN 12 ELSE 0 END AS hour,
             try_strptime(concat(y, '-', list_position({_MONTH_LIST}, mon), '-', d), '%Y-%m-%d')::DATE AS day
      FROM m WHERE h BETWEEN 1 AND 12)
"""

HOURLY_WEB_TRAFFIC_SQL = "WITH" + STAMP_CTE + """,
c AS (SELECT hour, count(*) AS n FROM s GROUP BY hour)
SELECT r.range::INTEGER AS hour, coalesce(c.n, 0)::BIGINT AS n
FROM range(24) r LEFT JOIN c ON c.hour = r.range
"""


def hourly_web_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log entries per hour of day across all days, always 24 rows."""
    return hourly_counts(read_table(spark, data_dir, "web_log"), "line")


LOG_ENTRIES_BY_DAY_HOUR_SQL = "WITH" + STAMP_CTE + """
SELECT day, hour::INTEGER AS hour, count(*)::BIGINT AS n FROM s WHERE day IS NOT NULL GROUP BY 1, 2
"""


def log_entries_by_day_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log entries per calendar day and hour."""
    return day_hour_counts(read_table(spark, data_dir, "web_log"), "line")


READINGS_GAP_FILL_SQL = """
WITH r AS (SELECT sensor_id, seq, any_value(value) AS value FROM readings GROUP BY 1, 2),
p AS (SELECT *, CASE WHEN isfinite(value) THEN {'s': seq, 'v': value} END AS point FROM r),
n AS (SELECT *, last_value(point IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b,
             first_value(point IGNORE NULLS) OVER (PARTITION BY sensor_id ORDER BY seq
                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS a FROM p)
SELECT sensor_id, seq, CASE WHEN point IS NOT NULL THEN value
           ELSE coalesce(b.v + (a.v - b.v) * (seq - b.s) / (a.s - b.s), b.v, a.v) END AS value,
       point IS NULL AS filled
FROM n
"""


def readings_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading, the missing values interpolated between the sensor's valid neighbours."""
    rows = read_table(spark, data_dir, "readings").dropDuplicates(["sensor_id", "seq"])
    return fill_gaps(rows, "value", "seq", "sensor_id")


def readings_gap_fill_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Fill the gaps of ``sensor_id,seq,value`` lines and write them in the same form."""
    rows = read_delimited(spark, input_path, "sensor_id bigint, seq bigint, value double")
    filled = fill_gaps(rows.dropDuplicates(["sensor_id", "seq"]), "value", "seq", "sensor_id")
    write_lines(filled, output_path, ["sensor_id", "seq", "value"], sep=",")
    return filled
