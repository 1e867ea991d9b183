"""Ordered-series operators: moving averages, per-hour counts and quantiles.

A window over one whole series runs in one task, however long the series is.
``moving_average`` instead numbers each series' rows with the distributed
``global_row_number``, cuts the numbered rows into blocks of ``block_rows``, copies
the last ``n - 1`` rows of each block into the next one, and evaluates the window
per (series, block).  Every task then holds at most ``block_rows + n - 1`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.functions.logstamp import stamp_date, stamp_hour
from tessera.operators.ordering import global_row_number

DEFAULT_BLOCK_ROWS = 1 << 20


def moving_average(df: DataFrame, value: str, order_by, n: int = 5, partition_by=(),
                   name: str = "moving_avg", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Mean of each run of ``n`` consecutive rows (full windows only).

    A series of m rows gives max(m - n + 1, 0) rows: the input row that ends each
    window, plus ``name``.  Rows with a NULL value should be removed first.
    """
    if n < 1:
        raise ValueError("n must be positive")
    block_rows = max(block_rows, n - 1)  # a window may reach back into one block only
    parts = list(partition_by)
    order = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
    numbered = global_row_number(df, order, parts, name="__r")
    block = F.floor((F.col("__r") - 1) / F.lit(block_rows))
    at_tail = F.pmod(F.col("__r") - 1, F.lit(block_rows)) >= F.lit(block_rows - (n - 1))
    copies = numbered.withColumn("__home", block).withColumn(
        "__blk", F.explode(F.when(at_tail & F.lit(n > 1), F.array(block, block + 1))
                           .otherwise(F.array(block))))
    w = Window.partitionBy(*parts, "__blk").orderBy("__r").rowsBetween(-(n - 1), 0)
    framed = (copies.withColumn(name, F.avg(value).over(w))
              .withColumn("__cnt", F.count(F.lit(1)).over(w)))
    kept = framed.filter((F.col("__blk") == F.col("__home")) & (F.col("__cnt") == n))
    return kept.drop("__r", "__home", "__blk", "__cnt")


def hourly_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """``hour, n``: header lines per hour of day over all days; always 24 rows."""
    spark = lines.sparkSession
    counts = (lines.select(stamp_hour(line).alias("hour")).filter(F.col("hour").isNotNull())
              .groupBy("hour").agg(F.count(F.lit(1)).alias("n")))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(counts, "hour", "left").select(
        "hour", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def day_hour_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """``day, hour, n``: header lines per calendar day and hour."""
    stamped = lines.select(stamp_date(line).alias("day"), stamp_hour(line).alias("hour"))
    return (stamped.filter(F.col("day").isNotNull() & F.col("hour").isNotNull())
            .groupBy("day", "hour").agg(F.count(F.lit(1)).alias("n")))


def approx_quantiles(df: DataFrame, value: str, group: str, probabilities,
                     names, accuracy: int = 10_000) -> DataFrame:
    """Per group, values whose rank is within ``1/accuracy`` of each probability.

    The sketch is merged partially on each task, so a group holding a large share
    of the rows is summarised before it is shuffled.
    """
    q = F.percentile_approx(value, list(probabilities), accuracy)
    out = df.groupBy(group).agg(q.alias("__q"))
    return out.select(group, *[F.col("__q")[i].cast("double").alias(n)
                               for i, n in enumerate(names)])


def fill_gaps(df: DataFrame, value: str, position: str, group: str,
              block: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``group, position, value, filled``: missing values on the line between their neighbours.

    A null, NaN or infinite ``value`` is filled from the nearest valid ones before and after
    it in its group; with one neighbour its value is taken, with none the result is null.
    Positions are whole numbers, one row each.

    A long series is cut into stretches of ``block`` positions.  Each gets the last valid
    row before it and the first one after it, so no task needs more than one stretch.
    """
    v = F.col(value)
    valid = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    rows = df.select(group, position, value, F.floor(F.col(position) / block).alias("__blk"),
                     F.when(valid, F.struct(position, value)).alias("__point"))

    def nearest(column: str, window: Window) -> Column:
        return F.last(column, ignorenulls=True).over(window)
    ends = rows.groupBy(group, "__blk").agg(F.min("__point").alias("__first"),
                                            F.max("__point").alias("__last"))
    order = Window.partitionBy(group)
    earlier = (Window.unboundedPreceding, -1)
    # "After" looks back over the descending order, which keeps a running value.
    ends = ends.select(
        group, "__blk",
        nearest("__last", order.orderBy("__blk").rowsBetween(*earlier)).alias("__before"),
        nearest("__first", order.orderBy(F.desc("__blk")).rowsBetween(*earlier)).alias("__after"))
    stretch = Window.partitionBy(group, "__blk")
    before = F.coalesce(nearest("__point", stretch.orderBy(position).rowsBetween(*earlier)),
                        "__before")
    after = F.coalesce(nearest("__point", stretch.orderBy(F.desc(position)).rowsBetween(*earlier)),
                       "__after")
    found = (rows.join(ends, [group, "__blk"]).withColumn("__b", before).withColumn("__a", after))
    s0, v0 = F.col("__b")[position], F.col("__b")[value]
    s1, v1 = F.col("__a")[position], F.col("__a")[value]
    line = v0 + (v1 - v0) * (F.col(position) - s0) / (s1 - s0)
    return found.select(group, position,
                        F.when(F.col("__point").isNotNull(), v)
                        .otherwise(F.coalesce(line, v0, v1)).alias(value),
                        F.col("__point").isNull().alias("filled"))
