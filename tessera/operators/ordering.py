"""Global sorts with positions, and top-k.

``row_number()`` over a window without PARTITION BY runs in a single task, and one
with PARTITION BY runs a whole group in one task.  ``global_row_number`` instead
range-partitions on (group, order) columns, so a huge group is spread over many
partitions, numbers rows inside each sorted partition, and adds the number of rows
of the same group held by earlier partitions.  The table of per-partition counts has
at most (#partitions + #groups) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.persist import cut_lineage

_PID = "__pid"
_MID = "__mid"


def _order_cols(order_by) -> list[Column]:
    if isinstance(order_by, (str, Column)):
        order_by = [order_by]
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def global_row_number(df: DataFrame, order_by, partition_by=(), name: str = "rank",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order_by`` order within
    ``partition_by`` (or over the whole table when it is empty).

    Ties get consecutive numbers; make ``order_by`` unique for a deterministic result.
    """
    spark = df.sparkSession
    parts = [F.col(c) if isinstance(c, str) else c for c in partition_by]
    order = _order_cols(order_by)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(n, *(parts + order))
                 .sortWithinPartitions(*(parts + order))
                 .withColumn(_PID, F.spark_partition_id())
                 .withColumn(_MID, F.monotonically_increasing_id()))
    # Materialise once, so the counts and the numbering see the same partitions.
    sorted_df = cut_lineage(sorted_df, "row-number")
    group_names = [f"__g{i}" for i in range(len(parts))]
    keyed = sorted_df.select(*[p.alias(g) for p, g in zip(parts, group_names)],
                             F.col(_PID), F.col(_MID))
    counts = keyed.groupBy(*group_names, _PID).agg(
        F.min(_MID).alias("__first"), F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group_names).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    offsets = offsets.select(*[F.col(g).alias("o" + g) for g in group_names],
                             F.col(_PID).alias("o" + _PID), "__first", "__before")
    if not parts:
        # One row per partition: broadcast, so that the sorted table is not shuffled again.
        offsets = F.broadcast(offsets)
    labelled = sorted_df.select("*", *[p.alias(g) for p, g in zip(parts, group_names)])
    # Group values may be NULL, which must still find their offsets.
    cond = labelled[_PID] == offsets["o" + _PID]
    for g in group_names:
        cond = cond & labelled[g].eqNullSafe(offsets["o" + g])
    joined = labelled.join(offsets, on=cond, how="inner").drop(
        *["o" + g for g in group_names], "o" + _PID)
    # Rows of a group inside one partition are contiguous, so their local index is
    # the distance from the group's first id in that partition.
    numbered = joined.withColumn(
        name, (F.col(_MID) - F.col("__first") + F.col("__before") + 1).cast("bigint"))
    return numbered.drop(*group_names, _PID, _MID, "__first", "__before")


def sort_with_rank(df: DataFrame, order_by, name: str = "rank") -> DataFrame:
    """Every row with its 1-based global position in ascending ``order_by`` order."""
    return global_row_number(df, order_by, name=name)


def rank_report(ranks: DataFrame, rank: str = "rank", key: str = "page",
                name: str = "position") -> DataFrame:
    """Every row by descending ``rank`` (ties by ascending ``key``) with its position."""
    return global_row_number(ranks, [F.col(rank).desc(), F.col(key).asc()], name=name)


def top_k(df: DataFrame, order_by, k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with their 1-based position.

    Spark plans ``orderBy().limit(k)`` as a per-partition top-k followed by a merge of
    at most k rows per partition, so only k rows per task cross the network.
    """
    order = _order_cols(order_by)
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(name, F.row_number().over(w).cast("int"))
