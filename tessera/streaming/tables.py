"""Versioned result tables for jobs that merge batches into stored results.

A table is a folder of versions, one per merged batch, each a complete Parquet
snapshot written to a new folder ``v=NNNNNNNNNN.b=<batch>.<attempt>`` and committed by
Spark (``_SUCCESS``).  Versions are numbered in the order of merging, whatever the ids
of the batches, and the current table is the highest committed version.  A batch that
any committed version holds is skipped, so replaying it (after a restart, or by
mistake) changes nothing; a batch interrupted mid-write is written again to a fresh
attempt folder, and the broken attempt is never read or deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera import fs

_VERSION = re.compile(r"^v=(\d+)\.b=(\d+)\.[0-9a-f]+$")


def _committed(spark: SparkSession, table: str) -> dict[int, tuple[int, str]]:
    """Batch id and path of every committed version."""
    done = {}
    for name in fs.list_children(spark, table):
        m = _VERSION.match(name)
        path = f"{table.rstrip('/')}/{name}"
        if m and fs.succeeded(spark, path):
            done[int(m.group(1))] = int(m.group(2)), path
    return done


def merged_batches(spark: SparkSession, table: str) -> set[int]:
    return {batch for batch, _ in _committed(spark, table).values()}


def read_current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The latest committed snapshot, or an empty frame of ``schema``."""
    done = _committed(spark, table)
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(done[max(done)][1])


def commit(df: DataFrame, table: str, batch: int) -> None:
    """Write the snapshot that includes ``batch`` as the next version."""
    version = max(_committed(df.sparkSession, table), default=-1) + 1
    path = f"{table.rstrip('/')}/v={version:010d}.b={batch}.{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)


def merge_batch(spark: SparkSession, table: str, batch: int, schema: T.StructType,
                merge) -> bool:
    """Apply ``merge(current) -> new snapshot`` for ``batch`` unless already merged.

    Returns False when the batch was merged before (a replay).
    """
    if batch in merged_batches(spark, table):
        return False
    current = read_current(spark, table, schema)
    commit(merge(current), table, batch)
    return True
