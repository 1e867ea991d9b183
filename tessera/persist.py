"""Cutting lineage on shared storage.

``DataFrame.checkpoint()`` writes the rows under the session's checkpoint folder,
which on a cluster is shared storage, so recomputation after an executor loss starts
from the written rows rather than from the sources.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation

from tessera.session import checkpoint_root, work_path


_ADAPTIVE = "spark.sql.adaptive.enabled"


def cut_lineage(df: DataFrame, label: str = "", keep_partitioning: bool = False) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return the read-back frame.

    ``label`` becomes the job description of the writing job, so the step can be
    found in Spark's event log.  With ``keep_partitioning`` the checkpoint records the
    frame's hash partitioning, so later joins on those keys shuffle only the other
    side.  A plan run adaptively reports no partitioning, so that checkpoint job runs
    without adaptive execution; the setting is restored afterwards.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    sc = spark.sparkContext
    if label:
        sc.setJobDescription(f"checkpoint {label}")
    adaptive = spark.conf.get(_ADAPTIVE, "true")
    try:
        if keep_partitioning:
            spark.conf.set(_ADAPTIVE, "false")
        return df.checkpoint(eager=True)
    finally:
        if keep_partitioning:
            spark.conf.set(_ADAPTIVE, adaptive)
        if label:
            sc.setJobDescription(None)


def save_measured(df: DataFrame, label: str, **measures: Column) -> tuple[DataFrame, dict]:
    """Write ``df`` to a new folder on shared storage, read it back, and return it with the
    aggregate ``measures`` taken while writing, so that a round of a loop is a single job."""
    spark = df.sparkSession
    path = work_path(spark, label)
    observed = Observation(f"{label}-{uuid.uuid4().hex[:8]}")
    df.observe(observed, *(c.alias(name) for name, c in measures.items())).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), observed.get
