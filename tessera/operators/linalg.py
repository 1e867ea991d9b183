"""Sparse linear algebra over coordinate tables (``i, j, v``) and vectors (``i, v``).

Repeated coordinates add up before any join, so each stored entry crosses the
network once; products are joined on the inner index and summed with map-side
combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def combine(entries: DataFrame, keys=("i", "j"), v: str = "v") -> DataFrame:
    """Sum repeated coordinates."""
    return entries.groupBy(*keys).agg(F.sum(v).alias("v"))


def matrix_multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """``i, j, v``: C[i, k] = sum_j A[i, j] * B[j, k], as column ``j`` = k.

    A cell is present when some inner index has entries in both A and B, even when
    the sum is 0.
    """
    left = combine(a).select("i", F.col("j").alias("m"), F.col("v").alias("av"))
    right = combine(b).select(F.col("i").alias("m"), F.col("j").alias("k"), F.col("v").alias("bv"))
    prod = left.join(right, "m").select("i", "k", (F.col("av") * F.col("bv")).alias("p"))
    return prod.groupBy("i", F.col("k").alias("j")).agg(F.sum("p").cast("double").alias("v"))


def gram_matrix(c: DataFrame) -> DataFrame:
    """``i, j, v``: C transposed times C, the products of C's columns.

    Each row of C adds the products of its own entries, one of every two mirrored cells; the
    other half is copied from the sums.  Cells that some row supports stay even when 0.
    """
    entries = combine(c).select(F.col("i").alias("r"), F.col("j").alias("i"), F.col("v").alias("a"))
    other = entries.select("r", F.col("i").alias("j"), F.col("a").alias("b"))
    half = (entries.join(other, "r").filter(F.col("i") <= F.col("j"))
            .groupBy("i", "j").agg(F.sum(F.col("a") * F.col("b")).cast("double").alias("v")))
    cells = F.when(F.col("i") == F.col("j"), F.array(F.struct("i", "j"))).otherwise(
        F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"))))
    return half.select(F.explode(cells).alias("cell"), "v").select("cell.i", "cell.j", "v")


def dense_grid(rows: DataFrame, num_cols: int) -> DataFrame:
    """``i, j``: every row index with columns 1..num_cols, generated per row (no join)."""
    return rows.select("i", F.explode(F.sequence(F.lit(1).cast("bigint"),
                                                 F.lit(num_cols).cast("bigint"))).alias("j"))


def matrix_multiply_dense(a: DataFrame, b: DataFrame, num_cols: int,
                          rows: DataFrame | None = None) -> DataFrame:
    """``matrix_multiply`` zero-filled over ``rows`` (default: A's row indices) by
    columns 1..num_cols."""
    rows = rows if rows is not None else a.select("i").distinct()
    grid = dense_grid(rows, num_cols)
    sparse = matrix_multiply(a, b)
    return grid.join(sparse, ["i", "j"], "left").select(
        "i", "j", F.coalesce("v", F.lit(0.0)).cast("double").alias("v"))


def matrix_vector_multiply(m: DataFrame, x: DataFrame) -> DataFrame:
    """``i, v``: y[i] = sum_j M[i, j] * x[j]; rows matching no vector entry are absent."""
    mat = combine(m).select("i", F.col("j").alias("k"), F.col("v").alias("mv"))
    vec = combine(x, keys=("i",)).select(F.col("i").alias("k"), F.col("v").alias("xv"))
    prod = mat.join(vec, "k").select("i", (F.col("mv") * F.col("xv")).alias("p"))
    return prod.groupBy("i").agg(F.sum("p").cast("double").alias("v"))


def dot_product(x: DataFrame, y: DataFrame) -> DataFrame:
    """``dot``: sum over shared indices of x[i] * y[i]; one row, 0.0 when disjoint."""
    a = combine(x, keys=("i",)).withColumnRenamed("v", "xv")
    b = combine(y, keys=("i",)).withColumnRenamed("v", "yv")
    prod = a.join(b, "i").select((F.col("xv") * F.col("yv")).alias("p"))
    return prod.agg(F.coalesce(F.sum("p"), F.lit(0.0)).cast("double").alias("dot"))
