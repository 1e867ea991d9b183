"""Distance joins of 2-D points on a grid.

Points are bucketed into square cells of side ``radius``.  Two points closer than the
radius lie in the same or in neighbouring cells, so each right point is copied into
the 3x3 block of cells around its own and the sides are equi-joined on the cell; the
exact distance test then runs as the join's residual condition.  This replaces a
nested-loop join with a hash/sort-merge join whose work grows with the number of
nearby candidates; adaptive execution splits a crowded cell's join across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.operators.bloom import BloomFilter, bloom_prefilter, build_bloom
from tessera.operators.relational import salted_join


def finite_points(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Points with both coordinates present, not NaN and finite."""
    ok = F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y)
    finite = (F.abs(F.col(x)) < F.lit(float("inf"))) & (F.abs(F.col(y)) < F.lit(float("inf")))
    return df.filter(ok & finite)


def cell(c: str, radius: float) -> Column:
    """Grid cell index of a coordinate; NULL for non-finite values, which never join."""
    v = F.col(c)
    return F.when(F.abs(v) < F.lit(float("inf")), F.floor(v / F.lit(radius)).cast("bigint"))


def neighbourhood(right: DataFrame, radius: float) -> DataFrame:
    """Each right point once per cell of the 3x3 block around its own cell."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    base = right.select("*", cell("x", radius).alias("__rx"), cell("y", radius).alias("__ry"))
    spread = base.select("*", F.explode(offsets).alias("__o"))
    return spread.select(*right.columns,
                         (F.col("__rx") + F.col("__o.dx")).alias("__cx"),
                         (F.col("__ry") + F.col("__o.dy")).alias("__cy"))


def _left_side(left: DataFrame, radius: float, id_col: str) -> DataFrame:
    return left.select(F.col(id_col).alias("left_id"), F.col("x").alias("left_x"),
                       F.col("y").alias("left_y"),
                       cell("x", radius).alias("__cx"), cell("y", radius).alias("__cy"))


def _right_side(right: DataFrame, radius: float, id_col: str) -> DataFrame:
    spread = neighbourhood(finite_points(right).select(F.col(id_col).alias("right_id"), "x", "y"),
                           radius)
    return spread.select("right_id", F.col("x").alias("right_x"), F.col("y").alias("right_y"),
                         "__cx", "__cy")


def _within(radius: float) -> Column:
    dx = F.col("left_x") - F.col("right_x")
    dy = F.col("left_y") - F.col("right_y")
    return dx * dx + dy * dy < F.lit(radius * radius)


def distance_join(left: DataFrame, right: DataFrame, radius: float = 1.0,
                  id_col: str = "point_id", hot_rows: int = 1_000_000,
                  buckets: int = 64) -> DataFrame:
    """Every (left, right) pair closer than ``radius`` (strictly), each pair once.

    Output: ``left_id, left_x, left_y, right_id, right_x, right_y``.
    """
    lp = _left_side(finite_points(left), radius, id_col)
    rp = _right_side(right, radius, id_col).withColumnRenamed("__cx", "__rcx") \
        .withColumnRenamed("__cy", "__rcy")
    joined = salted_join(lp, rp, ["__cx", "__cy"], ["__rcx", "__rcy"], "inner",
                         _within(radius), hot_rows=hot_rows, buckets=buckets)
    return joined.select("left_id", "left_x", "left_y", "right_id", "right_x", "right_y")


def neighbour_counts(left: DataFrame, right: DataFrame, radius: float = 1.0,
                     id_col: str = "point_id", hot_rows: int = 1_000_000,
                     buckets: int = 64) -> DataFrame:
    """``point_id, n``: right points within ``radius`` of every usable left point.

    The left outer join keeps points with no neighbour.
    """
    valid = left.filter(F.col("x").isNotNull() & F.col("y").isNotNull()
                        & ~F.isnan("x") & ~F.isnan("y"))
    lp = _left_side(valid, radius, id_col)
    rp = _right_side(right, radius, id_col).withColumnRenamed("__cx", "__rcx") \
        .withColumnRenamed("__cy", "__rcy")
    joined = salted_join(lp, rp, ["__cx", "__cy"], ["__rcx", "__rcy"], "left",
                         _within(radius), hot_rows=hot_rows, buckets=buckets)
    return joined.groupBy("left_id").agg(F.count("right_id").alias("n")) \
        .select(F.col("left_id").alias(id_col), "n")


def cell_keys(points: DataFrame, radius: float) -> DataFrame:
    """``__cx, __cy``: the 3x3 cells around each point (the cells it can reach)."""
    return neighbourhood(finite_points(points).select("x", "y"), radius).select("__cx", "__cy")


def build_cell_bloom(right: DataFrame, radius: float = 1.0, num_bits: int = 150_000,
                     num_hashes: int = 2) -> DataFrame:
    """A filter of the cells within reach of any right point."""
    return build_bloom(cell_keys(right, radius), ["__cx", "__cy"], num_bits, num_hashes)


def distance_join_bloom(left: DataFrame, right: DataFrame, bloom: BloomFilter,
                        radius: float = 1.0, id_col: str = "point_id") -> DataFrame:
    """``distance_join`` after dropping left points whose cell fails the filter.

    A left point can only match a right point whose 3x3 block contains the left
    point's cell, and every such cell is in the filter, so no pair is lost.
    """
    cells = finite_points(left).select("*", cell("x", radius).alias("__cx"),
                                       cell("y", radius).alias("__cy"))
    pruned = bloom_prefilter(cells, ["__cx", "__cy"], bloom).drop("__cx", "__cy")
    return distance_join(pruned, right, radius, id_col)
