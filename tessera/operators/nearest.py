"""The nearest neighbour of every point, at any distance.

The right points are sorted by ``x`` into slices and each slice by ``y`` into leaves of a few
dozen points.  Every split follows the points' ranks, so dense clusters and points a billion
units away cost the same.  The outline of the leaves is small, so every task holds it and finds
in it, by binary search, which leaves a left point needs.

First each left point is compared with the leaf at its place, which gives a distance that some
right point keeps.  Then only the points with another leaf within that distance go on to those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.operators.ordering import global_row_number
from tessera.operators.spatial import finite_points
from tessera.persist import cut_lineage

#: Points in a leaf, unless that makes more leaves than the outline should hold.
_LEAF, _MOST_LEAVES = 32, 1 << 16

#: Left points whose leaves are listed at once, which bounds a task's memory.
_AT_ONCE = 1024


def _leaves(right: DataFrame, id_col: str) -> DataFrame:
    """``leaf, row, points`` and the points' box; leaves are numbered by row, then upwards.

    Points at the same place are one, with the smallest id.
    """
    places = cut_lineage(finite_points(right).groupBy(
        (F.col("x") + 0.0).alias("x"), (F.col("y") + 0.0).alias("y"))
        .agg(F.min(id_col).alias("id")), "nearest-places")
    number = places.count()
    size = max(_LEAF, math.ceil(number / _MOST_LEAVES))
    slices = math.ceil(math.sqrt(number / size)) or 1
    sliced = global_row_number(places, ["x", "y"], name="n").select(
        "x", "y", "id", F.floor((F.col("n") - 1) / (slices * size)).alias("row"))
    upwards = F.row_number().over(Window.partitionBy("row").orderBy("y", "x"))
    leaf = F.col("row") * slices + F.floor((upwards - 1) / size)
    return sliced.withColumn("leaf", leaf).groupBy("leaf", "row").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"),
        F.max("y").alias("y1"), F.collect_list(F.struct("x", "y", "id")).alias("points"))


class _Outline:
    """The leaves' boxes, searched for many points at a time."""

    def __init__(self, boxes: pd.DataFrame):
        boxes = boxes.sort_values("leaf")
        self.leaf, row = boxes["leaf"].to_numpy(), boxes["row"].to_numpy()
        self.x0, self.x1, self.y0, self.y1 = (boxes[c].to_numpy() for c in ("x0", "x1", "y0", "y1"))
        self.first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        self.end = np.append(self.first[1:], len(row))
        self.left = np.minimum.reduceat(self.x0, self.first)
        self.right = np.maximum.reduceat(self.x1, self.first)
        # Heights as ranks, so that one sorted list of (row, rank) serves all rows.
        self.bottoms, self.tops = np.sort(self.y0), np.sort(self.y1)
        self.step = len(row) + 1
        self.bottom_keys = row * self.step + np.searchsorted(self.bottoms, self.y0)
        self.top_keys = row * self.step + np.searchsorted(self.tops, self.y1)

    def _reaching_up_to(self, row, y):
        """The first leaf of each row whose top is not below ``y``, or the row's end."""
        return np.searchsorted(self.top_keys, row * self.step + np.searchsorted(self.tops, y))

    def at(self, x, y):
        """The place in the outline of a leaf at or near each point."""
        row = np.minimum(np.searchsorted(self.right, x), len(self.right) - 1)
        return np.minimum(self._reaching_up_to(row, y), self.end[row] - 1)

    def within(self, x, y, squared):
        """``point, place`` of every leaf, but the one at the point, within a squared distance."""
        # A little more than the distance makes up for rounding; the boxes decide below.
        reach = np.sqrt(squared) * (1 + 1e-12) + 1e-150
        x_low, y_low = (np.nextafter(v - reach, -np.inf) for v in (x, y))
        x_high, y_high = (np.nextafter(v + reach, np.inf) for v in (x, y))
        begin = np.searchsorted(self.right, x_low)
        point, row = _runs(begin, np.searchsorted(self.left, x_high, "right"))
        begin = self._reaching_up_to(row, y_low[point])
        end = np.searchsorted(self.bottom_keys, row * self.step + np.searchsorted(
            self.bottoms, y_high[point], "right"))
        pair, place = _runs(begin, end)
        point = point[pair]
        # Rounding never makes the distance to a box exceed that to a point inside.
        dx = np.maximum(np.maximum(self.x0[place] - x[point], x[point] - self.x1[place]), 0.0)
        dy = np.maximum(np.maximum(self.y0[place] - y[point], y[point] - self.y1[place]), 0.0)
        near = (dx * dx + dy * dy <= squared[point]) & (place != self.at(x, y)[point])
        return point[near], place[near]


def _runs(begin, end):
    """For each ``i`` the numbers from ``begin[i]`` to before ``end[i]``, as ``i, number``."""
    size = np.maximum(end - begin, 0)
    i = np.repeat(np.arange(len(size)), size)
    return i, np.arange(len(i)) - np.repeat(np.cumsum(size) - size - begin, size)


def _nearest_of_leaf() -> Column:
    """The squared distance and id of the nearest of a leaf's points, ties to the smaller id."""
    def measured(p: Column) -> Column:
        dx, dy = F.col("x") - p["x"], F.col("y") - p["y"]
        return F.struct((dx * dx + dy * dy).alias("squared"), p["id"].alias("id"))
    return F.array_min(F.transform("points", measured))


def nearest_points(left: DataFrame, right: DataFrame, id_col: str = "point_id") -> DataFrame:
    """``left_id, right_id, distance``: for every left point its nearest right point.

    Both sides hold ``id_col, x, y``; points with a null, NaN or infinite coordinate take no
    part.  Of equally near right points the smallest id is taken.  Without right points
    ``right_id`` and ``distance`` are null.
    """
    start = finite_points(left).select(F.col(id_col).alias("left_id"), "x", "y")
    leaves = cut_lineage(_leaves(right, id_col), "nearest-leaves")
    boxes = leaves.drop("points").toPandas()
    if boxes.empty:
        return start.select("left_id", F.lit(None).cast(right.schema[id_col].dataType)
                            .alias("right_id"), F.lit(None).cast("double").alias("distance"))
    outline = left.sparkSession.sparkContext.broadcast(_Outline(boxes))

    @F.pandas_udf("bigint")
    def leaf_at(x: pd.Series, y: pd.Series) -> pd.Series:
        o = outline.value
        return pd.Series(o.leaf[o.at(x.to_numpy(), y.to_numpy())])

    @F.pandas_udf("array<bigint>")
    def leaves_within(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]
                      ) -> Iterator[pd.Series]:
        o = outline.value
        for batch in batches:
            x, y, squared = (c.to_numpy() for c in batch)
            found = []
            for i in range(0, len(x), _AT_ONCE):
                part = slice(i, i + _AT_ONCE)
                point, place = o.within(x[part], y[part], squared[part])
                ends = np.searchsorted(point, np.arange(1, len(x[part])))
                found += np.split(o.leaf[place], ends)
            yield pd.Series(found, dtype=object)

    points = leaves.select("leaf", "points")
    first = (start.distinct().withColumn("leaf", leaf_at("x", "y")).join(points, "leaf")
             .select("left_id", "x", "y", _nearest_of_leaf().alias("found")))
    first = cut_lineage(first.withColumn("others", leaves_within("x", "y", "found.squared")),
                        "nearest-first")
    more = (first.filter(F.size("others") > 0)
            .select("left_id", "x", "y", "found", F.explode("others").alias("leaf"))
            .join(points, "leaf")
            .select("left_id", "x", "y", F.least("found", _nearest_of_leaf()).alias("found"))
            .groupBy("left_id", "x", "y").agg(F.min("found").alias("found")))
    nearest = first.filter(F.size("others") == 0).select("left_id", "found").unionByName(
        more.select("left_id", "found"))
    return nearest.select("left_id", F.col("found.id").alias("right_id"),
                          F.sqrt("found.squared").alias("distance"))
