"""Nearest points against comparing every pair."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tessera.operators.nearest import _Outline, nearest_points
from tessera.plans import spatial
from tests.duckdb_compare import duckdb_rows

SCHEMA = "point_id long, x double, y double"


def assert_nearest(spark, left, right):
    got = nearest_points(spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA))
    expected = {}
    for i, x, y in left:
        d, j = min(((x - a) * (x - a) + (y - b) * (y - b), j) for j, a, b in right)
        expected[i] = (j, d ** 0.5)
    assert {r["left_id"]: (r["right_id"], r["distance"]) for r in got.collect()} == expected


def test_clusters_and_lone_points(spark):
    rng = random.Random(4)

    def points(n, first):
        rows = [(first, -1e9, 3.0), (first + 1, 1e9, -1e9), (first + 2, 0.0, 0.0)]
        for i in range(first + 3, first + n):
            cx, cy, spread = rng.choice([(0, 0, 1e-3), (50, 9, 1), (-700, 1e4, 90), (1e8, 5, 1e7)])
            rows.append((i, rng.gauss(cx, spread), rng.gauss(cy, spread)))
        return rows
    assert_nearest(spark, points(700, 0), points(900, 5000))
    # More points than two levels hold, and left points far away from all of them.
    assert_nearest(spark, [(1, 5e8, 5e8), (2, 500.2, 500.7), (3, 0.1, 999.0)],
                   [(i, float(rng.randrange(1000)), rng.random() * 1000) for i in range(6000)])


def test_ties_take_the_smallest_id(spark):
    grid = [(100 * x + y, float(x), float(y)) for x in range(20) for y in range(20)]
    halves = [(100 * x + y, x + 0.5, y + 0.5) for x in range(-2, 21) for y in range(-2, 21)
              if x >= 0 and y >= 0]
    assert_nearest(spark, halves, grid[::-1] + [(9999, 3.0, 3.0), (-1, 7.0, 7.0)])


def test_unusable_points_and_empty_sides(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, nan, 0.0), (2, None, 0.0), (3, inf, 0.0), (4, 0.0, -0.0)]
    table = spark.createDataFrame(odd, SCHEMA)
    assert [tuple(r) for r in nearest_points(table, table).collect()] == [(4, 4, 0.0)]
    assert [tuple(r) for r in nearest_points(table, table.limit(0)).collect()] == [(4, None, None)]
    assert nearest_points(table.limit(0), table).count() == 0


def test_a_point_is_sent_only_to_leaves_within_reach():
    rng = np.random.default_rng(6)
    row, col = np.divmod(np.arange(900), 30)
    x0, y0 = row + rng.random(900) / 4, col + rng.random(900) / 4
    boxes = pd.DataFrame({"leaf": np.arange(900), "row": row, "x0": x0, "x1": x0 + 0.7,
                          "y0": y0, "y1": y0 + 0.7})
    x, y = rng.uniform(-3, 33, 500), rng.uniform(-3, 33, 500)
    squared = rng.random(500) * rng.choice([0.1, 30], 500)
    outline = _Outline(boxes.sample(frac=1, random_state=1))
    dx = np.maximum(np.maximum(x0 - x[:, None], x[:, None] - x0 - 0.7), 0)
    dy = np.maximum(np.maximum(y0 - y[:, None], y[:, None] - y0 - 0.7), 0)
    near = dx * dx + dy * dy <= squared[:, None]
    near[np.arange(500), outline.at(x, y)] = False
    point, place = outline.within(x, y, squared)
    assert list(zip(point, place)) == list(zip(*np.nonzero(near)))


def test_nearest_bar_of_every_foo(spark, sf001):
    got = {tuple(r) for r in spatial.nearest_points(spark, sf001)
           .withColumn("distance", F.round("distance", 9)).collect()}
    _, rows = duckdb_rows(sf001, spatial.NEAREST_POINTS_SQL)
    assert got == {(a, b, round(d, 9)) for a, b, d in rows}


def test_job_reads_and_writes_text(spark, scratch):
    for name, lines in (("left", "1,0,0\n2,9.5,9\n"), ("right", "7,1,0\n8,10,9\n")):
        with open(f"{scratch}/{name}.txt", "w") as file:
            file.write(lines)
    spatial.nearest_points_job(spark, f"{scratch}/left.txt", f"{scratch}/right.txt",
                               f"{scratch}/out")
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/out").collect()) == [
        "1\t7,1.0", "2\t8,0.5"]
