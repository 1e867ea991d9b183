"""Distance jobs over tagged points: FOO points on the left, BAR points on the right."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera import fs
from tessera.operators import nearest, spatial
from tessera.operators.bloom import load_bloom, save_bloom
from tessera.session import work_path
from tessera.sources.tables import read_table, table_path
from tessera.sources.text import read_delimited, write_lines, write_text

NUM_BITS = 150_000
NUM_HASHES = 2


def sides(spark: SparkSession, data_dir: str):
    points = read_table(spark, data_dir, "points").select("point_id", "tag", "x", "y")
    return (points.filter(F.col("tag") == "FOO").drop("tag"),
            points.filter(F.col("tag") == "BAR").drop("tag"))


_SIDE = ("SELECT point_id, x, y FROM points WHERE tag = '{}' AND x IS NOT NULL AND y IS NOT NULL "
         "AND (isfinite(x) OR isinf(x)) AND (isfinite(y) OR isinf(y))")
SPATIAL_DISTANCE_JOIN_SQL = f"""
WITH l AS ({_SIDE.format('FOO')}), r AS ({_SIDE.format('BAR')})
SELECT l.point_id AS left_id, l.x AS left_x, l.y AS left_y,
       r.point_id AS right_id, r.x AS right_x, r.y AS right_y
FROM l JOIN r ON (l.x - r.x) * (l.x - r.x) + (l.y - r.y) * (l.y - r.y) < 1.0
"""
SPATIAL_JOIN_BLOOM_SQL = SPATIAL_DISTANCE_JOIN_SQL


def spatial_distance_join(spark: SparkSession, data_dir: str, radius: float = 1.0) -> DataFrame:
    """Every FOO point paired with every BAR point closer than the radius."""
    left, right = sides(spark, data_dir)
    return spatial.distance_join(left, right, radius)


def spatial_distance_join_job(spark: SparkSession, left_path: str, right_path: str,
                              output_path: str, radius: float = 1.0) -> DataFrame:
    """Join two point tables (``point_id, x, y``) and write ``x1,y1,x2,y2`` lines."""
    pairs = spatial.distance_join(spark.read.parquet(left_path), spark.read.parquet(right_path),
                                  radius)
    write_lines(pairs, output_path, ["left_x", "left_y", "right_x", "right_y"], sep=",")
    return pairs


def spatial_join_bloom(spark: SparkSession, data_dir: str, radius: float = 1.0,
                       filter_path: str | None = None) -> DataFrame:
    """The same distance join, first dropping FOO points whose cell no BAR point reaches.

    The filter of BAR cells is saved at ``filter_path`` and loaded back before the
    join; a filter already saved there for the same points and radius is reused.
    """
    left, right = sides(spark, data_dir)
    path = filter_path or work_path(spark, "bar-cells-bloom")
    # Cells depend on the radius, and the filter on its points: changed files need a new one.
    points = fs.state(spark, table_path(data_dir, "points"))
    path = f"{path}/{hashlib.sha256(f'{points} {float(radius)}'.encode()).hexdigest()[:16]}"
    if not fs.exists(spark, f"{path}/params.json"):
        save_bloom(spatial.build_cell_bloom(right, radius, NUM_BITS, NUM_HASHES), path,
                   NUM_BITS, NUM_HASHES)
    return spatial.distance_join_bloom(left, right, load_bloom(spark, path), radius)


NEIGHBOUR_COUNTS_SQL = f"""
WITH l AS ({_SIDE.format('FOO')}), r AS ({_SIDE.format('BAR')})
SELECT l.point_id, count(r.point_id)::BIGINT AS n
FROM l LEFT JOIN r ON (l.x - r.x) * (l.x - r.x) + (l.y - r.y) * (l.y - r.y) < 1.0
GROUP BY l.point_id
"""


def neighbour_counts(spark: SparkSession, data_dir: str, radius: float = 1.0) -> DataFrame:
    """For every usable FOO point, the BAR points within the radius."""
    left, right = sides(spark, data_dir)
    return spatial.neighbour_counts(left, right, radius)


_FINITE_SIDE = _SIDE + " AND isfinite(x) AND isfinite(y)"
NEAREST_POINTS_SQL = f"""
WITH l AS ({_FINITE_SIDE.format('FOO')}), r AS ({_FINITE_SIDE.format('BAR')}),
d AS (SELECT l.point_id AS left_id, r.point_id AS right_id,
             (l.x - r.x) * (l.x - r.x) + (l.y - r.y) * (l.y - r.y) AS squared
      FROM l LEFT JOIN r ON true)
SELECT left_id, right_id, sqrt(squared) AS distance FROM d
QUALIFY row_number() OVER (PARTITION BY left_id ORDER BY squared, right_id) = 1
"""


def nearest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every FOO point the nearest BAR point, however far away."""
    left, right = sides(spark, data_dir)
    return nearest.nearest_points(left, right)


def nearest_points_job(spark: SparkSession, left_path: str, right_path: str,
                       output_path: str) -> None:
    """Read two point sets as ``id,x,y`` lines and write ``id<TAB>nearest id,distance``."""
    schema = "point_id bigint, x double, y double"
    found = nearest.nearest_points(read_delimited(spark, left_path, schema),
                                   read_delimited(spark, right_path, schema))
    write_text(found, output_path, key="left_id", value=["right_id", "distance"])
