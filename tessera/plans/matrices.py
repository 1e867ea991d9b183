"""Sparse matrix jobs over ``matrix_entries (matrix, i, j, v)``.

Matrices A and B and vectors x and y are the rows with that matrix name; a vector's
index is ``i`` (its ``j`` is 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import linalg
from tessera.sources.tables import read_table
from tessera.sources.text import COMMA_OR_TAB, read_delimited, write_lines


def entries(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    m = read_table(spark, data_dir, "matrix_entries")
    return m.filter(F.col("matrix") == name).select("i", "j", "v")


def vector(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return entries(spark, data_dir, name).select("i", "v")


def _m(name: str) -> str:
    return f"(SELECT i, j, sum(v) AS v FROM matrix_entries WHERE matrix = '{name}' GROUP BY i, j)"


def _vec(name: str) -> str:
    return f"(SELECT i, sum(v) AS v FROM matrix_entries WHERE matrix = '{name}' GROUP BY i)"


MATRIX_MULTIPLY_SQL = f"""
SELECT a.i, b.j, sum(a.v * b.v)::DOUBLE AS v FROM {_m('A')} a JOIN {_m('B')} b ON a.j = b.i
GROUP BY a.i, b.j
"""


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse A times sparse B."""
    return linalg.matrix_multiply(entries(spark, data_dir, "A"), entries(spark, data_dir, "B"))


def matrix_multiply_job(spark: SparkSession, a_path: str, b_path: str, output_path: str,
                        shape: tuple[int, int] | None = None) -> DataFrame:
    """Multiply two coordinate tables and write ``i,j<TAB>v`` lines; with ``shape``
    (rows, cols) the 1-based grid is zero-filled."""
    a, b = spark.read.parquet(a_path), spark.read.parquet(b_path)
    if shape is None:
        out = linalg.matrix_multiply(a, b)
    else:
        rows = a.sparkSession.range(1, shape[0] + 1).select(F.col("id").alias("i"))
        out = linalg.matrix_multiply_dense(a, b, shape[1], rows)
    write_lines(out.select(F.concat_ws(",", "i", "j").alias("ij"), "v"), output_path, ["ij", "v"])
    return out


MATRIX_MULTIPLY_DENSE_GRID_SQL = f"""
WITH rows AS (SELECT DISTINCT i FROM matrix_entries WHERE matrix = 'A'),
grid AS (SELECT i, unnest(generate_series(1, 60)) AS j FROM rows),
c AS ({MATRIX_MULTIPLY_SQL})
SELECT grid.i, grid.j::BIGINT AS j, coalesce(c.v, 0.0)::DOUBLE AS v
FROM grid LEFT JOIN c ON c.i = grid.i AND c.j = grid.j
"""


def matrix_multiply_dense_grid(spark: SparkSession, data_dir: str, num_cols: int = 60) -> DataFrame:
    """A times B over every row of A and columns 1..60, zeros for empty cells."""
    return linalg.matrix_multiply_dense(entries(spark, data_dir, "A"),
                                        entries(spark, data_dir, "B"), num_cols)


MATRIX_VECTOR_MULTIPLY_SQL = f"""
SELECT a.i, sum(a.v * x.v)::DOUBLE AS v FROM {_m('A')} a JOIN {_vec('x')} x ON a.j = x.i GROUP BY a.i
"""


def matrix_vector_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse A times sparse vector x."""
    return linalg.matrix_vector_multiply(entries(spark, data_dir, "A"), vector(spark, data_dir, "x"))


DOT_PRODUCT_SQL = f"""
SELECT coalesce(sum(x.v * y.v), 0.0)::DOUBLE AS dot FROM {_vec('x')} x JOIN {_vec('y')} y ON x.i = y.i
"""


def dot_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot product of vectors x and y over the indices both hold."""
    return linalg.dot_product(vector(spark, data_dir, "x"), vector(spark, data_dir, "y"))


def read_matrix(spark: SparkSession, path: str) -> DataFrame:
    """A matrix from ``i,j<TAB>v`` lines."""
    return read_delimited(spark, path, "i bigint, j bigint, v double", COMMA_OR_TAB)


def write_matrix(matrix: DataFrame, path: str) -> None:
    """Write ``i,j<TAB>v`` lines."""
    write_lines(matrix.select(F.concat_ws(",", "i", "j").alias("ij"), "v"), path, ["ij", "v"])


def matrix_chain_job(spark: SparkSession, a_path: str, b_path: str, product_path: str,
                     output_path: str) -> DataFrame:
    """C = A times B, then C transposed times C; both are read and written as text lines."""
    write_matrix(linalg.matrix_multiply(read_matrix(spark, a_path), read_matrix(spark, b_path)),
                 product_path)
    write_matrix(linalg.gram_matrix(read_matrix(spark, product_path)), output_path)
    return read_matrix(spark, output_path)
