"""Relational jobs over the ``people`` table, which holds relations R and S.

A row's ``relation`` column says which relation it belongs to; it is not part of the
relation's rows (id, name, age, weight).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import relational as rel
from tessera.session import work_path
from tessera.sources.tables import read_table
from tessera.sources.text import format_lines, read_delimited, write_lines, write_text

PERSON_COLUMNS = ["id", "name", "age", "weight"]


def relation(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    people = read_table(spark, data_dir, "people")
    return people.filter(F.col("relation") == name).select(*PERSON_COLUMNS)


def _rel_sql(name: str) -> str:
    return f"(SELECT id, name, age, weight FROM people WHERE relation = '{name}')"


SELECT_EQUAL_AGE_SQL = f"SELECT * FROM {_rel_sql('R')} WHERE age = 30"


def select_equal_age(spark: SparkSession, data_dir: str, column="age", value: str = "30") -> DataFrame:
    """Whole rows of R whose age equals the literal '30'."""
    return rel.select_equal(relation(spark, data_dir, "R"), column, value)


PROJECT_DISTINCT_AGE_SQL = f"SELECT DISTINCT age FROM {_rel_sql('R')}"


def project_distinct_age(spark: SparkSession, data_dir: str, column="age") -> DataFrame:
    """The distinct ages of R."""
    return rel.project_distinct(relation(spark, data_dir, "R"), column)


PROJECT_EXCEPT_WEIGHT_SQL = f"SELECT id, name, age FROM {_rel_sql('R')}"


def project_except_weight(spark: SparkSession, data_dir: str, column="weight") -> DataFrame:
    """R without its weight column."""
    return rel.project_except(relation(spark, data_dir, "R"), column)


NATURAL_JOIN_PEOPLE_SQL = f"""
SELECT r.name, r.age, r.weight, r.id, s.name AS name_right, s.age AS age_right,
       s.weight AS weight_right
FROM {_rel_sql('R')} r JOIN {_rel_sql('S')} s ON r.id = s.id
"""


def natural_join_people(spark: SparkSession, data_dir: str, column="id",
                        left: str = "R", right: str = "S") -> DataFrame:
    """R joined with S on id, every pair of rows per key."""
    return rel.natural_join(relation(spark, data_dir, left),
                            relation(spark, data_dir, right), column)


INTERSECTION_PEOPLE_SQL = f"SELECT * FROM {_rel_sql('R')} INTERSECT SELECT * FROM {_rel_sql('S')}"


def intersection_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows present in both R and S."""
    return rel.intersection(relation(spark, data_dir, "R"), relation(spark, data_dir, "S"))


DIFFERENCE_PEOPLE_SQL = f"SELECT * FROM {_rel_sql('R')} EXCEPT SELECT * FROM {_rel_sql('S')}"


def difference_people(spark: SparkSession, data_dir: str, left: str = "R") -> DataFrame:
    """Distinct rows of the left relation that occur in no other relation."""
    people = read_table(spark, data_dir, "people")
    others = people.filter(F.col("relation") != left).select(*PERSON_COLUMNS)
    return rel.difference(relation(spark, data_dir, left), others)


EXPORT_RELATION_TEXT_SQL = f"""
SELECT concat(id::VARCHAR, chr(9), concat_ws(',', coalesce(name, ''),
       coalesce(age::VARCHAR, ''), coalesce(weight::VARCHAR, ''))) AS line
FROM {_rel_sql('R')}
"""


def export_relation_job(spark: SparkSession, data_dir: str, output_path: str,
                        name: str = "R", mode: str = "key_value") -> None:
    """Write a relation as ``id<TAB>name,age,weight`` lines (or key-only/value-only)."""
    write_text(relation(spark, data_dir, name), output_path, key="id",
               value=["name", "age", "weight"], mode=mode)


def export_relation_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write R as key<TAB>value lines to a fresh folder and read the lines back."""
    out = work_path(spark, "export-relation")
    export_relation_job(spark, data_dir, out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def relation_lines(df: DataFrame) -> DataFrame:
    """R's rows as the comma-separated lines the delimited reader parses."""
    return format_lines(df, value=PERSON_COLUMNS, mode="value")


def _one_sided_ids(columns: str) -> str:
    r, s = (f"SELECT {columns} FROM {_rel_sql(name)}" for name in "RS")
    return f"(SELECT id FROM (({r} EXCEPT {s}) UNION ALL ({s} EXCEPT {r})))"


RELATION_CHANGES_SQL = f"""
WITH ids AS (SELECT id, bool_or(relation = 'R') AS old, bool_or(relation = 'S') AS new
             FROM people WHERE relation IN ('R', 'S') GROUP BY id),
c AS (SELECT id, CASE WHEN NOT new THEN 'removed' WHEN NOT old THEN 'added'
                      WHEN id IN {_one_sided_ids('id, name, age, weight')} THEN 'changed'
                      ELSE 'same' END AS change FROM ids)
SELECT id, change, list_filter([
    CASE WHEN change = 'changed' AND id IN {_one_sided_ids('id, name')} THEN 'name' END,
    CASE WHEN change = 'changed' AND id IN {_one_sided_ids('id, age')} THEN 'age' END,
    CASE WHEN change = 'changed' AND id IN {_one_sided_ids('id, weight')} THEN 'weight' END],
    lambda x: x IS NOT NULL) AS fields
FROM c
"""


def relation_changes(spark: SparkSession, data_dir: str, older: str = "R",
                     newer: str = "S") -> DataFrame:
    """Which ids were added, removed or changed between two relations, and in which fields."""
    return rel.relation_changes(relation(spark, data_dir, older),
                                relation(spark, data_dir, newer), "id")


def relation_changes_job(spark: SparkSession, older_path: str, newer_path: str,
                         output_path: str) -> DataFrame:
    """Compare two lists of ``id,name,age,weight`` lines and write
    ``id<TAB>change<TAB>field,...`` lines."""
    schema = "id bigint, name string, age int, weight double"
    changes = rel.relation_changes(read_delimited(spark, older_path, schema),
                                   read_delimited(spark, newer_path, schema), "id")
    write_lines(changes.withColumn("fields", F.array_join("fields", ",")), output_path,
                ["id", "change", "fields"])
    return changes
