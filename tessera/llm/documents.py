"""What the document operators share: document keys and tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.operators.ordering import global_row_number
from tessera.session import work_path

KEY = "doc_key"


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the cluster's shared storage and read it back.

    The files cut the lineage: a lost executor's work restarts from them.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_keys(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
              **others: Column) -> DataFrame:
    """``doc_key`` (long), the id and the text of every row; keys are unique and ordered.

    Unique ids serve as keys themselves.  When an id is null or repeated, rows are
    numbered by id and then text (nulls first), so each row stays a document of its own.
    Of the other columns only ``others`` stay, under the names given, so none can clash.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.col(text).cast("string").alias("text"),
                       *(column.alias(name) for name, column in others.items()))
    odd = (docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
           .filter("n > 1 OR doc_id IS NULL").limit(1))
    if odd.isEmpty():
        return docs.select(F.col("doc_id").alias(KEY), *docs.columns)
    numbered = global_row_number(
        docs, [F.col("doc_id").asc_nulls_first(), F.col("text").asc_nulls_first()], name=KEY)
    return save(numbered.select(KEY, *docs.columns), "numbered-documents")
