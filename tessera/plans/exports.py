"""Binary key/value interchange jobs: SequenceFile round trip and sorted export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.text import word_count as count_words
from tessera.plans.corpus import WORD_COUNT_SQL
from tessera.session import work_path
from tessera.sources.hadoop import (read_sequence_file, read_sorted_kv, write_sequence_file,
                                    write_sorted_kv)
from tessera.sources.tables import read_table

# The round trip must return exactly the word counts.
SEQUENCE_FILE_ROUNDTRIP_SQL = WORD_COUNT_SQL


def sequence_file_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Word counts written as a block-compressed SequenceFile and read back."""
    path = path or work_path(spark, "word-counts-seq")
    counts = count_words(read_table(spark, data_dir, "text_files"), "content")
    write_sequence_file(counts, path, "word", "n", compress=True)
    return read_sequence_file(spark, path, "string", "long", names=("word", "n"))


SORTED_KV_EXPORT_SQL = """
SELECT patent AS key, country AS value, row_number() OVER (ORDER BY patent)::BIGINT AS seq
FROM patents
"""


def sorted_kv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Patents exported as key-ordered MapFiles (patent -> country) and scanned back."""
    path = path or work_path(spark, "patents-mapfile")
    pats = read_table(spark, data_dir, "patents").select("patent", "country")
    write_sorted_kv(pats, path, "patent", "country")
    return read_sorted_kv(spark, path, "long", "string")
