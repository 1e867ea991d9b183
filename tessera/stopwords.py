"""The stop-word list used by the word-term jobs, read from its own file."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession, functions as F


def stopwords_frame(spark: SparkSession, path: str | None = None) -> DataFrame:
    """The stop words as a one-column DataFrame ``word``.

    They are separated by white space, in the text file at ``path`` (any storage that
    Spark reads) or in the packaged list.
    """
    if path is None:
        text = resources.files("tessera.resources").joinpath("stopwords.txt").read_text("utf-8")
        return spark.createDataFrame([(w,) for w in text.split()], "word string")
    words = spark.read.text(path).select(F.explode(F.split("value", r"\s+")).alias("word"))
    return words.filter("word != ''")
