"""Standard citation measures for every patent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.operators.relational import look_up, spread
from tessera.plans.patents import citations, patents

PATENT_CITATION_MEASURES_SQL = """
WITH e AS (SELECT citing, cited, a.nclass AS citing_class, b.nclass AS cited_class,
                  a.gyear - b.gyear AS lag
           FROM citations JOIN patents a ON citing = a.patent JOIN patents b ON cited = b.patent),
made AS (SELECT citing, count(*) AS n FROM citations GROUP BY citing),
received AS (SELECT cited, count(*) AS n FROM citations GROUP BY cited),
back AS (SELECT citing, 1 - sum(n * n) / pow(sum(n), 2) AS spread, sum(lag) / sum(n) AS lag
         FROM (SELECT citing, count(*)::DOUBLE AS n, sum(lag) AS lag
               FROM e GROUP BY citing, cited_class) GROUP BY citing),
forth AS (SELECT cited, 1 - sum(n * n) / pow(sum(n), 2) AS spread, sum(lag) / sum(n) AS lag
          FROM (SELECT cited, count(*)::DOUBLE AS n, sum(lag) AS lag
                FROM e GROUP BY cited, citing_class) GROUP BY cited)
SELECT patent, coalesce(made.n, 0)::BIGINT AS made, coalesce(received.n, 0)::BIGINT AS received,
       back.spread AS originality, forth.spread AS generality,
       back.lag AS backward_lag, forth.lag AS forward_lag
FROM patents LEFT JOIN made ON patent = made.citing LEFT JOIN received ON patent = received.cited
LEFT JOIN back ON patent = back.citing LEFT JOIN forth ON patent = forth.cited
"""


def patent_citation_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patent: citations made and received, and how they spread over classes and years.

    ``originality`` is 1 minus the sum of squared shares of the classes that a patent cites,
    ``generality`` the same for the classes citing it, and the lags are mean years between
    the grants.  These four need both patents on record and are null without such citations.

    Each citation is counted for both of its ends in one pass: every end looks up the class and
    year of the other one, and its own year joins once per patent.  Looking up sorts nothing,
    and the number of tasks that count follows the number of citations, so the memory of a
    task does not grow with the tables.
    """
    pats = patents(spark, data_dir).select("patent", "nclass", "gyear")
    cited = citations(spark, data_dir).select("citing", "cited")
    ends = cited.select(F.inline(F.array(
        F.struct(F.col("citing").alias("patent"), F.lit(True).alias("made"),
                 F.col("cited").alias("other")),
        F.struct(F.col("cited").alias("patent"), F.lit(False).alias("made"),
                 F.col("citing").alias("other")))))
    others = pats.select(F.col("patent").alias("other"), "nclass", F.col("gyear").alias("year"))
    seen = look_up(ends, others, "other", "left").select(
        "patent", "made", F.col("year").isNotNull().alias("known"), "nclass", "year")
    # By class as well, so that a heavily cited patent is counted by several tasks.
    counts = spread(seen, 2 * cited.count(), "patent", "nclass").groupBy(
        "patent", "made", "known", "nclass").agg(F.count(F.lit(1)).alias("n"),
                                                 F.sum("year").alias("years"))

    def total(value: Column, *conditions: Column) -> Column:
        for condition in conditions:
            value = F.when(condition, value)
        return F.sum(value)

    def spread_of(side: Column) -> Column:
        n = F.col("n").cast("double")
        return 1 - total(n * n, side, F.col("known")) / F.pow(total(n, side, F.col("known")), 2)

    def mean_lag(n: str, years: str, sign: int) -> Column:
        return sign * (F.col("gyear") * F.col(n) - F.col(years)) / F.col(n)
    made, received, known = F.col("made"), ~F.col("made"), F.col("known")
    measures = counts.groupBy("patent").agg(
        total(F.col("n"), made).alias("n_made"), total(F.col("n"), received).alias("n_received"),
        spread_of(made).alias("originality"), spread_of(received).alias("generality"),
        total(F.col("n"), made, known).alias("back"), total(F.col("n"), received, known).alias("forth"),
        total(F.col("years"), made, known).alias("back_years"),
        total(F.col("years"), received, known).alias("forth_years"))
    return look_up(measures, pats.select("patent", "gyear"), "patent", "right").select(
        "patent", F.coalesce("n_made", F.lit(0)).cast("bigint").alias("made"),
        F.coalesce("n_received", F.lit(0)).cast("bigint").alias("received"),
        "originality", "generality", mean_lag("back", "back_years", 1).alias("backward_lag"),
        mean_lag("forth", "forth_years", -1).alias("forward_lag"))
