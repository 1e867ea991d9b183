"""Jobs over movie-site members (``users``) and their ``ratings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import relational as rel
from tessera.sources.tables import read_table
from tessera.sources.text import read_movie_records, write_lines


def _members_and_ratings(spark: SparkSession, data_dir: str):
    users = read_table(spark, data_dir, "users").select("user_id")
    ratings = read_table(spark, data_dir, "ratings")
    return users, ratings


LOW_ACTIVITY_USERS_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id),
ids AS (SELECT user_id FROM users UNION SELECT user_id FROM ratings)
SELECT ids.user_id, coalesce(c.n, 0)::BIGINT AS n
FROM ids LEFT JOIN c ON ids.user_id = c.user_id WHERE coalesce(c.n, 0) < 25
"""


def low_activity_users(spark: SparkSession, data_dir: str, threshold: int = 25) -> DataFrame:
    """Users with fewer than 25 ratings, including members with none and ids seen
    only in ratings."""
    users, ratings = _members_and_ratings(spark, data_dir)
    return rel.low_activity(users, ratings.select("user_id"), "user_id", threshold)


def low_activity_users_job(spark: SparkSession, records_path: str, output_path: str,
                           threshold: int = 25) -> DataFrame:
    """Read ``::``-separated member and rating records (told apart by field count)
    and write ``user_id<TAB>n`` lines for users with fewer than ``threshold`` ratings."""
    users, ratings = read_movie_records(spark, records_path)
    out = rel.low_activity(users.select("user_id"), ratings.select("user_id"), "user_id", threshold)
    write_lines(out, output_path, ["user_id", "n"])
    return out


USER_ACTIVITY_HISTOGRAM_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id),
ids AS (SELECT user_id FROM users UNION SELECT user_id FROM ratings)
SELECT coalesce(c.n, 0)::BIGINT AS ratings, count(*)::BIGINT AS users
FROM ids LEFT JOIN c ON ids.user_id = c.user_id GROUP BY 1
"""


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users have each number of ratings, users without ratings included."""
    users, ratings = _members_and_ratings(spark, data_dir)
    return rel.activity_histogram(users, ratings.select("user_id"), "user_id",
                                  count_name="ratings", keys_name="users")


MOVIE_RATING_SUMMARY_SQL = """
SELECT movie_id, count(*)::BIGINT AS n, count(DISTINCT user_id)::BIGINT AS raters,
       avg(rating)::DOUBLE AS mean_rating
FROM ratings GROUP BY movie_id
"""


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: rating rows, distinct raters and mean rating.

    Distinct raters are counted from (movie, user) pairs that are first combined
    map-side, so a very popular film does not funnel all its raw rows to one task.
    """
    ratings = read_table(spark, data_dir, "ratings")
    per_user = ratings.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    return per_user.groupBy("movie_id").agg(
        F.sum("c").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("raters"),
        (F.sum("s") / F.sum("c")).cast("double").alias("mean_rating"))
