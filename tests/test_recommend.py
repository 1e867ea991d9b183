"""Recommended films: the laws of the result, and ratings withheld from the model."""

from pyspark.sql import functions as F

from tessera.operators.recommend import top_unseen
from tessera.plans import learning


def test_recommended_films_are_unseen_and_in_order(spark, sf001):
    seen = {(r["user_id"], r["movie_id"])
            for r in spark.read.parquet(f"{sf001}/film_ratings.parquet").collect()}
    users, films = ({x[i] for x in seen} for i in (0, 1))
    rated = {u: sum(x[0] == u for x in seen) for u in users}
    rows = {}
    for r in learning.rating_user_top_k(spark, sf001).collect():
        rows.setdefault(r["user_id"], []).append((r["position"], r["movie_id"], r["predicted"]))
    assert rows.keys() == users
    for user, found in rows.items():
        found.sort()
        assert [p for p, _, _ in found] == [*range(1, min(10, len(films) - rated[user]) + 1)]
        assert len({m for _, m, _ in found}) == len(found)
        assert not any((user, m) in seen for _, m, _ in found)
        assert all((-a[2], a[1]) < (-b[2], b[1]) for a, b in zip(found, found[1:]))


def test_withheld_ratings_that_are_recommended_are_high(spark, data_root):
    ratings = spark.read.parquet(f"{data_root}/sf0.1/film_ratings.parquet").dropDuplicates(
        ["user_id", "movie_id"])
    withheld = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(10)) == 0
    found = top_unseen(ratings.filter(~withheld), "user_id", "movie_id", "rating")
    hidden = ratings.filter(withheld).select(F.col("user_id").alias("user"),
                                             F.col("movie_id").alias("item"), "rating")
    returned = hidden.join(found, ["user", "item"]).agg(F.avg("rating")).first()[0]
    assert returned >= hidden.agg(F.avg("rating")).first()[0] + 0.8


def test_all_films_seen_and_no_ratings(spark):
    schema = "u long, f long, stars int"
    rows = spark.createDataFrame([(1, 1, 5), (1, 2, 3), (2, 1, 4), (2, 1, 4)], schema)
    got = top_unseen(rows, "u", "f", "stars").collect()
    assert [(r["user"], r["position"], r["item"]) for r in got] == [(2, 1, 2)]
    assert top_unseen(rows.limit(0), "u", "f", "stars").count() == 0
