"""Learning jobs: rating factorisation and patent category prediction.

Both fit on a deterministic four fifths of the data (chosen by a hash of the row's
key) and return predictions for every row, flagging the held-out fifth so that
accuracy can be measured on rows the model did not see.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.recommend import top_unseen
from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def _held_out(*cols) -> F.Column:
    return F.pmod(F.xxhash64(*cols), F.lit(HOLDOUT_BUCKETS)) == 0


def rating_matrix_factorization(spark: SparkSession, data_dir: str, rank: int = 8,
                                iterations: int = 10, reg: float = 5.0,
                                bias_reg: float = 25.0) -> DataFrame:
    """Predict held-out ratings from learnt biases and user/movie factors.

    The model is mean + user bias + movie bias (regularised averages, computed with
    aggregations) plus an ALS factorisation of what the biases leave unexplained.
    The model is fitted on four fifths of the (user, movie) pairs.  Returns every
    rating with ``prediction`` and ``held_out`` (true for the fifth not used in
    fitting); an unseen user or movie contributes no bias or factor.
    """
    checkpoint_root(spark)
    ratings = read_table(spark, data_dir, "ratings").select(
        "user_id", "movie_id", F.col("rating").cast("double").alias("rating"))
    test_mask = _held_out("user_id", "movie_id")
    train = ratings.filter(~test_mask)
    mean = train.agg(F.avg("rating")).first()[0] or 0.0
    user_bias = train.groupBy("user_id").agg(
        (F.sum(F.col("rating") - mean) / (F.count(F.lit(1)) + bias_reg)).alias("bu"))
    with_user = train.join(user_bias, "user_id")
    movie_bias = with_user.groupBy("movie_id").agg(
        (F.sum(F.col("rating") - mean - F.col("bu")) / (F.count(F.lit(1)) + bias_reg))
        .alias("bi"))
    residual = with_user.join(movie_bias, "movie_id").select(
        "user_id", "movie_id",
        (F.col("rating") - mean - F.col("bu") - F.col("bi")).cast("float").alias("residual"))
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="user_id",
              itemCol="movie_id", ratingCol="residual", coldStartStrategy="nan",
              checkpointInterval=5, seed=7)
    model = als.fit(residual)
    scored = (model.transform(ratings.withColumn("held_out", test_mask))
              .join(user_bias, "user_id", "left").join(movie_bias, "movie_id", "left"))
    factor = F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction"))
    estimate = F.lit(mean) + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0)) + factor
    return scored.select("user_id", "movie_id", F.col("rating").cast("int").alias("rating"),
                         F.least(F.greatest(estimate, F.lit(1.0)), F.lit(5.0))
                         .cast("double").alias("prediction"), "held_out")


def _neighbour_features(patents: DataFrame, citations: DataFrame, labels: DataFrame) -> DataFrame:
    """Per patent, how many cited and citing patents carry each known category.

    A patent that cites itself would tell its own category, so such rows are left out.
    """
    citations = citations.filter("citing != cited")
    cats = list(range(1, 7))
    lab = labels.select(F.col("patent").alias("other"), F.col("cat").alias("ocat"))
    out_edges = citations.select(F.col("citing").alias("patent"), F.col("cited").alias("other"))
    in_edges = citations.select(F.col("cited").alias("patent"), F.col("citing").alias("other"))
    frames = []
    for name, edges in (("cites", out_edges), ("cited_by", in_edges)):
        known = edges.join(lab, "other")
        frames.append(known.groupBy("patent").agg(
            *[F.sum(F.when(F.col("ocat") == c, 1).otherwise(0)).alias(f"{name}_{c}")
              for c in cats]))
    feats = patents.select("patent")
    for f in frames:
        feats = feats.join(f, "patent", "left")
    return feats.na.fill(0)


def patent_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out patents' category from citation neighbours and attributes.

    The model is fitted on four fifths of the patents, and neighbour features use
    only those patents' labels.  Returns every patent with ``prediction`` and
    ``held_out`` (true for the fifth not used in fitting).
    """
    patents = read_table(spark, data_dir, "patents")
    citations = read_table(spark, data_dir, "citations")
    test_mask = _held_out("patent")
    train_labels = patents.filter(~test_mask).select("patent", "cat")
    feats = _neighbour_features(patents, citations, train_labels)
    table = patents.select(
        "patent", "cat", F.coalesce("claims", F.lit(0)).cast("double").alias("claims"),
        F.col("gyear").cast("double").alias("gyear"), "asscode", "nclass").join(feats, "patent")
    neighbour_cols = [c for c in feats.columns if c != "patent"]
    stages = [
        OneHotEncoder(inputCols=["asscode", "nclass"], outputCols=["asscode_v", "nclass_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["claims", "gyear", "asscode_v", "nclass_v"] + neighbour_cols,
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    data = table.withColumn("label", F.col("cat").cast("double")).withColumn("held_out", test_mask)
    model = Pipeline(stages=stages).fit(data.filter(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select("patent", "cat", F.col("prediction").cast("int").alias("prediction"),
                         "held_out")


def rating_user_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each user's ten films to see next: the highest predictions among unrated films."""
    return top_unseen(read_table(spark, data_dir, "film_ratings"), "user_id", "movie_id",
                      "rating", k).select(F.col("user").alias("user_id"), "position",
                                          F.col("item").alias("movie_id"), "predicted")
