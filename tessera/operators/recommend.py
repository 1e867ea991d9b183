"""Recommend unseen items from ratings by matrix factorisation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.persist import save_measured
from tessera.session import checkpoint_root

#: Users and items scored together in one task's step.
_BLOCK = 1024


def _blocked(factors: DataFrame, bias: DataFrame, name: str, block: Column) -> DataFrame:
    """``<name>s``: the ids, biases and factors of each block as one array."""
    return (factors.select(F.col("id").cast("long").alias(name), "features").join(bias, name)
            .select(block.alias(f"{name}_block"), F.struct(name, "bias", "features").alias("one"))
            .groupBy(f"{name}_block").agg(F.array_sort(F.collect_list("one")).alias(f"{name}s")))


def _unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, bias, features = column.flatten().flatten()
    return (ids.to_numpy(), bias.to_numpy(),
            features.flatten().to_numpy().astype(np.float64).reshape(len(ids), -1))


def _best(k: int, mean: float):
    """The ``k`` best unseen items of every user in a block, among the items of another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                users, items, seen = (batch.slice(i, 1).column(c) for c in ("users", "items", "seen"))
                user, user_bias, user_features = _unpack(users)
                item, item_bias, item_features = _unpack(items)
                score = (user_features @ item_features.T + user_bias[:, None] + item_bias + mean)
                if seen[0].is_valid and len(seen[0]):
                    a, b = (x.to_numpy() for x in seen.flatten().flatten())
                    score[np.searchsorted(user, a), np.searchsorted(item, b)] = -np.inf
                # Items are in order of their ids, which a stable sort keeps for ties.
                top = np.argsort(-score, axis=1, kind="stable")[:, :k]
                best = np.take_along_axis(score, top, axis=1)
                row, place = np.nonzero(best > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(user[row]), pa.array(item[top[row, place]]),
                     pa.array(best[row, place])], names=["user", "item", "predicted"])
    return run


def top_unseen(ratings: DataFrame, user: str, item: str, rating: str, k: int = 10,
               rank: int = 8, iterations: int = 12, reg: float = 0.15,
               bias_reg: float = 5.0) -> DataFrame:
    """``user, position, item, predicted``: each user's ``k`` items with the highest predicted
    rating among those that the user has not rated, fewer if fewer are left.

    A prediction is the mean rating plus what the user and the item add to it on average, plus
    a product of learnt factors for what remains.  Users and items are scored in blocks, and
    only ``k`` items of a block go on, so no table of all pairs is written.  Repeated rows of a
    pair count as their mean.  Ids must fit 32 bits, as the factorisation needs.
    """
    spark = ratings.sparkSession
    checkpoint_root(spark)
    pairs, _ = save_measured(
        ratings.groupBy(F.col(user).cast("long").alias("user"), F.col(item).cast("long").alias("item"))
        .agg(F.avg(F.col(rating).cast("double")).alias("rating")), "ratings",
        n=F.count(F.lit(1)))
    sizes = pairs.agg(F.avg("rating").alias("mean"), F.count_distinct("user").alias("users"),
                      F.count_distinct("item").alias("items")).first()
    result = "user long, item long, predicted double"
    if sizes["mean"] is None:
        return spark.createDataFrame([], "user long, position int, item long, predicted double")
    mean = sizes["mean"]

    def bias(table: DataFrame, of: str, left: Column) -> DataFrame:
        return table.groupBy(of).agg((F.sum(left) / (F.count(F.lit(1)) + bias_reg)).alias("bias"))
    item_bias = bias(pairs, "item", F.col("rating") - mean)
    with_item = pairs.join(item_bias, "item").withColumn("left", F.col("rating") - mean - F.col("bias"))
    user_bias = bias(with_item, "user", F.col("left"))
    rest = with_item.drop("bias").join(user_bias, "user").select(
        "user", "item", (F.col("left") - F.col("bias")).cast("float").alias("rest"))
    model = ALS(rank=rank, maxIter=iterations, regParam=reg, userCol="user", itemCol="item",
                ratingCol="rest", checkpointInterval=5, seed=7).fit(rest)

    def block(of: str) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(-(-sizes[f"{of}s"] // _BLOCK)))
    item_blocks = _blocked(model.itemFactors, item_bias, "item", block("item"))
    seen = pairs.groupBy(block("user").alias("user_block"), block("item").alias("item_block")).agg(
        F.collect_list(F.struct("user", "item")).alias("seen"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(-(-sizes["items"] // _BLOCK) - 1)))
    scored = (_blocked(model.userFactors, user_bias, "user", block("user"))
              .select("user_block", "users", every.alias("item_block"))
              .join(item_blocks, "item_block").join(seen, ["user_block", "item_block"], "left")
              .select("users", "items", "seen").mapInArrow(_best(k, mean), result))
    order = Window.partitionBy("user").orderBy(F.col("predicted").desc(), "item")
    return scored.withColumn("position", F.row_number().over(order)).filter(
        F.col("position") <= k).select("user", "position", "item", "predicted")
