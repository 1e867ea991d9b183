"""Judge text quality by logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates (FTRL-proximal), one
document at a time, and scores a text as one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tessera.llm.documents import save
from tessera.llm.tokens import lower_ascii, mix, pair, text_chunks, word_hashes, words

#: Weights, one for each hashed n-gram.
SIZE = 1 << 18

# Letters and digits by kind; every other byte stands for itself.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
_KIND[ord("A"):ord("Z") + 1] = ord("A")
_KIND[ord("0"):ord("9") + 1] = ord("0")
_AGAIN = np.uint64(1)


def _shapes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash each word's shape: its kinds of characters, runs of a kind written once."""
    kind = _KIND[data]
    kept = np.ones(len(data), bool)
    kept[1:] = kind[1:] != kind[:-1]
    kept[start] = True
    before = np.append(0, np.cumsum(kept))
    return word_hashes(kind[kept], before[start], before[end])


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All rows' n-gram numbers end to end, each one's value, and each row's first.

    A word gives two terms: its lower-cased form and its shape, or a mark in place of the
    shape when it repeats the word before.  The n-grams are the single forms and the
    runs of one to three shapes; each has a share of its row, so long texts weigh no more.
    """
    data = np.concatenate([data, np.zeros(1, np.uint8)])
    start, end, firsts = words(data[:-1], offsets)
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0), firsts
    form = word_hashes(lower_ascii(data), start, end)
    shape = _shapes(data, start, end)
    shape[1:][form[1:] == form[:-1]] = _AGAIN
    first = np.zeros(len(form), bool)
    first[firsts[:-1][firsts[:-1] < len(form)]] = True
    two, three = shape.copy(), shape.copy()
    two[1:] = np.where(first[1:], shape[1:], pair(mix(shape[:-1]), shape[1:]))
    three[1:] = np.where(first[1:], shape[1:], pair(mix(two[:-1]), shape[1:]))
    grams = np.stack([form, mix(shape + np.uint64(2)), mix(two + np.uint64(3)),
                      mix(three + np.uint64(5))], axis=1).ravel()
    share = np.repeat(1 / np.maximum(np.diff(firsts), 1), np.diff(firsts) * 4)
    return (grams >> np.uint64(46)).astype(np.int64), share, firsts * 4


def _follow_leader(rate: float, l1: float, l2: float, passes: int):
    """FTRL-proximal over one shard of labelled documents."""
    def train(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        examples = []
        for _, _, data, offsets in text_chunks(pa.array(rows["text"], pa.string())):
            grams, share, firsts = features(data, offsets)
            for a, b in zip(firsts[:-1], firsts[1:]):
                which, where = np.unique(grams[a:b], return_inverse=True)
                examples.append((np.append(which, SIZE), np.append(
                    np.bincount(where, share[a:b], len(which)), 1)))
        z, n = np.zeros(SIZE + 1), np.zeros(SIZE + 1)

        def weights(at):
            shrunk = np.sign(z[at]) * l1 - z[at]
            return np.where(np.abs(z[at]) > l1, shrunk / ((1 + np.sqrt(n[at])) / rate + l2), 0)

        for _ in range(passes):
            for (at, value), label in zip(examples, rows["label"]):
                weight = weights(at)
                slope = (1 / (1 + np.exp(-np.clip(weight @ value, -30, 30))) - label) * value
                squares = n[at] + slope * slope
                z[at] += slope - (np.sqrt(squares) - np.sqrt(n[at])) / rate * weight
                n[at] = squares
        weight = weights(np.arange(SIZE + 1))
        used = np.flatnonzero(weight)
        return pd.DataFrame({"gram": used, "weight": weight[used]})
    return train


def train_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", sample: int = 16_000, shards: int = 6,
                  rate: float = 2.0, l1: float = 1e-4, l2: float = 1e-3, passes: int = 4
                  ) -> np.ndarray:
    """Learn the weights of all n-grams, and last the bias, from 0/1 ``labels``.

    At most ``sample`` labelled documents are read, chosen by a hash of their id, so the
    model's cost does not grow with the corpus.  They are dealt into ``shards`` that train
    side by side; the model is the mean of theirs.  Null labels and ids are passed over.
    Without any labelled text all weights are 0 and every score 0.5.
    """
    chosen = save(labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
                  .filter("id IS NOT NULL AND label IS NOT NULL")
                  .withColumn("position", F.xxhash64("id"))
                  .orderBy("position", "id").limit(sample), "labelled-sample")
    # At most ``sample`` short rows, so every task can hold them and no text is shuffled
    # but the sample's.
    rows = (docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id")
            .withColumn("shard", F.pmod("position", F.lit(shards))))
    trained = (rows.groupBy("shard").applyInPandas(
        _follow_leader(rate, l1, l2, passes), "gram long, weight double")
        .groupBy("gram").agg((F.sum("weight") / shards).alias("weight")).toPandas())
    weights = np.zeros(SIZE + 1)
    weights[trained["gram"].to_numpy(np.int64)] = trained["weight"]
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray, text: str = "text",
                  name: str = "score") -> DataFrame:
    """Every row with ``name``, the likelihood of label 1 for its whole text, from 0 to 1.

    A null or empty text has no n-grams and is judged by the bias alone.
    """
    weights = weights.astype(np.float32)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        scores = [np.zeros(0)]
        for _, _, data, offsets in text_chunks(pa.array(texts, pa.string())):
            grams, share, firsts = features(data, offsets)
            sums = np.append(0, np.cumsum(weights[grams] * share))
            scores.append(sums[firsts[1:]] - sums[firsts[:-1]] + weights[-1])
        return pd.Series(1 / (1 + np.exp(-np.concatenate(scores))))
    return docs.withColumn(name, judge(F.col(text)))
