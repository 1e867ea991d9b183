"""Repeated passages and byte strings against plain lookups of every window."""

import random

import numpy as np
import pytest

from tessera.llm.byte_dedup import remove_repeated_bytes
from tessera.llm.passage_dedup import remove_repeated_passages
from tessera.llm.repeats import _compare


def made_up_documents():
    rng = random.Random(5)
    names = ["the", "of", "a", "élan", "naïve", *(f"w{i}" for i in range(40)), "x" * 300]

    def prose(n):
        return [rng.choice(names) for _ in range(n)]

    shared, licence = prose(60), prose(25)
    texts = [None, "", " \t\n", "one", "a " * 400, "ab" * 900, " ".join(shared)]
    for i in range(150):
        words = prose(rng.randrange(0, 90))
        if i % 3 == 0:
            words += licence + prose(rng.randrange(0, 9))
        if i % 4 == 0:
            copy = list(shared)
            copy[rng.randrange(60)] = f"edit{i}"
            words += copy
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts += texts[-12:]
    return [(i * 3, t) for i, t in enumerate(texts)]


def plain_passages(rows, window):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = (text or "").encode().split()
        again = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            if key in seen:
                again[i:i + window] = [True] * window
            seen.add(key)
        kept = [w for w, gone in zip(words, again) if not gone]
        out[doc] = (len(words), sum(again), b" ".join(kept).decode())
    return out


def plain_bytes(rows, length):
    count = {}
    data = {doc: (text or "").encode() for doc, text in rows}
    for text in data.values():
        for i in range(len(text) - length + 1):
            count[text[i:i + length]] = count.get(text[i:i + length], 0) + 1
    out = {}
    for doc, text in data.items():
        again = [False] * len(text)
        for i in range(len(text) - length + 1):
            if count[text[i:i + length]] > 1:
                again[i:i + length] = [True] * length
        spans = sum(g and not (i and again[i - 1]) for i, g in enumerate(again))
        out[doc] = (len(text), sum(again), spans,
                    bytes(b for b, gone in zip(text, again) if not gone))
    return out


@pytest.mark.parametrize("frequent, batch", [(64, 10_000), (2, 7)])
def test_matches_a_lookup_of_every_window(spark, frequent, batch):
    rows = made_up_documents()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(
            docs, 8, frequent=frequent).collect()}
        assert got == plain_passages(rows, 8)
        got = {r[0]: (*r[1:4], bytes(r[4])) for r in remove_repeated_bytes(
            docs, 50, frequent=frequent).collect()}
        assert got == plain_bytes(rows, 50)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(1, text, 5), (1, text, 6), (None, text, 7), (2, None, 8)],
        "doc_id long, text string, places int")
    rows = remove_repeated_passages(docs).select("doc_id", "n_removed").collect()
    assert sorted((r[0] or 0, r[1]) for r in rows) == [(0, 0), (1, 30), (1, 30), (2, 0)]
    empty = docs.limit(0)
    assert remove_repeated_passages(empty).count() == 0
    assert remove_repeated_bytes(empty).count() == 0


def test_a_task_without_spans():
    nothing = np.zeros(0, np.int64)
    assert [len(part) for part in _compare(nothing, nothing, nothing, nothing, True)] == [0] * 5
