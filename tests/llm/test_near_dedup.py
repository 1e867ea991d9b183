"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from tessera.llm.near_dedup import near_duplicate_groups


def made_up_documents():
    rng = random.Random(3)
    names = [f"W{i}" for i in range(300)]
    texts = [None, "", "\t \n", "One", "one", "one two", "ONE  two\n", "É two", "é two"]
    for _ in range(12):
        base = [rng.choice(names) for _ in range(rng.randrange(5, 80))]
        for edits in (0, 0, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(names)
            texts.append(" ".join(copy))
            base = copy if edits == 3 else base
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


def plain_groups(rows, width):
    sets = {}
    for doc, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))
                     } if words else set()
    group = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                alike = len(sets[a] & sets[b]) * 100 >= len(sets[a] | sets[b]) * 80
                if sets[a] and sets[b] and alike and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}


@pytest.mark.parametrize("width", [2, 5])
def test_matches_all_pairs(spark, width):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r[0]: tuple(r[1:]) for r in near_duplicate_groups(docs, width).collect()}
    assert got == plain_groups(rows, width)


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(4, "a b c d e f", 1), (4, "a b c d e f", 2), (None, "a b c d e f", 3), (9, None, 4)],
        "doc_id long, text string, node int")
    rows = [tuple(r) for r in near_duplicate_groups(docs).collect()]
    assert sorted(rows, key=str) == sorted([
        (None, 2, None, True), (4, 2, None, False), (4, 2, None, False), (9, 0, 9, True)],
        key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0
