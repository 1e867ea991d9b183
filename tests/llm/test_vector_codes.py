"""Vector codes against plain rounds over all vectors and all entries."""

import math
import random

import numpy as np

from tessera.llm.vector_codes import compress_vectors, hilbert_order, with_label_errors

SCHEMA = "vec_id long, embedding array<double>, label string, extra int"


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks of (id, vector) rows by plain whole-number arithmetic."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in sorted(rows)}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[list(v[p]) for v in list(cut.values())[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for k, group in groups.items():
                book[k] = [sum(c) // len(group) for c in zip(*group)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def assert_plain(spark, rows, parts, entries, rounds=4):
    table = spark.createDataFrame([(i, v, "a", 0) for i, v in rows], SCHEMA).repartition(3)
    coded, books = compress_vectors(table, parts=parts, entries=entries, rounds=rounds)
    expected, plain_books = plain_codes(rows, parts, entries, rounds)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == expected
    assert books.tolist() == plain_books


def test_codes_match_plain_rounds(spark):
    rng = random.Random(5)
    middles = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(9)]
    spread = [(i, [x + rng.gauss(0, 0.05) for x in rng.choice(middles)]) for i in range(500)]
    assert_plain(spark, spread, parts=2, entries=12)
    # Few distinct places: many ties, repeated vectors and unused entries.
    coarse = [(i, [rng.randrange(3) / 1024 for _ in range(4)]) for i in range(300)]
    assert_plain(spark, coarse, parts=4, entries=7)
    # Numbers whose squares doubles cannot hold.
    assert_plain(spark, [(i, [rng.uniform(-9e4, 9e4) for _ in range(4)]) for i in range(90)], 2, 5)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0], "a", 0), (2, None, "a", 0), (3, [1.0, None], "a", 0),
            (4, [nan, 1.0], None, 0), (5, [1.0, inf], None, 0), (6, [], "a", 0),
            (7, [1.0, 2.0, 3.0, 4.0], "a", 0), (8, [3.0, 2.5], None, 0), (None, [1.0, 2.0], None, 0),
            (1, [1.0, 2.0], "a", None)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2, entries=2)
    got = with_label_errors(coded).collect()
    assert sorted(((r["vec_id"] or 0), r["label"]) for r in got if r["label"]) == [(1, "a")] * 2
    assert sorted((r["vec_id"] or 0) for r in got if not r["label"]) == [0, 8]
    for r in got:
        assert r["label_error"] == sum(x["error"] for x in got if x["label"] == r["label"])
    empty, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert with_label_errors(empty).count() == 0 and not books.size


def test_neighbours_on_the_curve_touch():
    grid = np.array([(x, y) for x in range(16) for y in range(16)])
    steps = np.abs(np.diff(grid[hilbert_order(grid)], axis=0)).sum(axis=1)
    assert steps.tolist() == [1] * 255
