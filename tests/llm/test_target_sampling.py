"""Sampling towards a target against a plain version of each step; all texts are made up."""

import hashlib
import math
import random
import re
import zlib

from tessera.llm.target_sampling import highest_threshold, sample_like_target

SCHEMA = "doc_id long, text string, rank string"


def runs(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return found, [" ".join(found[i:i + k]) for k in range(1, longest + 1)
                   for i in range(len(found) - k + 1)]


def plain_sample(docs, target, percent, min_words, buckets, longest):
    def counts(texts):
        total = [0] * buckets
        for t in texts:
            for r in runs(t, longest)[1]:
                total[zlib.crc32(r.encode()) % buckets] += 1
        return total
    corpus, wanted = counts(t for _, t in docs), counts(target)
    s, t = sum(corpus) + buckets, sum(wanted) + buckets
    gains = [math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
             for a, b in zip(corpus, wanted)]
    rows, eligible = {}, []
    for i, text in docs:
        words, features = runs(text, longest)
        weight = (sum(gains[zlib.crc32(r.encode()) % buckets] for r in features)
                  // max(len(features), 1))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        rows[i] = (len(features), weight, score)
        if len(words) >= min_words:
            eligible.append((-score, i))
    drawn = sorted(eligible)[:len(eligible) * percent // 100]
    ranks = {i: n for n, (_, i) in enumerate(drawn, 1)}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


def test_sample_matches_plain_version(spark):
    rng = random.Random(3)
    names = ["Alpha", "beta", "GAMMA", "größe", "x1", "日本", "e" * 70, "a-b", "it's"]
    docs = [(i * 7 % 401, " ".join(rng.choices(names, k=rng.randrange(60)))) for i in range(401)]
    docs += [(500, None), (501, ""), (502, "\t-- "), (503, "beta " * 9000)]
    target = ["alpha beta größe", "x1 x1 unseen", None, ""]
    table = spark.createDataFrame([(i, t, "other") for i, t in docs], SCHEMA).repartition(5)
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent, buckets in ((1, 10, 10_000), (3, 35, 50)):
        got = sample_like_target(table, targets, percent, 20, buckets, longest)
        assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"])
                for r in got.collect()} == plain_sample(docs, target, percent, 20, buckets, longest)


def test_ties_go_to_smaller_ids_and_odd_rows_stay(spark):
    text = "one two three " * 9
    docs = spark.createDataFrame([(4, text, "")] * 12 + [(None, text, "")] * 8, SCHEMA)
    nothing = spark.createDataFrame([], "text string")
    got = sample_like_target(docs, nothing, percent=50).collect()
    assert len(got) == 20 and len({r["doc_key"] for r in got}) == 20
    ranked = sorted((r["rank"], -r["score"], r["doc_key"]) for r in got if r["rank"])
    assert [r[0] for r in ranked] == [*range(1, 11)]
    assert [r[1:] for r in ranked] == sorted((-r["score"], r["doc_key"]) for r in got)[:10]
    assert sample_like_target(docs.limit(0), nothing).count() == 0
    assert not any(r["rank"] for r in sample_like_target(docs.limit(9), docs).collect())


def test_threshold_is_the_kth_largest(spark):
    rng = random.Random(1)
    numbers = [rng.randrange(-50, 50) for _ in range(200)] + [-2 ** 62, 2 ** 62]
    values = spark.createDataFrame([(n,) for n in numbers], "n long")
    for k in (1, 2, 77, 202):
        assert highest_threshold(values, k) == sorted(numbers, reverse=True)[k - 1]
