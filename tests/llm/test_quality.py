"""The quality model on made-up texts with a planted difference, scored on texts held out."""

import random

from tessera.llm.quality import score_quality, train_quality


def made_up_documents(n):
    rng = random.Random(8)
    names = [f"{a}{b}" for a in "lo ip do si am co".split() for b in "rem sum lor met tet".split()]
    rows = []
    for i in range(n):
        words = rng.choices(names, k=rng.randrange(8, 120))
        if i % 4 == 0:
            words = [w + "%%%" for w in words] if i % 8 else [w for w in words for _ in range(5)]
        rows.append((i, " ".join(words), int(i % 4 > 0)))
    return rows


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame(made_up_documents(800), "doc_id long, text string, quality int")
    weights = train_quality(docs.select("doc_id", "text"), docs.filter("doc_id % 5 > 0"), shards=2)
    scored = score_quality(docs, weights).filter("doc_id % 5 = 0").collect()
    right = [(r["score"] >= 0.5) == bool(r["quality"]) for r in scored]
    assert sum(right) / len(right) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 1), (1, "a b", 0), (2, None, 0), (None, "", None)],
                                 "doc_id long, text string, quality int")
    scores = [r["score"] for r in score_quality(docs, train_quality(docs, docs)).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    nothing = train_quality(docs.limit(0), docs.limit(0))
    assert {r["score"] for r in score_quality(docs, nothing).collect()} == {0.5}
    assert score_quality(docs.limit(0), nothing).count() == 0
