"""Length histograms against sums over the single lengths."""

import os

from tokenizers import Tokenizer

from tessera.llm import token_lengths
from tessera.llm.token_lengths import token_length_histogram, truncated_total

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_totals_for_every_limit(spark):
    texts = [None, "", "a", "a", *("word " * (i * i % 5000) for i in range(80))]
    plain = Tokenizer.from_file(TOKENIZER)
    lengths = [len(plain.encode(t or "").ids) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    histogram = token_length_histogram(docs, TOKENIZER).cache()
    for r in histogram.collect():
        n = r["n_tokens"]
        longer = [x for x in lengths if x > n]
        assert (r["documents"], r["longer"], r["longer_tokens"]) == (
            lengths.count(n), len(longer), sum(longer))
        assert r["truncated_tokens"] == sum(min(x, n) for x in lengths)
        assert abs(r["whole_share"] - (1 - len(longer) / len(lengths))) < 1e-12
    assert max(lengths) > token_lengths._BLOCK
    got = {r[0]: r[1] for r in truncated_total(histogram, [0, 7, 1000, 10**6]).collect()}
    assert got == {k: sum(min(x, k) for x in lengths) for k in got}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_length_histogram(empty, TOKENIZER).count() == 0
