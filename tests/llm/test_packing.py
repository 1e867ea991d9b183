"""Packing: every token once, no overlap, no conflict, and the tightest fit."""

import os
import random
from collections import defaultdict

from tessera.llm.packing import Bins, pack_documents
from tessera.llm.documents import with_keys
from tessera.llm.encoding import encoded_lengths

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tightest_compatible_bin():
    rng, capacity = random.Random(2), 50
    bins, plain = Bins(capacity), []
    for size in sorted((rng.randrange(1, 51) for _ in range(2000)), reverse=True):
        source, cluster = 1 << rng.choice([0, 0, 0, 1, 2, 3, 4]), rng.choice([0, 0, 1, 2, 4])
        rooms = [b[0] for b in plain if b[0] >= size and not b[1] & source and not b[2] & cluster]
        number, offset = bins.place(size, source, cluster)
        if number == len(plain):
            assert not rooms
            plain.append([capacity, 0, 0])
        held = plain[number]
        assert held[0] == min(rooms, default=capacity) and offset == capacity - held[0]
        assert not held[1] & source and not held[2] & cluster
        plain[number] = [held[0] - size, held[1] | source, held[2] | cluster]


def test_every_token_has_one_place(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices("lorem ipsum dolor".split(), k=rng.randrange(0, 90))),
             f"s{min(i % 9, 5)}", i) for i in range(300)]
    rows += [(900, None, None, 1), (901, "same text", "a", 1), (902, "same text", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, start int")
    placed = pack_documents(docs, TOKENIZER, capacity=64).collect()
    pieces, bins, source = defaultdict(list), defaultdict(list), {r[0]: r[2] for r in rows}
    for r in placed:
        pieces[r["doc_id"]].append((r["start"], r["n_tokens"]))
        if r["bin_id"] is not None:
            bins[r["bin_id"]].append((r["bin_offset"], r["n_tokens"], r["doc_id"]))
    for r in encoded_lengths(with_keys(docs), TOKENIZER).collect():
        assert sum(n for _, n in pieces[r["doc_key"]]) == r["n_tokens"]
        assert [s for s, _ in sorted(pieces[r["doc_key"]])] == list(range(0, max(r["n_tokens"], 1), 64))
    for held in bins.values():
        end = 0
        for offset, n, _ in sorted(held):
            assert offset == end
            end += n
        sources = [source[doc] for _, _, doc in held]
        assert end <= 64 and len(set(sources)) == len(sources)
        assert not {901, 902} <= {doc for _, _, doc in held}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a", None), (1, "a", None), (None, "", "x")],
                                 "doc_id long, text string, source string")
    assert pack_documents(docs, TOKENIZER).count() == 3
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0
