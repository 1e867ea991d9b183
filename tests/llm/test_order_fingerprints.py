"""Order MinHash fingerprints: the edited texts exactly, likeness by what it must tell."""

import re
import struct

import xxhash
from pyspark.sql import functions as F

from tessera.llm.documents import with_keys
from tessera.llm.order_fingerprints import add_sketch, edit_fingerprints, likeness, with_next

WORDS = "lorem ipsum dolor sit amet consectetur élan naïve adipiscing tempor magna".split()


def made_up_text(seed, n):
    return " ".join(WORDS[(seed * 31 + i * i * (seed + 3)) % 11] + str((i * seed) % 17)
                    for i in range(n))


def test_edited_texts_and_likeness(spark):
    texts = [made_up_text(i, 5 + i * 7) for i in range(1, 40)] + ["", None, "é", "a b", "\n"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in edit_fingerprints(docs).collect()}
    assert len(got) == len(rows)
    likes = []
    for doc, text in rows:
        text, following = text or "", texts[doc - 1] or ""
        cut = len(text) // 3
        assert got[doc]["n_chars"] == len(text)
        assert got[doc]["edited_text"] == text[:len(text) - cut] + following[:cut]
        assert 0 <= got[doc]["near_next"] <= 1
        if len(text) > 100:
            assert got[doc]["near_edited"] > got[doc]["near_next"]
            likes.append(got[doc]["near_edited"])
    assert sum(likes) / len(likes) > 0.25


def hashed(*values):
    """Spark's xxhash64: each value is hashed with the hash so far as its seed."""
    out = 42
    for v in values:
        if v is not None:
            data = v.encode() if isinstance(v, str) else struct.pack("<" + "iq"[v.bits > 32], v)
            out = xxhash.xxh64_intdigest(data, out)
    return Long(out - (out >> 63 << 64))


class Int(int):
    bits = 32


class Long(int):
    bits = 64


def plain_sketch(text):
    pieces = re.findall(r"(?<=\S{24})\S|\S{1,4}", text)
    seen, numbered = {}, []
    for at, piece in enumerate(pieces):
        kmer = hashed(piece, *pieces[at + 1:at + 2])
        seen[kmer] = seen.get(kmer, -1) + 1
        numbered.append((hashed(kmer, Int(seen[kmer])), at))
    codes = [code for code, _ in sorted(sorted(numbered)[:64], key=lambda x: x[1])]
    pairs = [hashed(*codes[i:i + 2]) & 0xFFFFFFFF for i in range(max(len(codes) - 1, 1)) if codes]
    return list(dict.fromkeys(pairs))


def test_sketches_equal_plain_ones(spark):
    texts = [made_up_text(i, i * 9) for i in range(1, 30)] + [
        "", " ", "a", "the " * 500, "漢字" * 40 + "仮名交じり" * 9, "ab" * 3000 + " x"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, sketch in add_sketch(docs, "text", "sketch").collect():
        assert sketch == plain_sketch(text), text[:40]


def test_a_frequent_word_does_not_make_texts_alike(spark):
    one = " ".join(f"the {w}{i}" for i in range(300) for w in ("oak", "elm"))
    other = " ".join(f"the {w}{i}" for i in range(300) for w in ("river", "lake"))
    run = "".join(chr(0x4E00 + i * i * 7 % 5000) for i in range(900))
    docs = spark.createDataFrame([("the " * 900 + one, "the " * 900 + other), (run, "水" + run)],
                                 "a string, b string")
    docs = add_sketch(add_sketch(docs, "a", "x"), "b", "y")
    unlike, shifted = (r[0] for r in docs.select(likeness("x", "y")).collect())
    assert unlike < 0.5 and shifted > 0.7


def test_next_document_over_many_ranges(spark):
    docs = with_keys(spark.createDataFrame(
        [(i * i, f"text {i}") for i in range(300)], "doc_id long, text string"))
    rows = with_next(docs, ["doc_id"], ranges=40).collect()
    assert {r["doc_id"]: r["next_doc_id"] for r in rows} == {
        i * i: (i - 1) ** 2 if i else 299 ** 2 for i in range(300)}


def test_order_and_repeats_count(spark):
    # No k-mer comes twice, as a moved passage also renumbers its repeated ones.
    text = " ".join(f"w{i * 77 % 1000:03d}" for i in range(300))
    half = len(text) // 2
    docs = spark.createDataFrame(
        [(text, text), (text, text[half:] + text[:half]), (text, text + " " + text),
         (text, text.replace(" ", "  "))], "a string, b string")
    docs = add_sketch(add_sketch(docs, "a", "x"), "b", "y")
    same, moved, twice, spaced = (r[0] for r in docs.select(likeness("x", "y")).collect())
    assert same == spaced == 1 and 0.5 < moved < 1 and twice < 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, None)],
                                 "doc_id long, text string").withColumn("pieces", F.lit(1))
    rows = edit_fingerprints(docs).collect()
    assert len(rows) == 3 and len({r["fingerprint"] for r in rows if r["doc_id"]}) == 1
    assert edit_fingerprints(docs.limit(0)).count() == 0
