import itertools

from pyspark.sql import functions as F

from tessera.operators import text as ops
from tessera.functions.text import lines, lines_with_offsets
from tessera.plans import corpus


def docs(spark, rows):
    return spark.createDataFrame(rows, "file_name string, content string")


def test_word_count_keeps_case_and_punctuation(spark):
    d = docs(spark, [("a.txt", "hello world\nHello, hello  \n\nworld"),
                     ("b.txt", "hello\tbye bye")])
    got = {r["word"]: r["n"] for r in ops.word_count(d).collect()}
    assert got == {"hello": 3, "world": 2, "Hello,": 1, "bye": 2}
    assert sum(got.values()) == 8


def test_word_frequency_ranking_orders_by_count_then_word(spark):
    d = docs(spark, [("a", "b a c a b a"), ("b", "c d")])
    rows = ops.word_frequency_ranking(d).orderBy("position").collect()
    assert [(r["n"], r["word"], r["position"]) for r in rows] == [
        (3, "a", 1), (2, "b", 2), (2, "c", 3), (1, "d", 4)]


def test_distinct_lines_handles_all_line_breaks(spark):
    d = docs(spark, [("a", "x\r\ny \n\nx"), ("b", "x\ry \n"), ("c", "")])
    got = sorted(r["line"] for r in ops.distinct_lines(d).collect())
    assert got == ["", "x", "y "]


def test_lines_with_offsets_are_utf8_byte_offsets(spark):
    d = docs(spark, [("f", "é a\r\nb b\n\nc"), ("g", "one\n"), ("e", "")])
    rows = d.select("file_name", F.inline(lines_with_offsets("content"))).collect()
    got = [(r["file_name"], r["offset"], r["line"]) for r in rows]
    assert got == [("f", 0, "é a"), ("f", 6, "b b"), ("f", 10, ""), ("f", 11, "c"),
                   ("g", 0, "one")]


def test_positional_index_repeats_postings(spark):
    d = docs(spark, [("f", "é a\r\nb b\n\nc")])
    idx = ops.positional_index(ops.lines_of(d, "file_name", "content"))
    got = {r["word"]: [tuple(p) for p in r["postings"]] for r in idx.collect()}
    assert got["b"] == [("f", 6), ("f", 6)]
    assert got["é"] == [("f", 0)] and got["c"] == [("f", 11)]


def test_term_frequency_index_lowercases_and_skips_stopwords(spark):
    d = docs(spark, [("d1", "The cat, the CAT."), ("d2", "cat dog_1 Été")])
    stop = spark.createDataFrame([("the",)], "word string")
    got = {r["term"]: ([tuple(p) for p in r["postings"]], r["total"])
           for r in ops.term_frequency_index(d, "file_name", "content", stop).collect()}
    assert got["cat"] == ([("d1", 2), ("d2", 1)], 3)
    assert got["dog_1"] == ([("d2", 1)], 1)
    assert got["t"] == ([("d2", 1)], 1)
    assert "the" not in got


def test_cooccurrence_windows(spark):
    d = docs(spark, [("f", "a b a c d"), ("g", "x")])
    two = {(r["word_a"], r["word_b"]): r["n"] for r in ops.cooccurrence(d, "content", 2).collect()}
    assert two == {("a", "b"): 2, ("a", "c"): 1, ("c", "d"): 1}
    four = {(r["word_a"], r["word_b"]): r["n"] for r in ops.cooccurrence(d, "content", 4).collect()}
    assert four == {("a", "a"): 1, ("a", "b"): 2, ("a", "c"): 2, ("a", "d"): 1,
                    ("b", "c"): 1, ("b", "d"): 1, ("c", "d"): 1}


def test_cooccurrence_matches_brute_force(spark):
    texts = ["the cat sat on the mat with the cat", "a b c d e f g a b", "solo", ""]
    d = docs(spark, [(str(i), t) for i, t in enumerate(texts)])
    for window in (2, 3, 5):
        expect = {}
        for t in texts:
            toks = t.split()
            for i, j in itertools.combinations(range(len(toks)), 2):
                if j - i < window:
                    key = tuple(sorted((toks[i], toks[j])))
                    expect[key] = expect.get(key, 0) + 1
        got = {(r["word_a"], r["word_b"]): r["n"]
               for r in ops.cooccurrence(d, "content", window).collect()}
        assert got == expect


def test_remove_stopwords_keeps_positions(spark):
    d = docs(spark, [("f", "The cat and the hat")])
    toks = ops.tokenize(d, "content", "word", keep=("file_name",))
    stop = spark.createDataFrame([("the",), ("and",)], "word string")
    got = [(r["pos"], r["word"]) for r in ops.remove_stopwords(toks, stop).orderBy("pos").collect()]
    assert got == [(1, "cat"), (4, "hat")]


def _jaccard_brute(texts, k, threshold):
    sets = {}
    for name, t in texts.items():
        import re
        toks = re.findall(r"[a-z0-9_]+", t.lower())
        sh = {" ".join(toks[i:i + k]) for i in range(len(toks) - k + 1)}
        if sh:
            sets[name] = sh
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_near_duplicates_match_brute_force(spark):
    base = " ".join(f"w{i}" for i in range(60))
    texts = {"a": base, "b": base, "c": base + " extra words here",
             "d": base.replace("w30", "zz"), "e": "completely different text " * 5,
             "f": "too short", "g": base + " " + base}
    d = docs(spark, list(texts.items()))
    for threshold in (0.9, 0.5):
        got = {(r["file_a"], r["file_b"]): r["jaccard"]
               for r in ops.near_duplicates(d, "file_name", "content", threshold, 5).collect()}
        expect = _jaccard_brute(texts, 5, threshold)
        assert got.keys() == expect.keys()
        for k, v in expect.items():
            assert abs(got[k] - v) < 1e-12


def test_frequent_words_threshold(spark):
    d = docs(spark, [("f", "a " * 50 + "b " * 5 + "c")])
    got = {r["word"]: r["n"] for r in ops.frequent_words(d, "content", 0.05).collect()}
    assert got == {"a": 50, "b": 5}


def test_lines_drop_only_empty_tail(spark):
    d = docs(spark, [("f", "a\n\n"), ("g", "\n"), ("h", "x")])
    got = {r["file_name"]: r["l"] for r in d.select("file_name", lines("content").alias("l")).collect()}
    assert got == {"f": ["a", ""], "g": [""], "h": ["x"]}


def test_cooccurrence_jobs_cap_the_window_at_twenty(spark, scratch):
    text = " ".join(f"{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(40))
    wide = ops.cooccurrence(docs(spark, [("f", text)]), "content", 25).agg(F.sum("n")).first()[0]
    assert wide == sum(40 - k for k in range(1, 25))
    spark.createDataFrame([(text,)], "v string").coalesce(1).write.text(f"{scratch}/in")
    capped = corpus.word_cooccurrence_job(spark, f"{scratch}/in", f"{scratch}/out", 25)
    assert capped.agg(F.sum("n")).first()[0] == sum(40 - k for k in range(1, 20))
