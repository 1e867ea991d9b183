"""Word statistics, inverted indexes, co-occurrence and document similarity.

Every operator takes a documents DataFrame (one row per file or document) and names
its columns.  Tokens are produced inside the JVM (``regexp_extract_all``) and counted
with hash aggregation, so common words are combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tessera.functions.text import lines, lines_with_offsets, tokens
from tessera.operators.ordering import global_row_number
from tessera.operators.relational import look_up, spread
from tessera.persist import cut_lineage, save_measured



def tokenize(df: DataFrame, text: str, mode: str = "whitespace",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (0-based) and ``word``."""
    return df.select(*keep, F.posexplode(tokens(text, mode)).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("bigint"))


def word_count(df: DataFrame, text: str = "content", mode: str = "whitespace") -> DataFrame:
    """``word, n``: occurrences of every token over all rows."""
    words = df.select(F.explode(tokens(text, mode)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_frequency_ranking(df: DataFrame, text: str = "content") -> DataFrame:
    """``n, word, position``: every word, most frequent first, ties by word."""
    counts = word_count(df, text)
    ranked = global_row_number(counts, [F.col("n").desc(), F.col("word").asc()],
                               name="position")
    return ranked.select("n", "word", "position")


def distinct_lines(df: DataFrame, text: str = "content") -> DataFrame:
    """``line``: every distinct line over all documents, exactly as written."""
    return df.select(F.explode(lines(text)).alias("line")).distinct()


def lines_of(df: DataFrame, file: str, text: str) -> DataFrame:
    """``file, offset, line`` for every line of every document."""
    return df.select(F.col(file).alias("file"),
                     F.inline(lines_with_offsets(text)))


def positional_postings(line_df: DataFrame) -> DataFrame:
    """Flat form of the positional index: ``word, file, offset`` per token occurrence."""
    return line_df.select(F.explode(tokens("line", "whitespace")).alias("word"),
                          "file", "offset")


def positional_index(line_df: DataFrame) -> DataFrame:
    """``word, postings``: every (file, line offset) of each whitespace token, sorted.

    A token twice on a line repeats its posting.  A very common word yields one large
    row; ``positional_postings`` gives the same data one posting per row.
    """
    flat = positional_postings(line_df)
    return flat.groupBy("word").agg(F.array_sort(F.collect_list(
        F.struct(F.col("file"), F.col("offset")))).alias("postings"))


def remove_stopwords(tokens_df: DataFrame, stopwords: DataFrame, col: str = "word") -> DataFrame:
    """Drop token rows whose ``col`` equals a stop word, compared exactly.

    A left anti join: the planner broadcasts the word list when its measured size is
    small, and shuffles both sides otherwise.
    """
    stop = stopwords.select(F.col(stopwords.columns[0]).alias("__stop")).distinct()
    return tokens_df.join(stop, tokens_df[col] == stop["__stop"], "left_anti")


def term_frequencies(df: DataFrame, doc: str, text: str, stopwords: DataFrame | None) -> DataFrame:
    """``term, file, tf``: count of each non-stop word term per document."""
    toks = tokenize(df, text, "word", keep=(doc,)).withColumnRenamed("word", "term")
    if stopwords is not None:
        toks = remove_stopwords(toks, stopwords, "term")
    return toks.groupBy("term", F.col(doc).alias("file")).agg(
        F.count(F.lit(1)).alias("tf"))


def postings_index(tf: DataFrame) -> DataFrame:
    """``term, postings array<struct<file, tf>>, total`` from flat term frequencies."""
    return tf.groupBy("term").agg(
        F.array_sort(F.collect_list(F.struct("file", "tf"))).alias("postings"),
        F.sum("tf").cast("bigint").alias("total"))


def term_frequency_index(df: DataFrame, doc: str = "file_name", text: str = "content",
                         stopwords: DataFrame | None = None) -> DataFrame:
    """Inverted index of lower-cased word terms with per-document counts and totals."""
    return postings_index(term_frequencies(df, doc, text, stopwords))


def cooccurrence(df: DataFrame, text: str = "content", window: int = 2,
                 block: int = 4096) -> DataFrame:
    """``word_a, word_b, n``: unordered pairs of letter-only tokens 1..window-1 apart.

    Each document is one token sequence; documents never pair with each other.  A
    pair is stored as (least, greatest), and a word may pair with itself.  Pairs are
    formed in blocks of ``block`` tokens, each followed by the ``window - 1`` tokens its
    last ones pair with, so no row ever holds all pairs of a long document.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    starts = F.sequence(F.lit(1), F.greatest(F.size("__t"), F.lit(1)), F.lit(block))
    blocks = (df.select(tokens(text, "alpha").alias("__t"))
              .select(F.explode(F.transform(
                  starts, lambda s: F.slice("__t", s, block + window - 1))).alias("__b")))
    b = F.col("__b")
    pair_type = T.ArrayType(T.StructType([T.StructField("x", T.StringType()),
                                          T.StructField("y", T.StringType())]))

    def at_distance(d: int) -> Column:
        # The block's own tokens zipped with those ``d`` places further on.
        n = F.least(F.greatest(F.size(b) - d, F.lit(0)), F.lit(block))
        return F.transform(
            F.arrays_zip(F.slice(b, 1, n), F.slice(b, 1 + d, n)).cast(pair_type),
            lambda p: F.struct(F.least(p["x"], p["y"]).alias("word_a"),
                               F.greatest(p["x"], p["y"]).alias("word_b")))
    pairs = blocks.select(F.inline(F.concat(*map(at_distance, range(1, window)))))
    return pairs.groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("n"))


def tfidf_top_terms(df: DataFrame, doc: str = "file_name", text: str = "content",
                    stopwords: DataFrame | None = None, k: int = 5) -> DataFrame:
    """``file_name, position, term, score``: each document's k highest tf-idf terms.

    score = tf * ln(N / df), N being documents with at least one term.  The per-file
    limit runs as a window group limit, which keeps only k rows per file on each
    task before the shuffle.
    """
    # Materialised once: the document count and the scores both read it.
    tf = cut_lineage(term_frequencies(df, doc, text, stopwords), "term-frequencies")
    docs = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_docs = tf.select(F.countDistinct("file")).first()[0] or 0
    scored = tf.join(docs, "term").withColumn(
        "score", F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df")))
    w = Window.partitionBy("file").orderBy(F.col("score").desc(), F.col("term").asc())
    top = scored.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    return top.select(F.col("file").alias(doc), F.col("position").cast("int"),
                      "term", F.col("score").cast("double"))


def frequent_words(df: DataFrame, text: str = "content", support: float = 0.001) -> DataFrame:
    """``word, n``: words making up at least ``support`` of all tokens.

    Counts are exact (map-side combined, then one shuffle of distinct words per
    task), which is within any error bound an approximate answer is allowed.
    """
    # Materialised once: the total and the filter both read the counts.
    counts = cut_lineage(word_count(df, text), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") >= F.lit(support * total))


def near_duplicates(df: DataFrame, doc: str = "file_name", text: str = "content",
                    threshold: float = 0.9, shingle: int = 5) -> DataFrame:
    """``file_a, file_b, jaccard``: document pairs whose word-shingle sets have a
    Jaccard index of at least ``threshold``.

    Exact prefix filtering (Vernica, Carey and Li, SIGMOD 2010): order shingles by
    ascending document frequency; two sets with Jaccard >= t share a shingle among
    the first |s| - ceil(t*|s|) + 1 of each, so only those prefixes are joined.
    Candidates that also pass the size filter are verified by counting shared
    shingles exactly.  Shingles are identified by a 96-bit fingerprint.
    """
    toks = F.col("__t")
    count = F.greatest(F.size(toks) - (shingle - 1), F.lit(0))
    # Shingle k is token k joined with the next shingle-1 tokens: zip shifted copies.
    shifted = F.arrays_zip(*[F.slice(toks, 1 + s, count) for s in range(shingle)])
    shingles = F.transform(shifted, lambda z: F.array_join(F.array(
        *[z[f] for f in map(str, range(shingle))]), " "))
    sets = (df.select(F.col(doc).alias("file"), tokens(text, "word").alias("__t"))
            .select("file", F.explode(shingles).alias("s"))
            .select("file", F.xxhash64("s").alias("h1"), F.hash("s").alias("h2"))
            .distinct())
    sizes = sets.groupBy("file").agg(F.count(F.lit(1)).alias("size"))
    freq = sets.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("dfreq"))
    ranked = sets.join(freq, ["h1", "h2"]).join(sizes, "file")
    # Rank each file's shingles rarest first; the distributed numbering spreads a
    # very large file over several tasks instead of one window partition.
    ranked = global_row_number(ranked, ["dfreq", "h1", "h2"], ["file"], name="r")
    # floor() rather than ceil() keeps the prefix long enough despite rounding.
    prefix_len = F.col("size") - F.floor(F.lit(threshold) * F.col("size")) + 1
    prefixes = (ranked.filter(F.col("r") <= prefix_len)
                .select("file", "size", "h1", "h2"))
    a = prefixes.select(F.col("file").alias("file_a"), F.col("size").alias("size_a"), "h1", "h2")
    b = prefixes.select(F.col("file").alias("file_b"), F.col("size").alias("size_b"), "h1", "h2")
    candidates = (a.join(b, ["h1", "h2"])
                  .filter(F.col("file_a") < F.col("file_b"))
                  .filter(F.least("size_a", "size_b")
                          >= F.lit(threshold) * F.greatest("size_a", "size_b") - F.lit(1e-9))
                  .select("file_a", "file_b", "size_a", "size_b").distinct())
    sa = sets.select(F.col("file").alias("file_a"), "h1", "h2")
    sb = sets.select(F.col("file").alias("file_b"), "h1", "h2")
    shared = (candidates.join(sa, "file_a").join(sb, ["file_b", "h1", "h2"])
              .groupBy("file_a", "file_b", "size_a", "size_b")
              .agg(F.count(F.lit(1)).alias("shared")))
    jac = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return (shared.withColumn("jaccard", jac.cast("double"))
            .filter(F.col("jaccard") >= F.lit(threshold))
            .select("file_a", "file_b", "jaccard"))


def shared_lines(lines: DataFrame, file: str = "file", line: str = "line") -> DataFrame:
    """``line, files, n``: lines found in two files or more, with their occurrences.

    Lines are compared exactly; blank ones (spaces and tabs only) are left out.  Counting
    per (line, file) first keeps a very common line to one row per file.
    """
    return (lines.filter(F.col(line).rlike(r"[^ \t]")).groupBy(line, file)
            .agg(F.count(F.lit(1)).alias("c")).groupBy(F.col(line).alias("line"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("c").alias("n")).filter("files > 1"))


def ranked_index(docs: DataFrame, ranks: DataFrame, stopwords: DataFrame, k: int = 10,
                 doc: str = "page", text: str = "text", rank: str = "rank",
                 unranked: float = 0.0) -> DataFrame:
    """``term, position, <doc>, rank``: for each ``word`` token the first ``k`` documents that
    hold it, by descending rank and then ascending name.

    Rows of ``docs`` with one name are one document.  ``ranks`` holds a rank for a name, others
    have rank ``unranked``.  Every task keeps ``k`` documents of a term before the shuffle, so
    none meets all documents of a common word.  The number of tasks follows the length of the
    texts, so that one sorts a limited number of terms.
    """
    rows = docs.groupBy(doc).agg(F.count(F.lit(1)).alias("__rows"),
                                 F.sum(F.length(text)).alias("__chars"))
    named, size = save_measured(
        rows.join(ranks.select(doc, F.col(rank).alias("rank")), doc, "left")
        .select(doc, F.coalesce("rank", F.lit(unranked)).alias("rank"), "__rows", "__chars"),
        "ranked-documents", chars=F.sum("__chars"))
    words = (size["chars"] or 0) // 6
    held = (look_up(spread(docs.select(doc, text), words, doc), named, doc)
            .select(doc, "rank", "__rows", F.explode(F.array_distinct(tokens(text, "word")))
                    .alias("term")))
    # Only documents of several rows can hold a term twice.
    single = held.filter("__rows = 1").drop("__rows")
    merged = held.filter("__rows > 1").drop("__rows").distinct()
    kept = single.unionByName(merged).join(
        F.broadcast(stopwords.select(F.col("word").alias("term"))), "term", "left_anti")
    order = Window.partitionBy("term").orderBy(F.col("rank").desc(), doc)
    return kept.withColumn("position", F.row_number().over(order)).filter(
        F.col("position") <= k).select("term", "position", doc, "rank")
