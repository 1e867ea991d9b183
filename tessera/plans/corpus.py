"""Corpus jobs over ``text_files (file_name, content)``: counts, indexes, pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import text as ops
from tessera.sources.tables import read_table
from tessera.sources.text import read_whole_files, write_lines
from tessera.stopwords import stopwords_frame

# The stop words the word-term jobs drop.
STOP_WORDS_SQL = "('the', 'a', 'of', 'and', 'to', 'in', 'is', 'it')"


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, content`` from a text_files Parquet table, or from a folder of
    text files read one whole record per file."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("file_name", "content")
    files = read_whole_files(spark, path, recursive=True)
    return files.select(F.col("file").alias("file_name"), F.col("text").alias("content"))


# --- word counts --------------------------------------------------------------------

WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(content, '[^ \t\n\r\f]+')) AS word FROM text_files)
GROUP BY word
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated token over the whole corpus."""
    return ops.word_count(_corpus(spark, data_dir), "content")


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count the tokens of a corpus (table or folder) and write ``word<TAB>n`` lines."""
    counts = ops.word_count(read_corpus(spark, input_path), "content")
    write_lines(counts, output_path, ["word", "n"])
    return counts


WORD_FREQUENCY_RANKING_SQL = WORD_COUNT_SQL.join([
    "SELECT n, word, row_number() OVER (ORDER BY n DESC, word ASC)::BIGINT AS position FROM (",
    ")"])


def word_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word with its count, most frequent first, with its 1-based position."""
    return ops.word_frequency_ranking(_corpus(spark, data_dir), "content")


def word_frequency_ranking_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Rank a text_files table's words and write ``n<TAB>word`` lines in position order."""
    ranked = ops.word_frequency_ranking(read_corpus(spark, input_path), "content")
    ordered = ranked.repartitionByRange("position").sortWithinPartitions("position")
    write_lines(ordered, output_path, ["n", "word"])
    return ranked


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all corpus tokens, with their counts."""
    return ops.frequent_words(_corpus(spark, data_dir), "content", 0.001)


# --- lines --------------------------------------------------------------------------

DEDUP_LINES_SQL = r"""
WITH parts AS (SELECT string_split_regex(content, '\r\n|\r|\n') AS l FROM text_files)
SELECT DISTINCT line FROM (
  SELECT unnest(CASE WHEN l[len(l)] = '' THEN l[1:len(l) - 1] ELSE l END) AS line FROM parts)
"""


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line of the corpus once, whichever file it came from."""
    return ops.distinct_lines(_corpus(spark, data_dir), "content")


def dedup_lines_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write one line per distinct corpus line to a text folder."""
    out = ops.distinct_lines(read_corpus(spark, input_path), "content")
    out.write.mode("errorifexists").text(output_path)
    return out


# --- inverted indexes ---------------------------------------------------------------

# Lines with their byte offsets, per file: shared by the offset-based SQL below.
LINES_WITH_OFFSETS_CTE = r"""
p AS (SELECT file_name, string_split_regex(content, '\r\n|\r|\n') AS l,
             regexp_extract_all(content, '\r\n|\r|\n') AS t FROM text_files),
x AS (SELECT file_name, l, t, unnest(generate_series(1, len(l))) AS k FROM p),
y AS (SELECT file_name, k, len(l) AS nl, l[k] AS line,
             coalesce(sum(strlen(l[k]) + coalesce(strlen(t[k]), 0)) OVER (
               PARTITION BY file_name ORDER BY k
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS off
      FROM x),
lines AS (SELECT file_name, off, line FROM y WHERE NOT (k = nl AND line = ''))
"""

POSITIONAL_INVERTED_INDEX_SQL = "WITH" + LINES_WITH_OFFSETS_CTE + r""",
tok AS (SELECT file_name, off, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines)
SELECT word, list({'file': file_name, 'offset': off} ORDER BY file_name, off) AS postings
FROM tok GROUP BY word
"""


def positional_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each whitespace token, every (file, line byte offset) where it occurs."""
    corpus = _corpus(spark, data_dir)
    return ops.positional_index(ops.lines_of(corpus, "file_name", "content"))


def positional_inverted_index_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``word<TAB>file@offset;file@offset...`` lines."""
    index = ops.positional_index(ops.lines_of(read_corpus(spark, input_path), "file_name", "content"))
    packed = index.select("word", F.array_join(F.transform(
        "postings", lambda p: F.concat_ws("@", p["file"], p["offset"].cast("string"))), ";")
        .alias("postings"))
    write_lines(packed, output_path, ["word", "postings"])
    return index


POSITIONAL_POSTINGS_SQL = "WITH" + LINES_WITH_OFFSETS_CTE + r""",
tok AS (SELECT file_name, off, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines)
SELECT word, file_name AS file, off AS "offset" FROM tok
"""


def positional_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positional index in flat form: one (word, file, line offset) row per token
    occurrence, so that no word, however common, becomes one huge row."""
    corpus = _corpus(spark, data_dir)
    return ops.positional_postings(ops.lines_of(corpus, "file_name", "content"))


TERM_FREQUENCY_INDEX_SQL = r"""
WITH t AS (SELECT file_name, unnest(regexp_extract_all(lower(content), '[a-z0-9_]+')) AS term
           FROM text_files),
tf AS (SELECT term, file_name AS file, count(*)::BIGINT AS tf FROM t
       WHERE term NOT IN """ + STOP_WORDS_SQL + r""" GROUP BY term, file_name)
SELECT term, list({'file': file, 'tf': tf} ORDER BY file) AS postings, sum(tf)::BIGINT AS total
FROM tf GROUP BY term
"""


def term_frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word terms with per-file counts and corpus totals, minus stop words."""
    return ops.term_frequency_index(_corpus(spark, data_dir), "file_name", "content",
                                    stopwords_frame(spark))


def term_frequency_index_job(spark: SparkSession, input_path: str, output_path: str,
                             stopwords_path: str | None = None) -> DataFrame:
    """Write ``term<TAB>file:tf;...<TAB>total`` lines, reading stop words from a file."""
    index = ops.term_frequency_index(read_corpus(spark, input_path), "file_name", "content",
                                     stopwords_frame(spark, stopwords_path))
    packed = index.select("term", F.array_join(F.transform(
        "postings", lambda p: F.concat_ws(":", p["file"], p["tf"].cast("string"))), ";")
        .alias("postings"), "total")
    write_lines(packed, output_path, ["term", "postings", "total"])
    return index


REMOVE_STOPWORDS_SQL = r"""
WITH t AS (SELECT file_name,
                  unnest(regexp_extract_all(lower(content), '[a-z0-9_]+')) AS word,
                  unnest(generate_series(0, len(regexp_extract_all(lower(content), '[a-z0-9_]+')) - 1)) AS pos
           FROM text_files)
SELECT file_name, pos::BIGINT AS pos, word FROM t WHERE word NOT IN """ + STOP_WORDS_SQL


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's lower-cased word tokens with their positions, minus the stop words."""
    toks = ops.tokenize(_corpus(spark, data_dir), "content", "word", keep=("file_name",))
    return ops.remove_stopwords(toks, stopwords_frame(spark), "word") \
        .select("file_name", "pos", "word")


# --- co-occurrence ------------------------------------------------------------------

#: The widest window that the co-occurrence jobs use; wider ones are narrowed to it.
MAX_WINDOW = 20


def cooccurrence_sql(window: int) -> str:
    """Pairs of letter-only tokens 1..window-1 apart, counted per unordered pair."""
    arms = "\nUNION ALL\n".join(
        f"SELECT a.w AS x, b.w AS y FROM t a JOIN t b "
        f"ON a.file_name = b.file_name AND b.i = a.i + {d}" for d in range(1, window))
    return (r"""
WITH t AS (SELECT file_name,
                  unnest(regexp_extract_all(content, '[a-zA-Z]+')) AS w,
                  unnest(generate_series(1, len(regexp_extract_all(content, '[a-zA-Z]+')))) AS i
           FROM text_files),
pairs AS (""" + arms + """)
SELECT least(x, y) AS word_a, greatest(x, y) AS word_b, count(*)::BIGINT AS n
FROM pairs GROUP BY 1, 2
""")


WORD_COOCCURRENCE_SQL = cooccurrence_sql(2)
WORD_COOCCURRENCE_WINDOW5_SQL = cooccurrence_sql(5)


def word_cooccurrence(spark: SparkSession, data_dir: str, window: int = 2) -> DataFrame:
    """Unordered pairs of adjacent letter-only words within each file (one row per
    whole file in text_files)."""
    return ops.cooccurrence(_corpus(spark, data_dir), "content", min(window, MAX_WINDOW))


def word_cooccurrence_job(spark: SparkSession, input_folder: str, output_path: str,
                          window: int = 2) -> DataFrame:
    """Read a folder of text files, one whole record per file, and write
    ``word_a,word_b<TAB>n`` lines; the window is capped at 20."""
    pairs = ops.cooccurrence(read_corpus(spark, input_folder), "content",
                             min(window, MAX_WINDOW))
    write_lines(pairs.select(F.concat_ws(",", "word_a", "word_b").alias("pair"), "n"),
                output_path, ["pair", "n"])
    return pairs


def word_cooccurrence_window5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of letter-only words at most 4 positions apart within each file."""
    return word_cooccurrence(spark, data_dir, 5)


# --- document statistics ------------------------------------------------------------

TFIDF_TOP_TERMS_SQL = r"""
WITH t AS (SELECT file_name, unnest(regexp_extract_all(lower(content), '[a-z0-9_]+')) AS term
           FROM text_files),
tf AS (SELECT file_name, term, count(*) AS tf FROM t
       WHERE term NOT IN """ + STOP_WORDS_SQL + r""" GROUP BY 1, 2),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n AS (SELECT count(DISTINCT file_name) AS n FROM tf),
s AS (SELECT file_name, tf.term, tf.tf * ln(n.n / df.df) AS score
      FROM tf JOIN df ON tf.term = df.term, n),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, term ASC) AS position FROM s)
SELECT file_name, position::INTEGER AS position, term, score FROM r WHERE position <= 5
"""


def tfidf_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest tf-idf terms of each file."""
    return ops.tfidf_top_terms(_corpus(spark, data_dir), "file_name", "content",
                               stopwords_frame(spark), 5)


NEAR_DUPLICATE_FILES_SQL = r"""
WITH t AS (SELECT file_name, regexp_extract_all(lower(content), '[a-z0-9_]+') AS w FROM text_files),
s AS (SELECT DISTINCT file_name, array_to_string(w[i:i + 4], ' ') AS sh
      FROM (SELECT file_name, w, unnest(generate_series(1, len(w) - 4)) AS i FROM t)),
sz AS (SELECT file_name, count(*) AS size FROM s GROUP BY 1),
sh AS (SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared
       FROM s a JOIN s b ON a.sh = b.sh AND a.file_name < b.file_name GROUP BY 1, 2)
SELECT file_a, file_b, shared / (za.size + zb.size - shared) AS jaccard
FROM sh JOIN sz za ON za.file_name = file_a JOIN sz zb ON zb.file_name = file_b
WHERE shared / (za.size + zb.size - shared) >= 0.9
"""


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of files whose word 5-shingle sets have a Jaccard index of 0.9 or more."""
    return ops.near_duplicates(_corpus(spark, data_dir), "file_name", "content", 0.9, 5)
