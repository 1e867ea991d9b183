"""Patent and citation jobs over ``patents`` and ``citations (citing, cited)``.

Citations are heavily skewed: one patent can be cited by a large share of all rows.
Jobs that look up both ends of a citation join the citing side first, then combine
rows per (cited, attribute) before joining the cited side, so a hot cited patent
reaches the second join as a handful of pre-counted rows instead of millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera import fs
from tessera.operators import bloom, graph, relational as rel
from tessera.operators.ordering import global_row_number, top_k
from tessera.session import work_path
from tessera.sources.tables import read_table
from tessera.sources.text import read_key_value, write_lines


def citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "citations")


def patents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patents")


# --- counts -------------------------------------------------------------------------------

CITATION_COUNT_SQL = "SELECT cited, count(*)::BIGINT AS n FROM citations GROUP BY cited"


def citation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each patent is cited (repeats and self-citations count)."""
    return graph.in_degree(citations(spark, data_dir), "cited", "n")


def citation_count_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Count citations of a citations table and write ``cited<TAB>n`` lines."""
    counts = graph.in_degree(spark.read.parquet(input_path), "cited", "n")
    write_lines(counts, output_path, ["cited", "n"])
    return counts


CITATION_HISTOGRAM_SQL = f"""
SELECT n, count(*)::BIGINT AS nodes FROM ({CITATION_COUNT_SQL}) GROUP BY n
"""


def citation_histogram_job(spark: SparkSession, counts_path: str) -> DataFrame:
    """How many patents have each citation count, read from citation_count's output."""
    kv = read_key_value(spark, counts_path)
    counts = kv.select(F.col("key").cast("bigint").alias("cited"),
                       F.col("value").cast("bigint").alias("n"))
    return graph.degree_histogram(counts, "n", "nodes")


def citation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run citation_count to a fresh folder, then histogram the counts written there."""
    out = work_path(spark, "citation-count")
    citation_count_job(spark, f"{data_dir.rstrip('/')}/citations.parquet", out)
    return citation_histogram_job(spark, out)


CITED_BY_LISTS_SQL = """
SELECT cited, list(citing ORDER BY citing) AS sources FROM citations GROUP BY cited
"""


def cited_by_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cited patent, the sorted citing patents, repeats kept."""
    return graph.reverse_adjacency(citations(spark, data_dir), "citing", "cited", "sources")


def cited_by_lists_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``cited<TAB>citing,citing,...`` lines."""
    lists = graph.reverse_adjacency(spark.read.parquet(input_path), "citing", "cited", "sources")
    write_lines(lists.select("cited", F.array_join(
        F.transform("sources", lambda s: s.cast("string")), ",").alias("sources")),
        output_path, ["cited", "sources"])
    return lists


TOP_CITED_PATENTS_SQL = f"""
SELECT cited, n, row_number() OVER (ORDER BY n DESC, cited)::INTEGER AS position
FROM ({CITATION_COUNT_SQL}) QUALIFY position <= 10
"""


def top_cited_patents(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most cited patents with their full citation counts."""
    counts = graph.in_degree(citations(spark, data_dir), "cited", "n")
    return top_k(counts, [F.col("n").desc(), F.col("cited").asc()], k, "position")


def top_cited_patents_job(spark: SparkSession, input_path: str, output_path: str,
                          k: int = 10) -> DataFrame:
    """Write ``cited<TAB>n`` lines in position order."""
    counts = graph.in_degree(spark.read.parquet(input_path), "cited", "n")
    top = top_k(counts, [F.col("n").desc(), F.col("cited").asc()], k, "position")
    write_lines(top.coalesce(1).orderBy("position"), output_path, ["cited", "n"])
    return top


PATENTS_BY_YEAR_SQL = "SELECT gyear, count(*)::BIGINT AS n FROM patents GROUP BY gyear"


def patents_by_year(spark: SparkSession, data_dir: str, field=1) -> DataFrame:
    """Patents per grant year (field 1 of the patent record)."""
    return rel.count_by(patents(spark, data_dir), field, "n")


PATENTS_BY_COUNTRY_SQL = "SELECT country, count(*)::BIGINT AS n FROM patents GROUP BY country"


def patents_by_country(spark: SparkSession, data_dir: str, field=4) -> DataFrame:
    """Patents per country code as stored (field 4 of the patent record)."""
    return rel.count_by(patents(spark, data_dir), field, "n")


AVERAGE_CLAIMS_BY_COUNTRY_SQL = """
SELECT country, count(claims)::BIGINT AS patents, avg(claims)::DOUBLE AS mean_claims
FROM patents WHERE claims IS NOT NULL GROUP BY country
"""


def average_claims_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean number of claims per country code (as stored), over patents that record
    their claims; sums and counts combine map-side before the shuffle."""
    pats = patents(spark, data_dir).filter(F.col("claims").isNotNull())
    return pats.groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("patents"),
        (F.sum("claims") / F.count(F.lit(1))).cast("double").alias("mean_claims"))


SORT_CITED_WITH_RANK_SQL = """
SELECT cited AS value, row_number() OVER (ORDER BY cited)::BIGINT AS rank FROM citations
"""


def cited_ranks(cits: DataFrame) -> DataFrame:
    """``value, rank``: every cited number ascending, numbered 1 to N.

    A scan-order id breaks ties, so the rows of one very common value are spread over
    several range partitions instead of landing in a single task.
    """
    values = cits.select(F.col("cited").alias("value"),
                         F.monotonically_increasing_id().alias("__tie"))
    ranked = global_row_number(values, ["value", "__tie"], name="rank")
    return ranked.select("value", "rank")


def sort_cited_with_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cited number ascending, numbered 1 to N; equal values take consecutive ranks."""
    return cited_ranks(citations(spark, data_dir))


def sort_cited_with_rank_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``rank<TAB>value`` lines in rank order for a citations table."""
    ranked = cited_ranks(spark.read.parquet(input_path))
    ordered = ranked.repartitionByRange("rank").sortWithinPartitions("rank")
    write_lines(ordered, output_path, ["rank", "value"])
    return ranked


# --- joins with patents ------------------------------------------------------------------

GRAND_CITATIONS_SQL = """
SELECT a.citing AS src, b.cited AS dst FROM citations a JOIN citations b ON a.cited = b.citing
"""


def grand_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patents cited by the patents a patent cites: one row per pair of citations."""
    return rel.two_hop(citations(spark, data_dir), "citing", "cited", ("src", "dst"))


def _both_ends(spark: SparkSession, data_dir: str, attribute: str, citing_filter=None):
    """Citations counted per (cited, citing patent's attribute), then the cited
    patent's attribute joined on; only citations with both ends in patents remain."""
    pats = patents(spark, data_dir).select("patent", attribute)
    first = pats.select(F.col("patent").alias("citing"), F.col(attribute).alias("a1"))
    if citing_filter is not None:
        first = first.filter(citing_filter(F.col("a1")))
    c1 = rel.look_up(citations(spark, data_dir), first, "citing")
    combined = c1.groupBy("cited", "a1").agg(F.count(F.lit(1)).alias("c"))
    second = pats.select(F.col("patent").alias("cited"), F.col(attribute).alias("a2"))
    return combined, second


CITATION_LAG_BY_YEAR_SQL = """
SELECT p1.gyear, count(*)::BIGINT AS citations, avg(p1.gyear - p2.gyear)::DOUBLE AS mean_lag
FROM citations c JOIN patents p1 ON c.citing = p1.patent JOIN patents p2 ON c.cited = p2.patent
GROUP BY p1.gyear
"""


def citation_lag_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per citing grant year: citations and mean years between the two grants."""
    combined, second = _both_ends(spark, data_dir, "gyear")
    both = rel.look_up(combined, second, "cited")
    return both.groupBy(F.col("a1").alias("gyear")).agg(
        F.sum("c").cast("bigint").alias("citations"),
        (F.sum(F.col("c") * (F.col("a1") - F.col("a2"))) / F.sum("c")).cast("double")
        .alias("mean_lag"))


CITATIONS_BY_COUNTRY_PAIR_SQL = """
SELECT p1.country AS citing_country, p2.country AS cited_country, count(*)::BIGINT AS n
FROM citations c JOIN patents p1 ON c.citing = p1.patent JOIN patents p2 ON c.cited = p2.patent
GROUP BY 1, 2
"""


def citations_by_country_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations between the countries of the citing and the cited patent."""
    combined, second = _both_ends(spark, data_dir, "country")
    both = rel.look_up(combined, second, "cited")
    return both.groupBy(F.col("a1").alias("citing_country"),
                        F.col("a2").alias("cited_country")).agg(
        F.sum("c").cast("bigint").alias("n"))


SELF_CITATIONS_BY_ASSIGNEE_SQL = """
SELECT p1.assignee, count(*)::BIGINT AS made,
       count(*) FILTER (WHERE p2.assignee = p1.assignee)::BIGINT AS own
FROM citations c JOIN patents p1 ON c.citing = p1.patent
LEFT JOIN patents p2 ON c.cited = p2.patent
WHERE p1.assignee IS NOT NULL GROUP BY 1
"""


def self_citations_by_assignee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assignee: citations its patents make, and how many cite its own patents."""
    combined, second = _both_ends(spark, data_dir, "assignee", lambda a: a.isNotNull())
    both = rel.look_up(combined, second, "cited", "left")
    return both.groupBy(F.col("a1").alias("assignee")).agg(
        F.sum("c").cast("bigint").alias("made"),
        F.sum(F.when(F.col("a2") == F.col("a1"), F.col("c")).otherwise(F.lit(0)))
        .cast("bigint").alias("own"))


def approx_distinct_cited_by_year(spark: SparkSession, data_dir: str,
                                  relative_error: float = 0.01) -> DataFrame:
    """Per citing grant year, an estimate of the distinct patents cited.

    HyperLogLog++ sketches are merged map-side, so no year's citations are gathered
    in one task; the default 1% standard error keeps estimates well inside 5%.
    """
    years = patents(spark, data_dir).select(F.col("patent").alias("citing"), "gyear")
    joined = citations(spark, data_dir).join(years, "citing")
    return joined.groupBy("gyear").agg(
        F.approx_count_distinct("cited", relative_error).cast("double").alias("distinct_cited"))


# --- graph structure -----------------------------------------------------------------------

CO_CITATION_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT citing, cited FROM citations)
SELECT a.cited AS p, b.cited AS q, count(*)::BIGINT AS n
FROM d a JOIN d b ON a.citing = b.citing AND a.cited < b.cited
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def co_citation_pairs(spark: SparkSession, data_dir: str, min_count: int = 3) -> DataFrame:
    """Pairs of patents cited together by at least 3 patents."""
    return graph.co_citation_pairs(citations(spark, data_dir), "citing", "cited", min_count)


def citation_components(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Weakly connected components of the citation graph, labelled by least number."""
    return graph.connected_components(citations(spark, data_dir), "citing", "cited",
                                      state_dir=state_dir)


def pagerank_sql(edges_sql: str, rounds: int, damping: float = 0.85) -> str:
    """Unnormalised PageRank as chained CTEs over an edge query with columns u, v."""
    parts = [f"e AS ({edges_sql})",
             "deg AS (SELECT u, count(*) AS d FROM e GROUP BY u)",
             "nodes AS (SELECT u AS node FROM e UNION SELECT v FROM e)",
             "r0 AS (SELECT node, 1.0::DOUBLE AS rank FROM nodes)"]
    for k in range(1, rounds + 1):
        parts.append(
            f"r{k} AS (SELECT n.node, {1 - damping} + {damping} * coalesce(s.s, 0) AS rank "
            f"FROM nodes n LEFT JOIN (SELECT e.v AS node, sum(r.rank / deg.d) AS s FROM e "
            f"JOIN deg ON e.u = deg.u JOIN r{k - 1} r ON r.node = e.u GROUP BY e.v) s "
            f"ON s.node = n.node)")
    return "WITH " + ",\n".join(parts)


CITATION_PAGERANK_SQL = pagerank_sql("SELECT citing AS u, cited AS v FROM citations", 10) + \
    "\nSELECT node AS patent, rank::DOUBLE AS rank FROM r10"


def citation_pagerank(spark: SparkSession, data_dir: str, iterations: int = 10,
                      state_dir: str | None = None) -> DataFrame:
    """Ten rounds of unnormalised PageRank over citations, damping 0.85."""
    ranks = graph.pagerank(citations(spark, data_dir), "citing", "cited",
                           iterations=iterations, damping=0.85, state_dir=state_dir)
    return ranks.select(F.col("node").alias("patent"), "rank")


# --- membership filters -----------------------------------------------------------------------

BLOOM_BITS = 150_000
BLOOM_HASHES = 2


def _category_keys(spark: SparkSession, data_dir: str, category: int = 1) -> DataFrame:
    return patents(spark, data_dir).filter(F.col("cat") == category).select("patent")


def category_filter(spark: SparkSession, data_dir: str, path: str | None = None) -> bloom.BloomFilter:
    """The saved filter of category-1 patent numbers at ``path``, built and saved
    first when no filter is there yet."""
    path = path or work_path(spark, "category-bloom")
    if not fs.exists(spark, f"{path}/params.json"):
        bloom.save_bloom(bloom.build_bloom(_category_keys(spark, data_dir), "patent",
                                           BLOOM_BITS, BLOOM_HASHES), path, BLOOM_BITS, BLOOM_HASHES)
    return bloom.load_bloom(spark, path)


def build_bloom_filter(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """A 150,000-bit, two-hash filter of category-1 patent numbers, saved and read back.

    Returns the saved bit table (``word, bits``); ``bloom.merge_blooms`` ORs filters
    built over different inputs.
    """
    path = path or work_path(spark, "category-bloom")
    category_filter(spark, data_dir, path)
    return spark.read.parquet(f"{path}/bits")


BLOOM_SEMI_JOIN_CITATIONS_SQL = """
SELECT citing, cited FROM citations WHERE cited IN (SELECT patent FROM patents WHERE cat = 1)
"""


def bloom_semi_join_citations(spark: SparkSession, data_dir: str,
                              filter_path: str | None = None) -> DataFrame:
    """Citations of category-1 patents: a saved filter prunes rows on each task, then
    an exact semi-join removes the false matches."""
    f = category_filter(spark, data_dir, filter_path)
    keys = _category_keys(spark, data_dir)
    pruned = bloom.bloom_prefilter(citations(spark, data_dir), "cited", f)
    return pruned.join(keys.select(F.col("patent").alias("cited")), "cited", "left_semi") \
        .select("citing", "cited")


def bloom_filter_false_positive_rate(spark: SparkSession, data_dir: str,
                                     filter_path: str | None = None) -> DataFrame:
    """How many non-member cited numbers pass a filter of category-1 patents."""
    f = category_filter(spark, data_dir, filter_path)
    # One row per number, combined before the shuffle, however often a patent is cited.
    numbers = (_category_keys(spark, data_dir).select("patent", F.lit(True).alias("member"))
               .unionByName(citations(spark, data_dir).select(
                   F.col("cited").alias("patent"), F.lit(False).alias("member")))
               .groupBy("patent").agg(F.max("member").alias("member"),
                                      F.min("member").alias("only_member")))
    probe = ~F.col("only_member") & (~F.col("member") | F.col("patent").isNull())
    stats = numbers.agg(
        F.count_if("member").alias("members"), F.count_if(probe).alias("probes"),
        F.count_if(probe & bloom.might_contain(f, numbers, "patent")).alias("passed"))
    return stats.select("members", "probes", "passed",
                        F.when(F.col("probes") > 0, F.col("passed") / F.col("probes"))
                        .otherwise(F.lit(0.0)).cast("double").alias("rate"))
