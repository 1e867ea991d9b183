"""Wiki jobs over ``wiki_dump (line)``: link graph, PageRank and link statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera import fs
from tessera.functions.wiki import (BODY_ESCAPED, BODY_PLAIN, LINK_CANDIDATE, MAX_LINK_LENGTH,
                                    REJECTED_FIRST, TITLE_ESCAPED, TITLE_PLAIN)
from tessera.operators import graph, links
from tessera.functions.wiki import page_body, page_name, page_title
from tessera.operators.ordering import rank_report
from tessera.operators.text import ranked_index
from tessera.persist import cut_lineage
from tessera.plans.patents import pagerank_sql
from tessera.session import work_path
from tessera.stopwords import stopwords_frame
from tessera.sources.tables import read_table
from tessera.sources.text import write_lines, write_text


def dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_dump")


def _pick(plain: str, escaped: str) -> str:
    return (f"CASE WHEN regexp_matches(line, '{plain}') THEN regexp_extract(line, '{plain}', 1) "
            f"WHEN regexp_matches(line, '{escaped}') THEN regexp_extract(line, '{escaped}', 1) END")


_S = "CASE WHEN starts_with(m, '[[') THEN 2 ELSE 1 END"
_FIRST_SQL = REJECTED_FIRST.replace("'", "''")
# Pages and their accepted link targets, in DuckDB SQL.
WIKI_LINKS_CTE = f"""
parsed AS (SELECT {_pick(TITLE_PLAIN, TITLE_ESCAPED)} AS t, {_pick(BODY_PLAIN, BODY_ESCAPED)} AS b
           FROM wiki_dump),
pages AS (SELECT regexp_replace(t, '[,\\s]', '_', 'g') AS page,
                 list_filter(list_transform(
                   list_filter(regexp_extract_all(b, '{LINK_CANDIDATE}'),
                     lambda m: length(m) >= {_S} + 2 AND length(m) <= {MAX_LINK_LENGTH}
                          AND NOT contains('{_FIRST_SQL}', substr(m, {_S} + 1, 1))
                          AND NOT regexp_matches(m, '[:,&]')),
                   lambda m: regexp_replace(regexp_extract(substr(m, {_S} + 1), '^[^\\]|#]*', 0), '\\s', '_', 'g')),
                   lambda x: x <> '') AS links
          FROM parsed WHERE t IS NOT NULL AND b IS NOT NULL),
occ AS (SELECT page, unnest(links) AS target FROM pages)
"""

BUILD_LINK_GRAPH_SQL = "WITH" + WIKI_LINKS_CTE + """
SELECT page, 1.0::DOUBLE AS rank, list_sort(flatten(list(links))) AS links FROM pages GROUP BY page
"""


def build_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page adjacency lists with a starting rank of 1.0."""
    return links.build_link_graph(dump(spark, data_dir))


def write_graph(graph_df: DataFrame, path: str) -> None:
    """Write ``page<TAB>rank<TAB>comma-joined links`` lines."""
    write_lines(graph_df.select("page", "rank", F.array_join("links", ",").alias("links")),
                path, ["page", "rank", "links"])


def build_link_graph_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Build the link graph of a dump and write it as round 0."""
    g = links.build_link_graph(spark.read.parquet(input_path))
    write_graph(g, output_path)
    return g


PAGERANK_STEP_SQL = "WITH" + WIKI_LINKS_CTE + """,
g AS (SELECT page, list_sort(flatten(list(links))) AS links FROM pages GROUP BY page),
s AS (SELECT unnest(links) AS page, 1.0 / len(links) AS c FROM g WHERE len(links) > 0),
sums AS (SELECT page, sum(c) AS s FROM s GROUP BY page),
nodes AS (SELECT page FROM g WHERE len(links) > 0 UNION SELECT page FROM sums)
SELECT n.page, (0.15 + 0.85 * coalesce(sums.s, 0))::DOUBLE AS rank,
       coalesce(g.links, []::VARCHAR[]) AS links
FROM nodes n LEFT JOIN sums ON sums.page = n.page LEFT JOIN g ON g.page = n.page
"""


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One PageRank update of the link graph at rank 1.0."""
    return links.pagerank_step(links.build_link_graph(dump(spark, data_dir)), 0.85)


def _wiki_ranks(spark: SparkSession, dump_df: DataFrame, iterations: int, tolerance=None,
                state_dir: str | None = None, write_round0: bool = False,
                save_links: bool = False, rounds_per_save: int = 1) -> DataFrame:
    # The graph feeds the edges, the nodes and every saved round: parse the dump once.
    g = cut_lineage(links.build_link_graph(dump_df), "wiki-graph")
    state_dir = state_dir or work_path(spark, "wiki-pagerank")
    round0 = f"{state_dir}/graph-round-0"
    if write_round0 and not fs.succeeded(spark, round0):
        write_graph(g, round0)
    ranks = graph.pagerank(links.graph_edges(g), "src", "dst", iterations=iterations,
                           damping=0.85, nodes=links.graph_nodes(g), state_dir=state_dir,
                           tolerance=tolerance,
                           payload=links.listed_links(g) if save_links else None,
                           rounds_per_save=rounds_per_save, saved_as="page")
    return ranks.select(F.col("node").alias("page"), "rank")


def _wiki_pagerank_sql(rounds: int) -> str:
    body = pagerank_sql("SELECT u, v FROM edges", rounds)[len("WITH "):]
    return ("WITH" + WIKI_LINKS_CTE + ",\nedges AS (SELECT page AS u, target AS v FROM occ),\n" + body)


WIKI_PAGERANK_SQL = _wiki_pagerank_sql(10) + """
SELECT node AS page, rank::DOUBLE AS rank,
       row_number() OVER (ORDER BY rank DESC, node ASC)::BIGINT AS position FROM r10
"""


def ranked_pages(spark: SparkSession, dump_df: DataFrame, state_dir: str | None = None,
                 report_path: str | None = None) -> DataFrame:
    """Ten resumable PageRank rounds over a dump's link graph, reported by rank.

    The link graph is written as round 0 and every round's page, rank and links go
    to their own folder under ``state_dir``; a run stopped part-way resumes from the
    last finished round.  The ``rank<TAB>page`` report is written in position order.
    """
    state_dir = state_dir or work_path(spark, "wiki-pagerank")
    report_path = report_path or f"{state_dir}/report"
    ranks = _wiki_ranks(spark, dump_df, 10, state_dir=state_dir, write_round0=True,
                        save_links=True)
    ranked = rank_report(ranks, "rank", "page", "position")
    if not fs.succeeded(spark, report_path):
        ordered = ranked.repartitionByRange("position").sortWithinPartitions("position")
        write_lines(ordered, report_path, ["rank", "page"])
    return ranked.select("page", "rank", "position")


def wiki_pagerank(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                  report_path: str | None = None) -> DataFrame:
    """Ten PageRank rounds over the wiki_dump link graph, reported by descending rank."""
    return ranked_pages(spark, dump(spark, data_dir), state_dir, report_path)


def wiki_pagerank_job(spark: SparkSession, input_path: str, state_dir: str,
                      report_path: str) -> DataFrame:
    """Resumable ten-round PageRank of a dump table, writing rounds and the report."""
    return ranked_pages(spark, spark.read.parquet(input_path), state_dir, report_path)


def wiki_pagerank_converged(spark: SparkSession, data_dir: str, tolerance: float = 1e-9,
                            max_rounds: int = 200, state_dir: str | None = None) -> DataFrame:
    """PageRank repeated until no rank changes by more than ``tolerance``.

    Rounds run five to a job and every fifth round is saved and checked, so the run
    may go up to four rounds past the first quiet round; extra rounds only move the
    ranks closer to the fixed point.
    """
    return _wiki_ranks(spark, dump(spark, data_dir), max_rounds, tolerance=tolerance,
                       state_dir=state_dir, rounds_per_save=5)


WIKI_INBOUND_LINKS_SQL = "WITH" + WIKI_LINKS_CTE + """
SELECT target, count(*)::BIGINT AS n, count(DISTINCT page)::BIGINT AS pages FROM occ GROUP BY target
"""


def wiki_inbound_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted link occurrences and distinct linking pages per target."""
    occ = links.link_occurrences(dump(spark, data_dir))
    per_page = occ.groupBy("target", "page").agg(F.count(F.lit(1)).alias("c"))
    return per_page.groupBy("target").agg(F.sum("c").cast("bigint").alias("n"),
                                          F.count(F.lit(1)).cast("bigint").alias("pages"))


WIKI_MISSING_TARGETS_SQL = "WITH" + WIKI_LINKS_CTE + """
SELECT target, count(*)::BIGINT AS n FROM occ
WHERE target NOT IN (SELECT page FROM pages) GROUP BY target
"""


def wiki_missing_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets that name no page of the dump, with their occurrence counts."""
    d = dump(spark, data_dir)
    counts = links.link_occurrences(d).groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    names = links.page_links(d).select(F.col("page").alias("target")).distinct()
    return counts.join(names, "target", "left_anti")


WIKI_RANKED_INDEX_SQL = _wiki_pagerank_sql(10) + """,
held AS (SELECT DISTINCT regexp_replace(t, '[,\\s]', '_', 'g') AS page,
                unnest(regexp_extract_all(lower(b), '[a-z0-9_]+')) AS term
         FROM parsed WHERE t IS NOT NULL AND b IS NOT NULL),
ranked AS (SELECT term, page, round(coalesce(r10.rank, 0.15), 6)::DOUBLE AS rank
           FROM held LEFT JOIN r10 ON r10.node = held.page
           WHERE term NOT IN ('the', 'a', 'of', 'and', 'to', 'in', 'is', 'it'))
SELECT term, row_number() OVER (PARTITION BY term ORDER BY rank DESC, page)::INT AS position,
       page, rank
FROM ranked QUALIFY position <= 10
"""


def ranked_term_pages(spark: SparkSession, dump_df: DataFrame, k: int = 10) -> DataFrame:
    """For each term of the pages' bodies, the ``k`` pages with the highest PageRank."""
    bodies = dump_df.select(page_title("line").alias("t"), page_body("line").alias("text")).filter(
        "t IS NOT NULL AND text IS NOT NULL").select(page_name("t").alias("page"), "text")
    ranks = _wiki_ranks(spark, dump_df, 10, rounds_per_save=5)
    return ranked_index(bodies, ranks.select("page", F.round("rank", 6).alias("rank")),
                        stopwords_frame(spark), k, unranked=0.15)


def wiki_ranked_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A search index over the wiki with the ten highest-ranked pages of each term."""
    return ranked_term_pages(spark, dump(spark, data_dir))


def wiki_ranked_index_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Index a dump given as text, one page a line; writes ``term<TAB>position,page,rank``."""
    lines = spark.read.text(input_path).withColumnRenamed("value", "line")
    write_text(ranked_term_pages(spark, lines), output_path, "term", ["position", "page", "rank"])
