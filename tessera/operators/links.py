"""Wiki link graphs: adjacency lists from a dump, and PageRank update steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from tessera.functions.wiki import link_targets, page_body, page_name, page_title

def _empty_links():
    return F.array().cast(T.ArrayType(T.StringType()))


def page_links(dump: DataFrame, line: str = "line") -> DataFrame:
    """``page, links``: one row per dump line holding both a title and a body."""
    parsed = dump.select(page_title(line).alias("t"), page_body(line).alias("b"))
    return (parsed.filter(F.col("t").isNotNull() & F.col("b").isNotNull())
            .select(page_name("t").alias("page"), link_targets("b").alias("links")))


def link_occurrences(dump: DataFrame, line: str = "line") -> DataFrame:
    """``page, target``: one row per accepted link occurrence."""
    return page_links(dump, line).select("page", F.explode("links").alias("target"))


def build_link_graph(dump: DataFrame, line: str = "line") -> DataFrame:
    """``page, rank, links``: sorted targets per page name (lines of the same name
    merged, repeats and self-links kept) with a starting rank of 1.0."""
    merged = page_links(dump, line).groupBy("page").agg(
        F.array_sort(F.flatten(F.collect_list("links"))).alias("links"))
    return merged.select("page", F.lit(1.0).alias("rank"), "links")


def pagerank_step(graph: DataFrame, damping: float = 0.85) -> DataFrame:
    """One unnormalised update of ``page, rank, links`` rows.

    Every page with k > 0 links gives rank/k to each listed target, once per listing.
    The result has a row per page that has links or is a target: rank is
    (1 - d) + d * received, and links are the page's list (empty for targets that are
    not pages).  Pages with no links and no incoming link vanish.
    """
    linked = graph.filter(F.size("links") > 0)
    sums = (linked.select(F.explode("links").alias("page"),
                          (F.col("rank") / F.size("links")).alias("c"))
            .groupBy("page").agg(F.sum("c").alias("s")))
    lists = graph.select("page", "links")
    nodes = linked.select("page").unionByName(sums.select("page")).distinct()
    out = nodes.join(sums, "page", "left").join(lists, "page", "left")
    return out.select(
        "page",
        (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("rank"),
        F.coalesce("links", _empty_links()).alias("links"))


def graph_edges(graph: DataFrame) -> DataFrame:
    """``src, dst``: one edge per listed link of a link graph."""
    return graph.select(F.col("page").alias("src"), F.explode("links").alias("dst"))


def graph_nodes(graph: DataFrame) -> DataFrame:
    """``node``: pages that have links, and every link target."""
    linked = graph.filter(F.size("links") > 0).select(F.col("page").alias("node"))
    targets = graph_edges(graph).select(F.col("dst").alias("node"))
    return linked.unionByName(targets).distinct()


def listed_links(graph: DataFrame) -> DataFrame:
    """``node, links`` of every node, with an empty list for targets that are not pages."""
    return graph_nodes(graph).join(graph.select(F.col("page").alias("node"), "links"), "node",
                                   "left").select("node", F.coalesce("links", _empty_links())
                                                  .alias("links"))
