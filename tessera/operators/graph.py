"""Graph operators over edge DataFrames: degrees, adjacency, co-citation,
connected components and PageRank.

Iterative operators keep their state on shared storage: every finished round is
written to ``<state_dir>/round=NNNNN`` and a restarted run resumes from the last
round whose write committed.  Reading each round back also keeps the query plan
from growing with the number of rounds.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from tessera import fs
from tessera.operators.relational import look_up, spread
from tessera.persist import cut_lineage
from tessera.session import work_path

_ROUND = re.compile(r"^round=(\d+)\.[0-9a-f]+$")


# --- state folders ---------------------------------------------------------------------
#
# Each write of a round goes to a new folder ``round=NNNNN.<attempt>``; a round is
# finished when one of its attempts committed (``_SUCCESS``).  An interrupted attempt
# is left in place and never read, so no earlier output is ever deleted.

def _committed_rounds(spark: SparkSession, state_dir: str) -> dict[int, str]:
    done = {}
    for name in fs.list_children(spark, state_dir):
        m = _ROUND.match(name)
        path = f"{state_dir.rstrip('/')}/{name}"
        if m and fs.succeeded(spark, path):
            done.setdefault(int(m.group(1)), path)
    return done


def last_round(spark: SparkSession, state_dir: str) -> int | None:
    """The highest round number with a committed write, or None."""
    done = _committed_rounds(spark, state_dir)
    return max(done) if done else None


def round_path(spark: SparkSession, state_dir: str, k: int) -> str:
    """The folder of a round's committed write."""
    return _committed_rounds(spark, state_dir)[k]


def read_round(spark: SparkSession, state_dir: str, k: int) -> DataFrame:
    return spark.read.parquet(round_path(spark, state_dir, k))


def save_round(df: DataFrame, state_dir: str, k: int) -> DataFrame:
    path = f"{state_dir.rstrip('/')}/round={k:05d}.{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- degrees and adjacency ---------------------------------------------------------------

def in_degree(edges: DataFrame, dst: str = "dst", name: str = "n") -> DataFrame:
    """``dst, n``: edges into each node; repeated edges count, uncited nodes are absent."""
    return edges.groupBy(dst).agg(F.count(F.lit(1)).alias(name))


def degree_histogram(counts: DataFrame, n: str = "n", name: str = "nodes") -> DataFrame:
    """``n, nodes``: how many nodes have each degree."""
    return counts.groupBy(n).agg(F.count(F.lit(1)).alias(name))


def reverse_adjacency(edges: DataFrame, src: str = "src", dst: str = "dst",
                      name: str = "sources") -> DataFrame:
    """``dst, sources``: the sorted sources of every edge into each node, repeats kept.

    One row per node by definition, so a node with very many in-edges is one large
    row; the edge table itself is the flat form of the same data.
    """
    return edges.groupBy(dst).agg(F.array_sort(F.collect_list(src)).alias(name))


def co_citation_pairs(edges: DataFrame, src: str = "src", dst: str = "dst",
                      min_count: int = 3, hot_degree: int = 256) -> DataFrame:
    """``p, q, n``: pairs of targets p < q with at least ``min_count`` common sources.

    Edges are made distinct, and targets with fewer than ``min_count`` distinct
    sources are dropped first.  Pairing every target of one source with every other
    is quadratic in that source's out-degree, so sources are split by degree:

    * pairs are enumerated only from sources with at most ``hot_degree`` targets.  Each
      target goes with the list of its source's more often cited ones to the task that
      counts its pairs, so lists are shuffled instead of pairs, and a target with very
      many sources is in many lists but has few of its own;
    * pairs that cannot reach ``min_count`` even with all hot sources go at once;
    * the hot sources' share of each other pair is looked up by joining the pair with
      the hot edges of p and then of q, without enumerating the hot lists;
    * pairs with no ordinary co-citer need ``min_count`` hot co-citers, so they are
      enumerated only when there are that many hot sources, and only among targets
      cited by at least ``min_count`` of them.
    """
    distinct = edges.select(F.col(src).alias("s"), F.col(dst).alias("t")).distinct()
    popular = (distinct.groupBy("t").agg(F.count(F.lit(1)).alias("c"))
               .filter(F.col("c") >= min_count))
    # Read by the degree count, both splits and the pair joins: materialise once.
    kept = cut_lineage(distinct.join(popular, "t"), "co-citation-edges")
    degrees = kept.groupBy("s").agg(F.count(F.lit(1)).alias("d"))
    hot_sources = degrees.filter(F.col("d") > hot_degree).select("s")
    hot = kept.join(hot_sources, "s", "left_semi")
    of_hot = hot.groupBy("t").agg(F.count(F.lit(1)).alias("h"))
    small = kept.join(hot_sources, "s", "left_anti").join(of_hot, "t", "left").select(
        "s", F.struct("c", "t", F.coalesce("h", F.lit(0)).alias("h")).alias("target"))

    def pairs_of(e: DataFrame) -> DataFrame:
        a = e.select("s", F.col("t").alias("p"))
        b = e.select("s", F.col("t").alias("q"))
        return (a.join(b, "s").filter(F.col("p") < F.col("q"))
                .groupBy("p", "q").agg(F.count(F.lit(1)).alias("c")))

    lists = small.groupBy("s").agg(F.array_sort(F.collect_list("target")).alias("targets"))
    owned = lists.select(F.inline(F.transform("targets", lambda x, i: F.struct(
        x["t"].alias("p"), x["h"].alias("h"),
        F.slice(F.col("targets.t"), i + 2, F.size("targets")).alias("others"))))).filter(
            F.size("others") > 0)
    pairs = degrees.filter(F.col("d") <= hot_degree).agg(
        F.sum(F.expr("d * (d - 1) div 2"))).first()[0] or 0
    ordinary = cut_lineage(
        spread(owned, pairs, "p", rows_per_task=4_000_000)
        .select("p", "h", F.explode("others").alias("q"))
        .groupBy("p", "h", "q").agg(F.count(F.lit(1)).alias("c"))
        .filter(F.col("c") + F.col("h") >= min_count)
        .select(F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q"), "c"),
        "co-citation-pairs")
    hp = hot.select(F.col("s").alias("h"), F.col("t").alias("p"))
    hq = hot.select(F.col("s").alias("h"), F.col("t").alias("q"))
    hot_share = (ordinary.select("p", "q").join(hp, "p").join(hq, ["h", "q"])
                 .groupBy("p", "q").agg(F.count(F.lit(1)).alias("ch")))
    result = (ordinary.join(hot_share, ["p", "q"], "left")
              .select("p", "q", (F.col("c") + F.coalesce("ch", F.lit(0))).alias("n")))
    if hot_sources.count() >= min_count:
        widely = (hot.groupBy("t").agg(F.count(F.lit(1)).alias("c"))
                  .filter(F.col("c") >= min_count).select("t"))
        hot_only = (pairs_of(hot.join(widely, "t", "left_semi"))
                    .join(ordinary.select("p", "q"), ["p", "q"], "left_anti")
                    .select("p", "q", F.col("c").alias("n")))
        result = result.unionByName(hot_only)
    return result.filter(F.col("n") >= min_count).select("p", "q", F.col("n").cast("bigint"))


# --- connected components -----------------------------------------------------------------

def _normalise(df: DataFrame, a: str, b: str, rows: int) -> DataFrame:
    """Undirected edges as distinct (hi, lo) with hi > lo, out of about ``rows`` edges."""
    out = (df.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
           .filter(F.col("hi") != F.col("lo")))
    return spread(out, rows, "hi", "lo").distinct()


def _lowest(e: DataFrame) -> DataFrame:
    """``hi, m``: each node's least neighbour among those below it."""
    return e.groupBy("hi").agg(F.min("lo").alias("m"))


def _large_star(e: DataFrame, rows: int) -> DataFrame:
    """Link every node above ``lo`` to the least of ``lo`` and its neighbours.

    Repeated edges do not change the small-star step that follows, which removes them.
    """
    mins = _lowest(spread(e, rows, "hi")).withColumnRenamed("hi", "lo")
    return look_up(e, mins, "lo", "left").select("hi", F.coalesce("m", "lo").alias("lo"))


def _small_star(e: DataFrame, rows: int) -> DataFrame:
    e = spread(e, rows, "hi")  # shuffled once for both uses
    mins = _lowest(e)
    leaves = look_up(e, mins, "hi").select(F.col("lo").alias("v"), "m")
    centre = mins.select(F.col("hi").alias("v"), "m")
    return _normalise(leaves.unionByName(centre), "v", "m", rows)


def _is_star_forest(e: DataFrame, rows: int) -> bool:
    """Every hi has exactly one lo, and no lo is itself a hi (one Spark job)."""
    tops = spread(e, rows, "hi").groupBy("hi").agg(F.count(F.lit(1)).alias("c"))
    chained = e.select(F.col("lo").alias("hi")).join(
        tops.select("hi").hint("shuffle_hash"), "hi", "left_semi")
    return tops.filter(F.col("c") > 1).select("hi").unionByName(chained).limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         state_dir: str | None = None) -> DataFrame:
    """``node, component``: weakly connected components labelled by their least node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (SoCC 2014), which turn every component into
    a star around its least node in O(log^2 n) rounds.  Each round's edge set is saved
    under ``state_dir`` so that a stopped run resumes from the last finished round.

    No step sorts the edges of a node, and the number of tasks follows the number of edges.
    """
    spark = edges.sparkSession
    state_dir = state_dir or work_path(spark, "components")
    rows = edges.count()
    nodes = spread(edges.select(F.explode(F.array(src, dst)).alias("node")), 2 * rows,
                   "node").distinct()
    start = last_round(spark, state_dir)
    if start is None:
        e = save_round(_normalise(edges, src, dst, rows), state_dir, 0)
        start = 0
    else:
        e = read_round(spark, state_dir, start)
    k = start
    while not _is_star_forest(e, rows):
        k += 1
        e = save_round(_small_star(_large_star(e, rows), rows), state_dir, k)
    labels = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return (look_up(nodes, labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


# --- PageRank --------------------------------------------------------------------------------

def weighted_out_edges(edges: DataFrame, nodes: DataFrame, src: str = "src", dst: str = "dst",
                       num_partitions: int | None = None, hot_fan_out: int = 1_000_000,
                       buckets: int = 64) -> tuple[DataFrame, DataFrame | None]:
    """``(wedges, salts)`` for PageRank rounds.

    ``wedges`` (``src, salt, dst, w``) holds each distinct edge with its share of the
    source's rank: w = (listings of src -> dst) / (out-degree of src), so repeated
    edges count each time.  Each of ``nodes`` also has a row to itself with w = 0, which
    keeps nodes that no edge enters.  It is hash-partitioned by src and checkpointed,
    so every round joins it with the ranks without shuffling the edges again.

    A source with more than ``hot_fan_out`` distinct targets would put all its edges
    in one partition, so its edges are dealt over ``buckets`` salts by a hash of the
    target, and the partitions follow (src, salt).  ``salts`` (``src, salt``) lists the
    salts of those hot sources; a round copies a hot source's rank once per salt.  Other
    sources use salt 0.  Without hot sources ``salts`` is None.
    """
    spark = edges.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    multi = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.count(F.lit(1)).alias("c"))
    # One row per source: out-degree (listings) and fan-out (distinct targets).
    out = cut_lineage(multi.groupBy("src").agg(
        F.sum("c").alias("deg"), F.count(F.lit(1)).alias("fan"),
        (F.count(F.lit(1)) > hot_fan_out).alias("hot")), "pagerank-degrees")
    salts = cut_lineage(out.filter("hot").select(
        "src", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("salt")),
        "pagerank-hot-sources")
    w = (multi.join(out, "src")
         .select("src", F.when(F.col("hot"), F.pmod(F.xxhash64("dst"), F.lit(buckets)))
                 .otherwise(F.lit(0)).cast("int").alias("salt"),
                 "dst", (F.col("c") / F.col("deg")).alias("w")))
    w = w.unionByName(nodes.select(F.col("node").alias("src"), F.lit(0).alias("salt"),
                                   F.col("node").alias("dst"), F.lit(0.0).alias("w")))
    keys = ["src"] if salts.isEmpty() else ["src", "salt"]
    return cut_lineage(w.repartition(n, *keys), "pagerank-edges",
                       keep_partitioning=True), salts if len(keys) > 1 else None


def pagerank_round(wedges: DataFrame, ranks: DataFrame, damping: float = 0.85,
                   salts: DataFrame | None = None) -> DataFrame:
    """``node, rank, delta``: r'(v) = (1 - d) + d * sum over edges u -> v of r(u) * w(u, v).

    ``ranks`` holds every node.  Ranks are not normalised; a node without out-edges
    passes nothing on.  ``delta`` is the change from the previous rank.  With
    ``salts``, a hot source's rank meets each of its salted edge groups.
    """
    keys, keyed = ["src"], ranks.select(F.col("node").alias("src"), "rank")
    if salts is not None:
        keys, keyed = ["src", "salt"], keyed.join(salts, "src", "left").select(
            "src", F.coalesce("salt", F.lit(0)).cast("int").alias("salt"), "rank")
    # Stream the pre-partitioned edges past a per-partition hash table of the ranks: the
    # edge table is never broadcast or sorted.  The sums of a round are already dealt out
    # by node, as the next round's join needs them, so only these sums are shuffled.
    sums = (wedges.join(keyed.hint("shuffle_hash"), keys)
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("s"),
                 F.max(F.when(F.col("w") == 0, F.col("rank"))).alias("old")))
    rank = F.lit(1.0 - damping) + F.lit(damping) * F.col("s")
    return sums.select("node", rank.alias("rank"), F.abs(rank - F.col("old")).alias("delta"))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", iterations: int = 10,
             damping: float = 0.85, nodes: DataFrame | None = None,
             state_dir: str | None = None, tolerance: float | None = None,
             payload: DataFrame | None = None, rounds_per_save: int = 1,
             hot_fan_out: int = 1_000_000, saved_as: str = "node") -> DataFrame:
    """``node, rank`` after ``iterations`` rounds from rank 1.0.

    ``nodes`` defaults to every source and target.  With ``tolerance`` the rounds stop
    once no rank changes by more than it in a saved round.  Every ``rounds_per_save``-th
    round is saved under ``state_dir``, with ``payload`` columns joined on ``node`` when
    given and the node under the name ``saved_as``, and a restarted run resumes from the last
    saved round.  The rounds between two saves run as one Spark job, and the largest change
    of the saved round is observed while it is written.
    """
    spark = edges.sparkSession
    state_dir = state_dir or work_path(spark, "pagerank")
    if nodes is None:
        nodes = (edges.select(F.col(src).alias("node"))
                 .unionByName(edges.select(F.col(dst).alias("node"))).distinct())
    wedges, salts = weighted_out_edges(edges, nodes, src, dst, hot_fan_out=hot_fan_out)

    def saved(round_: DataFrame) -> DataFrame:
        return round_.select(F.col(saved_as).alias("node"), "rank")

    def persist(ranks: DataFrame, k: int) -> DataFrame:
        out = ranks if payload is None else ranks.join(payload, "node", "left")
        return saved(save_round(out.withColumnRenamed("node", saved_as), state_dir, k))

    k = last_round(spark, state_dir)
    if k is None:
        k = 0
        ranks = persist(nodes.select("node", F.lit(1.0).alias("rank")), 0)
    else:
        ranks = saved(read_round(spark, state_dir, k))
    while k < iterations:
        step = max(1, min(rounds_per_save, iterations - k))
        current = ranks
        for _ in range(step - 1):
            current = pagerank_round(wedges, current, damping, salts).select("node", "rank")
        observed = Observation(f"pagerank-{k + step}")
        new = pagerank_round(wedges, current, damping, salts).observe(
            observed, F.max("delta").alias("max_delta"))
        ranks = persist(new.drop("delta") if payload is not None else new, k + step)
        k += step
        change = observed.get.get("max_delta")
        if tolerance is not None and (change is None or change <= tolerance):
            break
    return ranks
