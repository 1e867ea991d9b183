import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph, links
from tessera.operators.ordering import top_k


@pytest.fixture()
def cites(spark):
    rows = [(1, 9), (2, 9), (3, 9), (1, 8), (2, 8), (3, 7), (4, 6)]
    return spark.createDataFrame(rows, "src bigint, dst bigint")


def test_degrees_lists_and_top_k(cites):
    counts = graph.in_degree(cites)
    assert sorted(tuple(r) for r in counts.collect()) == [(6, 1), (7, 1), (8, 2), (9, 3)]
    hist = sorted(tuple(r) for r in graph.degree_histogram(counts).collect())
    assert hist == [(1, 2), (2, 1), (3, 1)]
    lists = {r["dst"]: r["sources"] for r in graph.reverse_adjacency(cites).collect()}
    assert lists[9] == [1, 2, 3]
    top = top_k(counts, [F.col("n").desc(), F.col("dst").asc()], 3, "position").collect()
    assert [(r["dst"], r["position"]) for r in sorted(top, key=lambda r: r["position"])] == \
        [(9, 1), (8, 2), (6, 3)]


def _brute_cocitation(edges, k):
    by_src = {}
    for s, t in set(edges):
        by_src.setdefault(s, set()).add(t)
    counts = {}
    for targets in by_src.values():
        for p in targets:
            for q in targets:
                if p < q:
                    counts[(p, q)] = counts.get((p, q), 0) + 1
    return {pq: n for pq, n in counts.items() if n >= k}


def test_co_citation_pairs_match_brute_force_with_hot_sources(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(40), rng.randrange(30)) for _ in range(700)]
    edges += [(99, t) for t in range(30)] + [(98, t) for t in range(0, 30, 2)]
    edges += [(97, t) for t in range(0, 30, 3)] + edges[:20]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    expect = _brute_cocitation(edges, 3)
    for hot in (5, 1000):
        got = {(r["p"], r["q"]): r["n"] for r in
               graph.co_citation_pairs(df, min_count=3, hot_degree=hot).collect()}
        assert got == expect


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_pairs_with_too_few_sources_go_before_hot_sources_are_looked_up(spark, monkeypatch):
    saved, cut = {}, graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df, label: saved.setdefault(label, cut(df)))
    edges = [(s, t) for s in (1, 2, 3) for t in (10, 11)] + [(4, 10), (4, 12), (5, 12), (6, 12)]
    found = graph.co_citation_pairs(spark.createDataFrame(edges, "src bigint, dst bigint"))
    assert [tuple(r) for r in found.collect()] == [(10, 11, 3)]
    assert saved["co-citation-pairs"].count() == 1


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges += [(1000 + i, 1001 + i) for i in range(40)] + [(7, 7), (5000, 5000)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    assert got == _components(edges)


def test_connected_components_resume_from_saved_round(spark):
    edges = [(i, i + 1) for i in range(50)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    state = tempfile.mkdtemp(prefix="cc-state-")
    first = {r["node"]: r["component"] for r in graph.connected_components(df, state_dir=state).collect()}
    again = {r["node"]: r["component"] for r in graph.connected_components(df, state_dir=state).collect()}
    assert first == again == {i: 0 for i in range(51)}


def test_connected_components_sort_no_edges(spark):
    df = spark.createDataFrame([(1, 2), (2, 3), (7, 7)], "src bigint, dst bigint")
    plan = graph.connected_components(df)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def wiki_graph(spark):
    rows = [("A", 1.0, ["B", "C"]), ("B", 1.0, ["C"]), ("C", 1.0, ["A", "X"]),
            ("D", 1.0, ["C"]), ("E", 1.0, [])]
    return spark.createDataFrame(rows, "page string, rank double, links array<string>")


def test_pagerank_step(spark):
    got = {r["page"]: (round(r["rank"], 6), r["links"])
           for r in links.pagerank_step(wiki_graph(spark)).collect()}
    assert got == {"A": (0.575, ["B", "C"]), "B": (0.575, ["C"]), "X": (0.575, []),
                   "C": (2.275, ["A", "X"]), "D": (0.15, ["C"])}


def _pagerank_loop(g, rounds):
    ranks = {p: 1.0 for p in g}
    for _ in range(rounds):
        received = {}
        for p, targets in g.items():
            for t in targets:
                received[t] = received.get(t, 0.0) + ranks.get(p, 1.0) / len(targets)
        nodes = {p for p, t in g.items() if t} | set(received)
        ranks = {v: 0.15 + 0.85 * received.get(v, 0.0) for v in nodes}
    return ranks


def test_pagerank_ten_rounds_and_resume(spark):
    g = wiki_graph(spark)
    edges, nodes = links.graph_edges(g), links.graph_nodes(g)
    state = tempfile.mkdtemp(prefix="pr-state-")
    partial = graph.pagerank(edges, iterations=4, nodes=nodes, state_dir=state)
    assert partial.count() == 5
    ranks = {r["node"]: r["rank"] for r in
             graph.pagerank(edges, iterations=10, nodes=nodes, state_dir=state).collect()}
    expect = _pagerank_loop({"A": ["B", "C"], "B": ["C"], "C": ["A", "X"], "D": ["C"], "E": []}, 10)
    assert ranks.keys() == expect.keys()
    for k, v in expect.items():
        assert abs(ranks[k] - v) < 1e-9
    assert round(ranks["C"], 6) == 0.79977 and round(ranks["D"], 6) == 0.15


def test_pagerank_tolerance_stops_near_fixed_point(spark):
    g = wiki_graph(spark)
    ranks = {r["node"]: r["rank"] for r in graph.pagerank(
        links.graph_edges(g), iterations=200, nodes=links.graph_nodes(g), tolerance=1e-9).collect()}
    fixed = _pagerank_loop({"A": ["B", "C"], "B": ["C"], "C": ["A", "X"], "D": ["C"], "E": []}, 400)
    for k, v in fixed.items():
        assert abs(ranks[k] - v) <= 1e-6 * abs(v)


def test_build_link_graph_rules(spark):
    # A made-up one-line wiki page for the test.
    body = "[[A b|x]] [[C#s]] [D] [[File:y]] [[#top]] [[C]] [[]] [[.x]] [[a,b]]"
    line = f"<page><title>My Page</title><text xml:space=\"preserve\">{body}</text></page>"
    escaped = "&lttitle&gtOld, Mill&lt/title&gt &lttext xml:space=\"preserve\"&gt[[My Page]]&lt/text&gt"
    dump = spark.createDataFrame([(line,), (escaped,), ("<title>No body</title>",)], "line string")
    got = {r["page"]: r["links"] for r in links.build_link_graph(dump).collect()}
    assert got == {"My_Page": ["A_b", "C", "C", "D"], "Old__Mill": ["My_Page"]}


def test_wiki_pagerank_job_resumes_in_the_same_state_folder(spark, sf0001):
    from tessera.plans import wiki
    state = tempfile.mkdtemp(prefix="wiki-state-")
    report = state + "/report"
    first = {r["page"]: r["rank"] for r in wiki.wiki_pagerank(spark, sf0001, state_dir=state,
                                                               report_path=report).collect()}
    again = {r["page"]: r["rank"] for r in wiki.wiki_pagerank(spark, sf0001, state_dir=state,
                                                               report_path=report).collect()}
    assert first == again
    lines = spark.read.text(report).collect()
    assert len(lines) == len(first)


def test_rounds_per_save_gives_the_same_ranks(spark):
    g = wiki_graph(spark)
    edges, nodes = links.graph_edges(g), links.graph_nodes(g)
    one = {r["node"]: r["rank"] for r in graph.pagerank(edges, iterations=10, nodes=nodes).collect()}
    grouped = {r["node"]: r["rank"] for r in graph.pagerank(
        edges, iterations=10, nodes=nodes, rounds_per_save=3).collect()}
    assert one.keys() == grouped.keys()
    assert all(abs(one[k] - grouped[k]) < 1e-12 for k in one)


def test_salted_hot_sources_give_the_same_ranks(spark):
    rows = [(0, t) for t in range(1, 40)] + [(t, (t * 7) % 40) for t in range(1, 40)] + [(0, 3)]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint")
    plain = {r["node"]: r["rank"] for r in graph.pagerank(edges, iterations=6).collect()}
    salted = {r["node"]: r["rank"] for r in graph.pagerank(edges, iterations=6, hot_fan_out=5).collect()}
    assert plain.keys() == salted.keys()
    assert all(abs(plain[k] - salted[k]) < 1e-12 for k in plain)


def test_a_pagerank_round_shuffles_once(spark):
    edges = spark.createDataFrame([(i, i * 7 % 30) for i in range(40)], "src bigint, dst bigint")
    nodes = spark.range(40).withColumnRenamed("id", "node")
    wedges, salts = graph.weighted_out_edges(edges, nodes)
    ranks = nodes.select("node", F.lit(1.0).alias("rank"))
    shuffles = []
    for _ in range(3):
        ranks = graph.pagerank_round(wedges, ranks, salts=salts).select("node", "rank")
        plan = ranks._jdf.queryExecution().executedPlan().toString()
        shuffles.append(plan.count("Exchange hashpartitioning"))
    assert [b - a for a, b in zip(shuffles, shuffles[1:])] == [1, 1]
