"""Command-line entry points for the batch jobs that read inputs and write outputs.

    python -m tessera.cli word-count --input corpus.parquet --output out/
    python -m tessera.cli cooccurrence --input files/ --output pairs/ --window 5

Each command builds (or reuses) a Spark session, so the same command runs under
``spark-submit`` on a cluster.
"""

from __future__ import annotations

import argparse

from tessera.plans import citation_paths, corpus, matrices, patents, people, series, spatial, wiki
from tessera.session import build_session
from tessera.sources.text import read_delimited


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tessera")
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="command", required=True)

    def job(name, help_text, *extra):
        cmd = sub.add_parser(name, help=help_text)
        cmd.add_argument("--input", required=True)
        cmd.add_argument("--output", required=True)
        for flag, kwargs in extra:
            cmd.add_argument(flag, **kwargs)
        return cmd

    job("word-count", "word<TAB>n lines of a text_files table")
    job("word-ranking", "n<TAB>word lines, most frequent first")
    job("dedup-lines", "each distinct line of a text_files table once")
    job("positional-index", "word<TAB>file@offset;... lines")
    job("term-index", "term<TAB>file:tf;...<TAB>total lines",
        ("--stopwords", {"default": None, "help": "stop-word file (default: packaged list)"}))
    job("cooccurrence", "word_a,word_b<TAB>n lines from a folder of text files",
        ("--window", {"type": int, "default": 2}))
    job("citation-count", "cited<TAB>n lines of a citations table")
    job("cited-by", "cited<TAB>citing,... lines of a citations table")
    job("top-cited", "cited<TAB>n lines of the k most cited", ("--k", {"type": int, "default": 10}))
    job("link-graph", "page<TAB>rank<TAB>links lines of a wiki dump table")
    job("moving-average", "sensor,seq<TAB>average lines of a readings table",
        ("--n", {"type": int, "default": 5}))
    job("matrix-multiply", "i,j<TAB>v lines of A x B (input: A table; --right: B table)",
        ("--right", {"required": True}), ("--rows", {"type": int, "default": None}),
        ("--cols", {"type": int, "default": None}))
    job("distance-join", "x1,y1,x2,y2 lines (input: left points; --right: right points)",
        ("--right", {"required": True}), ("--radius", {"type": float, "default": 1.0}))
    job("nearest-points", "id<TAB>nearest id,distance lines (input and --right: id,x,y text lines)",
        ("--right", {"required": True}))
    job("citation-distance", "patent<TAB>distance lines to the most cited patent, from text lines "
        "'citing cited' under a header", ("--state", {"default": None}))
    job("matrix-chain", "C = A x B, then C transposed x C, from and to i,j<TAB>v text lines "
        "(input: A)", ("--right", {"required": True}), ("--product", {"required": True}))
    job("ranked-index", "term<TAB>position,page,rank lines of a wiki dump given as text")
    job("relation-changes", "id<TAB>change<TAB>fields lines (input: older list; --newer: newer)",
        ("--newer", {"required": True}))
    job("fill-gaps", "sensor_id,seq,value lines with the missing values interpolated")
    job("wiki-pagerank", "resumable ten-round PageRank; --state keeps the rounds",
        ("--state", {"required": True}))
    job("parse-delimited", "typed Parquet from separated text, bad lines quarantined",
        ("--schema", {"required": True}), ("--sep", {"default": ","}),
        ("--header", {"action": "store_true"}), ("--comment", {"default": None}),
        ("--quarantine", {"default": None}))
    job("export-relation", "key<TAB>value lines of relation R of a people table folder",
        ("--relation", {"default": "R"}),
        ("--mode", {"default": "key_value", "choices": ["key_value", "key", "value"]}))
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(args.master, app_name=f"tessera-{args.command}")
    c, i, o = args.command, args.input, args.output
    if c == "word-count":
        corpus.word_count_job(spark, i, o)
    elif c == "word-ranking":
        corpus.word_frequency_ranking_job(spark, i, o)
    elif c == "dedup-lines":
        corpus.dedup_lines_job(spark, i, o)
    elif c == "positional-index":
        corpus.positional_inverted_index_job(spark, i, o)
    elif c == "term-index":
        corpus.term_frequency_index_job(spark, i, o, args.stopwords)
    elif c == "cooccurrence":
        corpus.word_cooccurrence_job(spark, i, o, args.window)
    elif c == "citation-count":
        patents.citation_count_job(spark, i, o)
    elif c == "cited-by":
        patents.cited_by_lists_job(spark, i, o)
    elif c == "top-cited":
        patents.top_cited_patents_job(spark, i, o, args.k)
    elif c == "link-graph":
        wiki.build_link_graph_job(spark, i, o)
    elif c == "moving-average":
        series.moving_average_readings_job(spark, i, o, args.n)
    elif c == "matrix-multiply":
        shape = (args.rows, args.cols) if args.rows and args.cols else None
        matrices.matrix_multiply_job(spark, i, args.right, o, shape)
    elif c == "distance-join":
        spatial.spatial_distance_join_job(spark, i, args.right, o, args.radius)
    elif c == "nearest-points":
        spatial.nearest_points_job(spark, i, args.right, o)
    elif c == "citation-distance":
        citation_paths.citation_distance_job(spark, i, o, args.state)
    elif c == "matrix-chain":
        matrices.matrix_chain_job(spark, i, args.right, args.product, o)
    elif c == "ranked-index":
        wiki.wiki_ranked_index_job(spark, i, o)
    elif c == "relation-changes":
        people.relation_changes_job(spark, i, args.newer, o)
    elif c == "fill-gaps":
        series.readings_gap_fill_job(spark, i, o)
    elif c == "wiki-pagerank":
        wiki.wiki_pagerank_job(spark, i, args.state, o)
    elif c == "parse-delimited":
        df = read_delimited(spark, i, args.schema, args.sep, args.header, args.comment,
                            args.quarantine)
        df.write.mode("errorifexists").parquet(o)
    elif c == "export-relation":
        people.export_relation_job(spark, i, o, args.relation, args.mode)


if __name__ == "__main__":
    main()
