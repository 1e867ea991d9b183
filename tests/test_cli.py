import os
import tempfile

from tessera import cli


def _lines(spark, path):
    return sorted(r["value"] for r in spark.read.text(path).collect())


def test_cli_jobs_write_their_outputs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-")
    texts = os.path.join(out, "texts")
    os.makedirs(texts)
    with open(os.path.join(texts, "one.txt"), "w") as handle:
        handle.write("a b a c d\nthe end\n")
    cli.main(["cooccurrence", "--input", texts, "--output", f"{out}/pairs", "--window", "2"])
    assert "a,b\t2" in _lines(spark, f"{out}/pairs")
    cli.main(["citation-count", "--input", f"{sf0001}/citations.parquet", "--output", f"{out}/counts"])
    counts = _lines(spark, f"{out}/counts")
    assert counts and all(len(x.split("\t")) == 2 for x in counts)
    cli.main(["export-relation", "--input", sf0001, "--output", f"{out}/rel", "--mode", "key"])
    assert all(x.strip().isdigit() for x in _lines(spark, f"{out}/rel"))


def test_commands_that_read_text(spark, scratch):
    texts = {
        "left": "1,0,0\n2,5,5\n", "right": "7,1,0\n8,5,9\n",
        "citations": "child parent\n1\t2\n3   2\n4 1\n",
        "a": "1,1\t2.0\n1,2\t1.0\n2,2\t3.0\n", "b": "1,1\t1.0\n2,1\t1.0\n2,2\t-1.0\n",
        "wiki": "<title>Red</title><text xml:space=\"preserve\">the sea [[Blue]]</text>\n"
                "<title>Blue</title><text xml:space=\"preserve\">Sea</text>\n"}
    for name, lines in texts.items():
        with open(f"{scratch}/{name}", "w") as file:
            file.write(lines)

    def run(command, name, *more):
        cli.main([command, "--input", f"{scratch}/{name}", "--output", f"{scratch}/{command}", *more])
        return _lines(spark, f"{scratch}/{command}")
    assert run("nearest-points", "left", "--right", f"{scratch}/right") == ["1\t7,1.0", "2\t8,4.0"]
    assert run("citation-distance", "citations") == ["1\t1", "2\t0", "3\t1", "4\t2"]
    # C is [[3, -1], [3, -3]].
    assert run("matrix-chain", "a", "--right", f"{scratch}/b", "--product", f"{scratch}/c") == [
        "1,1\t18.0", "1,2\t-12.0", "2,1\t-12.0", "2,2\t10.0"]
    assert run("ranked-index", "wiki") == [
        "blue\t1,Red,0.15", "sea\t1,Blue,0.2775", "sea\t2,Red,0.15"]
