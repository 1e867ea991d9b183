"""Comparing two lists and filling gaps, as operators and as text jobs."""

from tessera.operators.text import shared_lines
from tessera.operators.timeseries import fill_gaps
from tessera.plans.people import relation_changes_job
from tessera.plans.series import readings_gap_fill_job


def test_relation_changes_job_writes_each_change(spark, tmp_path):
    # Made-up people.
    old = ["1,ann,30,50.0", "1,ann,30,50.0", "2,bob,,61.5", "3,cy,40,70.0", "5,di,9,1.0"]
    new = ["1,ann,30,50.0", "2,bob,20,61.5", "4,ed,41,71.0", "5,di,9,1.0", "5,Di,9,2.0"]
    for name, lines in (("old", old), ("new", new)):
        (tmp_path / name).write_text("\n".join(lines))
    out = str(tmp_path / "out")
    relation_changes_job(spark, str(tmp_path / "old"), str(tmp_path / "new"), out)
    assert {r.value for r in spark.read.text(out).collect()} == {
        "1\tsame\t", "2\tchanged\tage", "3\tremoved\t", "4\tadded\t", "5\tchanged\tname,weight"}


def test_gap_fill_job_writes_interpolated_values(spark, tmp_path):
    (tmp_path / "in").write_text("7,1,1.0\n7,2,\n7,3,NaN\n7,4,4.0\n7,5,\n8,1,\n")
    out = str(tmp_path / "out")
    readings_gap_fill_job(spark, str(tmp_path / "in"), out)
    assert {r.value for r in spark.read.text(out).collect()} == {
        "7,1,1.0", "7,2,2.0", "7,3,3.0", "7,4,4.0", "7,5,4.0", "8,1,"}


def test_gaps_longer_than_a_stretch_are_filled(spark):
    rows = [(1, s, float(s) if s in (3, 17) else None) for s in range(1, 21)]
    df = spark.createDataFrame(rows, "g long, s long, v double")
    got = {r.s: r.v for r in fill_gaps(df, "v", "s", "g", block=4).collect()}
    assert got == {s: float(min(max(s, 3), 17)) for s in range(1, 21)}


def test_shared_lines_count_files_and_occurrences(spark):
    rows = [("a", "x"), ("a", "x"), ("b", "x"), ("a", "x "), ("a", " \t"), ("b", " \t"), ("b", "y")]
    got = shared_lines(spark.createDataFrame(rows, "file string, line string")).collect()
    assert [tuple(r) for r in got] == [("x", 2, 3)]
