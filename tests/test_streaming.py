import os
import tempfile

from tessera.streaming import jobs, merges
from tessera.stopwords import stopwords_frame


def _split_table(spark, rows, schema, name, parts):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    for i in range(parts):
        chunk = rows[i::parts]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"tmp{i}"))
        (part,) = [f for f in os.listdir(os.path.join(folder, f"tmp{i}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"tmp{i}", part), os.path.join(folder, f"{name}-{i}.parquet"))
    return folder


def test_word_count_stream_over_several_batches_and_restart(spark):
    rows = [(f"f{i}", f"a b{i % 3} c a") for i in range(9)]
    folder = _split_table(spark, rows, "file_name string, content string", "text_files", 3)
    state = tempfile.mkdtemp(prefix="wc-")
    out = jobs.word_count_stream(spark, folder, checkpoint=f"{state}/ck", table=f"{state}/t",
                                 max_files_per_trigger=1)
    got = {r["word"]: r["n"] for r in out.collect()}
    assert got == {"a": 18, "c": 9, "b0": 3, "b1": 3, "b2": 3}
    again = jobs.word_count_stream(spark, folder, checkpoint=f"{state}/ck", table=f"{state}/t")
    assert {r["word"]: r["n"] for r in again.collect()} == got


def test_citations_dedup_stream_drops_resent_rows(spark):
    rows = [(1, 2), (1, 3), (1, 2), (4, 5), (1, 3), (4, 5), (6, 7)]
    folder = _split_table(spark, rows, "citing bigint, cited bigint", "citations", 3)
    out = jobs.citations_dedup_stream(spark, folder, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2), (1, 3), (4, 5), (6, 7)]


def test_readings_stream_counts_late_rows_once(spark):
    import datetime as dt
    t0 = dt.datetime(2021, 3, 1, 10, 5)
    rows = [(1, 1, t0, 1.0), (1, 2, t0 + dt.timedelta(hours=2), 3.0), (1, 3, t0, float("nan")),
            (1, 4, t0 + dt.timedelta(minutes=30), 5.0), (1, 1, t0, 1.0), (2, 1, t0, None)]
    folder = _split_table(spark, rows, "sensor_id bigint, seq bigint, ts timestamp_ntz, value double",
                          "readings", 3)
    out = jobs.readings_hourly_stream(spark, folder, max_files_per_trigger=1)
    got = sorted((r["sensor_id"], r["window_start"].hour, r["n"], r["avg_value"]) for r in out.collect())
    assert got == [(1, 10, 2, 3.0), (1, 12, 1, 3.0)]


def test_citation_count_merge_ignores_replays(spark):
    table = tempfile.mkdtemp(prefix="counts-") + "/t"
    b0 = spark.createDataFrame([(1, 9), (2, 9)], "citing bigint, cited bigint")
    b1 = spark.createDataFrame([(3, 9), (3, 8), (3, 8)], "citing bigint, cited bigint")
    assert merges.merge_citation_counts(spark, table, b0, 0)
    assert merges.merge_citation_counts(spark, table, b1, 1)
    assert not merges.merge_citation_counts(spark, table, b0, 0)
    got = {r["cited"]: r["n"] for r in merges.read_citation_counts(spark, table).collect()}
    assert got == {9: 3, 8: 2}


def test_term_index_merge_replaces_resent_files(spark):
    table = tempfile.mkdtemp(prefix="index-") + "/t"
    stop = stopwords_frame(spark)
    schema = "file_name string, content string"
    merges.merge_term_index(spark, table, spark.createDataFrame([("f1", "cat cat dog"), ("f2", "dog")], schema), 0, stop)
    merges.merge_term_index(spark, table, spark.createDataFrame([("f1", "the bird")], schema), 1, stop)
    got = {r["term"]: ([tuple(p) for p in r["postings"]], r["total"])
           for r in merges.read_term_index(spark, table).collect()}
    assert got == {"dog": ([("f2", 1)], 1), "bird": ([("f1", 1)], 1)}


def test_hourly_traffic_stream_equals_batch_over_batches(spark):
    from tessera.operators.timeseries import hourly_counts
    # Made-up log lines, some out of time order.
    lines = [("Jun 1, 2012 12:01:16 AM a b",), ("INFO: x",), ("Jun 1, 2012 4:31:36 PM c",),
             ("Jun 2, 2012 11:00:00 PM d",), ("\tat x.y",), ("Jun 1, 2012 4:01:00 PM e",),
             ("2012-06-01 16:00:00 f",), ("Jun 3, 2012 12:30:00 PM g",)]
    folder = _split_table(spark, lines, "line string", "web_log", 3)
    out = jobs.hourly_web_traffic_stream(spark, folder, max_files_per_trigger=1)
    batch = hourly_counts(spark.createDataFrame(lines, "line string"))
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in batch.collect())
    assert out.count() == 24
def test_stateful_streams_restart_after_a_stop_before_the_last_commit(spark):
    """The result of the last batch is out, but Spark has not yet noted the batch as done."""
    import datetime as dt
    t0 = dt.datetime(2021, 3, 1, 10, 5)
    cases = [
        (jobs.word_count_stream, "text_files", "file_name string, content string",
         [(f"f{i}", f"a b{i % 3}") for i in range(6)], ("f9", "a z"),
         {("a", 7), ("b0", 2), ("b1", 2), ("b2", 2), ("z", 1)}),
        (jobs.readings_hourly_stream, "readings",
         "sensor_id bigint, seq bigint, ts timestamp_ntz, value double",
         [(1, i, t0, float(i)) for i in range(4)], (1, 9, t0, 14.0),
         {(1, dt.datetime(2021, 3, 1, 10), 5, 4.0)}),
    ]
    for job, name, schema, rows, late, expected in cases:
        folder = _split_table(spark, rows, schema, name, 2)
        state = tempfile.mkdtemp(prefix="restart-")
        job(spark, folder, checkpoint=f"{state}/ck", table=f"{state}/t", max_files_per_trigger=1)
        commits = f"{state}/ck/commits"
        last = max(int(f) for f in os.listdir(commits) if f.isdigit())
        for left in (f"{last}", f".{last}.crc"):
            if os.path.exists(f"{commits}/{left}"):
                os.remove(f"{commits}/{left}")
        spark.createDataFrame([late], schema).write.parquet(f"{folder}/{name}-late.parquet")
        again = job(spark, folder, checkpoint=f"{state}/ck", table=f"{state}/t")
        assert {tuple(r) for r in again.collect()} == expected


def test_streams_read_a_table_stored_as_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="stream-folder-")
    rows = spark.createDataFrame([(1, 2), (1, 2), (3, 4), (5, 6)], "citing bigint, cited bigint")
    rows.repartition(3).write.parquet(f"{folder}/citations.parquet")
    out = jobs.citations_dedup_stream(spark, folder, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2), (3, 4), (5, 6)]


def test_a_batch_merged_after_a_later_one_counts(spark):
    table = tempfile.mkdtemp(prefix="late-") + "/t"
    batch = spark.createDataFrame([(1, 9)], "citing bigint, cited bigint")
    assert [merges.merge_citation_counts(spark, table, batch, i) for i in (0, 2, 1, 2)] == [
        True, True, True, False]
    assert [tuple(r) for r in merges.read_citation_counts(spark, table).collect()] == [(9, 3)]


def test_hours_are_published_without_joining_the_running_counts_in_one_task(spark, monkeypatch):
    # A made-up log line.
    folder = _split_table(spark, [("Jun 1, 2012 1:00:00 PM x",)], "line string", "web_log", 1)
    plans, commit = [], jobs.commit

    def noted(df, table, batch):
        plans.append(df._jdf.queryExecution().toString())
        commit(df, table, batch)
    monkeypatch.setattr(jobs, "commit", noted)
    assert {r["hour"]: r["n"] for r in jobs.hourly_web_traffic_stream(spark, folder).collect()}[13] == 1
    assert plans and not any("Coalesce 1" in p or "Repartition 1, false" in p for p in plans)
