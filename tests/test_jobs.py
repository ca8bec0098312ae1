"""Batch and streaming jobs: written outputs, re-runs and declared schemas."""

from __future__ import annotations

import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tumbleweed.plans import jobs, reports
from tumbleweed.streaming.changes import sum_layers


def _text_lines(folder: str, files: int | None = 1) -> list[str]:
    found = glob.glob(f"{folder}/part-*")
    assert files is None or len(found) == files, found
    lines = []
    for name in found:
        with open(name, encoding="utf-8", newline="") as fh:
            lines += fh.read().split("\n")[:-1]
    return lines


def test_score_totals_job_replaces_its_output(spark, sf_small, scratch_dir):
    first = jobs.score_totals_job(spark, sf_small, scratch_dir).count()
    again = jobs.score_totals_job(spark, sf_small, scratch_dir)
    expected = reports.score_totals(spark, sf_small)
    assert again.count() == first == expected.count()
    assert again.exceptAll(expected).count() == 0


def test_score_totals_job_fails_on_a_type_mismatch(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "wrong")
    os.makedirs(folder)
    # Made-up score records whose score column is text instead of INT.
    table = pa.table({"seq": [1], "arrival_ts": pa.array([0], pa.timestamp("us", "UTC")),
                      "user_id": [1], "name": ["a"], "project": ["p"], "score": ["80"],
                      "entered_at": [None]})
    pq.write_table(table, f"{folder}/score_events.parquet")
    with pytest.raises(TypeError, match="score"):
        jobs.score_totals_job(spark, folder, os.path.join(scratch_dir, "out"))


def test_upsert_rerun_changes_nothing(spark, odd_dir, scratch_dir):
    first = jobs.score_totals_upsert(spark, odd_dir, scratch_dir)
    expected = reports.score_totals(spark, odd_dir)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    hours = jobs.merged_hours(spark, f"{scratch_dir}/ledger").collect()
    again = jobs.score_totals_upsert(spark, odd_dir, scratch_dir)
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0
    assert jobs.merged_hours(spark, f"{scratch_dir}/ledger").collect() == hours


def test_upsert_takes_late_hours_and_late_rows(spark, scratch_dir):
    hour = 3_600_000
    # Made-up score records: (hour, name, score), landed in this order, one file each.
    landed = [(5, "a", 1), (2, "a", 10), (2, "b", 0), (5, "a", 100), (6, None, 7), (2, "a", -10)]
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    for i, (at, name, score) in enumerate(landed):
        spark.createDataFrame([(i, at * hour, name, score)], "seq long, at long, name string, s int") \
            .selectExpr("seq", "timestamp_millis(at + 5) arrival_ts", "seq user_id", "name",
                        "'p' project", "s score", "string(NULL) entered_at") \
            .write.mode("append").parquet(f"{feed}/score_events.parquet")
        if i == 3:  # a crash before the ledger entry leaves a version that nothing names
            sum_layers(f"{out}/totals").add(
                spark.createDataFrame([("a", 999)], "name string, sumNum long"), 3)
        got = jobs.score_totals_upsert(spark, feed, out)
        want = reports.score_totals(spark, feed)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_click_counts_job_writes_the_delimited_file(spark, odd_dir, scratch_dir):
    counts = jobs.click_counts_job(spark, odd_dir, scratch_dir)
    lines = _text_lines(f"{scratch_dir}/file")
    expected = reports.click_counts_delimited(spark, odd_dir)
    assert sorted(lines) == sorted(r.line for r in expected.collect())
    assert counts.count() == len(lines)


def test_window_summary_job_report_and_quarantine(spark, odd_dir, scratch_dir):
    summary = jobs.window_summary_job(spark, odd_dir, scratch_dir)
    lines = _text_lines(f"{scratch_dir}/report", files=None)
    assert len(lines) == summary.count()
    assert all(line.startswith("(") and " <----> " in line for line in lines)
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    expected = reports.rejected_keyed_lines(spark, odd_dir)
    assert quarantine.select(*expected.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(quarantine.select(*expected.columns)).count() == 0


def test_click_feed_file_holds_every_parsed_click(spark, odd_dir, scratch_dir):
    lines = jobs.click_feed_delimited(spark, odd_dir, scratch_dir)
    written = _text_lines(f"{scratch_dir}/feed")
    assert sorted(written) == sorted(r.line for r in lines.collect())
    assert len(written) == reports.parse_click_lines(spark, odd_dir).count()


def test_no_task_reads_all_lines_of_a_single_file(spark, scratch_dir, monkeypatch):
    from pyspark.sql import DataFrame
    from pyspark.sql import functions as F

    from tumbleweed.sinks.text import write_lines

    def repartition(*args):
        raise AssertionError("all lines go to one task")

    monkeypatch.setattr(DataFrame, "repartition", repartition)
    lines = spark.range(0, 5000, 1, 7).select(F.concat(F.lit("é|,"), "id").alias("line"))
    for rows in (lines, lines.where("id % 3 = 0"), lines.where("id < 0")):  # each replaces the one before
        write_lines(rows, f"{scratch_dir}/a b")
        want = [r.line for r in rows.collect()]
        assert _text_lines(f"{scratch_dir}/a b") == want
        assert spark.read.text(f"{scratch_dir}/a b").count() == len(want)


def test_edit_totals_job_prints_pairs(spark, odd_dir, scratch_dir):
    totals = jobs.edit_totals_job(spark, odd_dir, scratch_dir)
    expected = reports.edit_totals(spark, odd_dir)
    assert totals.exceptAll(expected).count() == 0 and expected.exceptAll(totals).count() == 0
    printed = spark.read.parquet(f"{scratch_dir}/lines").drop("batch_id")
    assert printed.exceptAll(reports.edit_totals_text(spark, odd_dir)).count() == 0


def test_declared_delimited_table_round_trips(spark, scratch_dir):
    import datetime as dt

    from tumbleweed.sinks.text import declare_delimited_table, insert_overwrite
    # Made-up counts: users with surrounding spaces, a quote, a carriage return and no name.
    rows = [(" u12 ", dt.datetime(2026, 3, 2, 10, 31), 2), ('"q', dt.datetime(2026, 3, 2, 10, 32), 1),
            ("", dt.datetime(2026, 3, 2, 10, 33), 5), ("c\rd", dt.datetime(2026, 3, 2, 10, 34), 3),
            ("Zoë", dt.datetime(2026, 3, 2, 0, 0), 7)]
    counts = spark.createDataFrame(rows, "user string, endT timestamp, cnt long")
    path = os.path.join(scratch_dir, "file")
    declare_delimited_table(spark, "round_trip_counts", "user STRING, endT TIMESTAMP, cnt BIGINT",
                            path)
    insert_overwrite(counts, "round_trip_counts")
    assert sorted(_text_lines(path)) == sorted([
        " u12 |2026-03-02 10:31:00.0|2", '"q|2026-03-02 10:32:00.0|1',
        "|2026-03-02 10:33:00.0|5", "c\rd|2026-03-02 10:34:00.0|3", "Zoë|2026-03-02 00:00:00.0|7"])
    # Unquoted, the empty user comes back as null; everything else exactly.
    from pyspark.sql import functions as F
    back = spark.table("round_trip_counts").withColumn("user", F.coalesce("user", F.lit("")))
    assert back.exceptAll(counts).count() == 0 and counts.exceptAll(back).count() == 0
    insert_overwrite(counts.limit(1), "round_trip_counts")
    assert len(_text_lines(path)) == 1


def test_corrected_summary_holds_every_event(spark, sf_small, tmp_path):
    from tumbleweed.operators.windows import summarise_windows
    from tumbleweed.plans import tables

    out = str(tmp_path / "corrections")
    for _ in range(2):  # a repeated run changes nothing
        late = jobs.window_corrections_job(spark, sf_small, out)
        summary = spark.read.parquet(f"{out}/summary")
        events = tables.keyed_events(spark, sf_small)
        complete = summarise_windows(events.withColumn("w_end", F.expr(
            "ts_ms - pmod(ts_ms, 5000) + 5000")))
        assert sorted(map(str, summary.collect())) == sorted(map(str, complete.collect()))
    again = jobs.replace_windows(summary, late.select(summary.columns))
    assert sorted(map(str, again.collect())) == sorted(map(str, summary.collect()))


def test_sql_text_that_does_not_fit_the_sink_writes_nothing(spark, sf_small, tmp_path):
    out = str(tmp_path / "sql")
    with pytest.raises(TypeError):
        jobs.stream_click_counts_sql(
            spark, sf_small, out, sink_table="unfit_clicks",
            sql="SELECT c.user, count(c.url) AS cnt FROM clicks c GROUP BY c.user")
    assert spark.table("unfit_clicks").count() == 0
