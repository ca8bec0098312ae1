"""Streams: restart from a checkpoint, open windows, exactly-once sinks.

Inputs are staged as several files in a folder the test owns; each call of
a stream function processes what has landed so far and resumes from the
checkpoint, as a restarted job does.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tumbleweed.operators import changelog as cl
from tumbleweed.operators import parsing, windows
from tumbleweed.plans import jobs, reports, streams
from tumbleweed.schemas import KEYED_LINES

B = 1549017020000


def _land(spark, src, table, order, dest, pieces):
    """Land ``table`` of ``src`` as ``pieces`` files in arrival order.

    Piece ``i`` is written as ``<dest>/piece-<i>/<table>.parquet`` and the
    generator yields after each, so the caller can run the stream on what
    has landed so far.
    """
    data = pq.read_table(f"{src}/{table}.parquet")
    data = data.sort_by(order)
    step = -(-data.num_rows // pieces)
    for i in range(pieces):
        os.makedirs(f"{dest}/piece-{i}")
        pq.write_table(data.slice(i * step, step), f"{dest}/piece-{i}/{table}.parquet")
        yield i


def _land_rows(rows, folder, table):
    """Land ``rows`` as the one file ``<folder>/<table>.parquet``."""
    os.makedirs(folder)
    pq.write_table(rows.toArrow(), f"{folder}/{table}.parquet")


def _feed_folder(scratch):
    """A folder whose sub-folders hold the landed files of a feed."""
    return os.path.join(scratch, "feed")


def _same(a, b):
    cols = b.columns
    return a.select(*cols).exceptAll(b).count() == 0 and b.exceptAll(a.select(*cols)).count() == 0


def test_changelog_survives_restarts(spark, sf_small, scratch_dir):
    feed = _feed_folder(scratch_dir)
    out = os.path.join(scratch_dir, "out")
    for _ in _land(spark, sf_small, "score_events", "seq", feed, 3):
        got = streams.changelog_query(spark, f"{feed}/*", out)
    expected = reports.score_changelog(spark, sf_small)
    assert _same(got, expected)
    assert got.groupBy("seq", "is_add").count().filter("count > 1").count() == 0
    lines = spark.read.parquet(f"{out}/changelog").select("seq", "is_add", "line")
    assert _same(lines, reports.changelog_report_lines(spark, sf_small))


def test_callback_sink_delivers_once_across_restarts(spark, sf_small, scratch_dir):
    feed = _feed_folder(scratch_dir)
    out = os.path.join(scratch_dir, "out")
    received = []

    def callback(batch, batch_id):
        received.append(batch_id)
        streams.labelled_change_receiver(f"{out}/received")(batch, batch_id)

    for _ in _land(spark, sf_small, "score_events", "seq", feed, 2):
        streams.changelog_to_callback(spark, f"{feed}/*", out, callback)
    assert len(received) == len(set(received))
    got = spark.read.parquet(f"{out}/received").select("seq", "is_add", "name", "sumNum")
    assert _same(got, reports.score_changelog(spark, sf_small))
    line = spark.read.parquet(f"{out}/received").filter("name IS NOT NULL").first()
    assert line.line == f"name:{line.name},total:{line.sumNum}"


def test_click_feed_and_quarantine_cover_every_row(spark, odd_dir, scratch_dir):
    feed = _feed_folder(scratch_dir)
    out = os.path.join(scratch_dir, "out")
    for _ in _land(spark, odd_dir, "click_lines", "line_id", feed, 2):
        clicks = streams.stream_click_feed(spark, f"{feed}/*", out)
    assert _same(clicks, reports.parse_click_lines(spark, odd_dir))
    quarantine = spark.read.parquet(f"{out}/quarantine").drop("batch_id")
    assert _same(quarantine, reports.rejected_click_lines(spark, odd_dir))


def test_update_streams_reach_the_batch_values(spark, odd_dir):
    assert _same(streams.stream_score_totals(spark, odd_dir), reports.score_totals(spark, odd_dir))
    assert _same(streams.stream_running_url_counts(spark, odd_dir),
                 reports.running_url_counts(spark, odd_dir))
    assert _same(streams.stream_edit_totals(spark, odd_dir), reports.edit_totals(spark, odd_dir))


def test_stream_windows_equal_the_tables(spark, odd_dir):
    assert _same(streams.stream_click_counts(spark, odd_dir), reports.click_counts(spark, odd_dir))
    assert _same(streams.stream_window_summary(spark, odd_dir),
                 reports.window_summary(spark, odd_dir))


def test_one_line_per_batch_follows_the_rules_exactly(spark, scratch_dir):
    # Made-up keyed lines: (offset after B in ms), all key "a".
    offsets = [1000, 4000, 7998, 2000, 7999, 3000, 8000, 3500, 10000, 4500, 13000]
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    for _ in _one_line_each(spark, feed, offsets):
        summary = streams.window_summary_query(spark, f"{feed}/*", out)
    got = {r.w_end - B: (r.cnt, r.first_ms - B, r.last_ms - B) for r in summary.collect()}
    assert got == {5000: (3, 1000, 4000), 10000: (3, 7998, 8000), 15000: (2, 10000, 13000)}


def _one_line_each(spark, feed, offsets):
    """Land one keyed line per file; yields after each."""
    for i, off in enumerate(offsets):
        row = (i + 1, dt.datetime(2026, 3, 2), "gw-1", f"a,{B + off}")
        _land_rows(spark.createDataFrame([row], KEYED_LINES), f"{feed}/line-{i}", "keyed_lines")
        yield i


def test_sql_text_runs_on_table_and_stream(spark, odd_dir):
    table = jobs.click_counts_sql(spark, odd_dir)
    assert _same(table, reports.click_counts(spark, odd_dir))
    assert _same(jobs.click_counts_sql_stream(spark, odd_dir), table)


def test_sql_text_on_a_stream_writes_changed_windows_and_forgets_closed_ones(spark, odd_dir, scratch_dir):
    feed, out = _feed_folder(scratch_dir), os.path.join(scratch_dir, "out")
    for _ in _land(spark, odd_dir, "click_lines", "line_id", feed, 3):
        counts = jobs.stream_click_counts_sql(spark, f"{feed}/*", out, max_files_per_trigger=1)
    windows = reports.click_counts(spark, odd_dir)
    assert _same(counts, windows)
    again = jobs.stream_click_counts_sql(spark, f"{feed}/*", out)
    assert _same(again, windows)
    total = windows.count()
    # Only windows that were open when a run ended are written by the next one too.
    assert spark.read.parquet(f"{out}/counts").count() < 1.5 * total
    assert spark.read.format("statestore").load(f"{out}/checkpoint").count() < total / 2


def test_sql_text_without_windows_runs_on_a_stream(spark, odd_dir, scratch_dir):
    feed, out = _feed_folder(scratch_dir), os.path.join(scratch_dir, "out")
    sql = "SELECT c.user, count(c.url) AS clicks FROM clicks c GROUP BY c.user"
    for _ in _land(spark, odd_dir, "click_lines", "line_id", feed, 2):
        counts = jobs.click_counts_sql_stream(spark, f"{feed}/*", out, sql, keys=("user",))
    expected = reports.click_counts(spark, odd_dir).groupBy("user").agg(F.sum("cnt").alias("clicks"))
    assert _same(counts, expected)


def test_changelog_applied_equals_stream_totals(spark, odd_dir):
    log = streams.live_score_totals_job(spark, odd_dir)
    assert _same(cl.apply_changelog(log), streams.stream_score_totals(spark, odd_dir))


def test_stream_firings_follow_the_rules_with_one_line_per_batch(spark, scratch_dir):
    # Made-up keyed lines: (offset after B in ms), all key "a"; the same rows
    # the table rules label in test_watermarks, plus a late row for a window
    # that had no on-time row.
    offsets = [1000, 4000, 7998, 2000, 7999, 3000, 8000, 3500, 10000, 4500, 13000, 9000,
               20000, 14999]
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    for _ in _one_line_each(spark, feed, offsets):
        firings = streams.stream_lateness_firings(spark, f"{feed}/*", out)
    got = sorted((r.w_end - B, r.late_seq, r.cnt, r.first_ms - B, r.last_ms - B)
                 for r in firings.collect())

    table_rows = spark.createDataFrame([(i + 1, "a", B + off) for i, off in enumerate(offsets)],
                                       "line_id long, key string, ts_ms long")
    want = sorted((r.w_end - B, r.late_seq, r.cnt, r.first_ms - B, r.last_ms - B)
                  for r in windows.lateness_firings(windows.lateness_labels(table_rows))
                  .collect())
    assert got == want
    assert (5000, 6, 4, 1000, 4000) in got and (5000, 8, 5, 1000, 4000) in got


def test_watermark_progress_accounts_for_every_row(spark, odd_dir, scratch_dir):
    feed = _feed_folder(scratch_dir)
    for _ in _land(spark, odd_dir, "keyed_lines", "line_id", feed, 3):
        pass
    report = streams.stream_watermark_progress(
        spark, f"{feed}/*", os.path.join(scratch_dir, "out"), 1).orderBy("batch_id").collect()
    assert len(report) == 3
    raw = spark.read.parquet(f"{odd_dir}/keyed_lines.parquet").count()
    assert sum(r.input_rows for r in report) == raw
    labels = reports.keyed_late_labels_lateness(spark, odd_dir)
    assert sum(r.parsed_rows for r in report) == labels.count()
    assert sum(r.late_rows for r in report) == labels.filter("status = 'late'").count()
    assert sum(r.dropped_rows for r in report) == labels.filter("status = 'dropped'").count()
    assert report[0].watermark is None
    marks = [r.watermark for r in report[1:]]
    assert marks == sorted(marks) and None not in marks

def test_update_stream_resumes_without_double_counting(spark, odd_dir, scratch_dir):
    feed = _feed_folder(scratch_dir)
    out = os.path.join(scratch_dir, "out")
    for _ in _land(spark, odd_dir, "score_events", "seq", feed, 3):
        totals = streams.stream_score_totals(spark, f"{feed}/*", out)
    assert _same(totals, reports.score_totals(spark, odd_dir))
    out = os.path.join(scratch_dir, "out-clicks")
    feed = os.path.join(scratch_dir, "feed-clicks")
    for _ in _land(spark, odd_dir, "click_lines", "line_id", feed, 2):
        counts = streams.stream_running_url_counts(spark, f"{feed}/*", out,
                                                   max_files_per_trigger=1)
    assert _same(counts, reports.running_url_counts(spark, odd_dir))


def test_two_stage_streams_equal_the_tables_across_batches(spark, odd_dir, scratch_dir):
    keyed_feed = os.path.join(scratch_dir, "keyed")
    click_feed = os.path.join(scratch_dir, "clicks")
    for _ in _land(spark, odd_dir, "keyed_lines", "line_id", keyed_feed, 4):
        pass
    for _ in _land(spark, odd_dir, "click_lines", "line_id", click_feed, 3):
        pass
    # One landed file per micro-batch: the carried maximum crosses batches.
    summary = streams.window_summary_query(spark, f"{keyed_feed}/*",
                                           os.path.join(scratch_dir, "s"), 1)
    assert _same(summary, reports.window_summary(spark, odd_dir))
    counts = streams.click_counts_query(spark, f"{click_feed}/*",
                                        os.path.join(scratch_dir, "c"), 1)
    assert _same(counts, reports.click_counts(spark, odd_dir))
    final = streams.stream_window_lateness_final(spark, f"{keyed_feed}/*",
                                                 os.path.join(scratch_dir, "f"), 1)
    expected = reports.window_final_with_lateness(spark, odd_dir).drop("late_rows")
    assert _same(final, expected)
    firings = streams.stream_lateness_firings(spark, f"{keyed_feed}/*",
                                              os.path.join(scratch_dir, "l"), 1)
    assert _same(firings, reports.window_lateness_firings(spark, odd_dir))
    sql = jobs.click_counts_sql_stream(spark, odd_dir)
    assert _same(sql, reports.click_counts(spark, odd_dir))


def test_windowed_jobs_take_more_input_after_each_run(spark, odd_dir, scratch_dir):
    feed = _feed_folder(scratch_dir)
    out = os.path.join(scratch_dir, "out")
    for _ in _land(spark, odd_dir, "keyed_lines", "line_id", feed, 3):
        summary = jobs.window_summary_job(spark, f"{feed}/*", f"{out}/keyed")
    assert _same(summary, reports.window_summary(spark, odd_dir))
    closed = streams.window_summary_query(spark, f"{feed}/*", f"{out}/keyed", flush=False)
    assert closed.exceptAll(summary).count() == 0 and closed.count() < summary.count()
    feed = os.path.join(scratch_dir, "clicks")
    for _ in _land(spark, odd_dir, "click_lines", "line_id", feed, 3):
        counts = jobs.click_counts_job(spark, f"{feed}/*", f"{out}/clicks")
    assert _same(counts, reports.click_counts(spark, odd_dir))


def test_far_times_keep_their_windows_on_the_stream(spark, scratch_dir):
    # Made-up keyed lines: microseconds in the milliseconds field, and both ends of BIGINT.
    times = [B, B * 1000, 2**63 - 1, -2**63, B + 1]
    rows = [(i, dt.datetime(2026, 3, 2), "gw-1", f"k{i},{t}") for i, t in enumerate(times)]
    feed = os.path.join(scratch_dir, "feed")
    _land_rows(spark.createDataFrame(rows, KEYED_LINES), feed, "keyed_lines")
    table = reports.window_summary(spark, feed)
    assert _same(streams.stream_window_summary(spark, feed), table)
    assert {r.key: r.first_ms for r in table.collect()} == {
        "k0": B, "k1": B * 1000, "k2": 2**63 - 1}
    assert _same(streams.stream_lateness_firings(spark, feed),
                 reports.window_lateness_firings(spark, feed))
    assert reports.late_row_report(spark, feed).count() == 5


def test_a_hot_name_keeps_its_running_total_across_batches(spark, scratch_dir):
    feed, out = _feed_folder(scratch_dir), os.path.join(scratch_dir, "out")
    for part in range(3):
        # Made-up scores: one name holds most rows, and its sum often stays the same.
        rows = spark.range(part * 30_000, (part + 1) * 30_000).selectExpr(
            "id seq", "timestamp_millis(id) arrival_ts", "id user_id",
            "CASE WHEN id % 10 < 8 THEN 'hot' WHEN id % 10 = 8 THEN NULL ELSE 'n' || id % 97 END name",
            "'p' project", "int(id % 3 - 1) score", "string(NULL) entered_at")
        _land_rows(rows, f"{feed}/part-{part}", "score_events")
        got = streams.live_score_totals_job(spark, f"{feed}/*", out)
    scores = spark.read.parquet(f"{feed}/*/score_events.parquet")
    assert _same(got, cl.running_sum_changelog(scores))


def test_edit_totals_do_not_depend_on_landing_order(spark, sf_small, scratch_dir):
    """Edits landed newest first, one file per run, still all count."""
    feed = _feed_folder(scratch_dir)
    for _ in _land(spark, sf_small, "wiki_edits", [("arrival_ts", "descending")], feed, 4):
        got = jobs.edit_totals_job(spark, f"{feed}/*", os.path.join(scratch_dir, "out"))
    assert _same(got, reports.edit_totals(spark, sf_small))


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_changes_of_a_busy_name_arrive_in_order(spark, scratch_dir, coalesce):
    feed, out = _feed_folder(scratch_dir), os.path.join(scratch_dir, "out")
    # Made-up scores, most of them of one name.
    rows = spark.range(60_000).selectExpr(
        "id seq", "timestamp_millis(id) arrival_ts", "id user_id",
        "CASE WHEN id % 10 < 8 THEN 'busy' ELSE 'n' || id % 7 END name",
        "'p' project", "int(id % 3) score", "string(NULL) entered_at")
    _land_rows(rows, feed, "score_events")
    arrived = {}

    def receive(batch, batch_id):
        for row in batch.select("name", "seq", "is_add").toLocalIterator():
            arrived.setdefault(row.name, []).append((row.seq, row.is_add))

    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesce)
    try:
        streams.changelog_to_callback(spark, feed, out, receive)
    finally:
        spark.conf.set(setting, before)
    assert len(arrived) == 8 and len(arrived["busy"]) > 60_000
    assert all(seqs == sorted(seqs) for seqs in arrived.values())
