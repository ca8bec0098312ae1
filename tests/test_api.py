"""Readers, views, folds and whole-window functions on streams."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from tumbleweed.operators import parsing, windows
from tumbleweed.plans import reports, tables
from tumbleweed.sources import read_line_stream, stamp_arrival
from tumbleweed.streaming import operators as so
from tumbleweed.streaming.runs import batch_sink, file_sink, run_available


def test_text_line_stream_with_arrival_stamp(spark, scratch_dir):
    feed = os.path.join(scratch_dir, "lines")
    os.makedirs(feed)
    # Made-up click lines in a landed text file.
    with open(os.path.join(feed, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("u1,/home\nu2,/cart,ref=mail\nbad\n")
    lines = stamp_arrival(read_line_stream(spark, feed))
    lines = lines.withColumn("line_id", F.lit(None).cast("bigint"))
    clicks = parsing.parse_click_lines(lines)
    out = os.path.join(scratch_dir, "out")
    run_available(file_sink(clicks, f"{out}/clicks", f"{out}/checkpoint"))
    got = sorted((r.user, r.url) for r in spark.read.parquet(f"{out}/clicks").collect())
    assert got == [("u1", "/home"), ("u2", "/cart")]
    assert spark.read.parquet(f"{out}/clicks").filter("cTime IS NULL").count() == 0


def test_registered_view_answers_sql(spark, sf_small):
    events = parsing.parse_keyed_lines(tables.keyed_lines(spark, sf_small))
    tables.register_view(events.select("key", "ts_ms", "arrival_ts"), "keyed",
                         ["k", "t", "arrived"], rowtime="rowtime", time="arrived")
    got = spark.sql("SELECT e.k, count(*) AS n FROM keyed e GROUP BY e.k")
    want = events.groupBy(F.col("key").alias("k")).agg(F.count(F.lit(1)).alias("n"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_window_fold_follows_arrival_order(spark):
    rows = [(1, "a", 5000, 3), (3, "a", 5000, 1), (2, "a", 5000, 2), (4, "b", 5000, 7)]
    df = spark.createDataFrame(rows, "line_id long, key string, w_end long, v long")
    summed = {r.key: r.folded for r in windows.window_fold(
        df, "v", F.lit(0).cast("long"), lambda acc, x: acc + x).collect()}
    assert summed == {"a": 6, "b": 7}
    # Order-sensitive: acc * 10 + x reads the values as digits in arrival order.
    digits = {r.key: r.folded for r in windows.window_fold(
        df, "v", F.lit(0).cast("long"), lambda acc, x: acc * 10 + x).collect()}
    assert digits == {"a": 321, "b": 7}


def test_whole_window_function_on_a_stream(spark, odd_dir, scratch_dir):
    from tumbleweed.plans.streams import feed_stream
    from tumbleweed.schemas import KEYED_LINES
    from tumbleweed.streaming.judge import judge_batches, judged_rows

    out = os.path.join(scratch_dir, "out")
    lines = feed_stream(spark, odd_dir, "keyed_lines", KEYED_LINES)
    judge = judge_batches(out, parsing.parse_keyed_lines, None, 3000, 5000)
    run_available(batch_sink(lines, judge, f"{out}/checkpoint"))

    def summarise(group, rows: pd.DataFrame) -> pd.DataFrame:
        key, w_start, w_end = group
        return pd.DataFrame({"key": [key], "cnt": [len(rows)], "first_ms": [rows.ts_ms.min()],
                             "last_ms": [rows.ts_ms.max()], "w_start": [w_start], "w_end": [w_end]})

    summary = reports.window_summary(spark, odd_dir)
    got = windows.apply_window_function(judged_rows(spark, out), summarise, summary.schema)
    assert got.exceptAll(summary).count() == 0 and summary.exceptAll(got).count() == 0


def test_edit_events_landed_as_json(spark, scratch_dir):
    import json

    from tumbleweed.schemas import WIKI_EDITS
    from tumbleweed.sinks.batches import batch_folder_writer, latest_per_key, read_batches
    from tumbleweed.sources import read_stream

    feed = os.path.join(scratch_dir, "edits")
    os.makedirs(feed)
    # Made-up edit events: (arrival ms after 2019-02-01 10:30:20 UTC, user, bytes).
    base = 1549017020000
    events = [(0, "u1", 120), (100, "u2", 7), (200, "u2", -7), (4999, "u1", -20), (5000, "u1", -5)]
    with open(os.path.join(feed, "part-0.json"), "w", encoding="utf-8") as fh:
        for i, (off, user, diff) in enumerate(events):
            stamp = pd.Timestamp(base + off, unit="ms", tz="UTC").isoformat()
            fh.write(json.dumps({"edit_seq": i, "event_ts": stamp, "arrival_ts": stamp,
                                 "channel": "#en.wiki", "title": "T", "user": user,
                                 "byte_diff": diff, "is_minor": False, "is_new": False,
                                 "is_unpatrolled": False, "is_bot_edit": False,
                                 "is_special": False, "is_talk": False}) + "\n")
    edits = read_stream(spark, feed, WIKI_EDITS, fmt="json")
    totals = so.processing_time_totals(edits)
    out = os.path.join(scratch_dir, "out")
    run_available(batch_sink(totals, batch_folder_writer(f"{out}/batches"), f"{out}/ck"))
    got = latest_per_key(read_batches(spark, f"{out}/batches"), ["user", "w_start"], ["bytes"])
    assert {(r.user, r.w_start - base): r.bytes for r in got.collect()} == \
        {("u1", 0): 100, ("u2", 0): 0, ("u1", 5000): -5}


def test_exactly_once_skips_a_replayed_batch(spark, scratch_dir):
    from tumbleweed.sinks.callbacks import ExactlyOnce

    calls = []
    sink = ExactlyOnce(lambda rows, batch_id: calls.append((batch_id, rows.count())),
                       os.path.join(scratch_dir, "ledger"))
    batch = spark.createDataFrame([(1,), (2,)], "x long")
    sink(batch, 0)
    sink(batch, 0)
    sink(batch.limit(1), 1)
    assert calls == [(0, 2), (1, 1)]
