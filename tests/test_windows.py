"""Tumbling windows in event time and processing time, and rendering."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tumbleweed.functions import render
from tumbleweed.functions.times import entry_time_ms
from tumbleweed.operators import parsing, windows

B = 1549017020000
T0 = dt.datetime(2019, 2, 1, 10, 30, 20)


def _clicks(spark):
    # Made-up click lines: (arrival offset ms, line).
    rows = [(0, "u1,/home"), (5000, "u2,/home"), (39999, "u1,/cart"), (40000, "u1,/pay"),
            (40999, "u2,/cart")]
    data = [(i + 1, T0 + dt.timedelta(milliseconds=off), "edge-01", line)
            for i, (off, line) in enumerate(rows)]
    lines = spark.createDataFrame(data, "line_id long, arrival_ts timestamp, collector string, "
                                        "value string")
    return parsing.click_events(lines)


def test_click_counts_and_their_file_lines(spark):
    counts = windows.tumbling_counts(_clicks(spark))
    lines = sorted(r.line for r in counts.select(
        render.click_count_text("user", "endT", "cnt").alias("line")).collect())
    assert lines == ["u1|2019-02-01 10:31:00.0|2", "u1|2019-02-01 10:32:00.0|1",
                     "u2|2019-02-01 10:31:00.0|1", "u2|2019-02-01 10:32:00.0|1"]


def test_edit_totals_restart_per_window(spark):
    rows = [(0, "u1", 120), (100, "u2", 7), (200, "u2", -7), (4999, "u1", -20), (5000, "u1", -5)]
    data = [(i, T0 + dt.timedelta(milliseconds=off), u, d) for i, (off, u, d) in enumerate(rows)]
    edits = spark.createDataFrame(data, "edit_seq long, arrival_ts timestamp, user string, "
                                        "byte_diff int")
    got = {(r.user, r.w_start - B): r.bytes
           for r in windows.processing_time_totals(edits).collect()}
    assert got == {("u1", 0): 100, ("u2", 0): 0, ("u1", 5000): -5}


def test_event_time_totals_count_dropped_rows(spark):
    # Made-up edits: (seq, user, event offset ms, bytes); the third is 5 s behind.
    rows = [(1, "a", 1000, 10), (2, "a", 9000, 5), (3, "a", 2000, 7), (4, "b", 9500, -3)]
    data = [(s, u, T0 + dt.timedelta(milliseconds=off), d) for s, u, off, d in rows]
    edits = spark.createDataFrame(data, "edit_seq long, user string, event_ts timestamp, "
                                        "byte_diff int")
    got = {(r.user, r.w_start - B): (r.bytes, r.dropped)
           for r in windows.event_time_totals(edits).collect()}
    assert got == {("a", 0): (10, 1), ("a", 5000): (5, 0), ("b", 5000): (-3, 0)}


def test_sorted_times_agree_with_summary(spark, sf_small):
    from tumbleweed.plans import reports
    times = reports.window_sorted_times(spark, sf_small)
    summary = reports.window_summary(spark, sf_small)
    joined = times.join(summary, ["key", "w_end"], "full_outer")
    bad = joined.filter(
        (F.col("n") != F.col("cnt")) | F.col("n").isNull() | F.col("cnt").isNull()
        | (times["first_ms"] != summary["first_ms"]) | (times["last_ms"] != summary["last_ms"]))
    assert bad.count() == 0


def test_renderings(spark):
    df = spark.createDataFrame(
        [("Ana Lo", 159, None, -44)], "name string, total long, missing string, diff long")
    row = df.select(
        render.pair_text("name", "total").alias("pair"),
        render.pair_text("missing", "diff").alias("null_pair"),
        render.totals_record_text("name", "total").alias("record"),
        render.labelled_total_text("name", "total").alias("labelled"),
        render.window_report_text(F.lit("a"), F.lit(3), F.lit(B + 1000), F.lit(B + 4000),
                                  F.lit(B), F.lit(B + 5000)).alias("report"),
    ).first()
    assert row.pair == "(Ana Lo,159)"
    assert row.null_pair == "(null,-44)"
    assert row.record == "UserResult{name='Ana Lo', sumNum=159}"
    assert row.labelled == "name:Ana Lo,total:159"
    assert row.report == ("(a) count: 3, first: 2019-02-01 10:30:21.000, last: "
                          "2019-02-01 10:30:24.000, window: 2019-02-01 10:30:20.000 <----> "
                          "2019-02-01 10:30:25.000")


def test_entry_times_strict(spark):
    texts = ["2019-02-01 10:30:20", "2019-02-30 10:00:00", "2019-02-01 24:00:00",
             "2019-02-01T10:30:20Z", "2019/02/01 10:30:20", "2019-02-01 10:30:20 +08", "",
             None, "2019-02-01 10:30:20\r"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ms for r in df.select(entry_time_ms("t").alias("ms")).collect()]
    assert got == [B] + [None] * 8
    shanghai = df.select(entry_time_ms("t", "Asia/Shanghai").alias("ms")).first().ms
    assert shanghai == B - 8 * 3600 * 1000


def test_window_functions_see_whole_windows(spark):
    from tumbleweed.operators.windows import apply_window_batches, apply_window_function
    # Made-up kept events: a busy key over two windows plus a quiet one.
    rows = [("a", 5000, t) for t in range(0, 5000, 7)] + \
           [("a", 10000, t) for t in range(5000, 10000, 11)] + [("b", 5000, 42), ("b", 5000, 42)]
    kept = spark.createDataFrame(rows, "key string, w_end long, ts_ms long")
    expected = pd.DataFrame(rows, columns=["key", "w_end", "ts_ms"]).groupby(
        ["key", "w_end"]).ts_ms.agg(["size", "min", "max"]).reset_index()
    want = {(r.key, r.w_end): (r["size"], r["min"], r["max"]) for _, r in expected.iterrows()}

    def per_batch(pdf):
        g = pdf.groupby(["key", "w_start", "w_end"], sort=False)
        out = g.ts_ms.agg(n="size", lo="min", hi="max").reset_index()
        return out[["key", "w_end", "n", "lo", "hi"]]

    schema = "key string, w_end long, n long, lo long, hi long"
    for partitions in (1, 3):
        got = apply_window_batches(kept, per_batch, schema, partitions=partitions).collect()
        assert {(r.key, r.w_end): (r.n, r.lo, r.hi) for r in got} == want

    def per_window(group, pdf):
        key, w_start, w_end = group
        assert w_end - w_start == 5000 and (pdf["key"] == key).all()
        return pd.DataFrame({"key": [key], "w_end": [w_end], "n": [len(pdf)],
                             "lo": [pdf.ts_ms.min()], "hi": [pdf.ts_ms.max()]})

    got = apply_window_function(kept, per_window, schema, partitions=2).collect()
    assert {(r.key, r.w_end): (r.n, r.lo, r.hi) for r in got} == want


def test_renderings_ignore_the_session_zone(spark):
    # The second time is one that clocks in New York skip.
    df = spark.createDataFrame([(B, "2019-02-01 10:30:20"), (1772937000000, "2026-03-08 02:30:00")],
                               "ms long, t string").coalesce(1)
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            from tumbleweed.functions.times import format_ms
            row = df.select(format_ms("ms", "yyyy-MM-dd HH:mm:ss.SSS").alias("utc"),
                            format_ms("ms", "HH:mm", "Asia/Shanghai").alias("sh"),
                            entry_time_ms("t").alias("e"),
                            entry_time_ms("t", "Asia/Shanghai").alias("es")).collect()
            results.append(tuple(map(tuple, row)))
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == (
        ("2019-02-01 10:30:20.000", "18:30", B, B - 8 * 3600 * 1000),
        ("2026-03-08 02:30:00.000", "10:30", 1772937000000, 1772937000000 - 8 * 3600 * 1000))
    assert len(set(results)) == 1


def test_custom_window_summary_matches_pandas(spark, sf_small):
    from tumbleweed.plans import reports

    got = reports.custom_window_summary(spark, sf_small).toPandas()
    labels = reports.keyed_late_labels(spark, sf_small).filter("status = 'on_time'").toPandas()
    want = {}
    for (key, w_end), grp in labels.groupby(["key", "w_end"]):
        times = grp.ts_ms.sort_values().to_numpy()
        gaps = times[1:] - times[:-1]
        want[(key, w_end)] = (len(times), times[0], times[-1],
                              float(np.median(gaps)) if len(gaps) else None)
    have = {}
    for r in got.itertuples(index=False):
        gap = None if pd.isna(r.median_gap_ms) else float(r.median_gap_ms)
        have[(r.key, r.w_end)] = (r.n, r.first_ms, r.last_ms, gap)
        assert r.w_end - r.w_start == 5000
    assert have == want
