"""Plan checks and laws that hold whatever the data and partitioning."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tumbleweed.operators.watermarks import late_labels
from tumbleweed.plans import reports

TABLE_REPORTS = [
    "score_totals", "score_changelog", "running_url_counts", "running_url_count_changelog",
    "click_counts", "window_summary", "window_sorted_times", "edit_totals",
    "edit_totals_event_time", "click_watermark_audit", "keyed_late_labels_lateness",
    "window_lateness_firings", "window_final_with_lateness", "late_row_report",
    "normalise_entered_times", "window_report_text",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TABLE_REPORTS)
def test_table_reports_stay_in_the_jvm(spark, sf_small, name):
    plan = _plan(getattr(reports, name)(spark, sf_small))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize("name", ["click_counts", "window_summary", "score_totals"])
def test_scans_read_only_needed_columns(spark, sf_small, name):
    plan = getattr(reports, name)(spark, sf_small)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "collector" not in text and "gateway" not in text
    assert "entered_at" not in text and "project" not in text


def test_watermark_scan_moves_no_raw_rows_to_one_partition(spark, sf_mid):
    # Inputs smaller than one scan block (8,192 rows) are one block by
    # design; sf0.01 holds several blocks of keyed lines.
    df = reports.keyed_watermark_audit(spark, sf_mid)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Only the block summaries (one row per block) may meet in one partition.
    for part in plan.split("Exchange SinglePartition")[1:]:
        head = part.split("\n")[1:4]
        assert any("HashAggregate" in line or "Window" in line for line in head), head


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30_000)),
                min_size=1, max_size=60),
       st.integers(0, 3000), st.integers(1, 5))
def test_labels_partition_rows_and_ignore_partitioning(spark, events, lateness, parts):
    rows = [(i + 1, k, t) for i, (k, t) in enumerate(events)]
    df = spark.createDataFrame(rows, "line_id long, key string, ts_ms long")
    one = late_labels(df, 3000, 5000, lateness).select("line_id", "status", "wm_before")
    many = late_labels(df.repartition(parts), 3000, 5000, lateness).select(
        "line_id", "status", "wm_before")
    assert one.exceptAll(many).count() == 0
    got = {r.line_id: (r.status, r.wm_before) for r in one.collect()}
    assert len(got) == len(rows)
    top = 0
    for line_id, key, ts in rows:
        w_end = ts - ts % 5000 + 5000
        w = top - 3000
        want = ("on_time" if w < w_end - 1 else
                "late" if w < w_end - 1 + lateness else "dropped")
        assert got[line_id] == (want, w)
        top = max(top, ts)


def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir):
    first = reports.window_lateness_firings(spark, odd_dir).collect()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(random.Random(3).choice([3, 5, 13])))
    try:
        second = reports.window_lateness_firings(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))


def _strict_ms(text):
    import datetime as dt
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
                                        text):
        return None
    try:
        parsed = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return int(parsed.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(
    st.tuples(st.integers(1970, 2099), st.integers(1, 13), st.integers(0, 32),
              st.integers(0, 25), st.integers(0, 60), st.integers(0, 60)).map(
        lambda t: "%04d-%02d-%02d %02d:%02d:%02d" % t),
    st.sampled_from(["", " ", "2026-03-02T10:00:00Z", "2026/03/02 10:00:00",
                     "2026-03-02 10:00:00 +08", "2026-03-02 10:00", None])),
    min_size=1, max_size=40))
def test_entry_times_match_strict_parsing(spark, texts):
    from tumbleweed.functions.times import entry_time_ms

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = {r.i: r.ms for r in df.select("i", entry_time_ms("t").alias("ms")).collect()}
    assert got == {i: _strict_ms(t) for i, t in enumerate(texts)}


def test_click_counts_leave_urls_behind_and_collapse_copies_once(spark, sf_mid):
    plan = _plan(reports.click_counts(spark, sf_mid))
    assert "url#" not in plan
    assert plan.count("Exchange hashpartitioning(line_id") == 1
