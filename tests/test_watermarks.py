"""Watermark audit, lateness labels and the distributed prefix scan."""

from __future__ import annotations

import random

import pytest

from tumbleweed.operators import windows
from tumbleweed.operators.scan import Measure, ordered_prefix
from tumbleweed.operators.watermarks import late_labels, watermark_trace

B = 1549017020000

# (seq, offset after B in ms), all key "a": window 5 s, delay 3 s.
KEYED = [(1, 1000), (2, 4000), (3, 7998), (4, 2000), (5, 7999), (6, 3000),
         (7, 8000), (8, 3500), (9, 10000), (10, 4500), (11, 13000)]
NO_LATENESS = ["on_time"] * 5 + ["dropped", "on_time", "dropped", "on_time", "dropped", "on_time"]
WITH_LATENESS = ["on_time"] * 5 + ["late", "on_time", "late", "on_time", "dropped", "on_time"]


def _keyed(spark):
    rows = [(seq, "a", B + off) for seq, off in KEYED]
    return spark.createDataFrame(rows, "line_id long, key string, ts_ms long")


def test_labels_without_and_with_lateness(spark):
    ev = _keyed(spark)
    got = [r.status for r in late_labels(ev, 3000, 5000).orderBy("line_id").collect()]
    assert got == NO_LATENESS
    got = [r.status for r in late_labels(ev, 3000, 5000, 2000).orderBy("line_id").collect()]
    assert got == WITH_LATENESS


def test_trace_watermarks(spark):
    rows = watermark_trace(_keyed(spark), 3000, 5000).orderBy("line_id").collect()
    assert rows[0].wm_before == -3000
    assert [r.wm_after - B for r in rows[:5]] == [-2000, 1000, 4998, 4998, 4999]
    for prev, cur in zip(rows, rows[1:]):
        assert cur.wm_before == prev.wm_after and cur.wm_after >= prev.wm_after


def test_summary_firings_and_final(spark):
    ev = _keyed(spark)
    summary = {r.w_end - B: (r.cnt, r.first_ms - B, r.last_ms - B)
               for r in windows.window_summary(ev).collect()}
    assert summary == {5000: (3, 1000, 4000), 10000: (3, 7998, 8000), 15000: (2, 10000, 13000)}
    labelled = windows.lateness_labels(ev)
    firings = sorted((r.w_end - B, r.late_seq, r.cnt)
                     for r in windows.lateness_firings(labelled).collect())
    assert firings == [(5000, -1, 3), (5000, 6, 4), (5000, 8, 5),
                       (10000, -1, 3), (15000, -1, 2)]
    final = {r.w_end - B: (r.cnt, r.late_rows)
             for r in windows.final_with_lateness(labelled).collect()}
    assert final == {5000: (5, 2), 10000: (3, 0), 15000: (2, 0)}
    report = windows.late_row_report(labelled).collect()[0]
    assert (report.on_time, report.late, report.dropped) == (8, 2, 1)


def _brute(rows, keys):
    """Exclusive running sum, count and max per key, in (order, position) order."""
    out, seen = {}, {}
    for pos, (order, key, value) in sorted(enumerate(rows), key=lambda p: (p[1][0], p[0])):
        k = key if keys else None
        total, n, top = seen.get(k, (None, 0, None))
        out[pos] = (total, n, top)
        seen[k] = ((total or 0) + value if total is not None else value, n + 1,
                   value if top is None else max(top, value))
    return out


@pytest.mark.parametrize("keys", [(), ("key",)])
def test_prefix_scan_matches_brute_force(spark, keys):
    rng = random.Random(7)
    # One hot key holding about a third of the rows, plus a null key.
    rows = [(rng.randrange(0, 400), rng.choice(["hot"] * 5 + ["a", "b", "c", None] + ["x"] * 6),
             rng.randrange(-50, 50)) for _ in range(3000)]
    distinct = {}
    unique_rows = []
    for o, k, v in rows:
        # Equal order values are only allowed for identical copies.
        first = distinct.setdefault(o, (k, v))
        unique_rows.append((o, *first))
    df = spark.createDataFrame([(p, o, k, v) for p, (o, k, v) in enumerate(unique_rows)],
                               "pos long, ord long, key string, v long").repartition(5)
    got = ordered_prefix(df, "ord", [Measure("s", "sum", "v"), Measure("n", "count"),
                                     Measure("m", "max", "v")], keys=keys,
                         max_blocks=16, min_block_rows=50)
    result = {}
    for r in got.collect():
        result.setdefault((r.ord, r.key if keys else None), []).append((r.s_before, r.n_before,
                                                                         r.m_before))
    expected = {}
    want = _brute(unique_rows, keys)
    for pos, (o, k, v) in enumerate(unique_rows):
        expected.setdefault((o, k if keys else None), []).append(want[pos])
    assert {k: sorted(v, key=str) for k, v in result.items()} == \
        {k: sorted(v, key=str) for k, v in expected.items()}


@pytest.mark.parametrize("keys", [(), ("key",)])
def test_prefix_scan_of_copies_spreads_a_huge_copy_group(spark, keys):
    from tumbleweed.operators.scan import ordered_prefix_of_copies

    rng = random.Random(11)
    base = [(o, rng.choice(["a", "b", None]), rng.randrange(-9, 9)) for o in range(300)]
    # Order value 150 is re-sent 900 times: the largest group by far.
    rows = [r for r in base for _ in range(900 if r[0] == 150 else rng.choice([1, 1, 2, 3]))]
    df = spark.createDataFrame(rows, "ord long, key string, v long").repartition(4)
    got = ordered_prefix_of_copies(
        df, "ord", [Measure("s", "sum", "v"), Measure("n", "count"), Measure("m", "max", "v")],
        keys=keys, max_blocks=8, min_block_rows=40, chunk=64)
    assert got.count() == len(rows)
    result = {}
    for r in got.collect():
        result.setdefault((r.ord, r.key if keys else None), []).append(
            (r.s_before, r.n_before, r.m_before))
    expected = {}
    want = _brute(rows, keys)
    for pos, (o, k, v) in enumerate(rows):
        expected.setdefault((o, k if keys else None), []).append(want[pos])
    assert {k: sorted(v, key=str) for k, v in result.items()} == \
        {k: sorted(v, key=str) for k, v in expected.items()}
