"""Operators over ordered rows: levels, ranks, slowest sources and windows in chunks."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from tumbleweed.operators import scan
from tumbleweed.operators.levels import running_levels
from tumbleweed.operators.ranks import ranked_values
from tumbleweed.operators.watermarks import slowest_source_labels
from tumbleweed.operators.windows import thin_out, walk_windows


@pytest.fixture()
def small_blocks(monkeypatch):
    """Cut scans into many blocks, as large tables do."""
    defaults = list(scan.ordered_prefix.__defaults__)
    names = scan.ordered_prefix.__code__.co_varnames[:scan.ordered_prefix.__code__.co_argcount]
    at = names[-len(defaults):].index("min_block_rows")
    defaults[at] = 50
    monkeypatch.setattr(scan.ordered_prefix, "__defaults__", tuple(defaults))


def test_levels_equal_a_plain_fold(spark, small_blocks):
    rng = random.Random(3)
    # Made-up changes: key "busy" holds most rows.
    rows = [(rng.choice(["busy"] * 8 + ["a", None]), i, rng.randrange(-9, 10)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, i long, change long")
    want, level, total, low = {}, {}, {}, {}
    half = {}
    for k, i, change in rows:
        before = level.get(k, 0)
        level[k] = max(0, before + change)
        total[k] = total.get(k, 0) + change
        low[k] = min(low.get(k, 0), total[k])
        want[i] = (before, level[k])
        if i == 999:
            half = {k: (total[k], low[k]) for k in total}
    got = running_levels(df, ("k",), "change", "i").collect()
    assert {r.i: (r.level_before, r.level) for r in got} == want
    # The second half goes on from the sums of the first.
    before = spark.createDataFrame([(k, *v) for k, v in half.items()], "k string, total long, low long")
    rest = running_levels(df.filter("i > 999"), ("k",), "change", "i", before).collect()
    assert {r.i: (r.level_before, r.level) for r in rest} == {i: v for i, v in want.items() if i > 999}


def test_ranked_values_are_exact(spark):
    rng = random.Random(4)
    ends = [-2**63, 2**63 - 1, 0, -1]
    rows = [(rng.choice(["a", "b", None]), rng.choice([rng.randrange(-99, 99), rng.randrange(2**50), *ends]), i)
            for i in range(3000)] + [("one", 5, 7), ("two", 2, 0), ("two", 1, 0)]
    df = spark.createDataFrame(rows, "g string, v long, w long")
    wanted = {"p1": ("v", 1), "p50": ("v", 50), "p99": ("v", 99), "w50": ("w", 50), "top": ("w", 100)}
    got = {r.g: r for r in ranked_values(df, ["g"], wanted).collect()}
    for g in ["a", "b", None, "one", "two"]:
        columns = {"v": sorted(r[1] for r in rows if r[0] == g), "w": sorted(r[2] for r in rows if r[0] == g)}
        n = len(columns["v"])
        assert got[g].cnt == n
        for name, (column, percent) in wanted.items():
            assert got[g][name] == columns[column][-(-percent * n // 100) - 1], (g, name)


def test_slowest_of_thousands_of_sources(spark, small_blocks):
    rng = random.Random(5)
    sources = [f"s{i}" for i in range(3000)]
    # Made-up events: each source sends once before any sends again, some never do.
    rows = [(i, rng.choice(sources[:20]) if i > 3000 else sources[i % 3000], i * 10 + rng.randrange(-400, 400))
            for i in range(5000)]
    df = spark.createDataFrame(rows, "line_id long, source string, ts_ms long")
    for known in (sources, sources + ["silent"]):
        tops, want = dict.fromkeys(known, 0), {}
        for i, source, time in rows:
            want[i] = min(tops.values()) - 3000
            tops[source] = max(tops[source], time)
        got = slowest_source_labels(df, "source", spark.createDataFrame([(s,) for s in known], "source string"),
                                    3000, 5000)
        assert {r.line_id: r.wm_before for r in got.collect()} == want


def test_windows_are_walked_in_chunks(spark):
    rng = random.Random(6)
    rows = [(k, rng.randrange(9000)) for k in ["busy"] * 5000 + ["a", None, "b"] * 20]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "64")
    try:
        df = spark.createDataFrame(rows, "k string, t long")
        got = walk_windows(df, thin_out(50, ["k", "t", "n", "last"], "t"), "k string, t long, n long, last long",
                           ["k"], "t", 3).collect()

        def largest(window, chunk, state):
            if chunk is None:
                return pd.DataFrame({"k": [window[0]], "n": [state]}), None
            return None, max(state or 0, len(chunk))
        chunks = walk_windows(df, largest, "k string, n long", ["k"], "t", 3).collect()
    finally:
        spark.conf.set(setting, before)
    want = []
    for key in ("busy", "a", "b", None):
        kept = []
        for time in sorted(t for k, t in rows if k == key):
            if not kept or time >= kept[-1][1] + 50:
                kept.append([key, time, 0, time])
            kept[-1][2:] = kept[-1][2] + 1, time
        want += map(tuple, kept)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert max(r.n for r in chunks) <= 64 and len(chunks) == 4
