"""Numbering of landed text lines: split files, restarts, and files out of order."""

from __future__ import annotations

import os

import pytest

from tumbleweed.plans import jobs


def _land(folder, name, lines, end="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + end)


def test_lines_keep_their_numbers_over_split_files_and_restarts(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    # Made-up lines: most are good, some bad, empty or ending in a carriage return.
    kinds = ["k{0},{0}", "k{0},{0}", "é,{0},x", "", "{0}", "k,{0}\r", "k,+{0}"]
    lines = [kinds[i % len(kinds)].format(i) for i in range(30_000)]
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20000")
    try:
        _land(feed, "a-1", lines[:20_000])
        _land(feed, "a-2", lines[20_000:20_001])
        jobs.text_feed_job(spark, feed, out)
        assert spark.read.parquet(f"{out}/pieces").filter("file = 'a-1'").count() > 5
        _land(feed, "a-3", [], end="")
        jobs.text_feed_job(spark, feed, out)
        _land(feed, "b", lines[20_001:], end="")
        events = jobs.text_feed_job(spark, feed, out).collect()
    finally:
        spark.conf.set(setting, before)
    want = {i + 1: (line.split(",")[0], int(line.split(",")[1])) for i, line in enumerate(lines)
            if i % len(kinds) in (0, 1, 2, 6)}
    assert len(events) == len(want) and {r.line_no: (r.key, r.ts_ms) for r in events} == want
    bad = spark.read.parquet(f"{out}/quarantine").collect()
    assert {r.line_no: r.value for r in bad} == {i + 1: v for i, v in enumerate(lines) if i + 1 not in want}
    assert len(bad) + len(events) == len(lines)


def test_a_file_with_an_earlier_name_fails(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    _land(feed, "b", ["k,1"])
    jobs.text_feed_job(spark, feed, out)
    _land(feed, "a", ["k,2"])
    with pytest.raises(Exception, match="landed after a later file name"):
        jobs.text_feed_job(spark, feed, out)
