"""The funnel of pages equals a plain fold over clicks in arrival order."""

from __future__ import annotations

import random

import pytest

from tumbleweed.operators import funnel
from tumbleweed.plans import reports, tables

PAGES = ("/home", "/cart", "/pay")
HOUR = 3_600_000


def fold(rows, pages):
    """Plain fold: ``{(user, w_start): (passes, stage)}``."""
    found = {}
    for line_id, user, url, ts_ms in sorted(rows, key=lambda r: r[0]):
        key = (user, ts_ms // HOUR * HOUR)
        passes, stage = found.get(key, (0, 0))
        if url == pages[stage]:
            stage += 1
            if stage == len(pages):
                passes, stage = passes + 1, 0
        found[key] = passes, stage
    return found


def as_dict(df):
    rows = df.collect()
    found = {(r["user"], r["w_start"]): (r["passes"], r["stage"]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("pages", [PAGES, ("/home",)])
def test_blocks_chain_to_the_plain_fold(spark, monkeypatch, pages):
    monkeypatch.setattr(funnel, "BLOCK_IDS", 7)
    pick = random.Random(5)
    urls = [*PAGES, "/x", "/home\r", ""]
    rows = [(i, pick.choice(["a", "b", ""]), pick.choice(urls), pick.randrange(-HOUR, HOUR))
            for i in range(400)]
    rows += [r for r in rows if r[0] % 9 == 0]  # copies of a click
    rows.append((500, "idle", "/x", 5))
    df = spark.createDataFrame(rows, "line_id long, user string, url string, ts_ms long")
    assert as_dict(funnel.funnel_progress(df, pages, HOUR)) == fold(rows, pages)


def test_report_on_the_click_feed(spark, sf_small):
    clicks = tables.clicks(spark, sf_small).select("line_id", "user", "url", "ts_ms").collect()
    assert as_dict(reports.click_funnel(spark, sf_small)) == fold(clicks, PAGES)


def test_pages_must_be_distinct(spark):
    df = spark.createDataFrame([], "line_id long, user string, url string, ts_ms long")
    assert as_dict(funnel.funnel_progress(df, PAGES, HOUR)) == {}
    with pytest.raises(ValueError):
        funnel.funnel_progress(df, ("/a", "/a"), HOUR)
