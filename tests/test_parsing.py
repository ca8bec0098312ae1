"""Parsing of raw click and keyed lines, and the quarantine of bad ones."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tumbleweed.operators import parsing
from tumbleweed.schemas import CLICK_LINES, KEYED_LINES

T0 = dt.datetime(2019, 2, 1, 10, 30, 20)

# Awkward lines and how each parses as a click and as a keyed event; None
# means the line is bad.
AWKWARD = [
    ("a,12,extra", ("a", "12"), ("a", 12)),
    (",12", ("", "12"), ("", 12)),
    ("a,+12", ("a", "+12"), ("a", 12)),
    ("a,-7", ("a", "-7"), ("a", -7)),
    ("a, 12", ("a", " 12"), None),
    ("a,1.5", ("a", "1.5"), None),
    ("a,12.0", ("a", "12.0"), None),
    ("a,12\r", ("a", "12\r"), None),
    ("a,9223372036854775807", ("a", "9223372036854775807"), ("a", 9223372036854775807)),
    ("a,9223372036854775808", ("a", "9223372036854775808"), None),
    ("a,,x", ("a", ""), None),
    ('"a,b",12', ('"a', 'b"'), None),
    ("a,", None, None),
    ("a,,", None, None),
    ("a", None, None),
    ("", None, None),
    ("   ", None, None),
    (" U12 ,/x y", (" U12 ", "/x y"), None),
]


def _lines(spark, schema):
    rows = [(i, T0, "src", line) for i, (line, _, _) in enumerate(AWKWARD)]
    return spark.createDataFrame(rows, schema)


def test_click_lines_parse_verbatim(spark):
    got = {r.line_id: (r.user, r.url)
           for r in parsing.parse_click_lines(_lines(spark, CLICK_LINES)).collect()}
    want = {i: c for i, (_, c, _) in enumerate(AWKWARD) if c is not None}
    assert got == want


def test_click_rejects_complement_parsed(spark):
    lines = _lines(spark, CLICK_LINES)
    bad = {r.line_id: r for r in parsing.rejected_click_lines(lines).collect()}
    assert set(bad) == {i for i, (_, c, _) in enumerate(AWKWARD) if c is None}
    assert {r.reason for r in bad.values()} == {"too_few_fields"}
    assert all(bad[i].value == AWKWARD[i][0] for i in bad)


def test_keyed_lines_strict_integers(spark):
    got = {r.line_id: (r.key, r.ts_ms)
           for r in parsing.parse_keyed_lines(_lines(spark, KEYED_LINES)).collect()}
    want = {i: k for i, (_, _, k) in enumerate(AWKWARD) if k is not None}
    assert got == want


def test_keyed_reject_reasons(spark):
    bad = {r.line_id: r.reason
           for r in parsing.rejected_keyed_lines(_lines(spark, KEYED_LINES)).collect()}
    for i, (line, click, keyed) in enumerate(AWKWARD):
        if keyed is not None:
            assert i not in bad
        elif click is None:
            assert bad[i] == "too_few_fields", line
        else:
            assert bad[i] == "bad_time", line


def test_fail_mode_stops_on_bad_line(spark):
    with pytest.raises(Exception, match="unparseable"):
        parsing.parse_click_lines(_lines(spark, CLICK_LINES), on_error="fail").collect()


@pytest.mark.parametrize("table, parse, reject", [
    ("click_lines", parsing.parse_click_lines, parsing.rejected_click_lines),
    ("keyed_lines", parsing.parse_keyed_lines, parsing.rejected_keyed_lines),
])
def test_every_odd_row_lands_once(spark, odd_dir, table, parse, reject):
    raw = spark.read.parquet(f"{odd_dir}/{table}.parquet")
    good = parse(raw).select("line_id")
    bad = reject(raw).select("line_id")
    assert good.count() + bad.count() == raw.count()
    assert good.union(bad).exceptAll(raw.select("line_id")).count() == 0


def _split_rule(line):
    """Split at every comma and drop trailing empty fields."""
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return fields


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="ab,1 -+\"\r9", max_size=12), min_size=1, max_size=40))
def test_parsers_follow_the_split_rule(spark, lines):
    rows = [(i, T0, "src", line) for i, line in enumerate(lines)]
    clicks = {r.line_id: (r.user, r.url)
              for r in parsing.parse_click_lines(spark.createDataFrame(rows, CLICK_LINES)).collect()}
    keyed = {r.line_id: (r.key, r.ts_ms)
             for r in parsing.parse_keyed_lines(spark.createDataFrame(rows, KEYED_LINES)).collect()}
    want_clicks, want_keyed = {}, {}
    for i, line in enumerate(lines):
        fields = _split_rule(line)
        if len(fields) < 2:
            continue
        want_clicks[i] = (fields[0], fields[1])
        if re.fullmatch(r"[+-]?[0-9]+", fields[1]) and -2**63 <= int(fields[1]) < 2**63:
            want_keyed[i] = (fields[0], int(fields[1]))
    assert clicks == want_clicks
    assert keyed == want_keyed
