"""Totals, the retraction changelog, and applying a changelog."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tumbleweed.operators import changelog as cl
from tumbleweed.operators import totals

SCORES = [
    (1, 1, "s1", "java", 80), (2, 1, "s1", "C", 79), (3, 2, "s2", "python", 99),
    (4, 2, "s2", "java", 100), (5, 3, "s3", "C", 100), (6, 3, "s3", "java", 60),
]
SCHEMA = "seq long, userId long, name string, project string, score int"


def test_totals_and_changelog_of_the_six_scores(spark):
    df = spark.createDataFrame(SCORES, SCHEMA)
    got = {r.name: r.sumNum for r in totals.score_totals(df).collect()}
    assert got == {"s1": 159, "s2": 199, "s3": 160}
    rows = sorted(tuple(r) for r in cl.running_sum_changelog(df).collect())
    assert rows == [
        (1, True, "s1", 80), (2, False, "s1", 80), (2, True, "s1", 159),
        (3, True, "s2", 99), (4, False, "s2", 99), (4, True, "s2", 199),
        (5, True, "s3", 100), (6, False, "s3", 100), (6, True, "s3", 160),
    ]
    values = cl.drop_flag(cl.running_sum_changelog(df))
    assert values.count() == 9 and values.columns == ["seq", "name", "sumNum"]


def test_zero_scores_namesakes_nulls_and_wide_sums(spark):
    rows = [
        (1, 1, "z", "p", 0), (2, 1, "z", "p", 5), (3, 1, "z", "p", 0),
        (4, 7, "twin", "p", 1), (5, 8, "twin", "q", 2),
        (6, 9, None, "p", 3), (7, 9, None, "p", 4),
        (8, 2, "big", "p", 2147483647), (9, 2, "big", "p", 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.name: r.sumNum for r in totals.score_totals(df).collect()}
    assert got == {"z": 5, "twin": 3, None: 7, "big": 2147483648}
    log = sorted(tuple(r) for r in cl.running_sum_changelog(df).filter("name = 'z'").collect())
    assert log == [(1, True, "z", 0), (2, False, "z", 0), (2, True, "z", 5)]
    assert totals.score_totals_sql(spark, df).exceptAll(totals.score_totals(df)).count() == 0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "A", " a", None]),
                          st.integers(-5, 5)), min_size=1, max_size=40),
       st.integers(1, 6))
def test_applying_the_changelog_gives_the_totals(spark, rows, parts):
    data = [(i + 1, 0, name, "p", score) for i, (name, score) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    log = cl.running_sum_changelog(df)
    applied = {r.name: r.sumNum for r in cl.apply_changelog(log).collect()}
    expected = {r.name: r.sumNum for r in totals.score_totals(df).collect()}
    assert applied == expected
    adds = log.groupBy("name", "is_add").count().collect()
    per_name = {}
    for r in adds:
        per_name[r["name"]] = per_name.get(r["name"], 0) + (r["count"] if r.is_add else -r["count"])
    assert set(per_name.values()) == {1}


def test_running_count_changelog_counts_copies(spark):
    rows = [(1, "u"), (2, "u"), (2, "u"), (3, "v")]
    df = spark.createDataFrame(rows, "line_id long, user string")
    got = sorted((r.user, r.is_add, r.cnt) for r in cl.running_count_changelog(df).collect())
    assert got == [("u", False, 1), ("u", False, 2), ("u", True, 1), ("u", True, 2),
                   ("u", True, 3), ("v", True, 1)]


def test_apply_changelog_twice_is_stable_and_keeps_untouched_rows(spark):
    df = spark.createDataFrame(SCORES, SCHEMA)
    log = cl.running_sum_changelog(df)
    once = cl.apply_changelog(log)
    twice = cl.apply_changelog(log.union(log))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    table = spark.createDataFrame([("old", 5), ("s1", 1)], "name string, sumNum long")
    merged = {r.name: r.sumNum for r in cl.apply_changelog(log, table=table).collect()}
    assert merged == {"old": 5, "s1": 159, "s2": 199, "s3": 160}
