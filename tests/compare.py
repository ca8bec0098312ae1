"""Multiset comparison of a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

RAW_TABLES = ("click_lines", "keyed_lines", "score_events", "wiki_edits")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    """The rows of ``pdf`` over ``columns`` as a multiset of plain tuples."""
    out: Counter = Counter()
    for rec in pdf[columns].itertuples(index=False, name=None):
        out[tuple(_norm(x) for x in rec)] += 1
    return out


def spark_rows(df) -> tuple[list[str], Counter]:
    """Collect a Spark DataFrame into a multiset (small test data only)."""
    cols = df.columns
    data = [tuple(r) for r in df.collect()]
    pdf = pd.DataFrame.from_records(data, columns=cols)
    return cols, rows_of(pdf, cols)


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[int, int, list]:
    """Rows only in Spark, rows only in DuckDB, and a few examples."""
    cols, got = spark_rows(spark_df)
    expected_pdf = con.execute(sql).df()
    expected = rows_of(expected_pdf, list(expected_pdf.columns))
    only_spark = got - expected
    only_duck = expected - got
    examples = list(only_spark.items())[:3] + list(only_duck.items())[:3]
    return sum(only_spark.values()), sum(only_duck.values()), examples
