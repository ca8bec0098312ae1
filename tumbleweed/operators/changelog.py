"""Retraction changelogs of running aggregates, and applying them.

A changing result is published as rows ``(seq, is_add, key, value)``: a
key's first row adds its first value; each later change retracts the old
value and adds the new one, both under the changing row's ``seq``; a row
that leaves the value unchanged emits nothing.  Applying the rows in
``seq`` order, retraction first, rebuilds the final aggregate.

On tables the running value comes from a keyed prefix scan
(``scan.ordered_prefix``), which splits hot keys across tasks; the two
rows of a change are produced with ``inline`` over a small array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.functions.times import MIN_MS
from tumbleweed.operators.scan import Measure, ordered_prefix, ordered_prefix_of_copies


def _emit(seq, flag, key, value):
    return F.struct(seq.alias("seq"), F.lit(flag).alias("is_add"),
                    key.alias("key"), value.alias("value"))


def running_sum_changelog(df: DataFrame, key: str = "name", value: str = "score",
                          order: str = "seq", out_value: str = "sumNum",
                          before: DataFrame | None = None) -> DataFrame:
    """Changelog of the running BIGINT sum of ``value`` per ``key``.

    Columns ``order, is_add, key, out_value``.  A later zero leaves the sum
    unchanged and emits nothing; a first zero emits one add of 0.  ``before``
    (``key, out_value``, one row per key) holds the sums of earlier rows, from
    which the changes go on.
    """
    rows = df.select(order, key, F.col(value).cast("bigint").alias("_v"))
    source = None
    if before is not None:
        # Each earlier sum takes part as a first row of its key.
        source, first_of_all = rows, F.lit(MIN_MS).alias(order)
        rows = rows.unionByName(before.select(first_of_all, key, F.col(out_value).alias("_v")))
    scanned = ordered_prefix(
        rows, order, [Measure("sum", "sum", "_v"), Measure("n", "count")], keys=(key,),
        bounds_source=source)
    if before is not None:
        scanned = scanned.filter(~F.col(order).eqNullSafe(F.lit(MIN_MS)))
    seq, k, v = F.col(order), F.col(key), F.col("_v")
    prev = F.coalesce(F.col("sum_before"), F.lit(0).cast("bigint"))
    first = F.col("n_before") == 0
    changes = (
        F.when(first, F.array(_emit(seq, True, k, v)))
        .when(v != 0, F.array(_emit(seq, False, k, prev), _emit(seq, True, k, prev + v)))
        .otherwise(F.array().cast("array<struct<seq:bigint,is_add:boolean,key:string,value:bigint>>"))
    )
    return scanned.select(F.inline(changes)).select(
        F.col("seq").alias(order), "is_add", F.col("key").alias(key),
        F.col("value").alias(out_value))


def running_count_changelog(df: DataFrame, key: str = "user", order: str = "line_id",
                            out_value: str = "cnt", copies: bool = False) -> DataFrame:
    """Changelog of the running row count per key, every row a change.

    The k-th row of a key adds ``k`` and, when ``k > 1``, retracts ``k - 1``.
    Rows with equal ``order`` (re-sent copies) each count; pass
    ``copies=True`` when such copies can be many.
    """
    scan = ordered_prefix_of_copies if copies else ordered_prefix
    scanned = scan(df.select(order, key), order, [Measure("n", "count")], keys=(key,))
    seq, k = F.col(order), F.col(key)
    n = F.col("n_before") + F.lit(1)
    changes = F.when(
        n == 1, F.array(_emit(seq, True, k, n))
    ).otherwise(F.array(_emit(seq, False, k, n - 1), _emit(seq, True, k, n)))
    return scanned.select(F.inline(changes)).select(
        F.col("seq").alias(order), "is_add", F.col("key").alias(key),
        F.col("value").alias(out_value))


def drop_flag(changelog: DataFrame) -> DataFrame:
    """The changelog's values without ``is_add``: retractions stay as rows."""
    return changelog.drop("is_add")


def apply_changelog(changelog: DataFrame, key: str = "name", value: str = "sumNum",
                    order: str = "seq", table: DataFrame | None = None) -> DataFrame:
    """Apply changelog rows to a keyed table as upserts and deletes.

    Within a key the last change wins, taking ``seq`` order with the
    retraction before the add of one ``seq``: an add leaves the key's row at
    its value, a retraction deletes it.  Keys the changelog does not touch
    keep their row from ``table``.  Applying the same changelog twice gives
    the same table.  One aggregate per key, combined map-side.
    """
    last = (
        changelog.groupBy(key)
        .agg(F.max(F.struct(F.col(order), F.col("is_add"), F.col(value))).alias("_last"))
        .select(key, F.col("_last.is_add").alias("_is_add"),
                F.col(f"_last.{value}").alias(value))
    )
    upserts = last.filter(F.col("_is_add")).select(key, value)
    if table is None:
        return upserts
    untouched = table.join(last.select(key), on=table[key].eqNullSafe(last[key]),
                           how="left_anti")
    return untouched.select(key, value).unionByName(upserts)
