"""A level that rises and falls but never below zero, row by row.

Such a fold, ``level = max(0, level + change)``, looks sequential.  It equals the
running total of changes less the lowest total so far (or zero), and both of these are
prefix aggregates, so the rows of a busy key are split over tasks
(``scan.ordered_prefix``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.functions.times import MIN_MS
from tumbleweed.operators.scan import Measure, ordered_prefix


def running_levels(rows: DataFrame, keys: tuple[str, ...], change: str, order: str,
                   before: DataFrame | None = None) -> DataFrame:
    """Add ``total``, ``level_before`` and ``level`` to every row.

    ``total`` is the running sum of ``change`` per ``keys``, whose lowest value a later
    call needs: ``before`` (``keys, total, low``, one row per key) holds the sum and
    the lowest total of earlier rows.
    """
    zero = F.lit(0).cast("bigint")
    steps = rows.withColumn("_low", F.lit(None).cast("bigint"))
    if before is not None:
        # Earlier rows take part as one first row of their key.
        steps = steps.unionByName(before.select(
            *keys, F.lit(MIN_MS).alias(order), F.col("total").alias(change), F.col("low").alias("_low")),
            allowMissingColumns=True)
    summed = ordered_prefix(steps, order, [Measure("_sum", "sum", change)], keys, bounds_source=rows)
    summed = summed.withColumn("_start", F.coalesce("_sum_before", zero)).withColumn(
        "total", F.col("_start") + F.col(change)).withColumn("_point", F.coalesce("_low", "total"))
    lowest = ordered_prefix(summed, order, [Measure("_least", "min", "_point")], keys, bounds_source=rows)
    floor = F.least(zero, F.col("_least_before"))
    return lowest.filter(F.col(order) != MIN_MS).select(
        *rows.columns, "total", (F.col("_start") - floor).alias("level_before"),
        (F.col("total") - F.least(floor, F.col("total"))).alias("level"))
