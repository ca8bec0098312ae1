"""Exact medians and percentiles of groups of any size.

The value of a given rank is found by counting.  A first pass counts each group's
values by their leading bits, which tells the range that holds the wanted rank; the
next pass counts within that range only, by the next bits, until one value is left.
Counts are combined before they are shuffled, and no task holds a group's values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbleweed.session import materialize, settled

# Each pass looks at values without this many trailing bits, so that a range has
# some four million parts at most.
PASSES = (42, 21, 0)


def ranked_values(rows: DataFrame, groups: list[str], wanted: dict[str, tuple[str, int]]) -> DataFrame:
    """Values of given ranks per group, with the group's number of rows as ``cnt``.

    ``wanted`` maps each new column to a BIGINT column of ``rows`` and a percentage
    ``p``: of ``n`` values in ascending order, repeats kept, it gets number
    ``ceil(p * n / 100)``.  Columns hold no nulls; null groups count as groups.
    """
    return settled(rows.sparkSession, lambda: _ranked(rows, groups, wanted), "ranked")


def _ranked(rows: DataFrame, groups: list[str], wanted: dict[str, tuple[str, int]]) -> DataFrame:
    measures = sorted({column for column, _ in wanted.values()})
    # Equal values of a group become one row with their number.
    values = materialize(rows.select(*groups, F.posexplode(F.array(*measures)).alias("measure", "value"))
                         .groupBy(*groups, "measure", "value").agg(F.count(F.lit(1)).alias("n")), "values")
    keys = [*groups, "measure"]
    sizes = values.groupBy(*keys).agg(F.sum("n").alias("cnt"))
    ranks = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(measures.index(column)).alias("of"),
                               F.lit(percent).alias("percent")) for name, (column, percent) in wanted.items()))
    found = sizes.select(*keys, "cnt", F.explode(ranks).alias("want")).filter("want.of = measure").select(
        *keys, "cnt", "want.name", F.expr("(want.percent * cnt + 99) div 100").alias("rank"),
        F.lit(0).cast("bigint").alias("prefix"))
    before = None
    for bits in PASSES:
        found = materialize(found, "ranges")
        inside = values.withColumn("part", F.shiftright("value", bits))
        if before is not None:
            ranges = found.select(*(F.col(k).alias(f"_{k}") for k in [*keys, "prefix"])).distinct()
            inside = inside.withColumn("prefix", F.shiftright("value", before)).join(
                ranges, _same([*keys, "prefix"]), "left_semi")
        else:
            inside = inside.withColumn("prefix", F.lit(0).cast("bigint"))
        order = Window.partitionBy(*keys, "prefix").orderBy("part")
        counts = inside.groupBy(*keys, "prefix", "part").agg(F.sum("n").alias("n")).withColumn(
            "upto", F.sum("n").over(order))
        targets = found.select(*(F.col(k).alias(f"_{k}") for k in [*keys, "prefix"]), "cnt", "name", "rank")
        found = counts.join(targets, _same([*keys, "prefix"])).filter(
            (F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("n"))
        ).select(*keys, "cnt", "name", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"),
                 F.col("part").alias("prefix"))
        before = bits
    return found.groupBy(*groups).agg(
        F.max("cnt").alias("cnt"), *(F.max(F.when(F.col("name") == name, F.col("prefix"))).alias(name)
                                     for name in wanted))


def _same(keys: list[str]) -> Column:
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    return same
