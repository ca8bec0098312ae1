"""Distributed ordered prefix aggregates ("scans") over arrival order.

Watermarks, lateness labels and retraction changelogs all need, for each
row, an aggregate over every *earlier* row in arrival order: the largest
event time seen so far (over all keys), or a key's running total.  A plain
``Window.orderBy(seq)`` puts every row on one task, and
``Window.partitionBy(key).orderBy(seq)`` puts a hot key on one task.  This
module computes the same values as a classic two-level parallel scan:

1. Split arrival order into contiguous *blocks* of roughly equal size.  The
   block bounds are approximate quantiles of the order column, taken from a
   sample of a fixed number of rows per block, so that the task which merges
   them reads no more for a larger table; a JVM binary search
   (``Bucketizer``) assigns each row its block.  Rows with equal order
   values (re-sent copies) are spread over blocks by a tie-break, so a
   heavily repeated value cannot make one block huge.
2. Inside each ``(key, block)`` a window ordered by arrival gives the
   exclusive running aggregate.  Only keys holding more than one block's
   worth of rows are split into blocks; every other key stays whole.
3. Block totals form a small table: at most one row per block for the
   global scan (its size is bounded by the block count, so it is broadcast)
   and per hot key and block for keyed scans.  A window over that small
   table gives each block's exclusive prefix, joined back by block.
4. The row's result merges the block prefix with the in-block prefix.

The block count follows the data size, capped by ``max_blocks``, so the
plan has one wide shuffle of the rows (on key and block) plus shuffles of
block-sized summaries, and never a single-partition exchange of raw rows.
Rows with equal order values share a block and are taken in an arbitrary
order; callers use this only where such rows are identical copies, whose
results are then the same whichever copy comes first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.session import materialize, shuffle_partitions

KINDS = ("sum", "count", "max", "min")

# Rows per block below which splitting into more blocks is not worth it.
DEFAULT_MIN_BLOCK_ROWS = 8_192
# Rows sampled per block to choose the bounds between blocks.
SAMPLES_PER_BLOCK = 64
# Copies of one row expanded by one task at most; larger groups are cut
# into chunks of this size and spread over tasks first.
DEFAULT_COPY_CHUNK = 1_000_000


@dataclass(frozen=True)
class Measure:
    """One prefix aggregate: ``kind`` over column ``value`` into ``name``."""

    name: str
    kind: str
    value: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown scan kind {self.kind!r}")
        if self.kind != "count" and self.value is None:
            raise ValueError(f"{self.kind} needs a value column")


def _agg(m: Measure) -> Column:
    if m.kind == "count":
        return F.count(F.lit(1))
    return {"sum": F.sum, "max": F.max, "min": F.min}[m.kind](F.col(m.value))


def _merge(kind: str, a: Column, b: Column) -> Column:
    if kind == "count":
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if kind == "sum":
        return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)
    if kind == "max":
        return F.greatest(a, b)
    return F.least(a, b)


def _zero_of(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    return F.lit(0).cast(dtype)


def _block_bounds(df: DataFrame, order_key: Column, max_blocks: int,
                  min_block_rows: int) -> tuple[int, list[float]]:
    """Row count and the inner bounds of about ``rows/min_block_rows`` blocks.

    The bounds are quantiles of a sample.  They only balance the blocks, so
    no result depends on which rows it holds.
    """
    n = df.count()
    blocks = max(1, min(max_blocks, math.ceil(n / max(1, min_block_rows))))
    if blocks == 1:
        return n, []
    rows = df.select(order_key.alias("at"))
    if n > SAMPLES_PER_BLOCK * blocks:
        rows = rows.sample(SAMPLES_PER_BLOCK * blocks / n, seed=0)
    quantiles = rows.agg(F.percentile_approx(
        "at", [i / blocks for i in range(1, blocks)], 16 * blocks)).first()[0]
    return n, sorted(set(quantiles or []))


def ordered_prefix(df: DataFrame, order: str, measures: list[Measure],
                   keys: tuple[str, ...] = (), max_blocks: int | None = None,
                   min_block_rows: int = DEFAULT_MIN_BLOCK_ROWS,
                   bounds_source: DataFrame | None = None,
                   totals_source: DataFrame | None = None) -> DataFrame:
    """Add ``<name>_before``: each measure over earlier rows of the same keys.

    ``order`` is a numeric column giving arrival order.  ``count`` measures
    are 0 for a key's first row; the others are null there.  Null keys form
    their own group.  Returns every input row with the new columns.

    ``bounds_source`` optionally supplies the order column for choosing
    block bounds, typically the raw table before parsing: reading one
    integer column is much cheaper than re-running the parse, and the bounds
    only balance the blocks; they never change the result.

    ``totals_source`` optionally supplies the same rows, perhaps repeated, for
    the totals of the blocks, where ``df`` is costly to compute twice.
    Repeated rows leave maxima and minima as they are, so it suits these only.
    """
    spark = df.sparkSession
    if max_blocks is None:
        max_blocks = min(16_384, max(64, 2 * shuffle_partitions(spark)))
    keys = tuple(keys)
    dtypes = dict(df.dtypes)
    schema = {f.name: f.dataType for f in df.schema.fields}

    # Null-safe key columns: a value column plus a null flag, so that joins
    # and partitioning use plain equality on the same expressions.
    kcols = [c for i in range(len(keys)) for c in (f"_kv{i}", f"_kn{i}")]
    if dtypes[order] in ("double", "float"):
        raise TypeError("order column must be integral")

    def keyed(rows: DataFrame) -> DataFrame:
        for i, k in enumerate(keys):
            rows = rows.withColumn(f"_kv{i}", F.coalesce(F.col(k), _zero_of(schema[k])))
            rows = rows.withColumn(f"_kn{i}", F.col(k).isNull())
        return rows.withColumn("_od", F.col(order).cast("double"))

    work = keyed(df)
    totals = work if totals_source is None else keyed(totals_source)
    source = totals if bounds_source is None else bounds_source
    n, bounds = _block_bounds(source, F.col(order).cast("double"), max_blocks, min_block_rows)

    hot = None
    if keys and bounds:
        # Keys with more rows than one block are split by block; the rest
        # keep one block each.  At most ``n / threshold`` keys qualify, so
        # the hot-key table has a proven bound and is broadcast.
        threshold = max(1, n // (len(bounds) + 1))
        hot = (
            totals.groupBy(*kcols).count().filter(F.col("count") > threshold)
            .select(*kcols, F.lit(True).alias("_hot"))
        )

    def blocked(rows: DataFrame) -> DataFrame:
        if not bounds:
            return rows.withColumn("_bd", F.lit(0))
        rows = Bucketizer(
            splits=[-math.inf, *bounds, math.inf], inputCol="_od", outputCol="_bd"
        ).transform(rows).withColumn("_bd", F.col("_bd").cast("int"))
        if hot is None:
            return rows
        return rows.join(F.broadcast(hot), on=kcols, how="left").withColumn(
            "_bd", F.when(F.col("_hot"), F.col("_bd")).otherwise(F.lit(-1))).drop("_hot")

    work, totals = blocked(work), blocked(totals)
    part = [*kcols, "_bd"]
    in_block = Window.partitionBy(*part).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    cols = []
    for m in measures:
        cols.append(_agg(m).over(in_block).alias(f"_ib_{m.name}"))
    scanned = work.select("*", *cols)

    if not bounds:
        out = scanned
        for m in measures:
            before = F.col(f"_ib_{m.name}")
            if m.kind == "count":
                before = F.coalesce(before, F.lit(0))
            out = out.withColumn(f"{m.name}_before", before)
        return out.select(*df.columns, *[f"{m.name}_before" for m in measures])

    # Block totals straight from the blocked rows: the partial aggregate
    # runs before the shuffle, so only one row per map task and block moves.
    summary = (
        totals.filter(F.col("_bd") >= 0)
        .groupBy(*part)
        .agg(*[_agg(m).alias(f"_bt_{m.name}") for m in measures])
    )
    across = Window.partitionBy(*kcols).orderBy("_bd").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = summary.select(
        *part,
        *[{"count": F.sum, "sum": F.sum, "max": F.max, "min": F.min}[m.kind](
            F.col(f"_bt_{m.name}")).over(across).alias(f"_pb_{m.name}") for m in measures],
    )
    if not keys:
        # At most one row per block: bounded by ``max_blocks``.
        prefix = F.broadcast(prefix)
    joined = scanned.join(prefix, on=part, how="left")
    out = joined
    for m in measures:
        out = out.withColumn(
            f"{m.name}_before",
            _merge(m.kind, F.col(f"_pb_{m.name}"), F.col(f"_ib_{m.name}")),
        )
    return out.select(*df.columns, *[f"{m.name}_before" for m in measures])


def ordered_prefix_of_copies(df: DataFrame, order: str, measures: list[Measure],
                             keys: tuple[str, ...] = (), max_blocks: int | None = None,
                             min_block_rows: int = DEFAULT_MIN_BLOCK_ROWS,
                             chunk: int = DEFAULT_COPY_CHUNK,
                             expand: bool = True) -> DataFrame:
    """``ordered_prefix`` for inputs where rows may repeat as exact copies.

    Rows sharing an order value must be exact copies (re-sent rows), as for
    ``ordered_prefix``.  Copies are indistinguishable, so no
    layout-independent tie-break can spread them over blocks.  Instead
    they are first collapsed, by their order value, to one row with a
    multiplicity ``m`` (an aggregate on one integer key, combined
    map-side), the scan
    runs over the distinct rows with weighted measures, and each row is
    expanded back into its ``m`` copies, copy ``i`` seeing the ``i``
    copies before it.  A group of more than ``chunk`` copies is cut into
    chunks that are spread over tasks before they are expanded, so even a
    group holding a large share of all rows never lands whole on one task.
    The scanned distinct rows are written once (``session.materialize``)
    because both expansions read them.
    Returns every input row, copies included, with ``<name>_before``.
    """
    cols = df.columns
    counted = df.groupBy(order).agg(
        *[F.first(c).alias(c) for c in cols if c != order],
        F.count(F.lit(1)).alias("_m")).select(*cols, "_m")
    weighted = []
    for m in measures:
        if m.kind == "count":
            weighted.append(Measure(m.name, "sum", "_m"))
        elif m.kind == "sum":
            counted = counted.withColumn(f"_w_{m.name}", F.col(m.value) * F.col("_m"))
            weighted.append(Measure(m.name, "sum", f"_w_{m.name}"))
        else:
            weighted.append(m)
    # The uncollapsed rows give the block bounds, and maxima and minima of blocks,
    # without computing the collapse a second time.
    extremes = all(m.kind in ("max", "min") for m in measures)
    scanned = ordered_prefix(counted, order, weighted, keys, max_blocks, min_block_rows,
                             bounds_source=df, totals_source=df if extremes else None)
    if not expand:
        return scanned.select(*cols, F.col("_m").alias("_copies"),
                              *[f"{m.name}_before" for m in measures])
    # Both expansions below read the scanned rows; writing them once keeps
    # the plan from running the whole scan twice.
    scanned = materialize(
        scanned.select(*cols, "_m", *[f"{m.name}_before" for m in measures]), "copies-scan")

    n_parts = shuffle_partitions(df.sparkSession)
    big = (scanned.filter(F.col("_m") > chunk)
           .withColumn("_c", F.explode(F.sequence(F.lit(0), ((F.col("_m") - 1) / chunk)
                                                   .cast("long"))))
           .repartition(n_parts)
           .withColumn("_i", F.explode(F.sequence(
               F.col("_c") * chunk, F.least((F.col("_c") + 1) * chunk, F.col("_m")) - 1)))
           .drop("_c"))
    small = (scanned.filter(F.col("_m") <= chunk)
             .withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"),
                                                    F.col("_m") - 1))))
    copies = small.unionByName(big)

    i = F.col("_i")
    out = []
    for m in measures:
        before = F.col(f"{m.name}_before")
        if m.kind == "count":
            value = F.coalesce(before, F.lit(0)) + i
        elif m.kind == "sum":
            value = F.when(i == 0, before).otherwise(
                F.coalesce(before, F.lit(0)) + F.col(m.value) * i)
        else:
            pick = F.greatest if m.kind == "max" else F.least
            value = F.when(i == 0, before).otherwise(pick(before, F.col(m.value)))
        out.append(value.alias(f"{m.name}_before"))
    return copies.select(*cols, *out)
