"""Firings of event-time windows, micro-batch by micro-batch.

A window fires once the watermark has passed its end, and again for each late row.
Each micro-batch goes on from the running values of the windows that can still
change, which the batch before it wrote, and writes only its own firings.  A window
leaves the running values as soon as the watermark is past its allowed lateness, so
these stay as few as the windows that are open at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.functions.times import MIN_MS
from tumbleweed.operators.scan import Measure, ordered_prefix
from tumbleweed.operators.watermarks import LATE
from tumbleweed.sinks.batches import BATCH_COLUMN, batch_path, last_batch, read_batches, write_batch

FIRINGS = "key string, w_end long, late_seq long, cnt long, first_ms long, last_ms long"
# Running values of a window, and whether it has fired for its rows on time.
RUNNING = "key string, w_end long, cnt long, first_ms long, last_ms long, fired boolean"


def firings_per_batch(out: str, lateness_ms: int) -> Callable[[DataFrame, int, int], None]:
    """A function of ``(rows, batch_id, watermark)`` that writes a batch's firings.

    ``rows`` are the judged rows that the rules keep (``key, w_end, line_id, ts_ms,
    status``) and ``watermark`` is that after the batch.  Firings go to
    ``out/firings``, running values to ``out/running``.
    """
    def step(rows: DataFrame, batch_id: int, watermark: int) -> None:
        spark = rows.sparkSession
        steps = rows.select("key", "w_end", F.col("line_id").alias("at"), "status", F.lit(1).cast("bigint").alias("cnt"),
                            F.col("ts_ms").alias("first_ms"), F.col("ts_ms").alias("last_ms"),
                            F.lit(False).alias("fired"))
        if batch_id > 0:
            before = spark.read.schema(RUNNING).parquet(batch_path(f"{out}/running", batch_id - 1))
            steps = steps.unionByName(before.withColumns({"at": F.lit(MIN_MS), "status": F.lit("before")}))
        scanned = ordered_prefix(steps, "at", [Measure("n", "sum", "cnt"), Measure("low", "min", "first_ms"),
                                               Measure("high", "max", "last_ms")], keys=("key", "w_end"))
        again = scanned.filter(F.col("status") == LATE).select(
            "key", "w_end", F.col("at").alias("late_seq"), (F.coalesce("n_before", F.lit(0)) + 1).alias("cnt"),
            F.least("low_before", "first_ms").alias("first_ms"), F.greatest("high_before", "last_ms").alias("last_ms"))

        on_time = F.col("status") != LATE
        windows = steps.groupBy("key", "w_end").agg(
            F.max("fired").alias("fired"), F.sum("cnt").alias("cnt"), F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"), F.sum(F.when(on_time, F.col("cnt"))).alias("on_time"),
            F.min(F.when(on_time, F.col("first_ms"))).alias("on_first"),
            F.max(F.when(on_time, F.col("last_ms"))).alias("on_last"))
        closed = F.col("w_end") - 1 <= F.lit(watermark)
        first = windows.filter(~F.col("fired") & closed & F.col("on_time").isNotNull()).select(
            "key", "w_end", F.lit(-1).cast("bigint").alias("late_seq"), F.col("on_time").alias("cnt"),
            F.col("on_first").alias("first_ms"), F.col("on_last").alias("last_ms"))
        write_batch(first.unionByName(again), f"{out}/firings", batch_id)
        alive = F.lit(watermark - lateness_ms) < F.col("w_end") - 1
        write_batch(windows.filter(alive).select("key", "w_end", "cnt", "first_ms", "last_ms",
                                                 (F.col("fired") | closed).alias("fired")),
                    f"{out}/running", batch_id)
    return step


def all_firings(spark: SparkSession, out: str, include_open: bool = True) -> DataFrame:
    """Every firing so far; with ``include_open`` also those that open windows would have now."""
    firings = read_batches(spark, f"{out}/firings", T.StructType.fromDDL(FIRINGS)).drop(BATCH_COLUMN)
    last = last_batch(spark, f"{out}/running")
    if not include_open or last < 0:
        return firings
    running = spark.read.schema(RUNNING).parquet(batch_path(f"{out}/running", last))
    return firings.unionByName(running.filter(~F.col("fired")).select(
        "key", "w_end", F.lit(-1).cast("bigint").alias("late_seq"), "cnt", "first_ms", "last_ms"))
