"""Exact per-row lateness on a stream, in two stages.

Spark judges lateness once per micro-batch: rows of one batch cannot make
each other late, so a stream keeps rows that the per-row rules drop.  The
first stage here restores the per-row rules.  It is a ``foreachBatch``
function that, for each micro-batch,

* writes the lines that do not parse to a quarantine,
* labels the parsed rows with the table operator (``late_labels``), seeded
  with the largest event time of all earlier batches, and writes the rows
  the rules keep, and
* records the largest event time seen so far, and the batch's progress
  (watermark, rows read, parsed, late and dropped), one row per batch.

Every output goes to a folder named by the batch id, and the seed of batch
``n`` is read from the records of batches before ``n`` only, so a replayed
batch computes exactly what it wrote before; the kept rows, which the second
stage reads as they appear, are not rewritten once complete.  Arrival ids
must rise from batch to batch, as landing ids do.

The second stage adds up.  For windowed results the first stage adds, per
micro-batch, one partial result per key and window to a layered table instead of
writing the rows, and ``window_results`` reads it.  Late rows were judged already,
so a window can be read at any time, open or closed, and the same run takes more
input afterwards.  ``judged_rows`` and ``judged_stream`` give the rows themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.operators.watermarks import DROPPED, late_labels
from tumbleweed.sinks.batches import BATCH_COLUMN, last_batch, write_batch, write_batch_once
from tumbleweed.sinks.layers import Layers

# One row per micro-batch: the watermark at its start (epoch ms; null before
# any event), the lines read, the events parsed, and those the rules judged
# late (re-firing) or dropped.
PROGRESS = ("batch long, watermark_ms long, input_rows long, parsed_rows long, "
            "late_rows long, dropped_rows long")


# How the values of a window's partial results add up.
MERGED = {"cnt": "sum", "first_ms": "min", "last_ms": "max"}


def window_layers(out: str, key: str, values: tuple[str, ...]) -> Layers:
    """The table of partial results per ``key`` and window under ``out``."""
    return Layers(f"{out}/windows", f"`{key}` string, w_end long", ", ".join(f"{v} long" for v in values),
                  tuple(MERGED[v] for v in values))


def prior_max(spark: SparkSession, maxima: str, batch_id: int) -> int | None:
    """Largest event time recorded by batches before ``batch_id``.

    Each batch records the running maximum, and Spark numbers micro-batches
    consecutively, so the previous batch's record suffices; all records are
    read only if it is missing.
    """
    if batch_id == 0:
        return None
    try:
        return spark.read.parquet(f"{maxima}/{BATCH_COLUMN}={batch_id - 1}").first()["max_ms"]
    except AnalysisException:
        pass
    try:
        records = spark.read.parquet(maxima)
    except AnalysisException:
        return None
    return records.filter(F.col(BATCH_COLUMN) < batch_id).agg(F.max("max_ms")).first()[0]


def judge_batches(out: str, parse: Callable[[DataFrame], DataFrame],
                  reject: Callable[[DataFrame], DataFrame] | None, delay_ms: int,
                  window_ms: int, lateness_ms: int = 0, order: str = "line_id",
                  time: str = "ts_ms", copies: bool = False, expand: bool = True,
                  summarise: Callable[[DataFrame], DataFrame] | None = None,
                  windows: Layers | None = None,
                  deliver: Callable[[DataFrame, int, int], None] | None = None
                  ) -> Callable[[DataFrame, int], None]:
    """The first stage as a ``foreachBatch`` function writing under ``out``.

    ``parse`` turns raw lines into events with ``order`` and ``time``;
    ``reject`` gives the quarantined lines (``out/quarantine``).  Kept rows,
    with ``w_end``, ``wm_before`` and ``status``, go to ``out/judged``; the
    running maximum to ``out/maxima``.  ``copies`` and ``expand`` are as
    for ``late_labels``: with ``expand=False`` each group of re-sent copies
    is written once with its count in ``_copies``, to weigh rows by.  With
    ``summarise`` (``windows.count_windows`` or ``summarise_windows``) its
    result over the kept rows is added to the layered table ``windows`` in their
    place.  With ``deliver`` the kept rows go to ``deliver(rows, batch_id,
    watermark)`` instead, with the watermark after the batch.
    """
    def judge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seed = prior_max(spark, f"{out}/maxima", batch_id)
        batch.persist()
        try:
            if reject is not None:
                write_batch(reject(batch), f"{out}/quarantine", batch_id)
            events = parse(batch)
            labelled = late_labels(events, delay_ms, window_ms, lateness_ms, order, time,
                                   copies=copies, expand=expand, seed_max=seed)
            labelled.persist()
            kept = labelled.filter(F.col("status") != DROPPED)
            if deliver is not None:
                top = max(seed or 0, labelled.agg(F.max(time)).first()[0] or 0)
                deliver(kept, batch_id, top - delay_ms)
            elif summarise is None:
                write_batch_once(kept, f"{out}/judged", batch_id)
            else:
                windows.add(summarise(kept), batch_id)
            weight = F.col("_copies") if copies and not expand else F.lit(1)
            stats = labelled.agg(
                F.max(time).alias("top"),
                F.sum(weight).alias("parsed"),
                F.sum(F.when(F.col("status") == DROPPED, weight)).alias("dropped"),
                F.sum(F.when(F.col("status") == "late", weight)).alias("late")).first()
            labelled.unpersist()
            top = stats["top"]
            progress = (batch_id, None if seed is None else seed - delay_ms,
                        batch.count(), stats["parsed"] or 0, stats["late"] or 0,
                        stats["dropped"] or 0)
        finally:
            batch.unpersist()
        spark.createDataFrame([progress], PROGRESS) \
            .write.mode("overwrite").parquet(f"{out}/progress/{BATCH_COLUMN}={batch_id}")
        known = [v for v in (seed, top) if v is not None]
        spark.createDataFrame([(max(known) if known else None,)], "max_ms long") \
            .write.mode("overwrite").parquet(f"{out}/maxima/{BATCH_COLUMN}={batch_id}")
    return judge


def closed(spark: SparkSession, out: str, delay_ms: int) -> F.Column:
    """Whether the watermark after the last micro-batch has passed ``w_end``."""
    top = prior_max(spark, f"{out}/maxima", last_batch(spark, f"{out}/maxima") + 1)
    return F.lit(False) if top is None else F.col("w_end") - F.lit(1) <= F.lit(top - delay_ms)


def window_results(spark: SparkSession, out: str, windows: Layers, delay_ms: int,
                   include_open: bool = True) -> DataFrame:
    """The windows of all micro-batches so far.

    With ``include_open=False`` only those that the watermark has passed,
    which no later row changes when no lateness is allowed.
    """
    found = windows.read(spark)
    return found if include_open else found.filter(closed(spark, out, delay_ms))


def judged_rows(spark: SparkSession, out: str) -> DataFrame | None:
    """The kept rows written by the first stage, as a table (None if none yet)."""
    try:
        return spark.read.parquet(f"{out}/judged").drop(BATCH_COLUMN)
    except AnalysisException:
        return None


def judged_stream(spark: SparkSession, out: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame | None:
    """The kept rows written by the first stage, as a stream (None if none yet)."""
    rows = judged_rows(spark, out)
    if rows is None:
        return None
    reader = spark.readStream.schema(rows.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{out}/judged/*")
