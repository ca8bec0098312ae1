"""Stream forms of the reports, run over the feeds as landed files.

Each function reads one feed of ``folder`` as a stream, processes all of it
with ``availableNow`` runs into a fresh folder under the session's shared
checkpoint folder, and returns the output read back as a table.  Windowed
results include the windows still open when the input ends.  Running totals and
windows are kept in layers (``sinks.layers``): each micro-batch writes only the
keys that it changes.
``max_files_per_trigger`` bounds the files per micro-batch for feeds that
land as many files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.functions import render
from tumbleweed.functions.times import from_epoch_ms, start_of_window
from tumbleweed.operators import parsing
from tumbleweed.operators.totals import score_totals, url_counts
from tumbleweed.operators.windows import (
    CLICK_DELAY_MS,
    CLICK_WINDOW_MS,
    SUMMARY_DELAY_MS,
    SUMMARY_LATENESS_MS,
    SUMMARY_WINDOW_MS,
    count_windows,
    processing_time_totals,
    summarise_windows,
)
from tumbleweed.schemas import (
    CLICK_LINES,
    KEYED_LINES,
    REJECTS,
    SCORE_EVENTS,
    TOTALS_CHANGELOG,
    WIKI_EDITS,
)
from tumbleweed.session import fresh_folder
from tumbleweed.sinks.batches import read_batches, split_batch_writer, without_batch
from tumbleweed.sinks.callbacks import ExactlyOnce
from tumbleweed.sinks.layers import Layers
from tumbleweed.sources import read_stream
from tumbleweed.streaming.changes import changes_per_batch, sum_layers
from tumbleweed.streaming.firings import all_firings, firings_per_batch
from tumbleweed.streaming.judge import (
    PROGRESS,
    judge_batches,
    window_layers,
    window_results,
)
from tumbleweed.streaming.runs import batch_sink, run_available

PARSED_CLICKS = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("user", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("cTime", T.TimestampType()),
])


def feed_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` (files ``<name>.parquet``) as a stream."""
    return read_stream(spark, folder, schema, f"{name}.parquet", max_files_per_trigger)


# ----------------------------------------------------------- append streams

def stream_click_feed(spark: SparkSession, folder: str, out: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed clicks appended per micro-batch; bad lines to a quarantine.

    One read of the source per batch feeds both outputs.  Returns the
    appended clicks ``line_id, user, url, cTime``.
    """
    out = out or fresh_folder(spark, "click_feed")
    lines = feed_stream(spark, folder, "click_lines", CLICK_LINES, max_files_per_trigger)
    writer = split_batch_writer({
        "clicks": (f"{out}/clicks", parsing.parse_click_lines),
        "quarantine": (f"{out}/quarantine", parsing.rejected_click_lines),
    })
    run_available(batch_sink(lines, writer, f"{out}/checkpoint", mode="append"))
    return without_batch(read_batches(spark, f"{out}/clicks", PARSED_CLICKS))


def click_counts_query(spark: SparkSession, folder: str, out: str,
                       max_files_per_trigger: int | None = None,
                       flush: bool = True) -> DataFrame:
    """The windowed click count over all lines landed so far.

    Each micro-batch of lines is parsed, bad lines go to ``<out>/quarantine``,
    and the clicks are judged with the exact per-row rules, each group of
    re-sent copies once with its count (``streaming.judge``).  The counts equal
    the table form however the input is batched, and more input can follow.
    They include windows still open, unless ``flush=False``.
    """
    lines = feed_stream(spark, folder, "click_lines", CLICK_LINES, max_files_per_trigger)
    table = window_layers(out, "user", ("cnt",))
    judge = judge_batches(out, parsing.click_events, parsing.rejected_click_lines,
                          CLICK_DELAY_MS, CLICK_WINDOW_MS, copies=True, expand=False,
                          summarise=lambda kept: count_windows(kept, weight="_copies"), windows=table)
    run_available(batch_sink(lines, judge, f"{out}/checkpoint-judge", mode="append"))
    counts = window_results(spark, out, table, CLICK_DELAY_MS, flush)
    return counts.select("user", from_epoch_ms("w_end").alias("endT"), "cnt")


def stream_click_counts(spark: SparkSession, folder: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Clicks per user per 60 s window on the stream, open windows included."""
    return click_counts_query(spark, folder, out or fresh_folder(spark, "click_counts"),
                              max_files_per_trigger)


def window_summary_query(spark: SparkSession, folder: str, out: str,
                         max_files_per_trigger: int | None = None,
                         flush: bool = True) -> DataFrame:
    """The keyed window summary over all lines landed so far, with its quarantine.

    As ``click_counts_query``: bad lines go to ``<out>/quarantine`` with a
    reason, events are judged with the exact per-row rules, and windows still
    open are included unless ``flush=False``.
    """
    return _summaries(spark, folder, out, max_files_per_trigger, 0, flush)


def _summaries(spark: SparkSession, folder: str, out: str, max_files_per_trigger: int | None,
               lateness_ms: int, include_open: bool = True) -> DataFrame:
    lines = feed_stream(spark, folder, "keyed_lines", KEYED_LINES, max_files_per_trigger)
    table = window_layers(out, "key", ("cnt", "first_ms", "last_ms"))
    judge = judge_batches(out, parsing.parse_keyed_lines, parsing.rejected_keyed_lines,
                          SUMMARY_DELAY_MS, SUMMARY_WINDOW_MS, lateness_ms,
                          summarise=summarise_windows, windows=table)
    run_available(batch_sink(lines, judge, f"{out}/checkpoint-judge", mode="append"))
    found = window_results(spark, out, table, SUMMARY_DELAY_MS, include_open)
    return found.select("key", "cnt", "first_ms", "last_ms",
                        start_of_window("w_end", SUMMARY_WINDOW_MS).alias("w_start"), "w_end")


def stream_window_summary(spark: SparkSession, folder: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per key and 5 s window on the stream, open windows included."""
    return window_summary_query(spark, folder, out or fresh_folder(spark, "window_summary"),
                                max_files_per_trigger)


def stream_rejected_keyed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of bad keyed lines, written while the summary stream runs.

    The stream's first stage writes each micro-batch's bad lines beside its
    judged events, from the same read of the source.
    """
    out = fresh_folder(spark, "keyed_quarantine")
    window_summary_query(spark, folder, out)
    return read_batches(spark, f"{out}/quarantine", REJECTS).select(*REJECTS.fieldNames())


# ----------------------------------------------------------- update streams

def _layered_run(stream: DataFrame, table: Layers, summarise: Callable[[DataFrame], DataFrame],
                 checkpoint: str) -> DataFrame:
    """Add what has landed to ``table``, one layer per micro-batch, and read it back."""
    run_available(batch_sink(stream, table.updater(summarise), checkpoint, mode="append"))
    return table.read(stream.sparkSession)


def stream_window_lateness_final(spark: SparkSession, folder: str, out: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Final window summaries on the stream with 2 s allowed lateness.

    Each window counts the on-time and late rows of the exact per-row rules.
    """
    return _summaries(spark, folder, out or fresh_folder(spark, "window_lateness"),
                      max_files_per_trigger, SUMMARY_LATENESS_MS)


def stream_edit_totals(spark: SparkSession, folder: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-editor 5 s arrival-window byte totals, updated as edits arrive."""
    out = out or fresh_folder(spark, "edit_totals")
    edits = feed_stream(spark, folder, "wiki_edits", WIKI_EDITS, max_files_per_trigger)
    return _layered_run(edits, edit_layers(out), processing_time_totals, f"{out}/checkpoint")


def edit_layers(out: str) -> Layers:
    """The table of byte totals per editor and arrival window under ``out``."""
    return Layers(f"{out}/totals", "user string, w_start long", "bytes long", ("sum",))


def stream_score_totals(spark: SparkSession, folder: str, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals per name over the score stream, final values."""
    out = out or fresh_folder(spark, "score_totals")
    scores = feed_stream(spark, folder, "score_events", SCORE_EVENTS, max_files_per_trigger)
    return _layered_run(scores, sum_layers(f"{out}/totals"), score_totals, f"{out}/checkpoint")


def stream_running_url_counts(spark: SparkSession, folder: str, out: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of clicked URLs per user on the stream, final values."""
    out = out or fresh_folder(spark, "url_counts")
    lines = feed_stream(spark, folder, "click_lines", CLICK_LINES, max_files_per_trigger)
    return _layered_run(lines, sum_layers(f"{out}/counts", "user", "cnt"),
                        lambda batch: url_counts(parsing.parse_click_lines(batch)), f"{out}/checkpoint")


def stream_lateness_firings(spark: SparkSession, folder: str, out: str | None = None,
                            max_files_per_trigger: int | None = None,
                            flush: bool = True) -> DataFrame:
    """Every firing of each key's 5 s window on the stream, 2 s lateness.

    The on-time firing (``late_seq = -1``) and one re-firing per late row:
    ``key, w_end, late_seq, cnt, first_ms, last_ms``.  Rows are judged by the exact
    per-row rules (``streaming.judge``), and each micro-batch writes its own firings
    to ``<out>/firings`` (``streaming.firings``).  On-time firings of windows still
    open are included unless ``flush=False``.
    """
    out = out or fresh_folder(spark, "lateness_firings")
    lines = feed_stream(spark, folder, "keyed_lines", KEYED_LINES, max_files_per_trigger)
    judge = judge_batches(out, parsing.parse_keyed_lines, None, SUMMARY_DELAY_MS, SUMMARY_WINDOW_MS,
                          SUMMARY_LATENESS_MS, deliver=firings_per_batch(out, SUMMARY_LATENESS_MS))
    run_available(batch_sink(lines, judge, f"{out}/checkpoint-judge", mode="append"))
    return all_firings(spark, out, flush)


# --------------------------------------------------------------- changelog

def changelog_query(spark: SparkSession, folder: str, out: str,
                    max_files_per_trigger: int | None = None,
                    with_values: bool = False) -> DataFrame:
    """The live totals changelog as a stream, written per micro-batch.

    ``<out>/changelog`` receives ``seq, is_add, name, sumNum`` and ``line``,
    the change printed as text (``UserResult{name='n', sumNum=t}``, flag
    not shown).  With ``with_values`` the same rows without the flag also
    go to ``<out>/values``.  The current totals live in ``<out>/totals``.
    Returns the changelog rows written so far.
    """
    scores = feed_stream(spark, folder, "score_events", SCORE_EVENTS, max_files_per_trigger)
    line = render.totals_record_text("name", "sumNum").alias("line")
    outputs = {"changelog": (f"{out}/changelog", lambda b: b.select("*", line))}
    if with_values:
        outputs["values"] = (f"{out}/values", lambda b: b.drop("is_add"))
    step = changes_per_batch(f"{out}/totals", split_batch_writer(outputs))
    run_available(batch_sink(scores, step, f"{out}/checkpoint", mode="append"))
    written = read_batches(spark, f"{out}/changelog",
                           T.StructType([*TOTALS_CHANGELOG.fields,
                                         T.StructField("line", T.StringType())]))
    return written.select(*TOTALS_CHANGELOG.fieldNames())


def live_score_totals_job(spark: SparkSession, folder: str, out: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming job: running totals per name published as a changelog."""
    out = out or fresh_folder(spark, "live_totals")
    return changelog_query(spark, folder, out, max_files_per_trigger)


def labelled_change_receiver(path: str):
    """A sink callback storing each received change with its labelled text.

    The text is ``name:<name>,total:<sumNum>``, flag ignored.  Each batch is
    written to its own folder, so a repeated delivery replaces itself.
    """
    def receive(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*TOTALS_CHANGELOG.fieldNames(),
                            render.labelled_total_text("name", "sumNum").alias("line"))
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return receive


def changelog_to_callback(spark: SparkSession, folder: str, out: str, callback,
                          max_files_per_trigger: int | None = None) -> None:
    """Deliver every change of the live totals to ``callback``.

    Each call receives rows sorted by name, then ``seq``, each retraction before its
    add; the parts of a busy name follow each other in that order.  Exactly once if ``callback`` replaces what it wrote under the same batch
    id (``sinks.callbacks``).
    """
    scores = feed_stream(spark, folder, "score_events", SCORE_EVENTS, max_files_per_trigger)
    sink = ExactlyOnce(callback, f"{out}/delivered")

    def deliver(changes: DataFrame, batch_id: int) -> None:
        sink(changes.orderBy("name", "seq", "is_add"), batch_id)

    run_available(batch_sink(scores, changes_per_batch(f"{out}/totals", deliver),
                             f"{out}/checkpoint", mode="append"))


def changelog_custom_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of the live totals as received by a caller's sink callback."""
    out = fresh_folder(spark, "changelog_sink")
    changelog_to_callback(spark, folder, out, labelled_change_receiver(f"{out}/received"))
    received = read_batches(spark, f"{out}/received", TOTALS_CHANGELOG)
    return received.select(*TOTALS_CHANGELOG.fieldNames())


# -------------------------------------------------------------- progress

def stream_watermark_progress(spark: SparkSession, folder: str, out: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per processed micro-batch of the keyed stream: watermark and row counts.

    ``batch_id, watermark, input_rows, parsed_rows, late_rows, dropped_rows``:
    the watermark at the start of the batch (3 s behind the largest earlier
    event time), the lines read, the events parsed, and the events the
    per-row rules judged late (within 2 s of allowed lateness) or dropped.
    Written by the first stage of the judged stream, one row per batch.
    """
    out = out or fresh_folder(spark, "watermark_progress")
    lines = feed_stream(spark, folder, "keyed_lines", KEYED_LINES, max_files_per_trigger)
    judge = judge_batches(out, parsing.parse_keyed_lines, parsing.rejected_keyed_lines,
                          SUMMARY_DELAY_MS, SUMMARY_WINDOW_MS, SUMMARY_LATENESS_MS)
    run_available(batch_sink(lines, judge, f"{out}/checkpoint-judge", mode="append"))
    report = read_batches(spark, f"{out}/progress", T.StructType.fromDDL(PROGRESS))
    return report.select(
        F.col("batch").alias("batch_id"), F.timestamp_millis("watermark_ms").alias("watermark"),
        "input_rows", "parsed_rows", "late_rows", "dropped_rows")
