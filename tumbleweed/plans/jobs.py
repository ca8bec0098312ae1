"""End-to-end jobs: read a feed, compute, and write the results.

Batch jobs take an input folder and an output folder; streaming jobs
process everything that has landed in the feed, and can be re-run from their
checkpoint (under the output folder) whenever more lands, without losing or
repeating output.  Windowed jobs include the windows still open; pass
``flush=False`` to leave them out.  Each returns its main result read back from where it was
written.  Without an output folder a fresh one
is taken under the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.functions import render
from tumbleweed.functions.times import has_whole_window, window_start
from tumbleweed.operators import parsing, totals
from tumbleweed.operators.levels import running_levels
from tumbleweed.operators.watermarks import ON_TIME, late_labels
from tumbleweed.operators.windows import (
    CLICK_DELAY_MS,
    CLICK_WINDOW_MS,
    SUMMARY_DELAY_MS,
    SUMMARY_WINDOW_MS,
    corrections,
    processing_time_totals,
    summarise_windows,
)
from tumbleweed.plans import streams, tables
from tumbleweed.schemas import CLICK_LINES, SCORE_EVENTS, TOTALS, WIKI_EDITS
from tumbleweed.session import fresh_folder
from tumbleweed.sinks.batches import (
    BATCH_COLUMN,
    batch_folder_writer,
    batch_path,
    last_batch,
    latest_per_key,
    read_batches,
    write_batch,
)
from tumbleweed.sinks.layers import Layers
from tumbleweed.sinks.text import declare_delimited_table, insert_overwrite, write_lines
from tumbleweed.sources import read_table, table_path
from tumbleweed.streaming.changes import sum_layers
from tumbleweed.streaming.judge import judge_batches, judged_stream
from tumbleweed.streaming.numbering import number_lines, read_text_lines, with_reading_order
from tumbleweed.streaming.runs import batch_sink, run_available
from tumbleweed.streaming.seen import SeenIndex, message_digest

# The click count as SQL text over a view ``clicks`` with columns ``user``,
# ``cTime``, ``url`` and the event-time column ``rowtime``.  Columns are
# qualified: a bare ``user`` would silently mean the session's login name if
# the view lacked that column.
CLICK_COUNTS_WINDOW_SQL = """
SELECT c.user AS user, window(c.rowtime, '60 seconds').end AS endT, count(c.url) AS cnt
FROM clicks c
GROUP BY c.user, window(c.rowtime, '60 seconds')
"""


# -------------------------------------------------------------- batch jobs

def score_totals_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Total score per name from ``<folder>/score_events.parquet``.

    Reads with the declared schema (a stored type that differs fails the
    job), writes ``<out>/totals`` replacing the previous run, and returns
    the written table.
    """
    out = out or fresh_folder(spark, "score_totals_job")
    scores = read_table(spark, table_path(folder, "score_events"), SCORE_EVENTS)
    totals.score_totals(scores).write.mode("overwrite").parquet(f"{out}/totals")
    return spark.read.schema(TOTALS).parquet(f"{out}/totals")


def _hour_ms(ts: str) -> F.Column:
    """Start of the UTC hour holding ``ts``, in epoch ms (zone independent)."""
    ms = F.unix_millis(F.col(ts))
    return ms - F.pmod(ms, F.lit(3_600_000))


LEDGER = "hour_ms long, n_rows long, layer string"


def merged_hours(spark: SparkSession, ledger: str) -> DataFrame:
    """Rows merged per hour, and the layers that hold their sums: ``hour_ms, n_rows, layers``."""
    merges = read_batches(spark, ledger, T.StructType.fromDDL(LEDGER))
    return merges.groupBy("hour_ms").agg(
        F.max("n_rows").alias("n_rows"), F.collect_list("layer").alias("layers"))


def score_totals_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Fold hourly increments of score records into a totals table by upsert.

    An hour (of arrival, UTC) is pending if the ledger (``<out>/ledger``) has
    no merge of it, or one of fewer rows than have landed since.  One pass sums all
    pending hours by hour and name, less what earlier merges of the same hour put
    in.  Each hour is one layer of the totals (``sinks.layers``), applied in the
    order of hours, so only names with a record are written.  The merge counts once
    its hours are in the ledger: a job that stops half-way, or runs again, adds
    nothing twice.  Returns the current totals.
    """
    out = out or fresh_folder(spark, "score_totals_upsert")
    scores = tables.score_events(spark, folder).select(
        _hour_ms("arrival_ts").alias("hour_ms"), "arrival_ts", "name",
        F.col("score").cast("bigint").alias("sumNum"))
    table, ledger = sum_layers(f"{out}/totals"), f"{out}/ledger"
    last = last_batch(spark, ledger)
    pending = (
        scores.groupBy("hour_ms").agg(F.count(F.lit(1)).alias("landed"))
        .join(merged_hours(spark, ledger), "hour_ms", "left").filter("n_rows IS NULL OR n_rows < landed")
        .orderBy("hour_ms").collect())
    if pending:
        hours = [row["hour_ms"] for row in pending]
        # The range on the stored column reaches the Parquet reader.
        since, until = (F.timestamp_millis(F.lit(ms)) for ms in (hours[0], hours[-1] + 3_600_000))
        sums = scores.filter((F.col("arrival_ts") >= since) & (F.col("arrival_ts") < until)
                             & F.col("hour_ms").isin(hours)).select("hour_ms", "name", "sumNum")
        for row in pending:
            for layer in row["layers"] or []:
                earlier = spark.read.schema(TOTALS).parquet(f"{out}/totals/{layer}")
                sums = sums.unionByName(earlier.select(
                    F.lit(row["hour_ms"]).alias("hour_ms"), "name", (-F.col("sumNum")).alias("sumNum")))
        written = f"hours/merge={last + 1}"
        (sums.groupBy("hour_ms", "name").agg(F.sum("sumNum").alias("sumNum")).hint("rebalance", "hour_ms")
         .write.mode("overwrite").partitionBy("hour_ms").parquet(f"{out}/totals/{written}"))
        layers = [f"{written}/hour_ms={hour}" for hour in hours]
        table.commit(spark, layers, last + 1)
        merged = [(row["hour_ms"], row["landed"], layer) for row, layer in zip(pending, layers)]
        write_batch(spark.createDataFrame(merged, LEDGER).coalesce(1), ledger, last + 1)
        last += 1
    return table.read(spark, last)


def replace_windows(summary: DataFrame, corrected: DataFrame) -> DataFrame:
    """``summary`` with the rows of ``corrected`` in place of those of the same key and window."""
    same = summary["key"].eqNullSafe(corrected["key"]) & (summary["w_end"] == corrected["w_end"])
    return summary.join(corrected, same, "left_anti").unionByName(corrected)


def window_corrections_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Correct the live window summary by the events that came too late for it.

    Writes the live summary to ``<out>/live``, the complete summaries of the
    windows that lack events to ``<out>/corrections``, and the summary with
    these put in to ``<out>/summary``.  A repeated run writes the same tables.
    Returns the corrections.
    """
    out = out or fresh_folder(spark, "window_corrections")
    events = tables.keyed_events(spark, folder).select("line_id", "key", "ts_ms")
    labelled = late_labels(events, SUMMARY_DELAY_MS, SUMMARY_WINDOW_MS).filter(
        has_whole_window("ts_ms", SUMMARY_WINDOW_MS))
    results = {"live": summarise_windows(labelled.filter(F.col("status") == ON_TIME)),
               "corrections": corrections(labelled)}
    for name, result in results.items():
        result.write.mode("overwrite").parquet(f"{out}/{name}")
        results[name] = spark.read.schema(result.schema).parquet(f"{out}/{name}")
    live, late = results.values()
    replace_windows(live, late.select(live.columns)).write.mode("overwrite").parquet(f"{out}/summary")
    return late


def click_feed_delimited(spark: SparkSession, folder: str, out: str | None = None,
                         time_zone: str = "UTC", files: int | None = 1) -> DataFrame:
    """Write the parsed click feed as ``user|HH:mm:ss|url`` lines.

    One file by default, replacing earlier output; ``files=None`` writes one
    file per partition.  Returns ``line_id, line`` of the written lines.
    """
    out = out or fresh_folder(spark, "click_feed_file")
    clicks = parsing.parse_click_lines(tables.click_lines(spark, folder))
    lines = clicks.select("line_id", render.click_text("user", "cTime", "url", "|",
                                                       time_zone).alias("line"))
    write_lines(lines, f"{out}/feed", files=files)
    return lines


# -------------------------------------------------------------- SQL views

def register_clicks_view(clicks: DataFrame, name: str = "clicks") -> None:
    """Register parsed clicks with ``rowtime`` under ``name``.

    A table's view holds the clicks that the 1 s disorder bound keeps; a stream
    brings rows judged by the same rules, so that the same SQL text gives the
    same windows on both.  A stream's ``rowtime`` has the bound as its watermark,
    which lets Spark forget windows that no later row can change.
    """
    rows = clicks.select("user", "cTime", "url", F.col("cTime").alias("rowtime"))
    if clicks.isStreaming:
        rows = rows.withWatermark("rowtime", f"{CLICK_DELAY_MS} milliseconds")
    else:
        labelled = late_labels(
            clicks.select("line_id", "user", "cTime", "url",
                          F.unix_millis("cTime").alias("ts_ms")),
            CLICK_DELAY_MS, CLICK_WINDOW_MS, copies=True)
        rows = labelled.filter(F.col("status") == ON_TIME).select(
            "user", "cTime", "url", F.col("cTime").alias("rowtime"))
    rows.createOrReplaceTempView(name)


def click_counts_sql(spark: SparkSession, folder: str,
                     sql: str = CLICK_COUNTS_WINDOW_SQL) -> DataFrame:
    """The 60 s click count as SQL text over the ``clicks`` table view."""
    register_clicks_view(parsing.parse_click_lines(tables.click_lines(spark, folder)))
    return spark.sql(sql)


def click_counts_sql_stream(spark: SparkSession, folder: str, out: str | None = None,
                            sql: str = CLICK_COUNTS_WINDOW_SQL,
                            max_files_per_trigger: int | None = None,
                            keys: tuple[str, ...] = ("user", "endT"),
                            types: list[str] | None = None) -> DataFrame:
    """The same SQL text over the ``clicks`` view of the click stream.

    The view holds the clicks that the exact per-row rules keep (the first
    stage of ``streaming.judge``).  ``sql`` must aggregate, and ``keys`` name the
    columns of its result that tell its rows apart.  Each run writes only the rows
    that its new clicks change, windows still open included, and keeps no state of
    windows that the watermark has passed.  Returns the latest row of each key.
    Where ``types`` are given, a result of other column types is an error before
    any of it is computed.
    """
    out = out or fresh_folder(spark, "click_counts_sql")
    lines = streams.feed_stream(spark, folder, "click_lines", CLICK_LINES, max_files_per_trigger)
    judge = judge_batches(out, parsing.click_events, parsing.rejected_click_lines,
                          CLICK_DELAY_MS, CLICK_WINDOW_MS, copies=True)
    run_available(batch_sink(lines, judge, f"{out}/checkpoint-judge", mode="append"))
    # All rows judged since the last run come as one batch.  In several, Spark could take
    # a row for late that stands behind a newer one in arrival order but is read after it.
    kept = judged_stream(spark, out)
    if kept is None:
        return spark.createDataFrame([], "user string, endT timestamp, cnt long")
    register_clicks_view(kept)
    counts = spark.sql(sql)
    found = [t for _, t in counts.dtypes]
    if types is not None and found != types:
        raise TypeError(f"the result must have the column types {types}, not {found}")
    run_available(batch_sink(counts, batch_folder_writer(f"{out}/counts"), f"{out}/checkpoint"))
    values = [name for name in counts.columns if name not in keys]
    return latest_per_key(read_batches(spark, f"{out}/counts", counts.schema), list(keys), values).select(
        counts.columns)


# ---------------------------------------------------------- streaming jobs

def stream_click_counts_sql(spark: SparkSession, folder: str, out: str | None = None,
                         sql: str = CLICK_COUNTS_WINDOW_SQL, sink_table: str | None = None,
                         columns: str = "user STRING, endT TIMESTAMP, cnt BIGINT",
                         max_files_per_trigger: int | None = None,
                         keys: tuple[str, ...] = ("user", "endT")) -> DataFrame:
    """Streaming job: SQL text over the click stream, inserted into a named table.

    ``sink_table`` is declared with ``columns`` at ``<out>/sink`` unless it
    exists, and its contents are replaced.  A result of other types is an error
    and leaves the table as it was.  ``keys`` are the key columns of the result.
    Returns the table.
    """
    out = out or fresh_folder(spark, "stream_click_counts_sql")
    sink_table = sink_table or f"click_counts_sql_{uuid.uuid5(uuid.NAMESPACE_URL, out).hex}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {sink_table} ({columns}) USING parquet "
              f"LOCATION '{out}/sink'")
    counts = click_counts_sql_stream(spark, folder, out, sql, max_files_per_trigger, keys,
                                     [t for _, t in spark.table(sink_table).dtypes])
    counts.write.insertInto(sink_table, overwrite=True)
    return spark.table(sink_table)


def click_feed_job(spark: SparkSession, folder: str, out: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming job: parsed clicks appended to ``<out>/clicks``.

    Bad lines go to ``<out>/quarantine`` with ``line_id, value, reason``.
    """
    clicks = streams.stream_click_feed(spark, folder, out, max_files_per_trigger)
    return clicks.select("line_id", "user", "cTime", "url")


def click_counts_job(spark: SparkSession, folder: str, out: str | None = None,
                     max_files_per_trigger: int | None = None,
                     sink_table: str | None = None, flush: bool = True) -> DataFrame:
    """Streaming job: windowed click counts written as a pipe-delimited file.

    The stream's windows are written to ``<out>/counts`` and inserted into
    ``sink_table``, a delimited table declared as ``user STRING, endT
    TIMESTAMP, cnt BIGINT`` at ``<out>/file``, replacing its previous contents
    with one file.  The table's name is derived from ``out`` if none is given.
    """
    out = out or fresh_folder(spark, "click_counts_job")
    streams.click_counts_query(spark, folder, out, max_files_per_trigger, flush) \
        .write.mode("overwrite").parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    sink_table = sink_table or f"click_counts_{uuid.uuid5(uuid.NAMESPACE_URL, out).hex}"
    declare_delimited_table(spark, sink_table, "user STRING, endT TIMESTAMP, cnt BIGINT",
                            f"{out}/file")
    insert_overwrite(counts.select("user", "endT", "cnt"), sink_table)
    return counts


def window_summary_job(spark: SparkSession, folder: str, out: str | None = None,
                       max_files_per_trigger: int | None = None,
                       time_zone: str = "UTC", flush: bool = True,
                       files: int | None = None) -> DataFrame:
    """Streaming job: keyed window summaries and their text report.

    Summaries land in ``<out>/summary``, bad lines in ``<out>/quarantine``,
    and the labelled report lines in ``<out>/report``, in ``files`` text files
    or one per partition.
    """
    out = out or fresh_folder(spark, "window_summary_job")
    streams.window_summary_query(spark, folder, out, max_files_per_trigger, flush) \
        .write.mode("overwrite").parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    report = summary.select(render.window_report_text(
        "key", "cnt", "first_ms", "last_ms", "w_start", "w_end",
        time_zone=time_zone).alias("line"))
    write_lines(report, f"{out}/report", files=files)
    return summary


def text_feed_job(spark: SparkSession, feed: str, out: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming job: number, parse and keep the ``key,epoch_ms`` lines of landed text files.

    ``feed`` is a folder of UTF-8 text files whose names sort in the order in which
    they land.  All lines are numbered from 1 without gaps, bad and empty ones
    included; a restart goes on from the last number.  Events ``line_no, key, ts_ms``
    go to ``<out>/events`` and bad lines ``line_no, value, reason`` to
    ``<out>/quarantine``.  Returns the events.
    """
    out = out or fresh_folder(spark, "text_feed_job")

    def step(batch: DataFrame, batch_id: int) -> None:
        lines = with_reading_order(batch).persist()
        try:
            numbered = number_lines(lines, f"{out}/pieces", batch_id, "line_id")
            events = parsing.parse_keyed_lines(numbered).select(F.col("line_id").alias("line_no"), "key", "ts_ms")
            write_batch(events, f"{out}/events", batch_id)
            write_batch(parsing.rejected_keyed_lines(numbered).withColumnRenamed("line_id", "line_no"),
                        f"{out}/quarantine", batch_id)
        finally:
            lines.unpersist()

    run_available(batch_sink(read_text_lines(spark, feed, max_files_per_trigger), step, f"{out}/checkpoint",
                             mode="append"))
    schema = T.StructType.fromDDL("line_no long, key string, ts_ms long")
    return read_batches(spark, f"{out}/events", schema).drop(BATCH_COLUMN)


def edit_feed_once_job(spark: SparkSession, folder: str, out: str | None = None,
                       max_files_per_trigger: int | None = None, buckets: int = 64) -> DataFrame:
    """Streaming job: pass on each wiki edit message once, however often it was delivered.

    Deliveries of one message agree in all columns but ``edit_seq`` and
    ``arrival_ts``.  The first goes to ``<out>/edits``, each later one to
    ``<out>/repeats`` as ``edit_seq, first_seq``.  Messages are remembered for good,
    in ``buckets`` hash buckets (``streaming.seen``).  Ids must rise from batch to
    batch, as landing ids do.  Returns the first deliveries.
    """
    out = out or fresh_folder(spark, "edit_feed_once")
    edits = streams.feed_stream(spark, folder, "wiki_edits", WIKI_EDITS, max_files_per_trigger)
    index = SeenIndex(f"{out}/seen", buckets=buckets)
    digest = message_digest(WIKI_EDITS, ("edit_seq", "arrival_ts"))

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("digest", digest).persist()
        messages = batch.groupBy("digest").agg(
            F.min("edit_seq").alias("here"), F.count(F.lit(1)).alias("deliveries")
        ).withColumn("bucket", index.bucket("digest")).persist()
        try:
            known = messages.join(index.first_deliveries(messages, batch_id - 1), "digest", "left")
            # Written first, the repeated messages have a known size, by which Spark
            # decides how to join them.
            write_batch(known.filter("first_seq IS NOT NULL OR deliveries > 1").select(
                "digest", F.coalesce("first_seq", "here").alias("first_seq"),
                F.col("first_seq").isNotNull().alias("known")), f"{out}/repeated", batch_id)
            repeated = spark.read.schema("digest binary, first_seq long, known boolean").parquet(
                batch_path(f"{out}/repeated", batch_id))
            judged = batch.join(repeated, "digest", "left")
            first = F.coalesce(F.col("first_seq") == F.col("edit_seq"), F.lit(True))
            write_batch(judged.filter(first).select(*WIKI_EDITS.fieldNames()), f"{out}/edits", batch_id)
            write_batch(judged.filter(~first).select("edit_seq", "first_seq"), f"{out}/repeats", batch_id)
            index.add(messages.join(repeated.filter("known"), "digest", "left_anti").select(
                "bucket", "digest", F.col("here").alias("first_seq")), batch_id)
        finally:
            messages.unpersist()
            batch.unpersist()

    run_available(batch_sink(edits, step, f"{out}/checkpoint", mode="append"))
    return read_batches(spark, f"{out}/edits", WIKI_EDITS).drop(BATCH_COLUMN)


def removal_alarms_job(spark: SparkSession, folder: str, out: str | None = None, limit: int = 1000,
                       window_ms: int = 86_400_000, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming job: alarm when an editor has removed many more bytes than they added since.

    Per editor and day of arrival, removals raise a level and additions lower it,
    never below 0.  The edit that lifts it to ``limit`` or above from below gives a
    row ``edit_seq, user, w_start, level`` in ``<out>/alarms``.  Ids must rise from
    batch to batch.  Returns the alarms.
    """
    out = out or fresh_folder(spark, "removal_alarms")
    edits = streams.feed_stream(spark, folder, "wiki_edits", WIKI_EDITS, max_files_per_trigger)
    table = Layers(f"{out}/levels", "user string, w_start long", "total long, low long", ("sum", "min"))
    keys = ("user", "w_start")

    def step(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("edit_seq", "user", window_start(F.unix_millis("arrival_ts"), window_ms).alias("w_start"),
                            (-F.col("byte_diff").cast("bigint")).alias("removed")).persist()
        here = rows.select(F.col("user").alias("_user"), F.col("w_start").alias("_start")).distinct()
        before = table.read(spark, batch_id - 1).join(
            here, F.col("user").eqNullSafe(F.col("_user")) & (F.col("w_start") == F.col("_start")), "left_semi")
        levels = running_levels(rows, keys, "removed", "edit_seq", before if batch_id else None).persist()
        try:
            write_batch(levels.filter((F.col("level_before") < limit) & (F.col("level") >= limit))
                        .select("edit_seq", *keys, "level"), f"{out}/alarms", batch_id)
            table.add(levels.groupBy(*keys).agg(F.sum("removed").alias("total"), F.min("total").alias("low")), batch_id)
        finally:
            levels.unpersist()
            rows.unpersist()

    run_available(batch_sink(edits, step, f"{out}/checkpoint", mode="append"))
    schema = T.StructType.fromDDL("edit_seq long, user string, w_start long, level long")
    return read_batches(spark, f"{out}/alarms", schema).drop(BATCH_COLUMN)


def edit_totals_job(spark: SparkSession, folder: str, out: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming job: byte totals per editor per 5 s arrival window.

    Each micro-batch adds its edits to the totals in ``<out>/totals`` and prints the
    totals that it changes as ``(user,bytes)`` to ``<out>/lines``.  Returns the
    total per editor and window.
    """
    out = out or fresh_folder(spark, "edit_totals_job")
    edits = streams.feed_stream(spark, folder, "wiki_edits", WIKI_EDITS,
                                max_files_per_trigger)
    table = streams.edit_layers(out)

    def step(batch: DataFrame, batch_id: int) -> None:
        changed = processing_time_totals(batch).persist()
        try:
            table.add(changed, batch_id)
            # Windows follow arrival, so their range leaves most of the table unread.
            span = changed.agg(F.min("w_start").alias("since"), F.max("w_start").alias("until")).first()
            keys = changed.select(F.col("user").alias("_user"), F.col("w_start").alias("_start"))
            totals = table.read(spark, batch_id).filter(
                F.col("w_start").between(F.lit(span["since"]), F.lit(span["until"])))
            write_batch(totals.join(keys, F.col("user").eqNullSafe(F.col("_user"))
                                    & (F.col("w_start") == F.col("_start")), "left_semi")
                        .select("user", "w_start", render.pair_text("user", "bytes").alias("line")),
                        f"{out}/lines", batch_id)
        finally:
            changed.unpersist()

    run_available(batch_sink(edits, step, f"{out}/checkpoint", mode="append"))
    return table.read(spark)
