"""Batch reports over a folder holding the raw feeds as Parquet tables.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame over
the whole tables; nothing is collected.  They compose the operators with
the defaults of the feeds: 60 s click windows with 1 s disorder, 5 s keyed
windows with 3 s disorder and 2 s allowed lateness, 5 s edit windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.functions import render
from tumbleweed.functions.times import (
    entry_time_ms,
    epoch_ms,
    from_epoch_ms,
    has_whole_window,
    window_start,
)
from tumbleweed.operators import changelog as cl
from tumbleweed.operators import parsing, totals, windows
from tumbleweed.operators.funnel import funnel_progress
from tumbleweed.operators.ranks import ranked_values
from tumbleweed.operators.watermarks import (
    ON_TIME,
    disorder_costs,
    late_labels,
    slowest_source_labels,
    source_watermarks,
    watermark_trace,
)
from tumbleweed.plans import tables


# ---------------------------------------------------------------- totals

def score_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total score per student name, namesakes merged."""
    return totals.score_totals(tables.score_events(spark, folder))


def score_totals_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The same totals from SQL text over a registered view."""
    return totals.score_totals_sql(spark, tables.score_events(spark, folder))


def running_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicked URLs per user over the whole feed."""
    return totals.url_counts(parsing.parse_click_lines(tables.click_lines(spark, folder)))


# ------------------------------------------------------------- changelogs

def score_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Retraction changelog of running score totals per name."""
    return cl.running_sum_changelog(tables.score_events(spark, folder))


def score_changelog_values(spark: SparkSession, folder: str) -> DataFrame:
    """The score changelog with the add/retract flag dropped."""
    return cl.drop_flag(score_changelog(spark, folder))


def running_url_count_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Retraction changelog of each user's running click count."""
    return cl.running_count_changelog(
        parsing.parse_click_lines(tables.click_lines(spark, folder)), copies=True)


def totals_upsert_from_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Current total per name, from applying the changelog as upserts."""
    return cl.apply_changelog(score_changelog(spark, folder))


# ---------------------------------------------------------------- parsing

def parse_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clicks ``line_id, user, url, cTime``, copies kept."""
    return parsing.parse_click_lines(tables.click_lines(spark, folder))


def rejected_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Click lines that do not parse, with a reason."""
    return parsing.rejected_click_lines(tables.click_lines(spark, folder))


def parse_keyed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed keyed events ``line_id, key, ts_ms, arrival_ts``."""
    return tables.keyed_events(spark, folder)


def rejected_keyed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed lines that do not parse, with a reason."""
    return parsing.rejected_keyed_lines(tables.keyed_lines(spark, folder))


def normalise_entered_times(spark: SparkSession, folder: str,
                            time_zone: str = "UTC") -> DataFrame:
    """Entry-time text of each score record as epoch ms, null when invalid."""
    scores = tables.score_events(spark, folder)
    return scores.select("seq", "entered_at",
                         entry_time_ms("entered_at", time_zone).alias("entered_ms"))


# ---------------------------------------------------------------- windows

def click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per user per 60 s click-time window, 1 s disorder bound."""
    return windows.tumbling_counts(tables.clicks(spark, folder), copies=True)


def hot_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most clicked URLs of each 60 s window, over all users."""
    clicks = tables.clicks(spark, folder).select("line_id", "url", "ts_ms")
    kept = late_labels(clicks, windows.CLICK_DELAY_MS, windows.CLICK_WINDOW_MS, copies=True,
                       expand=False).filter(F.col("status") == ON_TIME)
    return windows.top_values(kept, k)


def click_counts_by_collector(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per collector and 60 s window that its own watermark and the shared one keep.

    A collector whose clock lags loses clicks to the shared watermark that its
    own would keep.
    """
    lines = tables.click_lines(spark, folder)
    clicks = parsing.parse_click_lines(lines, keep=("collector",)).select(
        "line_id", "collector", epoch_ms("cTime").alias("ts_ms"))
    judged = source_watermarks(clicks, "collector", windows.CLICK_DELAY_MS,
                               windows.CLICK_WINDOW_MS)

    def clicks_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("_copies")).otherwise(0)).cast("bigint")

    return judged.groupBy("collector", "w_end").agg(
        clicks_where(F.col("own_status") == ON_TIME).alias("cnt"),
        clicks_where(F.col("own_status") != ON_TIME).alias("dropped"),
        clicks_where(F.col("status") == ON_TIME).alias("shared_cnt"),
    ).select("collector", from_epoch_ms("w_end").alias("endT"), "cnt", "dropped", "shared_cnt")


def click_funnel(spark: SparkSession, folder: str,
                 pages: tuple[str, ...] = ("/home", "/cart", "/pay"),
                 window_ms: int = 3_600_000) -> DataFrame:
    """How far each user got through an ordered list of pages in each hour."""
    return funnel_progress(tables.clicks(spark, folder), pages, window_ms)


def window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and 5 s event-time window: count, first, last and bounds."""
    return windows.window_summary(tables.keyed_events(spark, folder))


def window_summary_slowest_gateway(spark: SparkSession, folder: str) -> DataFrame:
    """The window summary where windows wait for the slowest gateway."""
    lines = tables.keyed_lines(spark, folder)
    events = parsing.parse_keyed_lines(lines, keep=("gateway",)).drop("arrival_ts")
    labelled = slowest_source_labels(events, "gateway", lines, windows.SUMMARY_DELAY_MS,
                                     windows.SUMMARY_WINDOW_MS)
    kept = labelled.filter((F.col("status") == ON_TIME)
                           & has_whole_window("ts_ms", windows.SUMMARY_WINDOW_MS))
    return windows.summarise_windows(kept).select(
        "key", "cnt", "first_ms", "last_ms",
        (F.col("w_end") - windows.SUMMARY_WINDOW_MS).alias("w_start"), "w_end")


def disorder_bound_costs(spark: SparkSession, folder: str) -> DataFrame:
    """For every disorder bound, how many keyed events the 5 s windows would drop."""
    return disorder_costs(tables.keyed_events(spark, folder).select("line_id", "ts_ms"), windows.SUMMARY_WINDOW_MS)


def gateway_lag_report(spark: SparkSession, folder: str, window_ms: int = 3_600_000) -> DataFrame:
    """Per gateway and hour: median event time, and median and 99th percentile of the lag.

    The lag is the time from the event until its line arrived.
    """
    events = parsing.parse_keyed_lines(tables.keyed_lines(spark, folder), keep=("gateway",))
    lags = events.filter(has_whole_window("ts_ms", window_ms)).select(
        "gateway", window_start("ts_ms", window_ms).alias("w_start"), "ts_ms",
        F.try_subtract(epoch_ms("arrival_ts"), F.col("ts_ms")).alias("lag")).filter("lag IS NOT NULL")
    return ranked_values(lags, ["gateway", "w_start"], {
        "median_ms": ("ts_ms", 50), "median_lag_ms": ("lag", 50), "p99_lag_ms": ("lag", 99)})


def thinned_events(spark: SparkSession, folder: str, gap_ms: int = 60_000,
                   window_ms: int = 86_400_000) -> DataFrame:
    """Each key's day of events, thinned to at most one per minute."""
    events = tables.keyed_events(spark, folder).filter(has_whole_window("ts_ms", window_ms)).select(
        "key", window_start("ts_ms", window_ms).alias("w_start"), "ts_ms")
    thin = windows.thin_out(gap_ms, ["key", "w_start", "ts_ms", "cnt", "last_ms"])
    return windows.walk_windows(events, thin, "key string, w_start long, ts_ms long, cnt long, last_ms long",
                                ["key", "w_start"], "ts_ms")


def window_sorted_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per key and 5 s window: all kept times in ascending order."""
    return windows.window_sorted_times(tables.keyed_events(spark, folder))


def edit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Net bytes per editor per 5 s window of arrival time."""
    return windows.processing_time_totals(tables.wiki_edits(spark, folder))


def edit_totals_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Net bytes per editor per 5 s window of edit time, 3 s disorder."""
    return windows.event_time_totals(tables.wiki_edits(spark, folder))


# --------------------------------------------------- watermarks and lateness

def click_watermark_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per click in arrival order: time, window end, maximum, watermarks."""
    clicks = tables.clicks(spark, folder).select("line_id", "user", "ts_ms")
    traced = watermark_trace(clicks, windows.CLICK_DELAY_MS,
                             windows.CLICK_WINDOW_MS, copies=True)
    return traced.select("line_id", "user", "ts_ms", "w_end", "max_ms",
                         "wm_before", "wm_after")


def click_late_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each click labelled on time or dropped under the 1 s bound."""
    clicks = tables.clicks(spark, folder).select("line_id", "user", "ts_ms")
    labelled = late_labels(clicks, windows.CLICK_DELAY_MS,
                           windows.CLICK_WINDOW_MS, copies=True)
    return labelled.select("line_id", "user", "ts_ms", "w_end", "status")


def keyed_watermark_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyed event in arrival order: time, window end, watermarks."""
    traced = watermark_trace(tables.keyed_events(spark, folder),
                             windows.SUMMARY_DELAY_MS, windows.SUMMARY_WINDOW_MS)
    return traced.select("line_id", "key", "ts_ms", "w_end", "max_ms",
                         "wm_before", "wm_after")


def keyed_late_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyed event labelled on time or dropped (no lateness)."""
    labelled = late_labels(tables.keyed_events(spark, folder),
                           windows.SUMMARY_DELAY_MS, windows.SUMMARY_WINDOW_MS)
    return labelled.select("line_id", "key", "ts_ms", "w_end", "status")


def _lateness(spark: SparkSession, folder: str) -> DataFrame:
    return windows.lateness_labels(tables.keyed_events(spark, folder))


def keyed_late_labels_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyed event labelled on time, late or dropped (2 s lateness)."""
    return _lateness(spark, folder).select("line_id", "key", "ts_ms", "w_end", "status")


def window_lateness_firings(spark: SparkSession, folder: str) -> DataFrame:
    """Every on-time firing and late re-firing of each key's window."""
    return windows.lateness_firings(_lateness(spark, folder))


def window_final_with_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Final summary per key and window after allowed lateness."""
    return windows.final_with_lateness(_lateness(spark, folder))


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: on-time, late and dropped counts and the worst lateness."""
    return windows.late_row_report(_lateness(spark, folder))


# -------------------------------------------------------------- rendering

def click_feed_text(spark: SparkSession, folder: str, time_zone: str = "UTC") -> DataFrame:
    """Each parsed click as ``user,HH:mm:ss,url``."""
    clicks = parse_click_lines(spark, folder)
    return clicks.select("line_id", render.click_text("user", "cTime", "url", ",",
                                                      time_zone).alias("line"))


def score_totals_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each name's total as ``(name,total)``."""
    return score_totals(spark, folder).select(
        "name", render.pair_text("name", "sumNum").alias("line"))


def changelog_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each changelog row as ``UserResult{name='n', sumNum=t}``, flag hidden."""
    return score_changelog(spark, folder).select(
        "seq", "is_add", render.totals_record_text("name", "sumNum").alias("line"))


def edit_totals_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each editor's window total as ``(user,bytes)``."""
    return edit_totals(spark, folder).select(
        "user", "w_start", render.pair_text("user", "bytes").alias("line"))


def click_counts_delimited(spark: SparkSession, folder: str,
                           time_zone: str = "UTC") -> DataFrame:
    """Lines ``user|yyyy-MM-dd HH:mm:ss.S|cnt`` of the click-count file."""
    return click_counts(spark, folder).select(
        render.click_count_text("user", "endT", "cnt", "|", time_zone).alias("line"))


def window_report_text(spark: SparkSession, folder: str,
                       labels: tuple[str, ...] = render.DEFAULT_REPORT_LABELS,
                       time_zone: str = "UTC") -> DataFrame:
    """One labelled report line per key and window summary."""
    summary = window_summary(spark, folder)
    return summary.select(
        "key", "w_end",
        render.window_report_text("key", "cnt", "first_ms", "last_ms", "w_start", "w_end",
                                  labels, time_zone).alias("line"))


def custom_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """A whole-window function over each key's 5 s window of kept events.

    The function sees every kept event time of a window and reports their
    number, the first and last, and the median gap between consecutive
    events, which no algebraic aggregate gives.  It is written against
    batches of complete windows, so pandas does the per-window work in bulk.
    """
    import pandas as pd

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        gaps = pdf["ts_ms"].diff()
        first_in_window = pdf[["key", "w_start"]].ne(pdf[["key", "w_start"]].shift()).any(axis=1)
        pdf = pdf.assign(gap=gaps.where(~first_in_window))
        grouped = pdf.groupby(["key", "w_start", "w_end"], sort=False, dropna=False)
        out = grouped.agg(n=("ts_ms", "size"), first_ms=("ts_ms", "min"),
                          last_ms=("ts_ms", "max"), median_gap_ms=("gap", "median"))
        return out.reset_index()

    kept = late_labels(tables.keyed_events(spark, folder), windows.SUMMARY_DELAY_MS,
                       windows.SUMMARY_WINDOW_MS).filter(F.col("status") == "on_time")
    return windows.apply_window_batches(
        kept.select("key", "w_end", "ts_ms"), summarise,
        "key string, w_start bigint, w_end bigint, n long, first_ms long, last_ms long, "
        "median_gap_ms double", order="ts_ms")
