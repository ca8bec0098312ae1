"""Per-row watermark audit and lateness labels on tables.

The watermark is the largest event time seen so far over all keys (never
below 0) minus a fixed delay.  With ``w`` the watermark just before a row
and ``end`` its window end, the row is

* on time   when ``w <  end - 1``,
* late      when ``end - 1 <= w < end - 1 + lateness`` (its window fires
  again), and
* dropped   otherwise.

These are exact, repeatable per-row rules, evaluated in arrival order.  The
running maximum is a distributed prefix scan (``scan.ordered_prefix``), so
no step puts all rows on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.functions.times import has_whole_window, window_end
from tumbleweed.operators.scan import Measure, ordered_prefix, ordered_prefix_of_copies
from tumbleweed.session import materialize, settled

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def watermark_trace(events: DataFrame, delay_ms: int, window_ms: int,
                    order: str = "line_id", time: str = "ts_ms",
                    max_blocks: int | None = None, copies: bool = False,
                    expand: bool = True, seed_max: int | None = None) -> DataFrame:
    """Add ``w_end, max_ms, wm_before, wm_after`` to every event row.

    ``max_ms`` is the largest time of this and all earlier rows (at least
    0); ``wm_before`` is the watermark just before the row and ``wm_after``
    just after it.  Rows sharing an order value are treated as adjacent
    copies: a later copy sees the earlier one.  Pass ``copies=True`` when
    rows may repeat as exact copies, so a large group of copies is spread
    over tasks (see ``scan.ordered_prefix_of_copies``).  With
    ``expand=False`` as well, each group of copies stays one row carrying
    its count in ``_copies`` and the watermarks of its first copy; copies
    of a row always share its lateness status, so aggregates can weigh
    rows by ``_copies`` instead of expanding them.  ``seed_max`` is the
    largest time of rows that came before ``events`` (an earlier
    micro-batch), so a stream can carry the watermark from batch to batch.
    """
    measures = [Measure("_seen", "max", time)]
    if copies:
        scanned = ordered_prefix_of_copies(events, order, measures, max_blocks=max_blocks,
                                           expand=expand)
    else:
        scanned = ordered_prefix(events, order, measures, max_blocks=max_blocks)
    extra = ["_copies"] if copies and not expand else []
    delay = F.lit(delay_ms).cast("bigint")
    zero = F.lit(0).cast("bigint")
    before = F.greatest(zero, F.coalesce(F.col("_seen_before"), zero))
    if seed_max is not None:
        before = F.greatest(before, F.lit(seed_max).cast("bigint"))
    return scanned.select(
        *events.columns, *extra,
        window_end(time, window_ms).alias("w_end"),
        F.greatest(before, F.col(time)).alias("max_ms"),
        (before - delay).alias("wm_before"),
        (F.greatest(before, F.col(time)) - delay).alias("wm_after"),
    )


def lateness_status(wm_before: str, w_end: str, lateness_ms: int = 0) -> F.Column:
    """``on_time``, ``late`` or ``dropped`` from the watermark before a row."""
    limit = F.col(w_end) - F.lit(1)
    status = F.when(F.col(wm_before) < limit, F.lit(ON_TIME))
    if lateness_ms > 0:
        status = status.when(F.col(wm_before) - F.lit(lateness_ms) < limit, F.lit(LATE))
    return status.otherwise(F.lit(DROPPED))


def late_labels(events: DataFrame, delay_ms: int, window_ms: int,
                lateness_ms: int = 0, order: str = "line_id", time: str = "ts_ms",
                max_blocks: int | None = None, copies: bool = False,
                expand: bool = True, seed_max: int | None = None) -> DataFrame:
    """Every event with ``w_end``, ``wm_before`` and its ``status``.

    ``copies``, ``expand`` and ``seed_max`` are as for ``watermark_trace``.
    """
    traced = watermark_trace(events, delay_ms, window_ms, order, time, max_blocks, copies,
                             expand, seed_max)
    return traced.withColumn("status", lateness_status("wm_before", "w_end", lateness_ms))


def source_watermarks(events: DataFrame, source: str, delay_ms: int, window_ms: int,
                      order: str = "line_id", time: str = "ts_ms") -> DataFrame:
    """Judge every event by its own source's watermark and by the shared one.

    Adds ``w_end``, ``own_status`` (from the largest earlier time of the same
    ``source``), ``status`` (from that of all sources) and ``_copies``: rows
    with equal ``order`` are copies and become one row with their number.
    """
    own = ordered_prefix_of_copies(events, order, [Measure("_own", "max", time)],
                                   keys=(source,), expand=False)
    both = ordered_prefix(own, order, [Measure("_all", "max", time)], totals_source=events)

    def watermark(seen: str) -> F.Column:
        return F.greatest(F.lit(0), F.coalesce(seen, F.lit(0))) - F.lit(delay_ms)

    judged = both.withColumns({"w_end": window_end(time, window_ms),
                               "_own": watermark("_own_before"), "_all": watermark("_all_before")})
    return judged.select(*events.columns, "_copies", "w_end",
                         lateness_status("_own", "w_end").alias("own_status"),
                         lateness_status("_all", "w_end").alias("status"))


def slowest_source_labels(events: DataFrame, source: str, sources: DataFrame, delay_ms: int,
                          window_ms: int, order: str = "line_id",
                          time: str = "ts_ms") -> DataFrame:
    """Events with ``w_end``, ``wm_before`` and ``status`` under the slowest source's watermark.

    The watermark is the least, over all ``sources``, of the largest earlier
    time of each; a source that has sent nothing yet holds it at 0.  Only events that
    raise their source's maximum matter, and what each raises it from: until then the
    source stood no higher.  So the least maximum before an event is the least value
    that this or any later event raises a maximum from, or that a source ends with.
    This takes two scans, whatever the number of sources.
    """
    zero = F.lit(0).cast("bigint")
    own = ordered_prefix(events, order, [Measure("_own", "max", time)], keys=(source,))
    own = own.withColumn("_own_before", F.greatest(zero, F.coalesce("_own_before", zero)))
    rises = own.withColumn("_from", F.when(F.col(time) > F.col("_own_before"), F.col("_own_before"))) \
        .withColumn("_back", -F.col(order))
    later = ordered_prefix(rises, "_back", [Measure("_later", "min", "_from")],
                           bounds_source=events.select((-F.col(order)).alias("_back")))
    tops = events.groupBy(F.col(source).alias("_source")).agg(F.max(time).alias("top"))
    end = sources.select(source).distinct().join(
        tops, F.col(source).eqNullSafe(F.col("_source")), "left"
    ).agg(F.min(F.greatest(zero, F.coalesce("top", zero)))).first()[0]
    judged = later.withColumns({
        "w_end": window_end(time, window_ms),
        "wm_before": F.least(F.lit(end).cast("bigint"), "_later_before", "_from") - F.lit(delay_ms)})
    return judged.select(*events.columns, "w_end", "wm_before",
                         lateness_status("wm_before", "w_end").alias("status"))


def disorder_costs(events: DataFrame, window_ms: int, order: str = "line_id", time: str = "ts_ms") -> DataFrame:
    """How many events each disorder bound would drop: ``delay_ms, cnt, dropped``.

    ``cnt`` events need a bound of ``delay_ms`` at least to be kept, and ``dropped``
    need more.  One row per need that occurs; needs may exceed 64 bits.
    """
    traced = watermark_trace(events, 0, window_ms, order, time).filter(has_whole_window(time, window_ms))
    wide = "decimal(20,0)"
    need = F.greatest(F.lit(0).cast(wide), (
        F.col("wm_before").cast(wide) - F.col("w_end").cast(wide) + F.lit(2).cast(wide)).cast(wide))

    def costs() -> DataFrame:
        needs = materialize(traced.groupBy(need.alias("delay_ms")).agg(F.count(F.lit(1)).alias("cnt")), "needs")
        # From the greatest need down, the rows before a need are those it drops.
        down = ordered_prefix(needs.withColumn("_down", -F.col("delay_ms")), "_down", [Measure("_more", "sum", "cnt")])
        return down.select("delay_ms", "cnt", F.coalesce("_more_before", F.lit(0).cast("bigint")).alias("dropped"))

    return settled(events.sparkSession, costs, "disorder-costs")
