"""Tumbling-window aggregates on tables, in event time and processing time.

Windows are epoch-aligned and half-open, ``[w_end - size, w_end)``; empty
windows emit nothing.  Event-time operators first judge every row with the
exact per-row watermark rules (``watermarks.late_labels``) and aggregate only
the rows those rules keep.  All aggregates are algebraic (count, sum, min,
max), so Spark combines them map-side before the shuffle and a hot key never
lands whole on one task; only ``window_sorted_times``, ``window_fold`` and
the whole-window functions (``apply_window_batches``,
``apply_window_function``) hold one window's rows together, by their nature.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.functions.times import (
    MAX_MS,
    epoch_ms,
    from_epoch_ms,
    start_of_window,
    window_start,
)
from tumbleweed.operators.scan import Measure, ordered_prefix
from tumbleweed.operators.watermarks import DROPPED, LATE, ON_TIME, late_labels
from tumbleweed.session import materialize, shuffle_partitions

# Window size and disorder bound of the click count.
CLICK_WINDOW_MS = 60_000
CLICK_DELAY_MS = 1_000
# Window size, disorder bound and allowed lateness of the keyed summary.
SUMMARY_WINDOW_MS = 5_000
SUMMARY_DELAY_MS = 3_000
SUMMARY_LATENESS_MS = 2_000
# Window size of the edit totals.
EDIT_WINDOW_MS = 5_000


def tumbling_counts(events: DataFrame, key: str = "user", value: str = "url",
                    delay_ms: int = CLICK_DELAY_MS, window_ms: int = CLICK_WINDOW_MS,
                    order: str = "line_id", time: str = "ts_ms",
                    copies: bool = False) -> DataFrame:
    """Non-null ``value`` per key per event-time window: ``key, endT, cnt``.

    Rows the disorder bound drops do not count; every kept copy does.  Pass
    ``copies=True`` when rows may repeat as exact copies: each group of
    copies is then judged once and counted with its multiplicity, so no
    copy is ever materialised.
    """
    # Only whether there is a value counts, so the values themselves stay behind.
    slim = events.select(order, key, time,
                         F.when(F.col(value).isNotNull(), F.lit(True)).alias("_counted"))
    kept = late_labels(slim, delay_ms, window_ms, 0, order, time, copies=copies,
                       expand=False).filter(F.col("status") == ON_TIME)
    return count_windows(kept, key, "_counted", "_copies" if copies else None).select(
        key, from_epoch_ms("w_end").alias("endT"), "cnt")


def count_windows(kept: DataFrame, key: str = "user", value: str = "url",
                  weight: str | None = None) -> DataFrame:
    """Non-null ``value`` per key and window, each row ``weight`` times."""
    times = F.col(weight) if weight else F.lit(1)
    cnt = F.coalesce(F.sum(F.when(F.col(value).isNotNull(), times)), F.lit(0))
    return kept.groupBy(key, "w_end").agg(cnt.cast("bigint").alias("cnt"))


def top_values(kept: DataFrame, k: int, value: str = "url",
               weight: str = "_copies") -> DataFrame:
    """The ``k`` most frequent values per window: ``endT, rank, <value>, cnt``.

    Ties go to the lesser value by code points.  Each task ranks its own part of
    a window first, so at most ``k`` values per task meet.
    """
    counts = kept.groupBy("w_end", value).agg(F.sum(weight).cast("bigint").alias("cnt"))
    order = Window.partitionBy("w_end").orderBy(F.col("cnt").desc(), value)
    return counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        from_epoch_ms("w_end").alias("endT"), "rank", value, "cnt")


def summarise_windows(kept: DataFrame, key: str = "key", time: str = "ts_ms") -> DataFrame:
    """Count, earliest and latest time per key and window."""
    return kept.groupBy(key, "w_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.min(time).alias("first_ms"),
        F.max(time).alias("last_ms"))


def window_summary(events: DataFrame, key: str = "key",
                   delay_ms: int = SUMMARY_DELAY_MS, window_ms: int = SUMMARY_WINDOW_MS,
                   order: str = "line_id", time: str = "ts_ms") -> DataFrame:
    """Per key and window of kept rows: count, earliest, latest and bounds."""
    kept = late_labels(events, delay_ms, window_ms, 0, order, time).filter(
        F.col("status") == ON_TIME)
    return summarise_windows(kept, key, time).select(
        key, "cnt", "first_ms", "last_ms",
        start_of_window("w_end", window_ms).alias("w_start"), "w_end")


def corrections(labelled: DataFrame, key: str = "key", time: str = "ts_ms",
                window_ms: int = SUMMARY_WINDOW_MS) -> DataFrame:
    """Complete summaries of the windows whose live summary lacks dropped rows."""
    return (
        labelled.groupBy(key, "w_end")
        .agg(F.count_if(F.col("status") == ON_TIME).alias("live_cnt"),
             F.count(F.lit(1)).alias("cnt"), F.min(time).alias("first_ms"),
             F.max(time).alias("last_ms"))
        .filter(F.col("cnt") > F.col("live_cnt"))
        .select(key, start_of_window("w_end", window_ms).alias("w_start"), "w_end", "live_cnt",
                "cnt", "first_ms", "last_ms")
    )


def window_sorted_times(events: DataFrame, key: str = "key",
                        delay_ms: int = SUMMARY_DELAY_MS,
                        window_ms: int = SUMMARY_WINDOW_MS,
                        order: str = "line_id", time: str = "ts_ms") -> DataFrame:
    """Per key and window, every kept time in ascending order.

    The result row holds the whole window's times, so a window's size
    bounds the row; ``collect_list`` still merges partial lists map-side.
    """
    kept = late_labels(events, delay_ms, window_ms, 0, order, time).filter(
        F.col("status") == ON_TIME)
    grouped = kept.groupBy(key, "w_end").agg(
        F.sort_array(F.collect_list(time)).alias("times"))
    return grouped.select(
        key, "w_end", "times", F.size("times").alias("n"),
        F.element_at("times", 1).alias("first_ms"),
        F.element_at("times", -1).alias("last_ms"),
    )


def processing_time_totals(edits: DataFrame, key: str = "user", value: str = "byte_diff",
                           arrival: str = "arrival_ts",
                           window_ms: int = EDIT_WINDOW_MS) -> DataFrame:
    """Signed sum per key per window of arrival time: ``key, w_start, bytes``.

    Processing time is the arrival stamp carried by each row, so the result
    does not depend on when the job runs; no row is ever late.
    """
    return (
        edits.select(key, value, window_start(epoch_ms(arrival), window_ms).alias("w_start"))
        .groupBy(key, "w_start")
        .agg(F.sum(F.col(value).cast("bigint")).alias("bytes"))
    )


def event_time_totals(edits: DataFrame, key: str = "user", value: str = "byte_diff",
                      event: str = "event_ts", order: str = "edit_seq",
                      delay_ms: int = SUMMARY_DELAY_MS,
                      window_ms: int = EDIT_WINDOW_MS) -> DataFrame:
    """Signed sum per key per event-time window, with the dropped-row count.

    ``key, w_start, bytes, dropped`` for each window with a kept row.
    """
    rows = edits.select(order, key, value, epoch_ms(event).alias("ts_ms"))
    labelled = late_labels(rows, delay_ms, window_ms, 0, order, "ts_ms")
    kept = F.col("status") == ON_TIME
    return (
        labelled.groupBy(key, "w_end")
        .agg(
            F.sum(F.when(kept, F.col(value).cast("bigint"))).alias("bytes"),
            F.count(F.when(~kept, F.lit(1))).alias("dropped"),
            F.count(F.when(kept, F.lit(1))).alias("_kept"),
        )
        .filter(F.col("_kept") > 0)
        .select(key, start_of_window("w_end", window_ms).alias("w_start"), "bytes", "dropped")
    )


def lateness_labels(events: DataFrame, delay_ms: int = SUMMARY_DELAY_MS,
                    window_ms: int = SUMMARY_WINDOW_MS,
                    lateness_ms: int = SUMMARY_LATENESS_MS,
                    order: str = "line_id", time: str = "ts_ms") -> DataFrame:
    """Events labelled ``on_time``, ``late`` or ``dropped`` under lateness."""
    return late_labels(events, delay_ms, window_ms, lateness_ms, order, time)


def lateness_firings(labelled: DataFrame, key: str = "key", order: str = "line_id",
                     time: str = "ts_ms") -> DataFrame:
    """Every firing of every window under allowed lateness.

    The on-time firing (``late_seq = -1``) summarises a window's on-time
    rows; each late row re-fires the window with all on-time and late rows
    up to and including it in arrival order.  Running values per window come
    from a keyed prefix scan, so a busy window is split across tasks.  The
    scan reads its input several times, so the labelled rows it needs are
    materialised once first.
    """
    alive = materialize(labelled.filter(F.col("status") != DROPPED)
                        .select(key, "w_end", order, time, "status"), "late-windows")
    on_time = summarise_windows(alive.filter(F.col("status") == ON_TIME), key, time).select(
        key, "w_end", F.lit(-1).cast("bigint").alias("late_seq"), "cnt", "first_ms", "last_ms")
    scanned = ordered_prefix(
        alive, order,
        [Measure("n", "count"), Measure("lo", "min", time), Measure("hi", "max", time)],
        keys=(key, "w_end"),
    )
    refires = scanned.filter(F.col("status") == LATE).select(
        key, "w_end", F.col(order).cast("bigint").alias("late_seq"),
        (F.col("n_before") + F.lit(1)).alias("cnt"),
        F.least(F.col("lo_before"), F.col(time)).alias("first_ms"),
        F.greatest(F.col("hi_before"), F.col(time)).alias("last_ms"),
    )
    return on_time.unionByName(refires)


def final_with_lateness(labelled: DataFrame, key: str = "key", time: str = "ts_ms",
                        window_ms: int = SUMMARY_WINDOW_MS) -> DataFrame:
    """The last firing per key and window: on-time plus late rows."""
    return (
        labelled.filter(F.col("status") != DROPPED)
        .groupBy(key, "w_end")
        .agg(F.count(F.lit(1)).alias("cnt"), F.min(time).alias("first_ms"),
             F.max(time).alias("last_ms"),
             F.count(F.when(F.col("status") == LATE, F.lit(1))).alias("late_rows"))
        .select(key, "cnt", "first_ms", "last_ms",
                start_of_window("w_end", window_ms).alias("w_start"), "w_end", "late_rows")
    )


def late_row_report(labelled: DataFrame, key: str = "key") -> DataFrame:
    """Per key: on-time, late and dropped counts and the worst lateness.

    ``max_behind_ms`` is the largest ``wm_before - (w_end - 1)`` over the
    key's late and dropped rows, null when it has none.
    """
    status = F.col("status")
    behind = F.when(status != ON_TIME, F.coalesce(
        F.try_subtract(F.col("wm_before"), F.col("w_end") - F.lit(1)), F.lit(MAX_MS)))
    return labelled.groupBy(key).agg(
        F.count(F.when(status == ON_TIME, F.lit(1))).alias("on_time"),
        F.count(F.when(status == LATE, F.lit(1))).alias("late"),
        F.count(F.when(status == DROPPED, F.lit(1))).alias("dropped"),
        F.max(behind).alias("max_behind_ms"),
    )


def window_fold(rows: DataFrame, value: str, seed: Column, step: Callable[[Column, Column], Column],
                key: str = "key", window: str = "w_end", order: str = "line_id",
                alias: str = "folded") -> DataFrame:
    """Fold each key's window from ``seed`` in arrival order.

    ``step(acc, x)`` is a column function of the accumulator and one row's
    ``value`` (for example ``lambda acc, x: acc + x``), applied in
    ``order``, as a fold function is.  The window's values are gathered
    with their order, sorted and folded by ``aggregate`` in the JVM.  The
    gathered list holds one window, so use a built-in aggregate instead
    whenever the step is associative and order does not matter (a sum, a
    count, a maximum): those combine map-side and never hold a window.
    """
    gathered = rows.groupBy(key, window).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"),
                                             F.col(value).alias("v")))).alias("_rows"))
    return gathered.select(key, window, F.aggregate(
        "_rows", seed, lambda acc, r: step(acc, r["v"])).alias(alias))


def apply_window_batches(kept: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                         schema: T.StructType | str, key: str = "key",
                         window_ms: int = SUMMARY_WINDOW_MS, order: str | None = None,
                         partitions: int | None = None) -> DataFrame:
    """Run ``fn`` over batches of complete windows; it may emit any rows.

    ``fn`` receives a pandas DataFrame holding one or more whole windows
    (columns of ``kept`` plus ``w_start``), sorted by key, window and then
    ``order``, and never a part of a window; it returns a pandas DataFrame
    of ``schema``.  Handing over many windows per call lets ``fn`` work
    vectorised (for example with a pandas ``groupby``) instead of paying
    per-window overhead.

    Rows are hash-partitioned by key and window into an explicit number of
    partitions (the session's shuffle partitions by default), so a busy
    key's windows spread over tasks and the Python work keeps its
    parallelism; each worker walks its sorted Arrow batches and carries a
    window cut by a batch boundary over to the next call.  One window is
    never split, as a whole-window function requires; prefer the algebraic
    operators above when a single window can be huge.
    """
    rows = kept.withColumn("w_start", start_of_window("w_end", window_ms))
    groups = [key, "w_start", "w_end"]
    n = partitions or int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartition(n, *groups).sortWithinPartitions(
        *groups, *([order] if order else []))

    def run(batches):
        # Runs in the Python workers.
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf[groups].iloc[-1]
            tail = (pdf[groups] == last).all(axis=1).to_numpy()
            cut = int(tail.argmax())
            carry = pdf.iloc[cut:].reset_index(drop=True)
            if cut:
                yield fn(pdf.iloc[:cut].reset_index(drop=True))
        if carry is not None and not carry.empty:
            yield fn(carry)

    return ordered.mapInPandas(run, schema)


def apply_window_function(kept: DataFrame, fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
                          schema: T.StructType | str, key: str = "key",
                          window_ms: int = SUMMARY_WINDOW_MS,
                          partitions: int | None = None) -> DataFrame:
    """Run ``fn(group, rows)`` once per key and window; it may emit any rows.

    ``group`` is ``(key, w_start, w_end)`` and ``rows`` that window's rows,
    like a whole-window function.  Built on ``apply_window_batches``; each
    call costs some pandas overhead, so prefer the batch form for many small
    windows.
    """
    groups = [key, "w_start", "w_end"]

    def per_window(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [fn(group, rows.reset_index(drop=True))
                 for group, rows in pdf.groupby(groups, sort=False, dropna=False)]
        return pd.concat(parts, ignore_index=True)

    return apply_window_batches(kept, per_window, schema, key, window_ms, None, partitions)


def walk_windows(rows: DataFrame, fn: Callable, schema: T.StructType | str, keys: list[str],
                 order: str, partitions: int | None = None) -> DataFrame:
    """Run ``fn`` through each window's rows in order, a chunk at a time; it may emit any rows.

    ``keys`` name a window.  ``fn(window, chunk, state)`` gets the window's key
    values, some of its rows as a pandas DataFrame in ascending ``order``, and what it
    returned before (None at first); it returns rows of ``schema`` (or None) and the
    state for the next chunk.  After a window's last rows it is called once more
    with None in place of a chunk.  Spark sorts the rows on disk where memory is
    short, and only one chunk is held at a time, so a window may be larger than the
    memory of a worker.
    """
    n = partitions or shuffle_partitions(rows.sparkSession)
    ordered = rows.repartition(n, *keys).sortWithinPartitions(*keys, order)

    def run(chunks):
        # Runs in the Python workers.
        window, state = None, None
        for chunk in chunks:
            if chunk.empty:
                continue
            names = chunk[keys]
            new = (names.ne(names.shift()) & ~(names.isna() & names.shift().isna())).any(axis=1).to_numpy()
            new[0] = True
            cuts = [*new.nonzero()[0], len(chunk)]
            found = []
            for start, end in zip(cuts, cuts[1:]):
                part = chunk.iloc[start:end]
                here = tuple(None if pd.isna(v) else v for v in part[keys].iloc[0])
                if window is not None and here != window:
                    found.append(fn(window, None, state)[0])
                    state = None
                window = here
                result, state = fn(window, part, state)
                found.append(result)
            found = [rows for rows in found if rows is not None and len(rows)]
            if found:
                yield pd.concat(found, ignore_index=True)
        if window is not None:
            last = fn(window, None, state)[0]
            if last is not None and len(last):
                yield last

    return ordered.mapInPandas(run, schema)


def thin_out(gap: int, columns: list[str], time: str = "ts_ms") -> Callable:
    """A function for ``walk_windows`` that keeps a row only ``gap`` or more after the last kept one.

    Rows between are merged into the kept one before them.  Emits ``columns``: the
    window's keys, then the time, number of rows and last time of each kept row.
    """
    def step(window, chunk, state):
        # The state is the last kept row: its time, rows so far, and their last time.
        if chunk is None:
            return pd.DataFrame([(*window, *state)], columns=columns), None
        times, done, at = chunk[time].to_numpy(), [], 0
        while at < len(times):
            if state is None:
                state = (int(times[at]), 0, int(times[at]))
            # Python integers, since the sum may pass 64 bits.
            limit = state[0] + gap
            end = at + int(times[at:].searchsorted(limit)) if limit < 2**63 else len(times)
            if end > at:
                state = (state[0], state[1] + end - at, int(times[end - 1]))
            at = end
            if at < len(times):
                done.append((*window, *state))
                state = None
        return pd.DataFrame(done, columns=columns), state
    return step
