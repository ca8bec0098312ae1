"""Running aggregates on a stream, for update mode.

Each function takes a streaming DataFrame and returns one, ready for a sink.
Event-time windows are built on judged rows
(``streaming.judge``) and changelogs per micro-batch (``streaming.changes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.functions.times import epoch_ms


def processing_time_totals(edits: DataFrame, key: str = "user", value: str = "byte_diff",
                           arrival: str = "arrival_ts", window_ms: int = 5_000,
                           horizon: str | None = None) -> DataFrame:
    """Signed sum per key per arrival-time window: ``key, w_start, bytes``.

    For update mode.  Arrival time is carried by each row, so results do not
    depend on batching, and no edit is late.  State is one sum per key and
    window.  ``horizon`` frees it that long after newer arrivals; give it only
    where input never lands later than that, since such edits are dropped.
    """
    rows = edits.select(key, value, arrival)
    if horizon is not None:
        rows = rows.withWatermark(arrival, horizon)
    return (
        rows.groupBy(F.col(key), F.window(arrival, f"{window_ms} milliseconds"))
        .agg(F.sum(F.col(value).cast("bigint")).alias("bytes"))
        .select(key, epoch_ms("window.start").alias("w_start"), "bytes")
    )


def running_total(df: DataFrame, key: str = "name", value: str = "score",
                  alias: str = "sumNum") -> DataFrame:
    """Running BIGINT sum per key with no window, for update mode."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(alias))


def running_count(df: DataFrame, key: str = "user", value: str = "url",
                  alias: str = "cnt") -> DataFrame:
    """Running count of non-null ``value`` per key, for update mode."""
    return df.groupBy(key).agg(F.count(value).alias(alias))
