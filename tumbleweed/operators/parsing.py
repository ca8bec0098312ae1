"""Raw lines to typed rows, with a quarantine for lines that do not parse.

Click lines read ``user,url``; keyed lines read ``key,epoch_ms``.  Lines
are split at every comma with trailing empty fields dropped; values are
kept verbatim.  A keyed line also needs a strict 64-bit integer time.

Each parser has three forms: the good rows, the rejected rows with a reason,
and ``on_error="fail"``, which stops the job at the first bad line instead of
skipping it.  Good and rejected rows together hold every input row once per
occurrence.  All of it is narrow column expressions, so it works unchanged
on streams and fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleweed.functions.fields import field, has_two_fields, strict_long
from tumbleweed.functions.times import epoch_ms

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"


def _guard(df: DataFrame, bad: Column, on_error: str, what: str) -> DataFrame:
    if on_error == "skip":
        return df.filter(~bad)
    if on_error == "fail":
        return df.filter(
            F.when(bad, F.raise_error(F.concat(F.lit(f"unparseable {what}: "),
                                              F.col("value")))).otherwise(F.lit(True))
        )
    raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")


def click_line_reason(value: Column | str = "value") -> Column:
    """Why a click line is bad, or null when it parses."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(~has_two_fields(v) | v.isNull(), F.lit(TOO_FEW_FIELDS))


def parse_click_lines(lines: DataFrame, on_error: str = "skip",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Click lines to ``line_id, user, url, cTime`` (plus ``keep`` columns).

    ``cTime`` is the collector's arrival stamp of the line.  Re-sent copies
    stay as separate rows.
    """
    parsed = _guard(lines, click_line_reason().isNotNull(), on_error, "click line")
    return parsed.select(
        "line_id",
        field("value", 1).alias("user"),
        field("value", 2).alias("url"),
        F.col("arrival_ts").alias("cTime"),
        *keep,
    )


def rejected_click_lines(lines: DataFrame) -> DataFrame:
    """Click lines that do not parse: ``line_id, value, reason``."""
    return (
        lines.select("line_id", "value", click_line_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def keyed_line_reason(value: Column | str = "value") -> Column:
    """Why a keyed line is bad (``too_few_fields``/``bad_time``), else null."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(~has_two_fields(v) | v.isNull(), F.lit(TOO_FEW_FIELDS))
        .when(strict_long(field(v, 2)).isNull(), F.lit(BAD_TIME))
    )


def parse_keyed_lines(lines: DataFrame, on_error: str = "skip",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed lines to ``line_id, key, ts_ms, arrival_ts`` (plus ``keep``).

    ``ts_ms`` is taken as given: values that look like epoch seconds stay.
    """
    ts = strict_long(field("value", 2))
    parsed = lines.withColumn("ts_ms", ts)
    bad = ~has_two_fields("value") | F.col("value").isNull() | F.col("ts_ms").isNull()
    parsed = _guard(parsed, bad, on_error, "keyed line")
    return parsed.select(
        "line_id", field("value", 1).alias("key"), "ts_ms", "arrival_ts", *keep
    )


def rejected_keyed_lines(lines: DataFrame) -> DataFrame:
    """Keyed lines that do not parse: ``line_id, value, reason``."""
    return (
        lines.select("line_id", "value", keyed_line_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def click_events(lines: DataFrame) -> DataFrame:
    """Parsed clicks with the click time in epoch ms: adds ``ts_ms``."""
    return parse_click_lines(lines).withColumn("ts_ms", epoch_ms("cTime"))
