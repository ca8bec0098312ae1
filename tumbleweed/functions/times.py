"""Time expressions: epoch milliseconds, window bounds and date text.

All window arithmetic is done on BIGINT epoch milliseconds with floor
semantics (``pmod``), so windows are epoch-aligned and half-open even for
negative times, and no floating point is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Least and greatest BIGINT.
MIN_MS, MAX_MS = -(2**63), 2**63 - 1
# Text shape of entry times in score records (``yyyy-MM-dd HH:mm:ss``, 24-hour
# clock) as a strict pattern; anything else is not a date-time.
ENTRY_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Rendering of report times, to the millisecond.
MILLIS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# Rendering of a time of day.
TIME_OF_DAY_FORMAT = "HH:mm:ss"
# Rendering of window ends in the click-count file: tenths of a second.
TENTHS_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (sub-millisecond digits dropped)."""
    return F.unix_millis(_col(ts))


def from_epoch_ms(ms: Column | str) -> Column:
    """Timestamp of an epoch-milliseconds value."""
    return F.timestamp_millis(_col(ms))


def window_start(ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned window of ``size_ms`` holding ``ms``."""
    m = _col(ms)
    return m - F.pmod(m, F.lit(size_ms).cast("bigint"))


def window_end(ms: Column | str, size_ms: int) -> Column:
    """Exclusive end of the epoch-aligned window holding ``ms``.

    The window that reaches past the greatest BIGINT ends there.
    """
    m, size = _col(ms), F.lit(size_ms).cast("bigint")
    return F.coalesce(F.try_add(m, size - F.pmod(m, size)), F.lit(MAX_MS))


def start_of_window(end: Column | str, size_ms: int) -> Column:
    """Start of the window of ``size_ms`` that ends at ``end``.

    The window that reaches below the least BIGINT starts there.
    """
    e, size = _col(end), F.lit(size_ms).cast("bigint")
    return F.coalesce(F.try_subtract(e - F.pmod(e, size), F.when(F.pmod(e, size) == 0, size)
                                     .otherwise(0)), F.lit(MIN_MS))


def has_whole_window(ms: Column | str, size_ms: int) -> Column:
    """Whether both bounds of the window holding ``ms`` are BIGINT values."""
    m, size = _col(ms), F.lit(size_ms).cast("bigint")
    place = F.pmod(m, size)
    return F.try_add(m, size - place).isNotNull() & F.try_subtract(m, place).isNotNull()


def format_ts(ts: Column | str, pattern: str, time_zone: str = "UTC") -> Column:
    """Render a timestamp's wall clock in ``time_zone`` with a pattern.

    ``date_format`` knows the session zone only, whose wall clock skips an
    hour when summer time begins; ``to_csv`` of the one field takes the zone.
    """
    t = _col(ts)
    text = F.to_csv(F.struct(t.alias("t")), {
        "timestampFormat": pattern, "timeZone": time_zone, "sep": "\u0001", "quote": "\u0002",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return F.when(t.isNotNull(), text)


def format_ms(ms: Column | str, pattern: str, time_zone: str = "UTC") -> Column:
    """Render epoch milliseconds with a datetime pattern in a time zone."""
    return format_ts(from_epoch_ms(ms), pattern, time_zone)


def entry_time_ms(text: Column | str, time_zone: str = "UTC") -> Column:
    """Epoch ms of ``yyyy-MM-dd HH:mm:ss`` wall-clock text in a zone.

    Null for null, empty or differently shaped text, and for impossible
    dates or times: nothing rolls over into the next day or month.  The
    shape is checked first; the cast then rejects impossible values.  The
    text is read as UTC, whatever the session zone, and then moved.
    """
    t = _col(text)
    parsed = F.when(t.rlike(ENTRY_TIME_PATTERN), F.concat(t, F.lit("Z")).try_cast("timestamp"))
    return F.unix_millis(F.to_utc_timestamp(parsed, time_zone))
