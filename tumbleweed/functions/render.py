"""Text renderings of records and results, as column expressions.

Every field is written verbatim, with no quoting or escaping.  ``concat``
would turn a whole line null when one field is null, and ``concat_ws`` would
silently skip it, so nullable fields are replaced with the text ``null``
first, as a plain string conversion of a missing value prints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tumbleweed.functions.times import (
    MILLIS_FORMAT,
    TENTHS_FORMAT,
    TIME_OF_DAY_FORMAT,
    format_ms,
    format_ts,
)

# Labels of the window report, in order: before the count, the first event,
# the last event, the window bounds, and between the two bounds.
DEFAULT_REPORT_LABELS = (") count: ", ", first: ", ", last: ", ", window: ", " <----> ")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_null(c: Column | str) -> Column:
    """The value as text, or the four letters ``null`` when missing."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def delimited(*fields: Column | str, sep: str = ",") -> Column:
    """Fields joined by ``sep`` with nulls written as ``null``."""
    return F.concat_ws(sep, *[text_or_null(f) for f in fields])


def pair_text(first: Column | str, second: Column | str) -> Column:
    """A pair rendered as ``(first,second)``."""
    return F.concat(F.lit("("), text_or_null(first), F.lit(","), text_or_null(second), F.lit(")"))


def totals_record_text(name: Column | str, total: Column | str) -> Column:
    """A totals record rendered as ``UserResult{name='n', sumNum=t}``."""
    return F.concat(
        F.lit("UserResult{name='"), text_or_null(name),
        F.lit("', sumNum="), text_or_null(total), F.lit("}"),
    )


def labelled_total_text(name: Column | str, total: Column | str,
                        labels: tuple[str, str] = ("name:", ",total:")) -> Column:
    """A change rendered as ``name:<name>,total:<total>`` (labels configurable)."""
    return F.concat(F.lit(labels[0]), text_or_null(name), F.lit(labels[1]), text_or_null(total))


def click_text(user: Column | str, click_time: Column | str, url: Column | str,
               sep: str = ",", time_zone: str = "UTC") -> Column:
    """A click rendered as ``user<sep>HH:mm:ss<sep>url``."""
    return delimited(user, format_ts(click_time, TIME_OF_DAY_FORMAT, time_zone), url, sep=sep)


def click_count_text(user: Column | str, end: Column | str, count: Column | str,
                     sep: str = "|", time_zone: str = "UTC") -> Column:
    """A click count rendered as ``user|yyyy-MM-dd HH:mm:ss.S|cnt``."""
    return delimited(user, format_ts(end, TENTHS_FORMAT, time_zone), count, sep=sep)


def window_report_text(key: Column | str, cnt: Column | str, first_ms: Column | str,
                       last_ms: Column | str, w_start: Column | str, w_end: Column | str,
                       labels: tuple[str, ...] = DEFAULT_REPORT_LABELS,
                       time_zone: str = "UTC") -> Column:
    """One labelled report line for a key's window summary."""
    def t(ms: Column | str) -> Column:
        return text_or_null(format_ms(ms, MILLIS_FORMAT, time_zone))

    return F.concat(
        F.lit("("), text_or_null(key), F.lit(labels[0]), text_or_null(cnt),
        F.lit(labels[1]), t(first_ms), F.lit(labels[2]), t(last_ms),
        F.lit(labels[3]), t(w_start), F.lit(labels[4]), t(w_end),
    )
