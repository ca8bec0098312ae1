"""Column expressions for splitting raw comma-separated lines.

The feeds are split the way a plain ``String.split(",")`` splits: at every
comma, with no quoting and no trimming, and with trailing empty fields
discarded.  Only the first two fields are ever read, so instead of
materialising an array per row the expressions below test and cut the text
directly; they stay inside whole-stage code generation.

* A line has at least two fields after trailing empties are dropped exactly
  when some non-empty field follows the first comma, that is when a comma is
  followed by a character other than a comma.
* Field 1 is the text before the first comma, field 2 the text between the
  first and second commas (possibly empty, as in ``a,,x``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest and smallest signed 64-bit integers, as decimal text.
INT64_MAX_TEXT = "9223372036854775807"
INT64_MIN_TEXT = "-9223372036854775808"

# Integer text accepted as an epoch-milliseconds value: optional sign, then
# digits, and nothing else.  ``\z`` anchors at the very end of the text; a
# plain ``$`` would also accept a trailing line break such as ``\r``.
STRICT_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A comma followed by anything but a comma: a second non-empty field exists.
SECOND_FIELD_PATTERN = r",[^,]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_two_fields(value: Column | str) -> Column:
    """True when the line keeps two fields after trailing empties go."""
    return _col(value).rlike(SECOND_FIELD_PATTERN)


def field(value: Column | str, position: int) -> Column:
    """Field ``position`` (1-based) of a comma-separated line, verbatim."""
    return F.split_part(_col(value), F.lit(","), F.lit(position))


def strict_long(text: Column | str) -> Column:
    """The text as BIGINT when it is ``[+-]digits`` within 64 bits, else null.

    Spark's own cast trims spaces and accepts decimals; this does not.  The
    pattern guard runs first, so ``try_cast`` sees only integer text and
    returns null exactly when the value is out of the 64-bit range.
    """
    t = _col(text)
    return F.when(t.rlike(STRICT_INTEGER_PATTERN), t.try_cast("bigint"))
