"""Declared schemas of the raw feeds and of the results.

Nothing is inferred from data: readers pass these schemas and fail when a
stored column has another type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw click feed: one ``user,url`` text line per row.
CLICK_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("collector", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Raw timestamped feed: one ``key,epoch_ms`` text line per row.
KEYED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("gateway", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Score records of students per project.
SCORE_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("entered_at", T.StringType()),
    ]
)

# Wiki edit events.
WIKI_EDITS = T.StructType(
    [
        T.StructField("edit_seq", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("channel", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("diff_url", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("byte_diff", T.IntegerType()),
        T.StructField("summary", T.StringType()),
        T.StructField("is_minor", T.BooleanType()),
        T.StructField("is_new", T.BooleanType()),
        T.StructField("is_unpatrolled", T.BooleanType()),
        T.StructField("is_bot_edit", T.BooleanType()),
        T.StructField("is_special", T.BooleanType()),
        T.StructField("is_talk", T.BooleanType()),
    ]
)

# Totals per name.
TOTALS = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("sumNum", T.LongType())]
)

# Retraction changelog of totals per name.
TOTALS_CHANGELOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("is_add", T.BooleanType()),
        T.StructField("name", T.StringType()),
        T.StructField("sumNum", T.LongType()),
    ]
)

# Click counts per user and window, as declared by the click-count sink.
CLICK_COUNTS = T.StructType(
    [
        T.StructField("user", T.StringType()),
        T.StructField("endT", T.TimestampType()),
        T.StructField("cnt", T.LongType()),
    ]
)

# Quarantined raw lines.
REJECTS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "click_lines": CLICK_LINES,
    "keyed_lines": KEYED_LINES,
    "score_events": SCORE_EVENTS,
    "wiki_edits": WIKI_EDITS,
}
