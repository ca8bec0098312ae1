"""What the batch reports return, stated as plain SQL for DuckDB.

These queries run over views named after the raw tables (``click_lines``,
``keyed_lines``, ``score_events``, ``wiki_edits``).  They are written for
clarity, not scale: the watermark uses an unpartitioned window ordered by
arrival, which a single process can afford on test data.  The tests compare
each Spark report with its statement here.
"""

from __future__ import annotations

# Parsed clicks: split at commas, trailing empty fields dropped, two needed.
_CLICKS = """
clicks AS (
  SELECT line_id, split_part(value, ',', 1) AS "user", split_part(value, ',', 2) AS url,
         arrival_ts AS cTime, epoch_ms(arrival_ts) AS ts_ms
  FROM click_lines WHERE regexp_matches(value, ',[^,]'))"""

# Parsed keyed events: the second field must be a signed 64-bit integer.
_KEYED = """
keyed AS (
  SELECT line_id, split_part(value, ',', 1) AS key,
         CAST(split_part(value, ',', 2) AS BIGINT) AS ts_ms, arrival_ts
  FROM keyed_lines
  WHERE regexp_matches(value, ',[^,]')
    AND regexp_full_match(split_part(value, ',', 2), '[+-]?[0-9]+')
    AND TRY_CAST(split_part(value, ',', 2) AS BIGINT) IS NOT NULL)"""


def _trace(source: str, order: str, delay: int, size: int) -> str:
    """Per-row watermark before and after each row, and its window end."""
    return f"""
trace AS (
  SELECT *, ts_ms - (((ts_ms % {size}) + {size}) % {size}) + {size} AS w_end,
         greatest(0, coalesce(max(ts_ms) OVER (ORDER BY {order}
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - {delay} AS wm_before,
         greatest(0, max(ts_ms) OVER (ORDER BY {order}
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS max_ms
  FROM {source})"""


def _status(lateness: int) -> str:
    return (f"CASE WHEN wm_before < w_end - 1 THEN 'on_time' "
            f"WHEN wm_before < w_end - 1 + {lateness} THEN 'late' ELSE 'dropped' END")


SCORE_TOTALS = """
SELECT name, CAST(sum(score) AS BIGINT) AS sumNum FROM score_events GROUP BY name"""

SCORE_CHANGELOG = """
WITH r AS (
  SELECT seq, name, CAST(score AS BIGINT) AS score,
         row_number() OVER (PARTITION BY name ORDER BY seq) AS n,
         CAST(sum(score) OVER (PARTITION BY name ORDER BY seq) AS BIGINT) AS total
  FROM score_events)
SELECT seq, true AS is_add, name, total AS sumNum FROM r WHERE n = 1 OR score <> 0
UNION ALL
SELECT seq, false AS is_add, name, total - score AS sumNum FROM r WHERE n > 1 AND score <> 0"""

SCORE_CHANGELOG_VALUES = f"""
SELECT seq, name, sumNum FROM ({SCORE_CHANGELOG}) c"""

TOTALS_UPSERT_FROM_CHANGELOG = SCORE_TOTALS

RUNNING_URL_COUNTS = f"""
WITH {_CLICKS}
SELECT c."user", count(url) AS cnt FROM clicks c GROUP BY 1"""

RUNNING_URL_COUNT_CHANGELOG = f"""
WITH {_CLICKS},
r AS (SELECT line_id, "user", row_number() OVER (PARTITION BY "user" ORDER BY line_id) AS k
      FROM clicks)
SELECT line_id, true AS is_add, "user", k AS cnt FROM r
UNION ALL
SELECT line_id, false AS is_add, "user", k - 1 AS cnt FROM r WHERE k > 1"""

PARSE_CLICK_LINES = f"""
WITH {_CLICKS}
SELECT line_id, "user", url, cTime FROM clicks"""

REJECTED_CLICK_LINES = """
SELECT line_id, value, 'too_few_fields' AS reason FROM click_lines
WHERE NOT regexp_matches(value, ',[^,]')"""

PARSE_KEYED_LINES = f"""
WITH {_KEYED}
SELECT line_id, key, ts_ms, arrival_ts FROM keyed"""

REJECTED_KEYED_LINES = """
SELECT line_id, value,
       CASE WHEN NOT regexp_matches(value, ',[^,]') THEN 'too_few_fields'
            ELSE 'bad_time' END AS reason
FROM keyed_lines
WHERE NOT regexp_matches(value, ',[^,]')
   OR NOT regexp_full_match(split_part(value, ',', 2), '[+-]?[0-9]+')
   OR TRY_CAST(split_part(value, ',', 2) AS BIGINT) IS NULL"""

NORMALISE_ENTERED_TIMES = """
SELECT seq, entered_at,
       CASE WHEN regexp_full_match(entered_at,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN epoch_ms(try_strptime(entered_at, '%Y-%m-%d %H:%M:%S')) END AS entered_ms
FROM score_events"""

CLICK_COUNTS = f"""
WITH {_CLICKS}, {_trace('clicks', 'line_id', 1000, 60000)}
SELECT t."user", make_timestamp(w_end * 1000) AS endT, count(url) AS cnt
FROM trace t WHERE {_status(0)} = 'on_time' GROUP BY 1, 2"""

CLICK_COUNTS_SQL = CLICK_COUNTS

HOT_PAGES = f"""
WITH {_CLICKS}, {_trace('clicks', 'line_id', 1000, 60000)},
counts AS (SELECT w_end, url, count(*) AS cnt FROM trace WHERE {_status(0)} = 'on_time'
           GROUP BY w_end, url),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY w_end ORDER BY cnt DESC, url)
                          AS INTEGER) AS rank FROM counts)
SELECT make_timestamp(w_end * 1000) AS endT, rank, url, cnt FROM ranked WHERE rank <= 10"""

CLICK_COUNTS_BY_COLLECTOR = """
WITH clicks AS (
  SELECT line_id, collector, epoch_ms(arrival_ts) AS ts_ms,
         epoch_ms(arrival_ts) // 60000 * 60000 + 60000 AS w_end
  FROM click_lines WHERE regexp_matches(value, ',[^,]')),
judged AS (
  SELECT collector, w_end,
         greatest(0, coalesce(max(ts_ms) OVER (PARTITION BY collector ORDER BY line_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 1000 < w_end - 1 AS own,
         greatest(0, coalesce(max(ts_ms) OVER (ORDER BY line_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 1000 < w_end - 1 AS shared
  FROM clicks)
SELECT collector, make_timestamp(w_end * 1000) AS endT, count(*) FILTER (own) AS cnt,
       count(*) FILTER (NOT own) AS dropped, count(*) FILTER (shared) AS shared_cnt
FROM judged GROUP BY collector, w_end"""

WINDOW_SUMMARY = f"""
WITH {_KEYED}, {_trace('keyed', 'line_id', 3000, 5000)}
SELECT key, count(*) AS cnt, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       w_end - 5000 AS w_start, w_end
FROM trace WHERE {_status(0)} = 'on_time' GROUP BY key, w_end"""

# A row is late once every gateway has sent an earlier row that far ahead.
WINDOW_SUMMARY_SLOWEST_GATEWAY = f"""
WITH {_KEYED}, {_trace('keyed', 'line_id', 3000, 5000)},
gateways AS (SELECT DISTINCT gateway FROM keyed_lines),
seen AS (
  SELECT t.line_id, t.key, t.ts_ms, t.w_end,
         greatest(0, coalesce(max(CASE WHEN l.gateway = g.gateway THEN t.ts_ms END) OVER (
             PARTITION BY g.gateway ORDER BY t.line_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS seen_ms
  FROM trace t JOIN keyed_lines l USING (line_id) CROSS JOIN gateways g),
judged AS (SELECT line_id, any_value(key) AS key, any_value(ts_ms) AS ts_ms,
                  any_value(w_end) AS w_end, min(seen_ms) - 3000 AS wm FROM seen GROUP BY line_id)
SELECT key, count(*) AS cnt, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       w_end - 5000 AS w_start, w_end
FROM judged WHERE wm < w_end - 1 GROUP BY key, w_end"""

DISORDER_BOUND_COSTS = f"""
WITH {_KEYED}, {_trace('keyed', 'line_id', 0, 5000)},
needs AS (SELECT greatest(0, wm_before::HUGEINT - w_end + 2) AS need, count(*) AS cnt FROM trace GROUP BY 1)
SELECT need::DECIMAL(20,0) AS delay_ms, cnt,
       CAST(sum(cnt) OVER () - sum(cnt) OVER (ORDER BY need) AS BIGINT) AS dropped FROM needs"""

GATEWAY_LAG_REPORT = f"""
WITH {_KEYED},
lags AS (SELECT l.gateway, k.ts_ms - ((k.ts_ms % 3600000) + 3600000) % 3600000 AS w_start, k.ts_ms,
                epoch_ms(k.arrival_ts) - k.ts_ms AS lag
         FROM keyed k JOIN keyed_lines l USING (line_id))
SELECT gateway, w_start, count(*) AS cnt, list_sort(list(ts_ms))[(count(*) + 1) // 2] AS median_ms,
       list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag_ms,
       list_sort(list(lag))[(99 * count(*) + 99) // 100] AS p99_lag_ms
FROM lags GROUP BY gateway, w_start"""

# From each kept event on, the next one at least a minute later is kept.
THINNED_EVENTS = f"""
WITH RECURSIVE {_KEYED},
days AS (SELECT key, ts_ms - ((ts_ms % 86400000) + 86400000) % 86400000 AS w_start, ts_ms, count(*) AS n
         FROM keyed GROUP BY ALL),
nexts AS (SELECT key, w_start, ts_ms, min(ts_ms) OVER (PARTITION BY key, w_start ORDER BY ts_ms
              RANGE BETWEEN 60000 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ms FROM days),
kept AS (SELECT key, w_start, min(ts_ms) AS ts_ms FROM days GROUP BY ALL
         UNION ALL
         SELECT n.key, n.w_start, n.next_ms FROM kept k JOIN nexts n
           ON n.key = k.key AND n.w_start = k.w_start AND n.ts_ms = k.ts_ms WHERE n.next_ms IS NOT NULL),
placed AS (SELECT d.key, d.w_start, d.ts_ms AS event_ms, d.n,
                  max(k.ts_ms) OVER (PARTITION BY d.key, d.w_start ORDER BY d.ts_ms) AS ts_ms
           FROM days d LEFT JOIN kept k ON k.key = d.key AND k.w_start = d.w_start AND k.ts_ms = d.ts_ms)
SELECT key, w_start, ts_ms, CAST(sum(n) AS BIGINT) AS cnt, max(event_ms) AS last_ms FROM placed GROUP BY key, w_start, ts_ms"""

# The level is the running sum of removals less its lowest value so far, or zero.
REMOVAL_ALARMS = """
WITH edits AS (
  SELECT edit_seq, "user", epoch_ms(arrival_ts) // 86400000 * 86400000 AS w_start, -byte_diff::BIGINT AS removed
  FROM wiki_edits),
sums AS (SELECT *, sum(removed) OVER (PARTITION BY "user", w_start ORDER BY edit_seq) AS total FROM edits),
levels AS (SELECT *, total - least(0, min(total) OVER (PARTITION BY "user", w_start ORDER BY edit_seq)) AS level
           FROM sums),
steps AS (SELECT *, lag(level, 1, 0) OVER (PARTITION BY "user", w_start ORDER BY edit_seq) AS level_before FROM levels)
SELECT edit_seq, "user", w_start, CAST(level AS BIGINT) AS level FROM steps
WHERE level_before < 1000 AND level >= 1000"""

WINDOW_CORRECTIONS = f"""
WITH {_KEYED}, {_trace('keyed', 'line_id', 3000, 5000)}
SELECT key, w_end - 5000 AS w_start, w_end,
       count(*) FILTER ({_status(0)} = 'on_time') AS live_cnt, count(*) AS cnt,
       min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM trace GROUP BY key, w_end HAVING count(*) FILTER ({_status(0)} = 'dropped') > 0"""

WINDOW_SORTED_TIMES = f"""
WITH {_KEYED}, {_trace('keyed', 'line_id', 3000, 5000)}
SELECT key, w_end, list_sort(list(ts_ms)) AS times, CAST(count(*) AS INTEGER) AS n,
       min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM trace WHERE {_status(0)} = 'on_time' GROUP BY key, w_end"""

EDIT_TOTALS = """
SELECT e."user", epoch_ms(arrival_ts) - epoch_ms(arrival_ts) % 5000 AS w_start,
       CAST(sum(byte_diff) AS BIGINT) AS bytes
FROM wiki_edits e GROUP BY 1, 2"""

EDIT_TOTALS_EVENT_TIME = f"""
WITH e AS (SELECT edit_seq, "user", byte_diff, epoch_ms(event_ts) AS ts_ms FROM wiki_edits),
{_trace('e', 'edit_seq', 3000, 5000)},
s AS (SELECT *, {_status(0)} AS status FROM trace)
SELECT s."user", w_end - 5000 AS w_start,
       CAST(sum(CASE WHEN status = 'on_time' THEN byte_diff END) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE status = 'dropped') AS dropped
FROM s GROUP BY s."user", w_end HAVING count(*) FILTER (WHERE status = 'on_time') > 0"""

CLICK_WATERMARK_AUDIT = f"""
WITH {_CLICKS}, {_trace('clicks', 'line_id', 1000, 60000)}
SELECT line_id, t."user", ts_ms, w_end, max_ms, wm_before, max_ms - 1000 AS wm_after
FROM trace t"""

CLICK_LATE_LABELS = f"""
WITH {_CLICKS}, {_trace('clicks', 'line_id', 1000, 60000)}
SELECT line_id, t."user", ts_ms, w_end, {_status(0)} AS status FROM trace t"""

KEYED_WATERMARK_AUDIT = f"""
WITH {_KEYED}, {_trace('keyed', 'line_id', 3000, 5000)}
SELECT line_id, key, ts_ms, w_end, max_ms, wm_before, max_ms - 3000 AS wm_after
FROM trace"""

KEYED_LATE_LABELS = f"""
WITH {_KEYED}, {_trace('keyed', 'line_id', 3000, 5000)}
SELECT line_id, key, ts_ms, w_end, {_status(0)} AS status FROM trace"""

_LATENESS = f"""
{_KEYED}, {_trace('keyed', 'line_id', 3000, 5000)},
lateness AS (SELECT *, {_status(2000)} AS status FROM trace)"""

KEYED_LATE_LABELS_LATENESS = f"""
WITH {_LATENESS}
SELECT line_id, key, ts_ms, w_end, status FROM lateness"""

WINDOW_LATENESS_FIRINGS = f"""
WITH {_LATENESS},
r AS (
  SELECT key, w_end, line_id, status, count(*) OVER w AS cnt,
         min(ts_ms) OVER w AS first_ms, max(ts_ms) OVER w AS last_ms
  FROM lateness WHERE status <> 'dropped'
  WINDOW w AS (PARTITION BY key, w_end ORDER BY line_id))
SELECT key, w_end, CAST(-1 AS BIGINT) AS late_seq, count(*) AS cnt,
       min(ts_ms) AS first_ms, max(ts_ms) AS last_ms
FROM lateness WHERE status = 'on_time' GROUP BY key, w_end
UNION ALL
SELECT key, w_end, line_id AS late_seq, cnt, first_ms, last_ms FROM r WHERE status = 'late'"""

WINDOW_FINAL_WITH_LATENESS = f"""
WITH {_LATENESS}
SELECT key, count(*) AS cnt, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
       w_end - 5000 AS w_start, w_end, count(*) FILTER (WHERE status = 'late') AS late_rows
FROM lateness WHERE status <> 'dropped' GROUP BY key, w_end"""

LATE_ROW_REPORT = f"""
WITH {_LATENESS}
SELECT key, count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'dropped') AS dropped,
       max(CASE WHEN status <> 'on_time' THEN wm_before - (w_end - 1) END) AS max_behind_ms
FROM lateness GROUP BY key"""

CLICK_FEED_TEXT = f"""
WITH {_CLICKS}
SELECT line_id, "user" || ',' || strftime(cTime AT TIME ZONE 'UTC', '%H:%M:%S') || ',' || url
       AS line FROM clicks"""

SCORE_TOTALS_TEXT = f"""
SELECT name, '(' || coalesce(name, 'null') || ',' || CAST(sumNum AS VARCHAR) || ')' AS line
FROM ({SCORE_TOTALS}) t"""

CHANGELOG_REPORT_LINES = f"""
SELECT seq, is_add, 'UserResult{{name=''' || coalesce(name, 'null') || ''', sumNum='
       || CAST(sumNum AS VARCHAR) || '}}' AS line
FROM ({SCORE_CHANGELOG}) c"""

EDIT_TOTALS_TEXT = f"""
SELECT t."user", w_start, '(' || t."user" || ',' || CAST(bytes AS VARCHAR) || ')' AS line
FROM ({EDIT_TOTALS}) t"""

CLICK_COUNTS_DELIMITED = f"""
SELECT c."user" || '|' || strftime(endT, '%Y-%m-%d %H:%M:%S') || '.0|'
       || CAST(cnt AS VARCHAR) AS line
FROM ({CLICK_COUNTS}) c"""

WINDOW_REPORT_TEXT = f"""
SELECT key, w_end,
  '(' || key || ') count: ' || CAST(cnt AS VARCHAR)
  || ', first: ' || strftime(make_timestamp(first_ms * 1000), '%Y-%m-%d %H:%M:%S.%g')
  || ', last: ' || strftime(make_timestamp(last_ms * 1000), '%Y-%m-%d %H:%M:%S.%g')
  || ', window: ' || strftime(make_timestamp(w_start * 1000), '%Y-%m-%d %H:%M:%S.%g')
  || ' <----> ' || strftime(make_timestamp(w_end * 1000), '%Y-%m-%d %H:%M:%S.%g') AS line
FROM ({WINDOW_SUMMARY}) s"""

# Report name -> SQL stating its result.
BY_REPORT = {
    "hot_pages": HOT_PAGES,
    "click_counts_by_collector": CLICK_COUNTS_BY_COLLECTOR,
    "disorder_bound_costs": DISORDER_BOUND_COSTS,
    "gateway_lag_report": GATEWAY_LAG_REPORT,
    "thinned_events": THINNED_EVENTS,
    "window_summary_slowest_gateway": WINDOW_SUMMARY_SLOWEST_GATEWAY,
    "score_totals": SCORE_TOTALS,
    "score_changelog": SCORE_CHANGELOG,
    "score_changelog_values": SCORE_CHANGELOG_VALUES,
    "totals_upsert_from_changelog": TOTALS_UPSERT_FROM_CHANGELOG,
    "running_url_counts": RUNNING_URL_COUNTS,
    "running_url_count_changelog": RUNNING_URL_COUNT_CHANGELOG,
    "parse_click_lines": PARSE_CLICK_LINES,
    "rejected_click_lines": REJECTED_CLICK_LINES,
    "parse_keyed_lines": PARSE_KEYED_LINES,
    "rejected_keyed_lines": REJECTED_KEYED_LINES,
    "normalise_entered_times": NORMALISE_ENTERED_TIMES,
    "click_counts": CLICK_COUNTS,
    "window_summary": WINDOW_SUMMARY,
    "window_sorted_times": WINDOW_SORTED_TIMES,
    "edit_totals": EDIT_TOTALS,
    "edit_totals_event_time": EDIT_TOTALS_EVENT_TIME,
    "click_watermark_audit": CLICK_WATERMARK_AUDIT,
    "click_late_labels": CLICK_LATE_LABELS,
    "keyed_watermark_audit": KEYED_WATERMARK_AUDIT,
    "keyed_late_labels": KEYED_LATE_LABELS,
    "keyed_late_labels_lateness": KEYED_LATE_LABELS_LATENESS,
    "window_lateness_firings": WINDOW_LATENESS_FIRINGS,
    "window_final_with_lateness": WINDOW_FINAL_WITH_LATENESS,
    "late_row_report": LATE_ROW_REPORT,
    "click_feed_text": CLICK_FEED_TEXT,
    "score_totals_text": SCORE_TOTALS_TEXT,
    "changelog_report_lines": CHANGELOG_REPORT_LINES,
    "edit_totals_text": EDIT_TOTALS_TEXT,
    "click_counts_delimited": CLICK_COUNTS_DELIMITED,
    "window_report_text": WINDOW_REPORT_TEXT,
}

# Jobs and stream forms whose final output is exactly a batch report.
CLICK_FEED_JOB = f"""
WITH {_CLICKS}
SELECT line_id, "user", cTime, url FROM clicks"""

CLICK_FEED_DELIMITED = f"""
WITH {_CLICKS}
SELECT line_id, "user" || '|' || strftime(cTime AT TIME ZONE 'UTC', '%H:%M:%S') || '|' || url
       AS line FROM clicks"""

STREAM_WINDOW_LATENESS_FINAL = f"""
SELECT key, cnt, first_ms, last_ms, w_start, w_end FROM ({WINDOW_FINAL_WITH_LATENESS}) f"""

# The first delivery of each message; all columns but the two of the delivery name it.
EDIT_FEED_ONCE = """
SELECT e.* FROM wiki_edits e
QUALIFY row_number() OVER (PARTITION BY event_ts, channel, title, diff_url, "user", byte_diff, summary,
  is_minor, is_new, is_unpatrolled, is_bot_edit, is_special, is_talk ORDER BY edit_seq) = 1"""

BY_JOB = {
    "removal_alarms_job": REMOVAL_ALARMS,
    "edit_feed_once_job": EDIT_FEED_ONCE,
    "window_corrections_job": WINDOW_CORRECTIONS,
    "stream_click_counts_sql": CLICK_COUNTS,
    "score_totals_job": SCORE_TOTALS,
    "score_totals_upsert": SCORE_TOTALS,
    "live_score_totals_job": SCORE_CHANGELOG,
    "changelog_custom_sink": SCORE_CHANGELOG,
    "click_feed_job": CLICK_FEED_JOB,
    "click_feed_delimited": CLICK_FEED_DELIMITED,
    "click_counts_sql": CLICK_COUNTS,
    "edit_totals_job": EDIT_TOTALS,
    "stream_click_feed": PARSE_CLICK_LINES,
    "stream_edit_totals": EDIT_TOTALS,
    "stream_score_totals": SCORE_TOTALS,
    "stream_running_url_counts": RUNNING_URL_COUNTS,
    "stream_rejected_keyed_lines": REJECTED_KEYED_LINES,
    "stream_click_counts": CLICK_COUNTS,
    "stream_window_summary": WINDOW_SUMMARY,
    "stream_window_lateness_final": STREAM_WINDOW_LATENESS_FINAL,
    "click_counts_job": CLICK_COUNTS,
    "window_summary_job": WINDOW_SUMMARY,
    "stream_lateness_firings": WINDOW_LATENESS_FIRINGS,
}
