"""Keyed, time-windowed analytics on Spark tables and streams.

The package turns raw event lines into typed DataFrames, computes grouped
totals and tumbling-window aggregates in event time or processing time,
audits watermarks and late data row by row, publishes changing results as a
changelog of adds and retractions, and writes delimited files or custom
sinks.  Every operator is a plain function from DataFrame to DataFrame built
on Spark SQL expressions, windows, joins and Structured Streaming state.

Sub-packages:

* ``sources``   -- declared-schema readers for tables and streams
* ``functions`` -- column expressions: line splitting, strict integers, time
  conversion and text rendering
* ``operators`` -- table operators: parsing, totals, tumbling windows,
  watermark audit, lateness, changelogs and upserts
* ``streaming`` -- the same operators on Structured Streaming: exact per-row
  lateness in two stages, retraction changelogs and lateness firings
* ``sinks``     -- delimited files, text reports and caller callbacks
* ``plans``     -- reports, SQL views and the end-to-end jobs, also runnable
  as ``python -m tumbleweed JOB INPUT OUTPUT``
"""

__version__ = "0.1.0"
