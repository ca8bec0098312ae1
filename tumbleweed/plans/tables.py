"""Loading the four raw feeds from a folder of Parquet tables, and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.operators.parsing import click_events, parse_keyed_lines
from tumbleweed.schemas import CLICK_LINES, KEYED_LINES, SCORE_EVENTS, WIKI_EDITS
from tumbleweed.sources import read_table, table_path


def click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw click lines of ``<folder>/click_lines.parquet``."""
    return read_table(spark, table_path(folder, "click_lines"), CLICK_LINES)


def keyed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ``key,epoch_ms`` lines of ``<folder>/keyed_lines.parquet``."""
    return read_table(spark, table_path(folder, "keyed_lines"), KEYED_LINES)


def score_events(spark: SparkSession, folder: str) -> DataFrame:
    """Score records of ``<folder>/score_events.parquet``."""
    return read_table(spark, table_path(folder, "score_events"), SCORE_EVENTS)


def wiki_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Wiki edit events of ``<folder>/wiki_edits.parquet``."""
    return read_table(spark, table_path(folder, "wiki_edits"), WIKI_EDITS)


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed clicks with ``ts_ms``."""
    return click_events(click_lines(spark, folder))


def keyed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed keyed events ``line_id, key, ts_ms, arrival_ts``."""
    return parse_keyed_lines(keyed_lines(spark, folder))


def register_view(df: DataFrame, name: str, columns: list[str] | None = None,
                  rowtime: str | None = None, time: str | None = None,
                  delay_ms: int | None = None) -> DataFrame:
    """Register ``df`` under ``name`` for SQL text, on a table or a stream.

    ``columns`` renames the columns by position.  ``rowtime`` adds an
    event-time column copied from timestamp column ``time``; on a stream
    it carries a watermark with a disorder bound of ``delay_ms``.  Returns
    the registered frame.
    """
    view = df.toDF(*columns) if columns else df
    if rowtime:
        view = view.withColumn(rowtime, F.col(time))
        if view.isStreaming and delay_ms is not None:
            view = view.withWatermark(rowtime, f"{max(delay_ms - 1, 0)} milliseconds")
    view.createOrReplaceTempView(name)
    return view
