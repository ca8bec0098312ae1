"""Grouped totals and counts with no window.

Sums widen to BIGINT, so totals never wrap at 32 bits.  Keys compare
exactly and null keys form one group, as SQL ``GROUP BY`` does.  Each is a
single aggregate that Spark splits into a map-side partial and a final step
around one shuffle, which keeps hot keys cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The batch totals as SQL text over a registered view of score records.
SCORE_TOTALS_SQL = "SELECT name, sum(score) AS sumNum FROM {view} GROUP BY name"


def grouped_total(df: DataFrame, key: str = "name", value: str = "score",
                  alias: str = "sumNum") -> DataFrame:
    """``key, alias``: the BIGINT sum of ``value`` per key."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(alias))


def score_totals(scores: DataFrame) -> DataFrame:
    """Total score per student name: ``name, sumNum``; namesakes merge."""
    return grouped_total(scores, "name", "score", "sumNum")


def score_totals_sql(spark: SparkSession, scores: DataFrame,
                     view: str = "scores") -> DataFrame:
    """The same totals from SQL text over a temporary view."""
    scores.select("name", F.col("score").cast("bigint").alias("score")) \
        .createOrReplaceTempView(view)
    return spark.sql(SCORE_TOTALS_SQL.format(view=view))


def url_counts(clicks: DataFrame, key: str = "user", value: str = "url") -> DataFrame:
    """Non-null ``value`` per key over the whole feed: ``key, cnt``."""
    return clicks.groupBy(key).agg(F.count(value).alias("cnt"))
