"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, one row per
distinct text.  A batch of documents is reduced to one row per digest, joined
to the index by a sort-merge anti-join on the buckets, and what is new is
appended, so the index itself is never shuffled or rewritten.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.session import fresh_folder, materialize


# A bucket of a new index is sorted by one task, which so many digests of some 80 bytes suit.
DIGESTS_PER_BUCKET = 2_000_000


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lowercase hex; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256)


def open_index(spark: SparkSession, folder: str, buckets: int = 64) -> str:
    """Declare the index kept in ``folder``, new or existing; returns its table name.

    An existing index must be opened with the bucket count it was made with.
    """
    table = "digest_index_" + hashlib.sha256(folder.encode()).hexdigest()[:16]
    location = folder.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return table


def dedup_batch(docs: DataFrame, index: str, buckets: int = 64) -> DataFrame:
    """Mark which documents of a batch stay, and add their digests to the index.

    ``docs`` has ``doc_id`` and ``text``; other columns play no part.  Returns
    one row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size`` (equal
    texts in this batch), ``kept`` and ``text_sha256``.  Texts compare exactly;
    null counts as empty.  Of equal texts new to the index the largest
    ``doc_id`` stays (null only if all are null), and of a repeated row one
    copy; texts already in the index keep the document recorded there.
    Running a batch again changes nothing.
    """
    spark = docs.sparkSession
    counted = materialize(
        docs.select(F.col("doc_id").cast("long"), text_digest("text").alias("digest"))
        .groupBy("digest", "doc_id").agg(F.count("*").alias("copies")),
        "digests",
    )
    groups = counted.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                           F.sum("copies").alias("group_size"))
    known = spark.table(index).select("digest")
    (groups.select("digest", "keep_id")
     .repartition(buckets, "digest")
     .join(known.hint("merge"), "digest", "left_anti")
     .write.insertInto(index))
    spark.catalog.refreshTable(index)
    stays = groups.drop("keep_id").join(spark.table(index).hint("merge"), "digest")
    return (
        counted.join(stays, "digest")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                F.col("digest").alias("text_sha256"))
    )


def dedup_fresh(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Deduplicate ``docs`` alone, over a new index in the shared work folder.

    Unless given, the number of buckets follows the number of documents, from 64 on.
    """
    spark = docs.sparkSession
    buckets = buckets or max(64, -(-docs.count() // DIGESTS_PER_BUCKET))
    index = open_index(spark, fresh_folder(spark, "digest-index"), buckets)
    return dedup_batch(docs, index, buckets)
