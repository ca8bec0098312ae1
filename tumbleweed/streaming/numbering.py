"""Number the lines of landed text files without gaps.

A large file is read in several pieces, one task each, so no task knows how many
lines come before its own.  Each piece therefore counts its lines first.  The counts,
one row per piece, are added up in the order of file names and places, going on
from the last number of the batch before, and give each piece its first number.
Within a piece, lines keep the order in which its task reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbleweed.sinks.batches import batch_path, write_batch

PIECES = "file string, path string, start long, first_row long, lines long, first_no long"


def read_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of text files landing in ``folder`` as a stream, with their place.

    Only a line feed ends a line.  ``arrival_ts`` is the time when the file landed.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        "value", F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_modification_time").alias("arrival_ts"))


def with_reading_order(lines: DataFrame) -> DataFrame:
    """Add ``row``, which rises by one from line to line of a piece.

    The numbers hold for one reading of the files, so persist the result before
    it is used more than once.
    """
    return lines.withColumn("row", F.monotonically_increasing_id())


def number_lines(lines: DataFrame, pieces: str, batch_id: int, column: str = "line_no") -> DataFrame:
    """The lines of a micro-batch with their number, from 1 over all batches.

    ``lines`` comes from ``with_reading_order``.  The pieces of each batch go to the
    folder ``pieces``, and batch ``n`` reads those of batch ``n - 1``, so a repeated
    batch numbers its lines as before.  Files must land in the order of their names;
    one that lands after a later name fails the batch, since the numbers of its
    lines are taken.
    """
    spark = lines.sparkSession
    last_file, last_no = None, 0
    if batch_id > 0:
        before = spark.read.schema(PIECES).parquet(batch_path(pieces, batch_id - 1))
        last_file, last_no = before.agg(F.max("file"), F.max(F.col("first_no") + F.col("lines") - 1)).first()
    found = lines.groupBy("file", "path", "start").agg(
        F.min("row").alias("first_row"), F.count(F.lit(1)).alias("lines"))
    if last_file is not None:
        found = found.withColumn("file", F.when(F.col("file") > last_file, F.col("file")).otherwise(
            F.raise_error(F.concat(F.lit("landed after a later file name: "), "path"))))
    order = Window.orderBy("file", "path", "start").rowsBetween(Window.unboundedPreceding, -1)
    numbered = found.withColumn("first_no", F.coalesce(F.sum("lines").over(order), F.lit(0)) + last_no + 1)
    if not found.head(1):  # keep the last number where a batch has no lines
        numbered = spark.createDataFrame([(last_file or "", "", 0, 0, 0, last_no + 1)], PIECES)
    write_batch(numbered, pieces, batch_id)
    # Read back, the pieces have a known size, by which Spark decides how to join them.
    firsts = spark.read.schema(PIECES).parquet(batch_path(pieces, batch_id)).drop("file", "lines")
    return lines.join(firsts, ["path", "start"]).withColumn(
        column, F.col("first_no") + F.col("row") - F.col("first_row")).drop("first_no", "first_row", "row", "start", "path")
