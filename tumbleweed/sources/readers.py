"""Readers for the raw feeds, as bounded tables or as streams.

Both take a declared schema.  The table reader checks the stored schema
first and fails on a type mismatch instead of letting Spark coerce it; only
the footer is read for this, so the check costs no data scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _check_types(stored: T.StructType, declared: T.StructType, path: str) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in stored_types:
            raise ValueError(f"{path}: column {field.name!r} is missing")
        if stored_types[field.name] != field.dataType:
            raise TypeError(
                f"{path}: column {field.name!r} is stored as "
                f"{stored_types[field.name].simpleString()}, declared "
                f"{field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               check: bool = True) -> DataFrame:
    """Read a Parquet table with a declared schema.

    Column pruning and filter pushdown reach the scan as usual, because the
    result is a plain Parquet relation.
    """
    if check:
        _check_types(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                file_glob: str | None = None,
                max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Read files landing in ``folder`` as a stream with a declared schema.

    ``fmt`` is any file format Spark reads (Parquet by default; landed edit
    events arrive as ``json``).  ``file_glob`` restricts the stream to
    matching file names, which is how one table file among others in a
    folder is streamed (Spark streams folders, not single files).
    ``max_files_per_trigger`` bounds the files per micro-batch so a backlog
    is consumed in several batches.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_line_stream(spark: SparkSession, path: str, fmt: str = "text",
                     **options: str) -> DataFrame:
    """Raw text lines as a stream: one ``value`` string per line.

    The default reads text files landing under ``path``; any line source
    with the same shape fits the call, for example Spark's ``socket``
    format with ``host`` and ``port`` options for a quick local feed.
    Combine with ``stamp_arrival`` when the source carries no arrival time.
    """
    reader = spark.readStream.format(fmt).options(**options)
    return reader.load(path) if fmt != "socket" else reader.load()


def stamp_arrival(df: DataFrame, column: str = "arrival_ts") -> DataFrame:
    """Add an arrival time when the source has none.

    Uses the micro-batch (or query) start time, the processing-time clock
    Spark offers; a source's own landing stamp is more precise and is kept
    when present.
    """
    if column in df.columns:
        return df
    return df.withColumn(column, F.current_timestamp())
