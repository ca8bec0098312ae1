"""Micro-batch writers that stay correct when a batch is replayed.

Structured Streaming replays a micro-batch after a failure with the same
batch id and the same rows.  Writing each batch to its own folder named by
that id, in overwrite mode, makes a replay replace its earlier attempt
instead of adding to it, so the output holds every batch exactly once also
across a stop and restart from the checkpoint.

Update-mode streams emit a key again whenever its value changes.  Their
batches are kept whole, and ``latest_per_key`` reads back the final value
of each key as one distributed aggregate (the highest batch id wins).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"


def batch_path(path: str, batch_id: int) -> str:
    """Folder of one micro-batch under ``path``."""
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` completed (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def last_batch(spark: SparkSession, path: str) -> int:
    """The highest id of a completely written micro-batch under ``path``, -1 if none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return -1
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    ids = sorted((int(n.split("=")[1]) for n in names if n.startswith(f"{BATCH_COLUMN}=")), reverse=True)
    return next((i for i in ids if committed(spark, batch_path(path, i))), -1)


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch unless a completed write of it exists.

    For outputs that another stream reads as they appear: a replayed batch
    must not replace files that reader may already have taken.  The batch's
    rows must be the same on every attempt.
    """
    if not committed(df.sparkSession, batch_path(path, batch_id)):
        write_batch(df, path, batch_id)


def batch_folder_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path``."""
    def write(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, path, batch_id)
    return write


def split_batch_writer(outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]
                       ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function sending one batch to several outputs.

    ``outputs`` maps a name to ``(path, derive)``; each output receives
    ``derive(batch)``.  The batch is cached once, so the source is read a
    single time however many outputs there are (for example parsed rows and
    a quarantine of bad lines).
    """
    def write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            for path, derive in outputs.values():
                write_batch(derive(batch_df), path, batch_id)
        finally:
            batch_df.unpersist()
    return write


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None
                 ) -> DataFrame:
    """All batches under ``path`` with their ``batch_id``.

    When no batch has been written yet, returns an empty frame of ``schema``
    (plus ``batch_id``) if one is given.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.IntegerType())])
        return spark.createDataFrame([], full)


def latest_per_key(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns of each key's last emission (highest batch id).

    Null keys form their own group.  One aggregate: each key's candidates
    are reduced map-side before the shuffle.
    """
    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH_COLUMN))
    return batches.groupBy(*keys).agg(last.alias("_last")).select(
        *keys, *[F.col(f"_last.{v}").alias(v) for v in values])


def without_batch(batches: DataFrame) -> DataFrame:
    """The rows of all batches without the ``batch_id`` column."""
    return batches.drop(BATCH_COLUMN)
