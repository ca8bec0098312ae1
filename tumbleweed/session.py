"""Session settings and the shared work folder.

Streaming jobs need a checkpoint folder that every executor can reach.  The
cluster names it in ``spark.checkpoint.dir``; jobs read it from the session
and never fall back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time (all times are instants in
# epoch milliseconds), adaptive execution for runtime re-planning and skewed
# joins, and the RocksDB state store, which keeps streaming state (one total
# per name, one summary per open window) off the JVM heap, with changelog
# checkpointing so each micro-batch uploads only what changed.  A stream's
# state store cannot change once its checkpoint exists.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tumbleweed", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied.

    Settings already given to the application (for example by
    ``spark-submit --conf``) win over the recommendations; ``conf`` wins
    over both.
    """
    from pyspark import SparkConf

    given = SparkConf()
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        if not given.contains(key):
            builder = builder.config(key, value)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``.
    On a cluster it raises when neither is set, so no job silently writes
    state to a machine-local folder.  Only a ``local`` master, where the
    driver and every task share one machine, gets a fresh temporary folder,
    which is then registered as the context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tumbleweed-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; streaming jobs need a shared folder "
        "for checkpoints and outputs"
    )


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared root for one run."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and remove its shuffle files at once, which nothing reads
    again.  Otherwise they stay until the JVM happens to collect the query's objects."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


# Folders written by ``materialize`` inside the innermost ``temporary_tables``.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder; read it back.

    For a result that several later branches of a plan read: each would
    otherwise recompute it from the source.  The table lives in a fresh
    folder under the shared checkpoint folder (never a machine-local one),
    so it survives the loss of the executors that wrote it, and Parquet
    keeps the reads columnar and compressed.  It stays there for the caller,
    unless the call is made inside ``temporary_tables``.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    written = _written.get()
    if written is not None:
        written.append(path)
    _write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``materialize`` writes in this block at its end.

    Only folders made inside the block are removed.  A DataFrame that reads
    them is of no use afterwards, so finish the work on it inside.
    """
    written: list[str] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for folder in written:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)


def settled(spark: SparkSession, compute: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """The result of ``compute``, written once, without its intermediate tables.

    For work in many steps with a small result: only the result stays in the
    shared folder, not the tables that the steps materialized.
    """
    path = fresh_folder(spark, purpose)
    written = _written.get()
    if written is not None:
        written.append(path)
    with temporary_tables(spark):
        result = compute()
        _write_table(result, path)
    return spark.read.schema(result.schema).parquet(path)
