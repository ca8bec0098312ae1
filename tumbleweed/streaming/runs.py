"""Running streaming queries over the input that is available now.

``run_available`` starts a query with ``trigger(availableNow=True)``: it
processes everything present in its sources in one or more micro-batches,
including a final no-data batch that applies a moved watermark, and then
stops.  Calling it again with the same checkpoint resumes where the last
run ended, which is also how a restart after a failure proceeds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, timeout_s: float | None = None
                  ) -> StreamingQuery:
    """Start ``writer`` on the available input and wait until it stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query


def file_sink(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
              name: str | None = None) -> DataStreamWriter:
    """A Parquet file sink; Spark's file sink log makes it exactly once."""
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode(mode))
    return writer.queryName(name) if name else writer


def batch_sink(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
               mode: str = "update", name: str | None = None) -> DataStreamWriter:
    """A ``foreachBatch`` sink calling ``fn(batch, batch_id)``."""
    writer = (df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
              .outputMode(mode))
    return writer.queryName(name) if name else writer
