"""Deliver micro-batches to a caller's function once per batch id.

``foreachBatch`` alone delivers at least once: a batch interrupted by a
failure runs again with the same id.  ``ExactlyOnce`` keeps a ledger of
delivered batch ids in a folder beside the checkpoint and skips a batch it
has already delivered.  The caller's function receives ``(rows, batch_id)``.
After a crash between delivery and the ledger entry it receives the same rows
under the same id again.  Output is then exactly once if it replaces what it
wrote for that id, as ``batches.write_batch`` does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tumbleweed.sinks.batches import batch_path


class ExactlyOnce:
    """A ``foreachBatch`` function calling ``deliver`` once per batch id."""

    def __init__(self, deliver: Callable[[DataFrame, int], None], ledger: str):
        self.deliver = deliver
        self.ledger = ledger

    def delivered(self, spark, batch_id: int) -> bool:
        try:
            spark.read.text(batch_path(self.ledger, batch_id)).limit(1).count()
            return True
        except AnalysisException:
            return False

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        if self.delivered(spark, batch_id):
            return
        batch_df.persist()
        try:
            self.deliver(batch_df, batch_id)
        finally:
            batch_df.unpersist()
        spark.createDataFrame([(str(batch_id),)], "value string") \
            .write.mode("overwrite").text(batch_path(self.ledger, batch_id))
