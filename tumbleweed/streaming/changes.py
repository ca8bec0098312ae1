"""The retraction changelog of a running sum, micro-batch by micro-batch.

Each micro-batch is handled by the table operator, which splits a hot key over
tasks and goes on from the sums of the batches before it.  Each batch adds only
the sums of its own keys to a layered table, and batch ``n`` starts from that
table's version ``n - 1``, so a replayed batch gives the same changes again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.operators.changelog import running_sum_changelog
from tumbleweed.sinks.layers import Layers


def changes_per_batch(totals: str, deliver: Callable[[DataFrame, int], None], key: str = "name",
                      value: str = "score", order: str = "seq", out_value: str = "sumNum"
                      ) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands each batch's changes to ``deliver``.

    ``deliver(changes, batch_id)`` receives ``order, is_add, key, out_value``.
    The sums are kept in ``sum_layers(totals)``.  Arrival ids must rise from batch
    to batch, as landing ids do.
    """
    table = sum_layers(totals, key, out_value)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(order, key, F.col(value).cast("bigint").alias(value))
        batch.persist()
        try:
            before = None
            if batch_id > 0:
                before = table.read(batch.sparkSession, batch_id - 1).join(
                    batch.select(F.col(key).alias("_now")).distinct(),
                    F.col(key).eqNullSafe(F.col("_now")), "left_semi")
            deliver(running_sum_changelog(batch, key, value, order, out_value, before), batch_id)
            table.add(batch.select(key, F.col(value).alias(out_value)), batch_id)
        finally:
            batch.unpersist()
    return step


def sum_layers(path: str, key: str = "name", value: str = "sumNum") -> Layers:
    """The layered table of one BIGINT sum per key."""
    return Layers(path, f"`{key}` string", f"`{value}` long", ("sum",))
