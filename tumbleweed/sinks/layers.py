"""Keyed aggregates in layers: an update writes only the keys that it changes.

A table of totals, counts or extremes per key is kept as several layers, each a
Parquet folder with some of the keys.  An update adds one layer with what its own
rows come to; the value of a key is the combination of its values in all layers.
Once enough layers of one size are there, they are merged into one of the next
size.  So every key is written again only as often as the number of layers has
digits, and a read combines few layers, however long the table has grown.

The layers of each version are listed in a manifest, written last.  Version ``n``
is made from version ``n - 1`` alone and under its own names.  An update that stops
half-way, also while it merges layers, leaves no trace in any manifest, and its
repetition puts the same version in place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleweed.sinks.batches import batch_path, last_batch, write_batch

# So many layers of one size are merged into one of the next.
FANOUT = 8

COMBINE = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Layers:
    """The layered table in the folder ``path``.

    ``keys`` and ``values`` declare its columns, as in ``key string, w_end long``;
    ``combine`` names how each value column adds up: ``sum``, ``min`` or ``max``.
    Null keys form their own group.
    """

    path: str
    keys: str
    values: str
    combine: tuple[str, ...]

    def _names(self, ddl: str) -> list[str]:
        return [part.split()[0].strip("`") for part in ddl.split(",")]

    def combined(self, rows: DataFrame) -> DataFrame:
        """One row per key of ``rows``, which may repeat keys."""
        values = zip(self._names(self.values), self.combine, strict=True)
        return rows.groupBy(*self._names(self.keys)).agg(*(COMBINE[how](v).alias(v) for v, how in values))

    def write(self, rows: DataFrame, layer: str) -> None:
        """Write one layer with one row per key of ``rows``."""
        self.combined(rows).write.mode("overwrite").parquet(f"{self.path}/{layer}")

    def _read(self, spark: SparkSession, layers: list[str]) -> DataFrame:
        schema = f"{self.keys}, {self.values}"
        if not layers:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*(f"{self.path}/{layer}" for layer in layers))

    def manifest(self, spark: SparkSession, version: int) -> list[tuple[int, str]]:
        """Size class and folder of each layer of a version; before the first there is none."""
        if version < 0:
            return []
        rows = spark.read.schema("at int, size int, layer string").parquet(
            batch_path(f"{self.path}/versions", version)).collect()
        return [(row["size"], row["layer"]) for row in sorted(rows)]

    def version(self, spark: SparkSession) -> int:
        """The last complete version, -1 if there is none."""
        return last_batch(spark, f"{self.path}/versions")

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The table with one row per key, at its last version or an earlier one."""
        version = self.version(spark) if version is None else version
        return self.combined(self._read(spark, [layer for _, layer in self.manifest(spark, version)]))

    def add(self, rows: DataFrame, version: int) -> None:
        """Make ``version`` from the one before it and ``rows``."""
        layer = f"added/version={version}"
        self.write(rows, layer)
        self.commit(rows.sparkSession, [layer], version)

    def commit(self, spark: SparkSession, added: list[str], version: int) -> None:
        """Make ``version`` from the one before it and layers written under ``path``."""
        layers = self.manifest(spark, version - 1) + [(0, layer) for layer in added]
        size = 0
        while len(full := [layer for s, layer in layers if s == size]) >= FANOUT:
            merged = f"merged/version={version}/size={size + 1}"
            self.write(self._read(spark, full), merged)
            layers = [(s, layer) for s, layer in layers if s != size] + [(size + 1, merged)]
            size += 1
        listed = [(i, s, layer) for i, (s, layer) in enumerate(layers)]
        write_batch(spark.createDataFrame(listed, "at int, size int, layer string").coalesce(1),
                    f"{self.path}/versions", version)

    def updater(self, summarise: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that adds ``summarise(batch)`` to the table."""
        return lambda batch, batch_id: self.add(summarise(batch), batch_id)
