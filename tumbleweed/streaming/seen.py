"""An index of everything a stream has delivered, to tell repeats from first deliveries.

Each message is known by a digest.  Digests lie in hash buckets, in layers that grow
with the stream (``sinks.layers``).  Every bucket of a layer has a Bloom filter of some
two bytes per digest.  A micro-batch tests its digests against the filters and reads
only the buckets that may hold one of them, however old they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.sinks.layers import Layers


def message_digest(schema: T.StructType, leave_out: tuple[str, ...]) -> Column:
    """A 128-bit digest of all columns but ``leave_out``.

    Null differs from empty text, and text counts exactly.
    """
    parts = [F.unix_micros(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.TimestampType)
             else F.col(f"`{f.name}`") for f in schema if f.name not in leave_out]
    return F.unhex(F.md5(F.to_json(F.struct(*parts))))


@dataclass(frozen=True)
class SeenIndex(Layers):
    """Digests and the id of their first delivery, in ``buckets`` hash buckets.

    The digests that one micro-batch, or a merge of layers, brings to a bucket are
    held in memory together, so choose more buckets for larger batches.  The number
    must stay the same for the life of the index.
    """

    keys: str = "bucket int, digest binary"
    values: str = "first_seq long"
    combine: tuple[str, ...] = ("min",)
    buckets: int = 64

    def bucket(self, digest: str) -> Column:
        """The bucket of a digest."""
        return F.pmod(F.xxhash64(digest), F.lit(self.buckets)).cast("int")

    def write(self, rows: DataFrame, layer: str) -> None:
        """Write a layer's digests by bucket, and the filter of each bucket."""
        folder = f"{self.path}/{layer}"
        self.combined(rows).repartition("bucket").write.mode("overwrite").partitionBy("bucket") \
            .parquet(f"{folder}/digests")

        def build(digests: pd.DataFrame) -> pd.DataFrame:
            size = 1 << (16 * len(digests)).bit_length()
            bits = np.zeros(size, bool)
            mark = digests["mark"].to_numpy(np.int64).view(np.uint64)
            for i in range(4):
                bits[(mark >> np.uint64(16 * i)) * np.uint64(2 * i + 1) + mark & np.uint64(size - 1)] = True
            return pd.DataFrame({"bucket": digests["bucket"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

        marks = self._read(rows.sparkSession, [layer]).select("bucket", F.xxhash64("digest").alias("mark"))
        marks.groupBy("bucket").applyInPandas(build, "bucket int, bits binary") \
            .write.mode("overwrite").parquet(f"{folder}/filters")

    def _read(self, spark: SparkSession, layers: list[str]) -> DataFrame:
        # Each layer has its own partition folders, which Spark reads one root at a time.
        return reduce(DataFrame.union, (super(SeenIndex, self)._read(spark, [f"{layer}/digests"]) for layer in layers))

    def candidates(self, digests: DataFrame, version: int) -> list[str]:
        """The folders of all buckets at ``version`` that may hold one of ``digests``."""
        spark = digests.sparkSession
        layers = [layer for _, layer in self.manifest(spark, version)]
        if not layers:
            return []
        filters = reduce(DataFrame.union, (
            spark.read.schema("bucket int, bits binary").parquet(f"{self.path}/{layer}/filters")
            .withColumn("layer", F.lit(i)) for i, layer in enumerate(layers)))

        def test(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
            mark, found = new["mark"].to_numpy(np.int64).view(np.uint64), []
            for layer, packed in zip(old["layer"], old["bits"]):
                bits = np.frombuffer(packed, np.uint8)
                may = np.ones(len(mark), bool)
                for i in range(4):
                    at = (mark >> np.uint64(16 * i)) * np.uint64(2 * i + 1) + mark & np.uint64(8 * len(bits) - 1)
                    may &= bits[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & 128 > 0
                if may.any():
                    found.append(layer)
            bucket = old["bucket"].iloc[0] if len(old) else 0
            return pd.DataFrame({"layer": found, "bucket": [bucket] * len(found)}, dtype=np.int32)

        marks = digests.select("bucket", F.xxhash64("digest").alias("mark"))
        hits = marks.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(
            test, "layer int, bucket int").collect()
        return [f"{self.path}/{layers[hit['layer']]}/digests/bucket={hit['bucket']}" for hit in hits]

    def first_deliveries(self, digests: DataFrame, version: int) -> DataFrame:
        """Those of ``digests`` that the index holds at ``version``: ``digest, first_seq``."""
        spark = digests.sparkSession
        folders = self.candidates(digests, version)
        if not folders:
            return spark.createDataFrame([], "digest binary, first_seq long")
        held = spark.read.schema("digest binary, first_seq long").parquet(*folders)
        return held.join(digests.select("digest"), "digest", "left_semi")
