"""Tables written once for later steps."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tumbleweed.session import SHUFFLE_CLEANUP, materialize, settled


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    files = disk.getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_written_tables_leave_no_shuffle_files(spark):
    setting = spark.conf.get(SHUFFLE_CLEANUP)
    before = shuffle_files(spark)
    counts = spark.range(5_000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("*").alias("n"))
    first = materialize(counts)
    second = settled(spark, lambda: first.repartition(3, "n").union(materialize(counts)), "twice")
    deadline = time.monotonic() + 10
    while shuffle_files(spark) - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert second.count() == 14
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
