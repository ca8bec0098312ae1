"""Layered tables: totals over many updates, and updates that stop half-way."""

from __future__ import annotations

import glob
import os

import pytest

from tumbleweed.sinks import layers
from tumbleweed.sinks.layers import Layers


def test_many_updates_add_up_in_few_layers(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(layers, "FANOUT", 3)
    table = Layers(scratch_dir, "name string, at long", "n long, low long, high long", ("sum", "min", "max"))
    assert table.version(spark) == -1 and table.read(spark).count() == 0
    want: dict = {}
    for version in range(14):
        # Made-up updates; the null name and repeated keys take part.
        rows = [(None if version % 2 else "a", 1, version, version, version), ("b", version % 5, 1, -version, version),
                ("b", version % 5, 1, version, version)]
        table.add(spark.createDataFrame(rows, "name string, at long, n long, low long, high long"), version)
        for name, at, n, low, high in rows:
            old = want.get((name, at), (0, low, high))
            want[name, at] = (old[0] + n, min(old[1], low), max(old[2], high))
        got = {(r.name, r.at): (r.n, r.low, r.high) for r in table.read(spark).collect()}
        assert got == want
        assert len(table.manifest(spark, version)) <= 2 * 3
    assert table.version(spark) == 13
    # Each update wrote its own keys only.
    assert spark.read.parquet(f"{scratch_dir}/added/version=12").count() == 2


def test_an_update_that_stops_while_merging_changes_nothing(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(layers, "FANOUT", 2)
    table = Layers(scratch_dir, "name string", "n long", ("sum",))
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "name string, n long")
    table.add(rows, 0)

    with monkeypatch.context() as broken:
        def fail(*_):
            raise OSError("disk full")
        broken.setattr(layers, "write_batch", fail)
        with pytest.raises(OSError):
            table.add(rows, 1)
    assert glob.glob(os.path.join(scratch_dir, "merged", "version=1", "*"))
    assert table.version(spark) == 0
    assert {tuple(r) for r in table.read(spark).collect()} == {("a", 1), ("b", 2)}
    for _ in range(2):  # repeated, it takes effect once
        table.add(rows, 1)
        assert {tuple(r) for r in table.read(spark).collect()} == {("a", 2), ("b", 4)}
