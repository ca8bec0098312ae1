"""Messages passed on once: repeats in much later batches, and what is read to find them."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tumbleweed.plans import jobs
from tumbleweed.sinks import layers
from tumbleweed.streaming.seen import SeenIndex


def test_repeats_are_found_after_any_time(spark, sf_small, scratch_dir, monkeypatch):
    monkeypatch.setattr(layers, "FANOUT", 3)
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    edits = pq.read_table(f"{sf_small}/wiki_edits.parquet").sort_by("edit_seq").slice(0, 200).to_pylist()
    # Made-up repeats: a message delivered again in later batches, twice in the last;
    # one that differs in an empty text only is another message.
    twin = {**edits[3], "summary": None if edits[3]["summary"] == "" else ""}
    extra = {1: [edits[3]], 4: [edits[3], edits[3], edits[60], twin], 2: [edits[59]]}
    want, repeats, first, seq = {}, {}, {}, 0
    for part in range(5):
        rows = []
        for row in edits[part * 40:part * 40 + 40] + extra.get(part, []):
            seq += 1
            rows.append({**row, "edit_seq": seq})
            message = tuple(str(v) if v is not None else None
                            for k, v in row.items() if k not in ("edit_seq", "arrival_ts"))
            if first.setdefault(message, seq) == seq:
                want[seq] = message
            else:
                repeats[seq] = first[message]
        os.makedirs(f"{feed}/{part}")
        from pyarrow import Table
        pq.write_table(Table.from_pylist(rows, schema=pq.read_schema(f"{sf_small}/wiki_edits.parquet")),
                       f"{feed}/{part}/wiki_edits.parquet")
        got = jobs.edit_feed_once_job(spark, f"{feed}/*", out, buckets=4)
    assert len(repeats) >= 5
    assert sorted(r.edit_seq for r in got.collect()) == sorted(want)
    aside = spark.read.parquet(f"{out}/repeats").collect()
    assert sorted((r.edit_seq, r.first_seq) for r in aside) == sorted(repeats.items())


def test_buckets_without_a_hit_are_not_read(spark, scratch_dir):
    index = SeenIndex(scratch_dir, buckets=8)

    def digests(*numbers):
        rows = spark.createDataFrame([(n,) for n in numbers], "first_seq long")
        rows = rows.selectExpr("unhex(md5(string(first_seq))) digest", "first_seq")
        return rows.withColumn("bucket", index.bucket("digest"))

    for version in range(3):
        index.add(digests(*range(version * 1000, version * 1000 + 500)), version)
    assert index.candidates(digests(77), 2) and len(index.candidates(digests(77), 2)) <= 2
    assert "version=0" in index.candidates(digests(77), 2)[0]
    found = index.first_deliveries(digests(*range(400, 1100)), 2).collect()
    assert sorted(r.first_seq for r in found) == [*range(400, 500), *range(1000, 1100)]
    assert len(index.candidates(digests(*range(5000, 5010)), 2)) <= 2
