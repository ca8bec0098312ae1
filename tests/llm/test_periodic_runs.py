"""Periodic runs against a plain version that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tumbleweed.llm.periodic_runs import find_runs, periodic_runs, run_digests


def plain_runs(words, least=12):
    """Start, length and smallest period of each run."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(least, 2 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def made_up(seed):
    """Words of a small or large alphabet, with repeated pieces of random length."""
    rng = random.Random(seed)
    letters = "ab" if seed % 2 else "abcdefghijklmnop"
    words = []
    while len(words) < rng.randrange(10, 400):
        piece = [rng.choice(letters) for _ in range(rng.randrange(1, 40))]
        words += piece * rng.choice([1, 1, 2, 3, 9])
        words = words[:-rng.randrange(1, 4)]
    return words


@pytest.mark.parametrize("least", [2, 5, 12, 40])
def test_all_runs_are_found(least):
    for seed in range(60):
        words = made_up(seed)
        ids = np.array([ord(w) * 7919 for w in words], np.uint64)
        start, end, period = find_runs(ids, len(ids), least)
        assert list(zip(start, end - start, period)) == plain_runs(words, least)


def test_texts_keep_one_period_of_each_run(spark):
    texts = [None, "", " \n ", "one", "a " * 11, "a " * 12, "A a " * 9, "é b\tc\n" * 2000,
             "x " * 30_000] + [" ".join(made_up(seed)) for seed in range(40)] * 2
    docs = spark.createDataFrame([(i, t, ["clash"], i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs array<string>, n_words long")
    found = periodic_runs(docs.repartition(3))
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 30_000, 1)] if len(words) == 30_000 else \
            [(0, 6000, 3)] if len(words) == 6000 else plain_runs(words)
        assert [tuple(r) for r in rows[i].runs] == runs
        gone = {j for s, n, p in runs for j in range(s + p, s + n)}
        left = b" ".join(w for j, w in enumerate(words) if j not in gone)
        assert rows[i].text.encode() == left
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None,) * 3)
        got = digests[i]
        assert (got.start, got.length, got.period) == best
        assert got.exponent_milli == (best[1] and best[1] * 1000 // best[2])
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert got.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(left).hexdigest()
        assert got.n_runs == len(runs) and rows[i].n_words == len(words)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
