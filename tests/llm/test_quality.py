"""Quality scores: held-out accuracy, the class prior, and odd tables.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from tumbleweed.llm import quality

COLUMNS = "doc_id long, text string, good string, score string"


def made_up(n, share, seed):
    """Texts of which ``share`` are good; the others shout, repeat or list words."""
    rng = random.Random(seed)
    words = [f"{rng.choice('bcdfg')}{'aeiou'[i % 5]}{'lmnrst'[i % 6]}{'y' * (i % 4)}" for i in range(300)]
    rows = []
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        good = rng.random() < share
        if not good:
            kind = rng.randrange(3)
            text = [[w.upper() + "!!" for w in text], [text[j // 30] for j in range(len(text))],
                    [w + " |" for w in text]][kind]
        rows.append((i, " ".join(text).replace(f" {words[7]}", ". So"), good))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up(3000, 0.7, 1)
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t, _ in rows], COLUMNS)
    labels = spark.createDataFrame([(i, int(g), "clash") for i, _, g in rows if i % 2], "doc_id long, quality int, text string")
    model = quality.train(docs, labels)
    assert abs(model.prior - 0.7) < 0.06
    found = {r.doc_id: r for r in quality.quality_report(docs, labels).collect()}
    held = [(found[i].predicted, g) for i, _, g in rows if found[i].held_out]
    assert len(held) > 600
    assert np.mean([p == g for p, g in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())


def test_bad_labels_are_not_read(spark):
    rows = made_up(400, 0.5, 2)
    docs = spark.createDataFrame([(i, t, None, None) for i, t, _ in rows], COLUMNS)
    good = [(i, 1) for i, _, g in rows if g]
    scores = [quality.quality_report(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
              .orderBy("doc_id").collect() for labels in (good, good + [(i, 0) for i, _, g in rows if not g])]
    assert scores[0] == scores[1]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, None, None, None), (1, "", None, None), (1, "", None, None),
                                  (2, "x" * 3_000_000, None, None), (3, "\x00 é", None, None)], COLUMNS)
    none = spark.createDataFrame([(None, 1), (1, None), (2, 0)], "doc_id long, quality int")
    assert [r.score for r in quality.quality_report(docs, none).collect()] == [0.0] * 5
    some = spark.createDataFrame([(1, 1), (3, 1), (3, 1), (2, 0)], "doc_id long, quality int")
    assert quality.quality_report(docs, some, held_out=7).where("score BETWEEN 0 AND 1").count() == 5
    assert quality.quality_report(docs.limit(0), some).count() == 0
