"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tumbleweed.llm import collocations


def plain(rows, least, covered, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text or ""):
            words = [w.encode().lower().decode() for w in re.findall(r"[^\x20\x09]+", piece)]
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        kept = []
        long = {p: n for p, n in found.items() if len(p) == 3 and n >= least}
        for phrase, a in found.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(phrase in (p[:2], p[1:]) and 100 * n >= covered * a for p, n in long.items()):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k,
                                  found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("tiling", [(16, 5, 1), (16, 4, 10 ** 9), (2048, 512, 50)])
def test_equals_a_plain_count(spark, monkeypatch, tiling):
    monkeypatch.setattr(collocations, "HOT", 7)
    rng = random.Random(tiling[0])
    vocabulary = ["the", "The", "of", "é", "É", "a-b", "x" * 400, " ", "\x1c"] + [f"w{i}" for i in range(40)]
    texts = [None, "", " \t\n", "one", "the the the the. the,the", "of the\rof the\x0bof the"]
    for _ in range(200):
        words = rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=rng.randrange(1, 60))
        texts.append("".join(w + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", ". "]) for w in words))
    rows = [(rng.choice([None, "und", "en", "en", "en", "de"]), t) for t in texts]
    rows += [("en", "new york city hall"), ("", "new york city")] * 12
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, text string, n int, word string")
    got = collocations.collocations(
        docs.repartition(5), top=50, tiling=collocations.Tiling(*tiling)).collect()
    assert sorted(map(tuple, got)) == plain(rows, 10, 50, 50)


def test_empty_and_blank_tables(spark):
    for rows in ([], [("en", None), (None, " ")], [("en", "rare words only")]):
        docs = spark.createDataFrame(rows, "lang string, text string")
        assert collocations.collocations(docs).count() == 0


def test_scores_of_large_counts_are_exact(spark):
    row = spark.sql("SELECT 3000000000000L AS a, 3000000000001L AS l, 7000000000003L AS r")
    score = row.select(collocations.cut_score("a", "l", "r")).first()[0]
    assert score == 10 ** 6 * (3 * 10 ** 12) ** 2 // ((3 * 10 ** 12 + 1) * (7 * 10 ** 12 + 3))
