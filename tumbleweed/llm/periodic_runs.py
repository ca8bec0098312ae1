"""Periodic runs of words, found by catchers over dyadic blocks.

Words are appended one by one.  Whenever a block of ``2 ** k`` words is complete,
a catcher starts to watch it: after each further word it compares the last
``2 ** k`` words with its block, until these lie too far behind.  A match at
distance ``p`` is part of a square, two equal halves of ``p`` words each.  Each
period belongs to the one level whose blocks any such square must hold whole,
so a word meets a fixed number of comparisons per level.  Squares that follow
each other with the same period merge into one run, which is then extended to
both sides by comparisons of ever shorter blocks.

The comparisons of one level are done for all appended words of many texts at
once, on hashes of their last words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.llm import words as W

RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_ODD = np.uint64(0xD6E8FEB86659FD93)


def _longer(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``2 * size`` words from those of ``size``, by first word.

    What would reach beyond the last word equals nothing else.
    """
    beyond = W.mix(np.arange(len(hashes) - min(size, len(hashes)), len(hashes), dtype=np.uint64) * _ODD)
    after = np.concatenate([hashes[size:], beyond])
    return W.mix(hashes * _ODD + after)


def _squares(hashes: np.ndarray, block: int, low: int, high: int) -> tuple[np.ndarray, ...]:
    """Where blocks recur ``low`` to ``high - 1`` words on: first and last block of
    each unbroken row of matches, and their distance."""
    padded = np.concatenate([hashes, np.zeros(high, np.uint64)])
    recent = np.lib.stride_tricks.sliding_window_view(padded, high - low)[low:low + len(hashes):block]
    catcher, distance = np.nonzero(recent == hashes[::block, None])
    order = np.lexsort((catcher, distance))
    catcher, distance = catcher[order], distance[order] + low
    new = np.ones(len(catcher) + 1, bool)
    new[1:-1] = (np.diff(distance) != 0) | (np.diff(catcher) != 1)
    return catcher[new[:-1]] * block, catcher[new[1:]] * block, distance[new[:-1]]


def find_runs(words: np.ndarray, longest: int, least: int) -> tuple[np.ndarray, ...]:
    """Start, end and smallest period of all runs of ``least`` words or more.

    ``words`` holds equal numbers for equal words.  Runs of over ``longest``
    words are not looked for.  A run spans its period twice at least.
    """
    levels = [words]
    # Words that equal the word one period on: at least half of the run.
    while 4 << len(levels) - 1 <= (least + 1) // 2 + 1:
        levels.append(_longer(levels[-1], 1 << len(levels) - 1))
    low, found = 1, []
    while 2 * low <= longest:
        block = 1 << len(levels) - 1
        high = 4 * block - 1
        start, last, period = _squares(levels[-1], block, low, high)
        likely = last - start + 3 * block - 2 >= np.maximum(least - period, period)
        start, end, period = start[likely], last[likely] + block, period[likely]
        for level in range(len(levels) - 2, -1, -1):
            size, hashes = 1 << level, levels[level]
            there = np.minimum(end + period, len(words) - 1)
            same = (end + period < len(words)) & (hashes[np.minimum(end, there)] == hashes[there])
            end = end + size * same
            before = np.maximum(start - size, 0)
            same = (start >= size) & (hashes[before] == hashes[before + period])
            start = start - size * same
        end = end + period
        long = end - start >= np.maximum(least, 2 * period)
        found.append((start[long], end[long], period[long]))
        levels.append(_longer(levels[-1], block))
        low = high
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # The same stretch also shows at multiples of its smallest period.
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(end) != 0)
    return start[new], end[new], period[new]


def _runs_of_texts(words: W.Words, least: int) -> tuple[np.ndarray, ...]:
    """Text, start, end and period of all runs; each run lies in one text."""
    texts = len(words.first) - 1
    # A word that equals no other stands after each text.
    ids = np.empty(len(words.hashes) + texts, np.uint64)
    ids[np.arange(len(words.hashes)) + words.doc()] = words.hashes
    ids[words.first[1:] + np.arange(texts)] = W.mix(np.arange(1, texts + 1, dtype=np.uint64) * _ODD)
    start, end, period = find_runs(ids, int(np.diff(words.first).max(initial=0)), least)
    first = words.first[:-1] + np.arange(texts)
    text = np.searchsorted(first, start, "right") - 1
    return text, start - first[text], end - first[text], period


def periodic_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """The periodic runs of each text, and the text with each run cut to one period.

    A run is a stretch of ``least`` words or more that repeats its first
    ``period`` words to its end, twice at least, and that no neighbouring word
    continues.  ``docs`` has ``doc_id`` and ``text``; other columns play no part.
    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``runs`` (by
    start, then period; ``start`` counts words from 0) and ``text``, the words
    that no run repeats, joined by one space.  Words are runs of bytes other than
    space and the control characters 9 to 13, and upper case counts.  Null, empty
    and blank texts have no runs and an empty text.  A text is handled whole, in
    memory of some 60 times its size.
    """
    if least < 2:
        raise ValueError("a run has two words at least")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                words = W.split_words(part.column("text"), fold=False)
                text, start, end, period = _runs_of_texts(words, least)
                # +1 where a run begins to repeat, -1 after its end.
                repeated = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(repeated, words.first[text] + start + period, 1)
                np.add.at(repeated, words.first[text] + end, -1)
                kept = np.cumsum(repeated[:-1]) == 0
                changed = set(text.tolist())
                left = []
                for i, value in enumerate(part.column("text")):
                    found = (value.as_py() or "").encode().split()
                    if i in changed:
                        stays = kept[words.first[i]:words.first[i + 1]]
                        found = [found[j] for j in np.flatnonzero(stays)]
                    left.append(b" ".join(found).decode())
                values = pa.StructArray.from_arrays(
                    [pa.array(start), pa.array(end - start), pa.array(period)], fields=list(_RUNS.value_type))
                bounds = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.first)),
                     pa.ListArray.from_arrays(pa.array(bounds), values, type=_RUNS), pa.array(left, pa.string())],
                    ["doc_id", "n_words", "runs", "text"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id long, n_words long, runs {RUNS}, text string")


def run_digests(found: DataFrame) -> DataFrame:
    """The longest run of each text, and digests of all runs and of the text without repeats.

    ``found`` is the result of ``periodic_runs``.  Of the longest runs, the first
    counts, with the smaller period.
    """
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    rows = found.select("*", longest.alias("best"), F.concat(
        F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).alias("lines"))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
