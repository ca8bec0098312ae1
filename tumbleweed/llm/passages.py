"""Find long passages that documents share, with a sparse suffix array.

Of all suffixes of all texts, only those are kept that start at a minimiser:
the word run with the least hash among its neighbours.  Equal passages choose
equal places, so any shared passage of ``MIN_WORDS`` words holds a place where
both copies keep a suffix that starts with the same ``SEED_WORDS`` words.
Suffixes are brought together by that start, each is matched with the first one
that has it, and the ends of each chain of matches are extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbleweed.llm import words as W
from tumbleweed.session import materialize, settled

# Kept suffixes are at most WINDOW words apart, so their starts leave no word of a
# shared passage between them.
MIN_WORDS, SEED_WORDS = 50, 26
WINDOW = MIN_WORDS - SEED_WORDS + 1

DOC = ["doc_id", "text_key"]


def windowed(values: np.ndarray, size: int, least: bool) -> np.ndarray:
    """The least or greatest of each ``size`` neighbouring values, by doubling."""
    pick = np.minimum if least else np.maximum
    width = 1
    while 2 * width <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def minimisers(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Places of the chosen suffixes among all words, and the hash of their start."""
    hashes, _ = W.shingle_hashes(words, SEED_WORDS)
    counts = np.diff(words.first)
    made = np.where(counts >= SEED_WORDS, counts - SEED_WORDS + 1, np.minimum(counts, 1))
    full = np.repeat(counts >= SEED_WORDS, made)
    offset = np.repeat(words.first[:-1] - np.concatenate([[0], np.cumsum(made)[:-1]]), made)
    places = (np.arange(len(hashes)) + offset)[full]
    top = np.iinfo(np.uint64).max
    spread = np.full(len(words.hashes) + 2 * WINDOW, top)
    spread[places + WINDOW] = hashes[full]
    lowest = windowed(spread, WINDOW, least=True)
    lowest[lowest == top] = 0
    chosen = windowed(lowest, WINDOW, least=False)[places + 1] == spread[places + WINDOW]
    return places[chosen], hashes[full][chosen]


def suffixes(rows: DataFrame) -> DataFrame:
    """The kept suffixes: ``seed`` (hash of the first words), place and number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                words = W.split_words(part.column("text"))
                places, seeds = minimisers(words)
                doc = np.searchsorted(words.first, places, "right") - 1
                start = np.searchsorted(doc, np.arange(part.num_rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), part.column("text_key").take(pa.array(doc)),
                     pa.array(seeds.view(np.int64)), pa.array((places - words.first[doc]).astype(np.int32)),
                     pa.array((np.arange(len(doc)) - start[doc]).astype(np.int32))],
                    [*DOC, "seed", "pos", "number"])

    return rows.mapInArrow(run, "doc_id long, text_key long, seed long, pos int, number int")


def surroundings(rows: DataFrame) -> DataFrame:
    """For each of a text's ``places``, the words before it, nearest first, and
    those after the seed that starts there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.list_(pa.int64())
        for batch in batches:
            for part in W.slices(batch, "text"):
                words = W.split_words(part.column("text"))
                hashes = words.hashes.view(np.int64)
                doc, pos, before, after = [], [], [], []
                for d, places in enumerate(part.column("places").to_pylist()):
                    low, high = words.first[d], words.first[d + 1]
                    for p in places:
                        at, end = low + p, low + p + SEED_WORDS
                        doc.append(d)
                        pos.append(p)
                        before.append(hashes[max(low, at - MIN_WORDS):at][::-1])
                        after.append(hashes[end:min(high, end + MIN_WORDS)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc, pa.int64())),
                     part.column("text_key").take(pa.array(doc, pa.int64())), pa.array(pos, pa.int32()),
                     pa.array(before, lists), pa.array(after, lists)], [*DOC, "pos", "before", "after"])

    return rows.mapInArrow(
        run, "doc_id long, text_key long, pos int, before array<long>, after array<long>")


def whole_passages(rows: DataFrame) -> DataFrame:
    """The hash of every run of ``MIN_WORDS`` words that holds the seed at one of a
    text's ``places``, and where it starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                words = W.split_words(part.column("text"))
                hashes, bounds = W.shingle_hashes(words, MIN_WORDS)
                counts = np.diff(words.first)
                doc, pos = [], []
                for d, places in enumerate(part.column("places").to_pylist()):
                    if counts[d] >= MIN_WORDS:
                        near = np.unique(np.add.outer(places, np.arange(1 - WINDOW, 1)))
                        near = near[(near >= 0) & (near <= counts[d] - MIN_WORDS)]
                        doc.append(np.full(len(near), d))
                        pos.append(near)
                doc = np.concatenate([np.zeros(0, np.int64), *doc]).astype(np.int64)
                pos = np.concatenate([np.zeros(0, np.int64), *pos]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), part.column("text_key").take(pa.array(doc)),
                     pa.array(hashes[bounds[doc] + pos].view(np.int64)), pa.array(pos.astype(np.int32))],
                    [*DOC, "seed", "pos"])

    return rows.mapInArrow(run, "doc_id long, text_key long, seed long, pos int")


def same(*pairs: tuple[str, str]) -> Column:
    """Equality of two pairs of columns; the first may be null."""
    (a, b), (c, d) = pairs
    return F.col(a).eqNullSafe(F.col(b)) & (F.col(c) == F.col(d))


def matched(kept: DataFrame) -> DataFrame:
    """Each suffix with the first one, by document and place, that has its seed,
    where that stands in another document."""
    def ends(c: str) -> list[Column]:
        return [F.min(c).alias(f"low_{c}"), F.max(c).alias(f"high_{c}")]

    sources = kept.groupBy("seed").agg(F.min(F.struct(*DOC, "pos")).alias("source"),
                                       *ends("doc_id"), *ends("text_key"), F.count("doc_id").alias("known"),
                                       F.count("*").alias("members"))
    sources = sources.where("""members > 1 and (low_doc_id <> high_doc_id
        or low_text_key <> high_text_key or known between 1 and members - 1)""")
    return (
        kept.join(sources.select("seed", "source"), "seed")
        .where(~F.struct(*DOC).eqNullSafe(F.struct("source.doc_id", "source.text_key")))
    )


def chained(matches: DataFrame, number: str) -> DataFrame:
    """Runs of matches with successive numbers that lie equally far from their
    sources: the ``first`` and ``last`` place, and the source's document and offset."""
    in_order = Window.partitionBy(*DOC).orderBy(number)
    link = F.struct("source.doc_id", "source.text_key", (F.col("pos") - F.col("source.pos")).alias("by"))
    goes_on = F.lag("link").over(in_order).eqNullSafe(F.col("link")) \
        & (F.lag(number).over(in_order) == F.col(number) - 1)
    return (
        matches.withColumn("link", link).dropDuplicates([*DOC, "pos"])
        .withColumn("new", F.when(goes_on, 0).otherwise(1))
        .withColumn("chain", F.sum("new").over(in_order))
        .groupBy(*DOC, "chain")
        .agg(F.min("pos").alias("first"), F.max("pos").alias("last"), F.first("link").alias("link"))
        .select(*DOC, "first", "last", F.col("link.doc_id").alias("source_id"),
                F.col("link.text_key").alias("source_key"), F.col("link.by").alias("by"))
    )


def with_places(rows: DataFrame, places: DataFrame) -> DataFrame:
    """The texts that have ``places``, each with the list of them."""
    wanted = places.distinct().groupBy(*DOC).agg(F.collect_list("pos").alias("places"))
    return (
        rows.alias("d").join(wanted.alias("w"), same(("d.doc_id", "w.doc_id"), ("d.text_key", "w.text_key")))
        .select("d.doc_id", "d.text_key", "d.text", "w.places")
    )


def shared_length(a: Column, b: Column) -> Column:
    """How many elements two arrays have in common from their start."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def extended(chains: DataFrame, rows: DataFrame) -> DataFrame:
    """The chains with how many words go on equally ``before`` and ``after`` them, and
    whether the text itself goes on beyond those (``more_before``, ``more_after``)."""
    ends = chains.select(*DOC, "source_id", "source_key", "by", F.explode(F.array("first", "last")).alias("pos"))
    places = ends.select(*DOC, "pos").union(
        ends.select("source_id", "source_key", F.col("pos") - F.col("by")))
    around = materialize(
        surroundings(with_places(rows, places)).dropDuplicates([*DOC, "pos"]), "around")

    def reach(which: str, side: str) -> DataFrame:
        place = F.col(f"c.{which}")
        return (
            chains.alias("c")
            .join(around.alias("o"), same(("c.doc_id", "o.doc_id"), ("c.text_key", "o.text_key"))
                  & (place == F.col("o.pos")))
            .join(around.alias("s"), same(("c.source_id", "s.doc_id"), ("c.source_key", "s.text_key"))
                  & (place - F.col("c.by") == F.col("s.pos")))
            .select("c.*", shared_length(F.col(f"o.{side}"), F.col(f"s.{side}")).alias(side), f"o.{side}")
            .toDF(*chains.columns, side, "words").withColumn(f"more_{side}", F.size("words") > F.col(side))
            .drop("words")
        )

    both = reach("first", "before").unionByName(reach("last", "after"), allowMissingColumns=True)
    return both.groupBy(*chains.columns).agg(
        *(F.max(c).alias(c) for c in ("before", "after", "more_before", "more_after")))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``MIN_WORDS`` words or more that an earlier document holds too.

    ``docs`` has ``doc_id`` and ``text``; other columns play no part.  Returns one
    row per passage: ``doc_id``, ``start`` and ``n_words`` (in words of the text),
    and ``source_id`` and ``source_start`` of an earlier document, by ``doc_id``,
    that holds it.  Words compare without regard to the case of A-Z and to white
    space.  A passage whose parts have different sources gives a row for each,
    which may overlap; together they cover it.  Repeats within one document don't
    count, texts with fewer words and null or empty ones have none, null ids come
    first in order, and repeated rows count as one document.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    return settled(docs.sparkSession, lambda: _passages(rows), "shared-passages")


def _first_shared(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """What each text shares with the first documents that have its seeds."""
    chains = materialize(chained(matched(kept), "number"), "chains")
    start, end = F.col("first") - F.col("before"), F.col("last") + SEED_WORDS + F.col("after")
    return extended(chains, rows).select(
        *DOC, "first", "last", "source_id", "by", "more_before", "more_after",
        start.alias("start"), (end - start).alias("n_words"))


def _passages(rows: DataFrame) -> DataFrame:
    kept = materialize(suffixes(rows), "suffixes")
    spans = settled(rows.sparkSession, lambda: _first_shared(rows, kept), "spans")

    # The first suffix with a seed may share less with a text than a later one does.
    # Where the two part at an end, compare whole passages around the seed next to it.
    parted = spans.select(*DOC, F.explode(F.array(
        F.when(F.col("more_before"), F.col("first")), F.when(F.col("more_after"), F.col("last")))).alias("pos"))
    others = kept.groupBy("seed").agg(F.count("*").alias("members")).where("members > 2")
    seeds = kept.alias("k").join(
        parted.alias("s"), same(("k.doc_id", "s.doc_id"), ("k.text_key", "s.text_key"))
        & (F.col("k.pos") == F.col("s.pos"))).select("k.seed").distinct().join(others, "seed", "left_semi")
    unsure = kept.join(seeds, "seed").select(*DOC, "pos")
    whole = materialize(whole_passages(with_places(rows, unsure)).distinct(), "passages")
    more = chained(matched(whole), "pos").select(
        "doc_id", F.col("first").alias("start"), (F.col("last") - F.col("first") + MIN_WORDS).alias("n_words"),
        "source_id", (F.col("first") - F.col("by")).alias("source_start"))
    return (
        spans.where(F.col("n_words") >= MIN_WORDS)
        .select("doc_id", "start", "n_words", "source_id", (F.col("start") - F.col("by")).alias("source_start"))
        .union(more).distinct()
    )
