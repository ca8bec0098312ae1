"""Phrases whose words stand together more often than chance explains.

Pairs of neighbouring words are counted in tiles.  Words are ranked by frequency
over the whole corpus.  Pairs of the most frequent ones fall into square tiles of
a matrix, and a tile that many pairs of a text slice fall into is counted by direct
address, one cell per pair.  All other pairs are sorted and counted as a list of
coordinates.  Frequent pairs are then ranked as if they were words, and the same
counting of such pairs with the word after them gives phrases of three words.

Each language is a corpus of its own.  A word of one language is named by a 64-bit
hash of both; two of a thousand million words share one with a chance of 3 %.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tumbleweed.llm import words as W
from tumbleweed.session import materialize, settled, shuffle_partitions

# The filter of frequent names takes 8 bits for each, up to this many (16 MB).
MOST_BITS = 1 << 27


@dataclass(frozen=True)
class Tiling:
    """How many names are ranked, the edge of a tile of the matrix of their pairs, and
    from how many pairs of one slice on a tile is counted by direct address."""

    ranked: int = 2048
    edge: int = 512
    dense: int = 4096


_ODD = np.uint64(0xD6E8FEB86659FD93)
# Bytes that end a piece of text become line feeds, which end words too.
_PIECES = np.arange(256, dtype=np.uint8)
_PIECES[list(b".,;:!?\x0b\x0c\r")] = 10


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The 64-bit name of each pair of names."""
    return W.mix(left * _ODD + W.mix(right + np.uint64(1)))


@F.pandas_udf(T.LongType())
def pair_name(left: pd.Series, right: pd.Series) -> pd.Series:
    """``pair_names`` on columns."""
    return pd.Series(pair_names(left.to_numpy(np.int64).view(np.uint64),
                                right.to_numpy(np.int64).view(np.uint64)).view(np.int64))


def read_slice(part: pa.RecordBatch) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """The words of some texts, their names, and whether the next word is in the same piece."""
    data, bounds = W.text_bytes(part.column("text"))
    text = pa.LargeStringArray.from_buffers(
        part.num_rows, pa.py_buffer(bounds), pa.py_buffer(_PIECES[data]))
    words = W.split_words(text)
    langs = part.column("lang").dictionary_encode()
    named = np.array([int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little")
                      for v in langs.dictionary.to_pylist()], np.uint64)
    doc = words.doc()
    names = W.mix(words.hashes ^ named[langs.indices.to_numpy()][doc])
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    joined = np.zeros(len(names), bool)
    joined[:-1] = (doc[1:] == doc[:-1]) & (breaks[words.starts[1:]] == breaks[words.ends[:-1]])
    return words, names, joined


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs: ``lang, word, name, n``; a null word counts all of a language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                words, names, _ = read_slice(part)
                found, first, counts = np.unique(names, return_index=True, return_counts=True)
                lang = part.column("lang").take(pa.array(words.doc()[first]))
                data = words.data.tobytes()
                texts = [data[s:e].lower() for s, e in zip(words.starts[first], words.ends[first])]
                yield pa.RecordBatch.from_arrays(
                    [lang, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(found.view(np.int64)),
                     pa.array(counts)], ["lang", "word", "name", "n"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.nulls(part.num_rows, pa.string()),
                     pa.nulls(part.num_rows, pa.int64()), pa.array(np.diff(words.first))],
                    ["lang", "word", "name", "n"])

    return docs.mapInArrow(run, "lang string, word string, name long, n long") \
        .groupBy("lang", "word", "name").agg(F.sum("n").alias("n"))


class Ranks:
    """The most frequent names by rank, and a filter that lets all frequent ones pass.

    Both have a fixed greatest size.  A name that is not frequent may pass the
    filter; it is counted then, to no effect.
    """

    def __init__(self, names: DataFrame, ranked: int):
        top = names.orderBy(F.col("n").desc(), "name").limit(ranked).select("name").collect()
        self.names = np.array([row["name"] for row in top], np.int64).view(np.uint64)
        self.order = np.argsort(self.names)
        self.bits = 64
        while self.bits < min(8 * names.count(), MOST_BITS):
            self.bits *= 2
        at = F.col("name").bitwiseAND(self.bits - 1)
        filled = names.groupBy(F.shiftright(at, 6).cast("int").alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(name & 63 as int))")).alias("bits")).toArrow()
        self.filter = np.zeros(self.bits // 64, np.uint64)
        self.filter[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)

    def frequent(self, names: np.ndarray) -> np.ndarray:
        """Whether each name may be frequent."""
        at = names & np.uint64(self.bits - 1)
        return self.filter[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1) > 0

    def of(self, names: np.ndarray) -> np.ndarray:
        """The rank of each name, -1 for those without."""
        if not len(self.names):
            return np.full(len(names), -1)
        at = np.searchsorted(self.names, names, sorter=self.order)
        rank = self.order[np.minimum(at, len(self.order) - 1)]
        return np.where(self.names[rank] == names, rank, -1)


class Tiles:
    """Counts of pairs of names, dense tiles added up over many slices."""

    def __init__(self, left: Ranks, right: Ranks, tiling: Tiling):
        self.left, self.right, self.tiling, self.dense = left, right, tiling, {}
        self.across = -(-tiling.ranked // tiling.edge)

    def add(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
        """Count pairs.  Returns those outside dense tiles, with their number."""
        row, column = self.left.of(left), self.right.of(right)
        edge, tiles = self.tiling.edge, self.across ** 2
        tile = np.where((row >= 0) & (column >= 0), row // edge * self.across + column // edge, tiles)
        sparse = np.ones(len(tile), bool)
        for number in np.flatnonzero(np.bincount(tile, minlength=tiles)[:tiles] >= self.tiling.dense):
            here = tile == number
            sparse &= ~here
            cells = np.bincount(row[here] % edge * edge + column[here] % edge, minlength=edge * edge)
            self.dense[number] = self.dense.get(number, 0) + cells
        left, right = left[sparse], right[sparse]
        order = np.argsort(pair_names(left, right))
        left, right = left[order], right[order]
        new = np.ones(len(left) + 1, bool)
        new[1:-1] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
        at = np.flatnonzero(new)
        return left[at[:-1]], right[at[:-1]], np.diff(at)

    def counted(self) -> Iterator[tuple[np.ndarray, ...]]:
        """The pairs of each dense tile, with their number."""
        edge = self.tiling.edge
        for number, cells in self.dense.items():
            row, column = divmod(number, self.across)
            found = np.flatnonzero(cells)
            yield (self.left.names[row * edge + found // edge],
                   self.right.names[column * edge + found % edge], cells[found])


def count_pairs(docs: DataFrame, pairs_of: Callable, left: Ranks, right: Ranks, least: int,
                tiling: Tiling) -> DataFrame:
    """Pairs of names that occur ``least`` times or more: ``left, right, n``.

    ``pairs_of(names, joined)`` gives the left and right names of a slice's pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = Tiles(left, right, tiling)

        def rows(found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
            a, b, n = found
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(n)], ["left", "right", "n"])

        for batch in batches:
            for part in W.slices(batch, "text"):
                _, names, joined = read_slice(part)
                yield rows(tiles.add(*pairs_of(names, joined)))
        yield from map(rows, tiles.counted())

    return docs.mapInArrow(run, "left long, right long, n long") \
        .groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


# Names whose rows are not shuffled in a join, since very many pairs hold them.
HOT = 2048


def look_up(rows: DataFrame, names: DataFrame, column: str, **wanted: str) -> DataFrame:
    """Add columns of ``names`` for the name in ``column``, which must be there.

    A frequent name stands in very many pairs.  So the most frequent ones, a fixed
    number, are sent to all tasks; pairs that hold one of these are spread evenly
    while the others are shuffled by name.
    """
    found = F.struct(*(F.col(c).alias(alias) for alias, c in wanted.items()))
    top = names.orderBy(F.col("n").desc(), "name").limit(HOT).select(F.col("name").alias(column), found.alias("hot"))
    rest = names.select(F.col("name").alias("key"), F.lit(0).alias("part"), found.alias("cold"))
    spread = F.when(F.col("hot").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)))
    return (
        rows.join(F.broadcast(top), column, "left").withColumn("part", spread.cast("int"))
        .withColumn("key", F.col(column)).join(rest, ["key", "part"], "left")
        .withColumn("found", F.coalesce("hot", "cold"))
        .select(*rows.columns, *(F.col(f"found.{alias}").alias(alias) for alias in wanted)))


def cut_score(whole: str, left: str, right: str) -> Column:
    """A million times whole² / (left * right), rounded down."""
    return F.expr(f"(cast({whole} as decimal(20,0)) * {whole} * 1000000) div (cast({left} as decimal(20,0)) * {right})")


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000,
                 tiling: Tiling = Tiling()) -> DataFrame:
    """The phrases of two and three words that hold together most, by language.

    ``docs`` has ``text`` and ``lang`` (null counts as ``und``); other columns play
    no part.  Texts are split into pieces at ``.,;:!?`` and line ends, pieces into
    words at spaces and tabs, and A-Z are lower-cased.  A phrase is a candidate if it
    occurs ``least`` times or more.  It is as good as its worst cut into a first and a
    second part: ``score`` is a million times n(phrase)² / (n(first) * n(second)),
    rounded down.  A pair within a longer candidate that occurs at least ``covered``
    per cent as often is left out.

    Returns the first ``top`` phrases of each language by score, count and text:
    ``lang, rank, phrase, a, l, r, n, score`` with the counts of the phrase, of its
    parts at the worst cut, and of all words of the language.  Null, empty and blank
    texts add nothing; every row counts, also repeated ones.  A text is handled
    whole, in memory of some 60 times its size.
    """
    return settled(docs.sparkSession, lambda: _ranked(docs, least, covered, top, tiling), "collocations")


def _ranked(docs: DataFrame, least: int, covered: int, top: int, tiling: Tiling) -> DataFrame:
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.col("text").cast("string"))
    counts = materialize(count_words(docs).where((F.col("n") >= least) | F.col("word").isNull()), "words")
    words = counts.where("word IS NOT NULL")
    totals = counts.where("word IS NULL").select("lang", F.col("n").alias("all_words"))

    ranks = Ranks(words, tiling.ranked)

    def neighbours(names, joined):
        known = ranks.frequent(names)
        at = np.flatnonzero(joined[:-1] & known[:-1] & known[1:])
        return names[at], names[at + 1]

    pairs = materialize(count_pairs(docs, neighbours, ranks, ranks, least, tiling).withColumn(
        "name", pair_name("left", "right")), "pairs")
    pair_ranks = Ranks(pairs, tiling.ranked)

    def triples(names, joined):
        both = pair_names(names[:-1], names[1:])
        known = joined[:-1] & pair_ranks.frequent(both)
        at = np.flatnonzero(known[:-1] & known[1:])
        return both[at], names[at + 2]

    longer = count_pairs(docs, triples, pair_ranks, ranks, least, tiling).select(
        F.col("left").alias("first_two"), F.col("right").alias("third"), F.col("n").alias("a"))
    longer = look_up(longer, pairs, "first_two", first="left", second="right", n12="n")
    longer = materialize(longer.withColumn("last_two", pair_name("second", "third")), "triples")

    cover = (
        longer.select(F.col("first_two").alias("name"), "a")
        .union(longer.select("last_two", "a")).groupBy("name").agg(F.max("a").alias("within")))
    shorter = (
        pairs.join(cover, "name", "left")
        .where(F.col("within").isNull() | (100 * F.col("within") < covered * F.col("n")))
        .select(F.col("left").alias("first"), F.col("right").alias("second"), F.col("n").alias("a")))

    shorter = look_up(shorter, words, "first", lang="lang", w1="word", l="n")
    shorter = look_up(shorter, words, "second", w2="word", r="n").select(
        "lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", "l", "r", cut_score("a", "l", "r").alias("score"))
    longer = look_up(longer, words, "first", lang="lang", w1="word", n1="n")
    longer = look_up(longer, words, "second", w2="word")
    longer = look_up(longer, words, "third", w3="word", n3="n")
    longer = look_up(longer, pairs, "last_two", n23="n")
    cuts = [F.struct(cut_score("a", x, y).alias("score"), F.lit(k).alias("k"), F.col(x).alias("l"), F.col(y).alias("r"))
            for k, (x, y) in enumerate([("n1", "n23"), ("n12", "n3")], 1)]
    longer = longer.withColumn("cut", F.least(*cuts)).select(
        "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")

    # First among a share of each language's phrases, then among the winners of all shares.
    found = shorter.union(longer).withColumn(
        "share", F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(docs.sparkSession))))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    for keys in (["lang", "share"], ["lang"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
        found = found.where(F.col("rank") <= top)
    return found.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), "score")
