"""Near-duplicate documents by a Hamming join of MinHash signatures.

A text's set of word shingles is summarised by MinHash symbols of a few bits.
Signatures are cut into chunks.  If two of them differ in at most
``CHUNKS * (ERRORS + 1) - 1`` of the symbols, some chunk differs in at most
``ERRORS``, so leaving out each choice of ``ERRORS`` symbols of each chunk gives
keys of which the two share at least one.  Every pair that shares a key and is
not too far apart is confirmed on the full shingle sets.

Documents with equal sets form one class, and only classes are compared.  In a
large group of near copies most links say nothing new about its components, so
a first round compares each class to the best-connected class of each key; the
second round then compares only classes that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleweed.llm import words as W
from tumbleweed.llm.components import connected_components
from tumbleweed.session import materialize, settled

CHUNKS, CHUNK_SYMBOLS, ERRORS = 10, 5, 1
KEY_SYMBOLS = CHUNKS * CHUNK_SYMBOLS

# Each symbol also gives 5 bits for a quick distance, 12 symbols to a 64-bit word.
SYMBOL_BITS, PER_WORD, BIT_WORDS = 5, 12, 8
SYMBOLS = PER_WORD * BIT_WORDS
LOW_BITS = sum(1 << SYMBOL_BITS * i for i in range(PER_WORD))

_SEEDS = W.mix(np.arange(1, 2 * SYMBOLS + 1, dtype=np.uint64))
BITS = [f"bits{i}" for i in range(BIT_WORDS)]
SCHEMA = ("doc_id long, text_key long, n_shingles long, class long, keys array<long>, "
          + ", ".join(f"{b} long" for b in BITS))


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of non-empty sets, one row per symbol."""
    found = np.empty((SYMBOLS, len(bounds) - 1), np.uint64)
    for i in range(SYMBOLS):
        hashed = (values ^ _SEEDS[2 * i]) * (_SEEDS[2 * i + 1] | np.uint64(1))
        found[i] = np.minimum.reduceat(hashed, bounds[:-1])
    return W.mix(found)


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """The keys of each signature: every chunk without each choice of ``ERRORS``
    of its symbols.  Symbols count with 16 bits."""
    symbols = symbols[:KEY_SYMBOLS] & np.uint64(0xFFFF)
    keys = []
    for chunk in range(CHUNKS):
        for left_out in combinations(range(CHUNK_SYMBOLS), ERRORS):
            key = np.full(symbols.shape[1], len(keys) + 1, np.uint64)
            for i in range(CHUNK_SYMBOLS):
                if i not in left_out:
                    key = W.mix(key * np.uint64(0x10001) + symbols[chunk * CHUNK_SYMBOLS + i])
            keys.append(key)
    return np.array(keys)


def distance_bits(symbols: np.ndarray) -> np.ndarray:
    """Five bits of each symbol, packed into ``BIT_WORDS`` words."""
    low = symbols >> np.uint64(16) & np.uint64((1 << SYMBOL_BITS) - 1)
    shifts = (np.arange(PER_WORD) * SYMBOL_BITS).astype(np.uint64)[None, :, None]
    return np.bitwise_or.reduce(low.reshape(BIT_WORDS, PER_WORD, -1) << shifts, axis=1)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Each document's shingle count, class (a hash of its set) and signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                values, bounds = W.distinct_per_text(
                    *W.shingle_hashes(W.split_words(part.column("text")), size))
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                classes = np.zeros(len(counts), np.uint64)
                keys = np.zeros((len(counts), 0), np.uint64)
                bits = np.zeros((BIT_WORDS, len(counts)), np.uint64)
                if len(full):
                    starts = bounds[:-1][full]
                    classes[full] = W.mix(np.add.reduceat(W.mix(values), starts)
                                          + counts[full].astype(np.uint64))
                    symbols = signatures(values, np.append(starts, len(values)))
                    keys = np.zeros((len(counts), CHUNKS * CHUNK_SYMBOLS), np.uint64)
                    keys[full] = chunk_keys(symbols).T
                    bits[:, full] = distance_bits(symbols)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(counts) + 1) * keys.shape[1], pa.int32()),
                    pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(counts.astype(np.int64)),
                     pa.array(classes.view(np.int64)), lists,
                     *(pa.array(b.view(np.int64)) for b in bits)],
                    ["doc_id", "text_key", "n_shingles", "class", "keys", *BITS])

    return docs.mapInArrow(run, SCHEMA)


def symbols_apart(left: str, right: str) -> Column:
    """How many symbols of two signatures differ, by their packed bits."""
    apart = F.lit(0)
    for b in BITS:
        x = F.col(f"{left}.{b}").bitwiseXOR(F.col(f"{right}.{b}"))
        spread = x
        for shift in range(1, SYMBOL_BITS):
            spread = spread.bitwiseOR(F.shiftrightunsigned(x, shift))
        apart = apart + F.bit_count(spread.bitwiseAND(F.lit(LOW_BITS)))
    return apart


def may_link(percent: int) -> Column:
    """Whether classes ``l`` and ``r`` can be similar enough: by their sizes, and
    by a signature distance within six standard deviations of what the
    similarity threshold gives."""
    miss = (1 - percent / 100) * (1 - 2 ** -SYMBOL_BITS)
    most = int(SYMBOLS * miss + 6 * (SYMBOLS * miss * (1 - miss)) ** 0.5)
    small, large = F.least("l.n_shingles", "r.n_shingles"), F.greatest("l.n_shingles", "r.n_shingles")
    return (small * 100 >= large * percent) & (symbols_apart("l", "r") <= most)


def shared_shingles(texts: DataFrame, size: int) -> DataFrame:
    """Those shingles of each class that some other class has too, by 32 bits of
    their hashes, and how many more there are of them than different values."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                values, bounds = W.distinct_per_text(
                    *W.shingle_hashes(W.split_words(part.column("text")), size))
                doc = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                yield pa.RecordBatch.from_arrays(
                    [part.column("class").take(pa.array(doc)), pa.array(values.astype(np.uint32).view(np.int32))],
                    ["class", "shingle"])

    rows = texts.select("class", "text").mapInArrow(run, "class long, shingle int")
    common = rows.groupBy("shingle").agg(F.count("*").alias("classes")).where("classes > 1")
    return rows.join(common, "shingle").groupBy("class").agg(
        F.collect_set("shingle").alias("shared"),
        (F.count("*") - F.count_distinct("shingle")).alias("merged"))


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of classes whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text_a"):
                sets = [W.distinct_per_text(*W.shingle_hashes(W.split_words(part.column(c)), size))
                        for c in ("text_a", "text_b")]
                values = np.concatenate([v for v, _ in sets])
                pair = np.concatenate([np.repeat(np.arange(part.num_rows), np.diff(b))
                                       for _, b in sets])
                order = np.lexsort((values, pair))
                values, pair = values[order], pair[order]
                same = (values[1:] == values[:-1]) & (pair[1:] == pair[:-1])
                shared = np.bincount(pair[1:][same], minlength=part.num_rows)
                total = sum(np.diff(b) for _, b in sets) - shared
                links = pa.array(100 * shared >= percent * total)
                yield part.select(["a", "b"]).filter(links)

    left = texts.select(F.col("class").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("class").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar word shingles.

    ``docs`` has ``doc_id`` and ``text``; other columns play no part.  Two
    documents are linked if their sets of distinct ``size``-word shingles share
    ``percent`` per cent of their union or more; a text of fewer words has its
    whole sequence as the one shingle.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that
    links lead to, its own included) and ``kept`` (whether that is its own).
    Null, empty and blank texts have no shingles and no links.  Null ids stay
    null and name no component that has another id; repeated rows get equal
    results.  Every link reported is exact.  A pair at the threshold shares no
    key with a chance of about one in a million.
    """
    return settled(docs.sparkSession, lambda: _grouped(docs, size, percent), "near-duplicates")


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    sketches = materialize(sketch(rows, size), "sketches")
    classes = materialize(
        sketches.where("n_shingles > 0").groupBy("class").agg(
            F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("doc_id").alias("doc_id"),
            *(F.first(c).alias(c) for c in ("n_shingles", "keys", *BITS))), "classes")

    # Classes by key, where a key has at least two; the best connected one leads it.
    keyed = classes.select("class", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = materialize(keyed.join(shared, "key"), "members")
    reach = members.groupBy("class").agg(F.sum("members").alias("reach"))
    leaders = members.join(reach, "class").groupBy("key").agg(
        F.max(F.struct("reach", "class"))["class"].alias("leader"))
    sizes = classes.select("class", "n_shingles", *BITS)
    stars = (
        members.join(leaders, "key").where("class <> leader")
        .select(F.least("class", "leader").alias("a"), F.greatest("class", "leader").alias("b"))
        .distinct()
    )
    stars = (stars.join(sizes.alias("l"), F.col("a") == F.col("l.class"))
             .join(sizes.alias("r"), F.col("b") == F.col("r.class"))
             .where(may_link(percent)).select("a", "b"))

    involved = members.select("class").distinct()
    wanted = classes.join(involved, "class", "left_semi").select("class", "first.*")
    texts = materialize(
        rows.alias("d").join(wanted.alias("w"), (F.col("d.text_key") == F.col("w.text_key"))
                             & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")))
        .select("class", "text").dropDuplicates(["class"]), "texts")
    links = materialize(confirmed(stars, texts, size, percent), "confirmed")

    # Compare what the first round left apart.
    groups = materialize(connected_components(links), "groups")
    placed = (
        members.select("key", "class").join(sizes, "class")
        .join(groups.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    placed = materialize(placed, "placed")
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = placed.join(mixed.where("low < high").select("key"), "key", "left_semi")
    # A link takes percent / (100 + percent) of both sizes in common.  A class of which
    # fewer shingles occur anywhere else cannot have one, and two classes with fewer in
    # common are no pair, so the many near misses around a large group never leave the join.
    lists = shared_shingles(texts.join(apart.select("class").distinct(), "class", "left_semi"), size)
    lists = materialize(lists.join(classes.select("class", "keys"), "class"), "lists")
    apart = apart.join(lists, "class").where(
        (100 + percent) * (F.size("shared") + F.col("merged")) >= percent * (1 + percent / 100) * F.col("n_shingles"))
    once = F.array_min(F.array_intersect("l.keys", "r.keys")) == F.col("l.key")
    enough = (100 + percent) * (F.size(F.array_intersect("l.shared", "r.shared")) + F.col("l.merged")) \
        >= percent * (F.col("l.n_shingles") + F.col("r.n_shingles"))
    rest = (
        apart.alias("l").join(apart.alias("r"), (F.col("l.key") == F.col("r.key"))
                              & (F.col("l.class") < F.col("r.class"))
                              & (F.col("l.component") != F.col("r.component"))
                              & may_link(percent) & once & enough)
        .select(F.col("l.class").alias("a"), F.col("r.class").alias("b"))
    )
    more = materialize(confirmed(rest, texts, size, percent), "confirmed")
    if more.head(1):
        groups = connected_components(links.union(more))

    named = classes.select("class", "doc_id").join(
        groups.withColumnRenamed("node", "class"), "class", "left"
    ).withColumn("component", F.coalesce("component", "class"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_class = named.join(least, "component").select("class", "component_id")
    return (
        sketches.select("doc_id", "n_shingles", "class").join(by_class, "class", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id",
                F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when each group keeps one document."""
    gone = near_duplicates(docs, size, percent).where("not kept").select("doc_id").distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["doc_id"]), "left_anti")
