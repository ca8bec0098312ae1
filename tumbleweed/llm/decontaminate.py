"""Find benchmark items within documents, also paraphrased ones.

Documents are cut into short overlapping passages, and passages and items become
TF-IDF vectors over hashed words.  A randomised singular value decomposition of
the passages gives a few latent directions, in which a cosine tells how close a
passage is to an item.  What an item needs to count as held is decided word by
word: by the longest common subsequence with it, and by whether its answer, its
last sentence, is there.  Sets of words, kept as bits, first rule out the places
that lack too many of an item's words.  They never rule out one that holds it,
which a bound on the cosine would do for short and for reworded items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.llm import words as W

BUCKETS, LATENT = 1 << 15, 64
# A passage is two blocks of this many words, and starts at every block.
BLOCK = 16
PASSAGE = 2 * BLOCK
# Items searched for in one pass over the documents, which bounds what tasks get.
ITEMS_AT_ONCE = 5_000
# Words for each partial matrix of up to 16 MB, which keeps their sum's shuffle below the texts' size.
WORDS_PER_MATRIX = 4_000_000

LEAK = "doc_id long, item_id long, coverage double, answer double, similarity double"


def buckets_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def passages(words: W.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each block, the text it is in, and whether the next
    block is in the same text."""
    counts = np.diff(words.first)
    made = -(-counts // BLOCK)
    doc = np.repeat(np.arange(len(counts)), made)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(made) - made, made)
    return words.first[:-1][doc] + number * BLOCK, doc, np.append(doc[1:] == doc[:-1], False)


def latent_vectors(words: W.Words, basis: np.ndarray) -> np.ndarray:
    """The sum of the basis rows of each passage's words."""
    starts, _, paired = passages(words)
    ends = np.append(starts[1:], len(words.hashes))
    sums = np.zeros((len(starts), basis.shape[1]), np.float32)
    buckets = np.append(buckets_of(words.hashes), BUCKETS)
    basis = np.vstack([basis, np.zeros((1, basis.shape[1]), basis.dtype)])  # for places past a block's end
    for a in range(0, len(starts), 500):  # bounds the gathered rows
        places = starts[a:a + 500, None] + np.arange(BLOCK)
        places[places >= ends[a:a + 500, None]] = len(buckets) - 1
        sums[a:a + 500] = basis[buckets[places]].sum(axis=1)
    sums[:-1][paired[:-1]] += sums[1:][paired[:-1]].copy()
    return sums


def summed(parts: DataFrame, rows: int = BUCKETS) -> np.ndarray:
    """The sum of the tasks' partial matrices of a fixed number of rows."""
    total = parts.groupBy("row").agg(*(F.sum(c).alias(c) for c in parts.columns if c != "row"))
    found = total.toPandas().set_index("row").reindex(range(rows), fill_value=0.0)
    return found.to_numpy(np.float64)


COLUMNS = [f"c{i}" for i in range(LATENT)]
MATRIX = "row long, " + ", ".join(f"{c} float" for c in COLUMNS)


def matrix_rows(matrix: np.ndarray) -> pa.RecordBatch:
    """The rows of a matrix that aren't all zero."""
    used = np.flatnonzero(matrix.any(axis=1))
    return pa.RecordBatch.from_arrays(
        [pa.array(used), *(pa.array(c.astype(np.float32)) for c in matrix[used].T)], ["row", *COLUMNS])


def normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)


def word_weights(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Inverse document frequency of each bucket, over passages' words of all texts,
    and how many words there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS)
        for batch in batches:
            for part in W.slices(batch, "text"):
                counts += np.bincount(buckets_of(W.split_words(part.column("text")).hashes),
                                      minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["row", "n"])

    counts = summed(texts.select("text").mapInArrow(run, "row long, n double"))[:, 0]
    weights = np.log((counts.sum() / PASSAGE + 1) / (counts + 1)).clip(0.05).astype(np.float32)
    return weights, int(counts.sum())


def bucket_sums(buckets: np.ndarray, block: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that have words, and the sum of the vectors of each one's words,
    ``block`` naming each word's vector."""
    order = np.argsort(buckets.astype(np.uint16), kind="stable")  # numpy sorts 16 bits fastest
    block = block[order]
    used, first, counts = np.unique(buckets[order], return_index=True, return_counts=True)
    by_count = np.argsort(-counts, kind="stable")
    used, first, counts = used[by_count], first[by_count], counts[by_count]
    sums = np.zeros((len(used), vectors.shape[1]), np.float32)
    frequent = int(np.count_nonzero(counts >= 64))
    for i in range(frequent):
        sums[i] = vectors[block[first[i]:first[i] + counts[i]]].sum(axis=0)
    for k in range(counts[frequent] if frequent < len(used) else 0):  # the k-th word of all other buckets
        end = int(np.count_nonzero(counts > k))
        sums[frequent:end] += vectors[block[first[frequent:end] + k]]
    return used, sums


def latent_basis(texts: DataFrame, weights: np.ndarray, n_words: int, seed: int = 11) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF matrix of all texts' passages,
    each divided by its singular value and with the word weights multiplied in.

    One pass over the texts is enough: every task multiplies its passages, scaled to
    equal length, with random directions and back.  Those products and the directions
    themselves give the Nystrom approximation of the matrix's square, whose
    eigenvectors and eigenvalues are the singular vectors and squared values.  Without
    the division, what all texts of a language share would outweigh what tells them apart.
    Many small partitions share a task, so that the tasks' matrices grow with the
    ``n_words`` words of the texts and not with the number of partitions.
    """
    random = np.random.default_rng(seed).standard_normal((BUCKETS, LATENT)).astype(np.float32)
    random *= weights[:, None]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, LATENT), np.float32)
        for batch in batches:
            for part in W.slices(batch, "text"):
                words = W.split_words(part.column("text"))
                if not len(words.hashes):
                    continue
                vectors = latent_vectors(words, random)
                vectors /= (vectors ** 2).sum(axis=1, keepdims=True) + 1e-9  # once for each side of the square
                starts, _, _ = passages(words)
                block = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(words.hashes)))
                used, sums = bucket_sums(buckets_of(words.hashes), block, vectors)
                total[used] += sums
        yield matrix_rows(total)

    tasks = -(-n_words // WORDS_PER_MATRIX)
    found = summed(texts.select("text").coalesce(max(tasks, 1)).mapInArrow(spread, MATRIX))
    squares, turn = np.linalg.eigh(random.T @ found)
    strong = squares > squares.max(initial=0) * 1e-5  # less is rounding
    root = found * weights[:, None] @ (turn[:, strong] / np.sqrt(squares[strong]))
    vectors, values, _ = np.linalg.svd(root, full_matrices=False)
    strong = values ** 2 > values.max(initial=0) ** 2 * 1e-5
    basis = np.zeros((BUCKETS, LATENT), np.float32)
    basis[:, :strong.sum()] = vectors[:, strong] / values[strong] * weights[:, None]
    return basis


def word_bits(hashes: np.ndarray, row: np.ndarray, rows: int, lanes: int) -> np.ndarray:
    """A set of bits per row, one column each, with one bit for each of its words."""
    bits = np.zeros(lanes * rows, np.uint64)
    lane = (hashes >> np.uint64(20)) % np.uint64(lanes)
    np.bitwise_or.at(bits, lane.astype(np.int64) * rows + row,
                     np.uint64(1) << (hashes >> np.uint64(50) & np.uint64(63)))
    return bits.reshape(lanes, rows)


def gathered(bits: np.ndarray, before: int, after: int) -> np.ndarray:
    """Each column joined with so many columns before and after it."""
    bits = np.pad(bits, ((0, 0), (before, after)))
    size, width = before + after + 1, 1
    while 2 * width <= size:
        bits = bits[:, :-width] | bits[:, width:]
        width *= 2
    rest = size - width
    return bits[:, :bits.shape[1] - rest] | bits[:, rest:]


@dataclass
class Items:
    """Items to search for: their words, answers and the latent vectors of their
    passages, ``owner`` naming each vector's item."""

    ids: list[int]
    words: list[list[int]]
    answers: list[frozenset[int]]
    vectors: np.ndarray
    owner: np.ndarray


def read_items(rows: list, basis: np.ndarray, weights: np.ndarray) -> Items:
    """Describe items given as rows of ``item_id`` and ``text``."""
    ids, all_words, answers, vectors, owner = [], [], [], [], []
    for row in rows:
        found = W.split_words(pa.array([row["text"]]))
        n = len(found.hashes)
        if not n:
            continue
        last = [row["text"], *(s for s in re.split(r"(?<=[.!?])\s+", row["text"].strip()) if s)][-1]
        buckets = buckets_of(found.hashes)
        for start in range(0, max(n - PASSAGE, 0) + BLOCK // 2, BLOCK // 2):
            if start == 0 or start + PASSAGE <= n + BLOCK // 4:
                vectors.append(basis[buckets[start:start + PASSAGE]].sum(axis=0))
                owner.append(len(ids))
        ids.append(row["item_id"])
        all_words.append(found.hashes.tolist())
        answers.append(frozenset(W.split_words(pa.array([last])).hashes.tolist()))
    matrix = np.array(vectors, np.float32).reshape(-1, basis.shape[1])
    return Items(ids, all_words, answers, normalised(matrix), np.array(owner, np.int64))


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, one bit per word of the item."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for word in text:
        if here := row & masks.get(word, 0):
            row = (row + here | row - here) & full
    return len(item) - row.bit_count()


def likely_places(words: W.Words, items: Items, covered: float) -> Iterator[tuple[int, int]]:
    """Passages and items such that the passage and as many words as the item has on
    each side of it may hold a share of ``covered`` of the item's words."""
    starts, _, _ = passages(words)
    block = np.searchsorted(starts, np.arange(len(words.hashes)), "right") - 1
    by_reach: dict[int, list[int]] = {}
    for i, item in enumerate(items.words):
        by_reach.setdefault(-(-len(item) // BLOCK), []).append(i)
    own: dict[int, np.ndarray] = {}
    for reach, group in by_reach.items():
        lanes = 4 << (reach - 1).bit_length()  # more bits for longer stretches keep the sets sparse
        if lanes not in own:
            own[lanes] = word_bits(words.hashes, block, len(starts), lanes)
        absent = ~gathered(own[lanes], reach, reach + 1)
        for i in group:
            item = np.array(items.words[i], np.uint64)
            bits = word_bits(item, np.zeros(len(item), np.int64), 1, lanes)[:, 0]
            missing = np.zeros(len(starts), np.int32)
            for lane in np.flatnonzero(bits):
                missing += np.bitwise_count(absent[lane] & bits[lane])
            for p in np.flatnonzero(len(item) - missing >= covered * len(item) - 1e-6).tolist():
                yield p, i


def search(texts: DataFrame, items: Items, basis: np.ndarray, covered: float, certain: float) -> DataFrame:
    """The items that pass the word checks, per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, int], tuple] = {}
            offset = 0
            for part in W.slices(batch, "text"):
                words = W.split_words(part.column("text"))
                if len(words.hashes):
                    check(words, offset, found)
                offset += part.num_rows
            docs = batch.column("doc_id").take(pa.array([d for d, _ in found], pa.int64()))
            values = list(zip(*found.values())) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [docs, pa.array([items.ids[i] for _, i in found], pa.int64()),
                 *(pa.array(v, pa.float64()) for v in values)],
                ["doc_id", "item_id", "coverage", "answer", "similarity"])

    def check(words: W.Words, offset: int, found: dict) -> None:
        starts, doc, _ = passages(words)
        for p, i in likely_places(words, items, covered):
            d, item = int(doc[p]), items.words[i]
            start, end = int(starts[p]), int(words.first[d + 1])
            text = words.hashes[max(int(words.first[d]), start - len(item)):
                                min(end, start + PASSAGE + len(item))].tolist()
            present = set(text)
            if sum(w in present for w in item) < covered * len(item):
                continue
            coverage = common_subsequence(item, text) / len(item)
            answer = sum(w in present for w in items.answers[i]) / max(len(items.answers[i]), 1)
            if coverage >= certain or coverage >= covered and answer >= 0.5:
                vector = basis[buckets_of(words.hashes[start:min(end, start + PASSAGE)])].sum(axis=0)
                cosine = float((items.vectors[items.owner == i] @ normalised(vector[None])[0]).max())
                best = found.get((d + offset, i), (0.0, 0.0, -1.0))
                found[d + offset, i] = (*max(best[:2], (coverage, answer)), max(best[2], cosine))

    return texts.select("doc_id", "text").mapInArrow(run, LEAK)


def find_leaks(docs: DataFrame, benchmark: DataFrame, covered: float = 0.6, certain: float = 0.8) -> DataFrame:
    """Which documents hold which benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns play no part.  Returns ``doc_id``, ``item_id``,
    ``coverage`` (share of the item's words that the document has in order, in
    one place), ``answer`` (share of the words of the item's last sentence found
    there) and ``similarity`` (the highest cosine, in the latent space, of a passage
    there), one row per row of ``docs`` and item it holds.  An item counts as held from a coverage of
    ``certain`` on, or of ``covered`` if half of its answer is there.  Null and
    empty texts and items hold and match nothing.  Word weights and latent
    directions come from all documents.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    weights, n_words = word_weights(texts)
    basis = latent_basis(texts, weights, n_words)
    known = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")) \
        .where(F.col("text").isNotNull()).distinct()
    blocks = max(1, -(-known.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        part = search(texts, read_items(rows, basis, weights), basis, covered, certain)
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    leaks = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")
