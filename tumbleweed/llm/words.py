"""Hashed words and word shingles of whole Arrow text columns, with numpy.

A word is a run of bytes other than space and the control characters 9 to
13, with A-Z lower-cased; every other byte counts as it is.  All functions
work on the bytes of many texts at once, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; numpy's temporary arrays take some 60 times
# as much.  A longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values(fold: bool) -> np.ndarray:
    """A random-looking 64-bit value for each byte, equal for both cases if ``fold``."""
    lower = np.arange(256, dtype=np.uint64)
    if fold:
        lower[65:91] += np.uint64(32)
    return mix((lower + np.uint64(1)) * _BASE)


_VALUES = {fold: _byte_values(fold) for fold in (True, False)}
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


@dataclass
class Words:
    """Words of several texts in order; ``first[d]:first[d + 1]`` are text d's."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def doc(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array and their bounds; null is empty."""
    texts = texts.fill_null("")
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        kind = np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1]
    bounds = bounds.astype(np.int64)
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts hold about ``SLICE_BYTES``, in order."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1
        end = min(max(end, at + 1), batch.num_rows)
        yield batch.slice(at, end - at)
        at = end


def split_words(texts: pa.Array, fold: bool = True) -> Words:
    """Find and hash the words of all texts; ``fold`` ignores the case of A-Z."""
    data, bounds = text_bytes(texts)
    n = len(data)
    inside = ~_SPACE[data]
    breaks = np.zeros(n + 1, bool)
    breaks[bounds] = True
    before = np.ones(n + 1, bool)
    before[1:] = ~inside
    starts = np.flatnonzero(inside & (before[:n] | breaks[:n]))
    after = np.ones(n + 1, bool)
    after[:n] = ~inside
    ends = np.flatnonzero(inside & (after[1:] | breaks[1:])) + 1
    powers = np.full(n + 1, _BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[fold][data] * powers[:n], out=sums[1:])
    del powers
    down = np.full(n + 1, _INVERSE)
    down[0] = 1
    np.cumprod(down, out=down)
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, bounds), starts, ends, data, bounds)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their bounds per text.

    A text of fewer words gives its whole sequence as one; one without words
    gives none.
    """
    counts = np.diff(words.first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.first[:-1], made)
    left = np.repeat(words.first[1:], made) - at
    total = np.zeros(len(at), np.uint64)
    factor = np.uint64(1)
    with np.errstate(over="ignore"):
        for i in range(size):
            there = left > i
            word = words.hashes[np.where(there, at + i, 0)] if len(at) else total
            factor = factor * _BASE + np.uint64(2)
            total += np.where(there, (word + np.uint64(i)) * (factor | np.uint64(1)), np.uint64(0))
    return mix(total), bounds


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values, sorted, and their bounds."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(values, kind="stable")
    order = order[np.argsort(doc[order], kind="stable")]
    values, doc = values[order], doc[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    return values[new], np.searchsorted(doc[new], np.arange(len(bounds)))
