"""Encode and decode whole texts with a BPE tokenizer, reusing shared chunks.

Texts are cut at white space where the rolling hash of the word before the
cut says so, hence at the same places wherever the same words stand.  A task
encodes each distinct chunk once.  Chunks can only be joined where the
tokenizer would have cut too: for each kind of join (last character, white
space, first character) the text around one such join is encoded again, and
where that disagrees with the separate encodings the chunks become one chunk,
which is encoded whole.  The result always equals encoding each whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.llm import words as W

SCHEMA = "doc_id long, n_tokens long, ids binary, decoded string"

# Distinct chunks that a task remembers before it starts afresh.
CACHE_CHUNKS = 800_000


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition: the text of a ``tokenizers`` JSON file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def join_kinds(w: W.Words) -> np.ndarray:
    """A number for what meets between each word and the next: the characters
    on both sides and the white space."""
    def byte(at: np.ndarray) -> np.ndarray:
        return w.data[np.clip(at, 0, len(w.data) - 1)].astype(np.uint64)

    last, first = w.ends[:-1] - 1, w.starts[1:]
    kind = byte(last)
    wide = kind >= 128
    for back in (1, 2, 3):
        kind = kind * np.uint64(256) + np.where(wide, byte(last - back), np.uint64(0))
        wide &= byte(last - back) < 192
    kind = W.mix(kind)
    start = byte(first)
    for ahead in (0, 1, 2, 3):
        kind = kind * np.uint64(257) + np.where(start >= 192 if ahead else True,
                                                byte(first + ahead), np.uint64(0))
    gap = np.minimum(first - last - 1, 4).astype(np.uint64)
    for ahead in (1, 2, 3):
        kind = kind * np.uint64(257) + np.where(gap >= ahead, byte(last + ahead), np.uint64(0))
    return W.mix(kind + gap)


class ChunkEncoder:
    """Encodes texts by their chunks; holds the chunks encoded so far."""

    def __init__(self, definition: str, words_per_chunk: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words_per_chunk = words_per_chunk
        self.keeps_space = bool(self.encode_all([" "])[0])
        self.chunks: dict[int, bytes] = {}
        self.agreeing: dict[int, bool] = {}

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode_apart(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, all encoded in one call."""
        if not chunks:
            return []
        found = self.tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(chunks))
        ends = (4 * np.cumsum(counts)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def joins_agree(self, w: W.Words, raw: bytes) -> np.ndarray:
        """Whether encoding across each join equals encoding both sides apart."""
        kinds, at, back = np.unique(join_kinds(w), return_index=True, return_inverse=True)
        new = [(k, i) for k, i in zip(kinds.tolist(), at.tolist()) if k not in self.agreeing]
        texts = []
        for _, i in new:
            a, b, c, d = w.starts[i], w.ends[i], w.starts[i + 1], w.ends[i + 1]
            texts += [raw[a:d].decode(), raw[a:b].decode(), raw[c:d].decode()]
        ids = self.encode_all(texts)
        for n, (kind, _) in enumerate(new):
            self.agreeing[kind] = ids[3 * n] == ids[3 * n + 1] + ids[3 * n + 2]
        return np.array([self.agreeing[k] for k in kinds.tolist()], bool)[back]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The token ids of each text as little-endian 32-bit integers."""
        w = W.split_words(texts, fold=False)
        if not len(w.hashes):
            return [self._whole(t) for t in texts.to_pylist()]
        raw = w.data.tobytes()
        doc = w.doc()
        cut = np.ones(len(w.hashes), bool)
        if len(cut) > 1:
            chosen = w.hashes[:-1] % np.uint64(self.words_per_chunk) == 0
            cut[1:] = (doc[1:] != doc[:-1]) | (chosen & self.joins_agree(w, raw))
        heads = np.flatnonzero(cut)
        starts, ends = w.starts[heads], w.ends[np.append(heads[1:], len(cut)) - 1]
        keys = W.mix(np.add.reduceat(w.hashes * (np.arange(len(cut), dtype=np.uint64)
                     - np.repeat(heads, np.diff(np.append(heads, len(cut)))).astype(np.uint64)
                     + np.uint64(1)), heads) + (ends - starts).astype(np.uint64))
        distinct, at, back = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.chunks) + len(distinct) > CACHE_CHUNKS:
            self.chunks.clear()
        distinct, known = distinct.tolist(), self.chunks
        new = [n for n, key in enumerate(distinct) if key not in known]
        spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist())
        encoded = self.encode_apart([raw[a:b].decode() for a, b in spans])
        known.update((distinct[n], ids) for n, ids in zip(new, encoded))
        table = [known[key] for key in distinct]
        pieces = [table[i] for i in back.tolist()]
        bounds = np.searchsorted(heads, w.first).tolist()
        ids = [b"".join(pieces[a:b]) for a, b in zip(bounds, bounds[1:])]
        if self.keeps_space:  # no chunk holds the white space around a text
            for n, text in enumerate(texts.to_pylist()):
                if text and (text[0].isspace() or text[-1].isspace()):
                    ids[n] = self._whole(text)
        return ids

    def _whole(self, text: str | None) -> bytes:
        return np.array(self.encode_all([text or ""])[0], "<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


def encode(docs: DataFrame, tokenizer_path: str, words_per_chunk: int = 1) -> DataFrame:
    """Token ids of each whole text, and the text decoded from them.

    ``docs`` has ``doc_id`` and ``text``; other columns play no part.  Returns
    one row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids`` (little-endian
    unsigned 32-bit integers) and ``decoded``, special tokens included.  A null
    or empty text has no tokens and decodes to the empty text; a null ``doc_id``
    stays null; repeated rows are encoded each.  ``words_per_chunk`` is the mean
    length of a chunk: higher suits texts that share long passages.
    """
    definition = read_tokenizer(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = ChunkEncoder(definition, words_per_chunk)
        for batch in batches:
            for part in W.slices(batch, "text"):
                ids = encoder.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([encoder.decode(i) for i in ids], pa.string()),
                ], ["doc_id", "n_tokens", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, SCHEMA)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Replace ids and decoded texts by their SHA-256 digests."""
    return encoded.select(
        "doc_id", "n_tokens",
        F.sha2(F.col("ids"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
