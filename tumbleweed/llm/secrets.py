"""Find credentials in whole texts with one automaton for all rules.

All rules are compiled together into one minimal automaton.  A single pass
over a text's bytes, from its end to its start, marks every place where some
rule matches; from each mark left to right, the rule's own small automaton then
finds where the match ends.  This gives the leftmost, longest, non-overlapping
matches of each rule.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleweed.llm import automaton
from tumbleweed.llm import words as W


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts from ``length`` characters on, and one
    that ends in an open repeat from ``tail`` characters in that repeat on."""

    kind: str
    pattern: str
    length: int = 1
    tail: int = 1
    fold: bool = False


# Formats of credentials; the first three are the base kinds.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9+/_.=-]+)", tail=12, fold=True),
    Rule("access", r"AKIA[A-Z0-9]+", length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", length=40),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]+", length=15),
    Rule("google", r"AIza[A-Za-z0-9_-]+", length=39),
    Rule("private_key", r"-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")

SCHEMA = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"


def as_rows(moves: np.ndarray, accepts: np.ndarray) -> list[list]:
    """States as lists that hold the next state's list for each byte, and at 256
    the rules matched there; the start state comes last."""
    rows: list[list] = [[] for _ in moves]
    for row, to, accept in zip(rows, moves.tolist(), accepts.tolist()):
        row.extend(rows[s] for s in to)
        row.append(accept)
    return rows


class Scanner:
    """Finds the matches of all rules in a text's bytes."""

    def __init__(self, rules: tuple[Rule, ...], starts, ends):
        self.rules = rules
        self.starts = as_rows(*starts)[-1]
        self.ends = []
        for moves, accepts in ends:
            rows = as_rows(moves, accepts)
            self.ends.append((rows[0], rows[-1]))

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(start, rule number, end)`` of every match, in byte positions."""
        row, marks, last = self.starts, [], len(data) - 1
        for i, b in enumerate(data[::-1]):
            row = row[b]
            if row[256]:
                marks.append((last - i, row[256]))
        if not marks:
            return []
        marks.reverse()
        found = []
        for r, rule in enumerate(self.rules):
            after = 0
            for start, matched in marks:
                if start >= after and matched >> r & 1:
                    after, tail = self.longest(r, data, start)
                    if after - start >= rule.length and tail >= rule.tail:
                        found.append((start, r, after))
        return sorted(found)

    def longest(self, r: int, data: bytes, start: int) -> tuple[int, int]:
        """The end of rule r's longest match, and the length of its accepted tail."""
        dead, row = self.ends[r]
        end = first = 0
        for i in range(start, len(data)):
            row = row[data[i]]
            if row is dead:
                break
            if row[256]:
                end = i + 1
                first = first or end
        return end, end - first + 1


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets of each document as spans.

    ``docs`` has ``doc_id`` and ``text``; other columns play no part.  Returns
    one row per row of ``docs``: ``doc_id`` and ``spans`` by start and then by
    the rules' order, in code points, end exclusive.  Null and empty texts have
    no spans; a null ``doc_id`` stays null; repeated rows are scanned each.
    """
    starts = automaton.compile_rules(
        [(automaton.start_items(r.pattern), r.fold) for r in rules], backwards=True)
    ends = [automaton.compile_rules([(automaton.parsed(r.pattern), r.fold)], backwards=False)
            for r in rules]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules, starts, ends)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            data, bounds = W.text_bytes(batch.column("text"))
            bounds = bounds.tolist()
            spans = []
            for a, b in zip(bounds, bounds[1:]):
                text = data[a:b].tobytes()
                found = scanner.spans(text)
                if found and not text.isascii():
                    inner = np.frombuffer(text, np.uint8) & 0xC0 == 0x80
                    shift = np.concatenate([[0], np.cumsum(inner)]).tolist()
                    found = [(s - shift[s], r, e - shift[e]) for s, r, e in found]
                spans.append([{"kind": rules[r].kind, "start": s, "end": e} for s, r, e in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)],
                                             ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, SCHEMA)


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts and digests of the base kinds' spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS),
                        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
