"""Compile regular expressions over bytes into minimal transition arrays.

Patterns may use literals, character sets, groups, alternatives and repeats.
A pattern becomes a nondeterministic automaton, subset construction makes that
deterministic, and partition refinement minimises it.
"""

from __future__ import annotations

import re
from re import _constants as sre
from re import _parser

import numpy as np


class Graph:
    """A nondeterministic automaton; ``moves[s]`` lists (bytes, next state)."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, items, start: int, fold: bool, reverse: bool) -> int:
        """Append a parsed sequence after ``start``; returns its last state."""
        for kind, value in (reversed(list(items)) if reverse else items):
            if kind in (sre.LITERAL, sre.IN):
                end = self.state()
                self.moves[start].append((byte_set(kind, value, fold), end))
            elif kind is sre.SUBPATTERN:
                end = self.add(value[-1], start, fold, reverse)
            elif kind is sre.BRANCH:
                end = self.state()
                for option in value[1]:
                    self.free[self.add(option, start, fold, reverse)].append(end)
            elif kind is sre.MAX_REPEAT:
                least, most, body = value
                end = start
                for _ in range(least):
                    end = self.add(body, end, fold, reverse)
                if most is sre.MAXREPEAT:
                    loop = self.state()
                    self.free[end].append(loop)
                    self.free[self.add(body, loop, fold, reverse)].append(loop)
                    end = loop
                else:
                    last = self.state()
                    for _ in range(most - least):
                        self.free[end].append(last)
                        end = self.add(body, end, fold, reverse)
                    self.free[end].append(last)
                    end = last
            else:
                raise ValueError(f"unsupported in a pattern: {kind}")
            start = end
        return start

    def closure(self, states) -> frozenset[int]:
        found, left = set(states), list(states)
        while left:
            for s in self.free[left.pop()]:
                if s not in found:
                    found.add(s)
                    left.append(s)
        return frozenset(found)


def byte_set(kind, value, fold: bool) -> frozenset[int]:
    """The bytes that a literal or a character set stands for."""
    found: set[int] = set()
    for what, x in ([(kind, value)] if kind is sre.LITERAL else value):
        if what is sre.LITERAL:
            found.add(x)
        elif what is sre.RANGE:
            found.update(range(x[0], x[1] + 1))
        else:
            raise ValueError(f"unsupported in a set: {what}")
    if fold:
        found |= {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
    return frozenset(found)


def parsed(pattern: str):
    return _parser.parse(pattern, re.ASCII)


def start_items(pattern: str) -> list:
    """The pattern with an open-ended last repeat cut to its least count: a
    match starts at the same places, whatever follows."""
    items = list(parsed(pattern))
    kind, value = items[-1]
    if kind is sre.SUBPATTERN:
        inner = list(value[-1])
        kind, value = inner[-1]
        items[-1:] = inner
    if kind is sre.MAX_REPEAT and value[1] is sre.MAXREPEAT:
        items[-1] = (kind, (value[0], value[0], value[2]))
    return items


def compile_rules(rules: list[tuple[list, bool]], backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """One minimal automaton for all rules: ``(moves[state, byte], accepts[state])``.

    A rule is a parsed pattern and whether letters match in either case.
    ``accepts`` has bit r set where rule r has matched.  Forwards, a match
    begins at the first byte, and state 0 is dead.  Backwards, bytes are read
    from the end of a text, and a state accepts where a match starts.  The
    start state is the last one.
    """
    graph = Graph()
    root = graph.state()
    finals = {}
    for r, (items, fold) in enumerate(rules):
        first = graph.state()
        graph.free[root].append(first)
        finals[graph.add(items, first, fold, backwards)] = 1 << r
    start = graph.closure([root])
    dead = start if backwards else frozenset()
    number, left, moves = {dead: 0}, [dead], []
    if start not in number:
        number[start] = 1
        left.append(start)
    for states in left:
        targets: list[set[int]] = [set() for _ in range(256)]
        for s in states:
            for letters, end in graph.moves[s]:
                for b in letters:
                    targets[b].add(end)
        row, seen = [], {}
        for target in targets:
            key = frozenset(target)
            if key not in seen:
                to = graph.closure(key) | (start if backwards else frozenset())
                if to not in number:
                    number[to] = len(number)
                    left.append(to)
                seen[key] = number[to]
            row.append(seen[key])
        moves.append(row)
    table = np.array(moves)
    accepts = np.array([sum({finals[s] for s in states if s in finals}) for states in left])
    return minimised(table, accepts, number[start])


def minimised(moves: np.ndarray, accepts: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input can tell apart; the start state comes last."""
    part = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([part, part[moves]]), axis=0, return_inverse=True)[1]
        finer = finer.reshape(-1)
        if finer.max() == part.max():
            break
        part = finer
    # Number the parts by their first state, with the dead state first and the start last.
    first = np.unique(part, return_index=True)[1]
    order = sorted(range(len(first)), key=lambda p: (p == part[start], first[p]))
    place = np.argsort(order)
    chosen = first[order]
    return place[part[moves[chosen]]], accepts[chosen]
