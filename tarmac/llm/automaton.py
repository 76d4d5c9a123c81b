"""One deterministic automaton for many search patterns, run over bytes in numpy."""

from __future__ import annotations

import re
from re import _parser as parser  # the pattern's syntax tree

import numpy as np


#: Patterns that count long runs side by side multiply their states.
MOST_STATES = 20_000


class _Graph:
    """Nondeterministic states: free moves and moves by sets of bytes."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, tree, at: int, any_case: bool) -> int:
        """Append the tree's states behind ``at``; returns their end."""
        for kind, value in tree:
            name = str(kind)
            if name in ("LITERAL", "IN"):
                chars = self._chars([(kind, value)] if name == "LITERAL" else value, any_case)
                end = self.state()
                begin = self.state()
                self.free[at].append(begin)
                self.moves[begin] = (chars, end)
                at = end
            elif name == "SUBPATTERN":
                at = self.add(value[3], at, any_case or bool(value[1] & re.IGNORECASE))
            elif name == "BRANCH":
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, at, any_case)].append(end)
                at = end
            elif name == "MAX_REPEAT":
                least, most, item = value
                for _ in range(least):
                    at = self.add(item, at, any_case)
                if most == parser.MAXREPEAT:
                    loop = self.state()
                    self.free[at].append(loop)
                    self.free[self.add(item, loop, any_case)].append(loop)
                    at = loop
                else:
                    end = self.state()
                    for _ in range(most - least):
                        self.free[at].append(end)
                        at = self.add(item, at, any_case)
                    self.free[at].append(end)
                    at = end
            else:
                raise ValueError(f"patterns can't use {name} here")
        return at

    @staticmethod
    def _chars(items, any_case: bool) -> frozenset[int]:
        chars: set[int] = set()
        for kind, value in items:
            if str(kind) not in ("LITERAL", "RANGE"):
                raise ValueError(f"character sets can't use {kind} here")
            chars |= set(range(value[0], value[1] + 1)) if str(kind) == "RANGE" else {value}
        if max(chars) > 127:
            raise ValueError("patterns are ASCII")
        if any_case:
            chars |= {ord(f(chr(c))) for c in chars for f in (str.lower, str.upper)}
        return frozenset(chars)

    def closure(self, states) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(s for s in seen if self.moves[s] or not self.free[s])


class Automaton:
    """Finds where texts hold a match of any of the ``patterns``.

    The patterns are joined, made deterministic by subset construction, and
    minimised.  ``moves[state * kinds + kind_of[byte]]`` is the next state, scaled
    by ``kinds``; states from ``accepting`` on have seen a match end and stay.
    """

    def __init__(self, patterns: list[str]):
        graph = _Graph()
        start = graph.state()
        ends = {graph.add(parser.parse(p, re.ASCII), start, False) for p in patterns}
        for e in ends:
            graph.free[e].clear()
        sets = sorted({m[0] for m in graph.moves if m}, key=sorted)
        kinds: dict[tuple[bool, ...], int] = {}
        self.kind_of = np.array([kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)], np.int32)
        sample = [int(np.flatnonzero(self.kind_of == k)[0]) for k in range(len(kinds))]

        first = graph.closure({start})
        known, rows, todo = {first: 0}, [], [first]
        while todo:
            now = todo.pop(0)
            row = []
            for byte in sample:
                after = now if ends & now else first | graph.closure({m[1] for s in now if (m := graph.moves[s]) and byte in m[0]})
                if after not in known:
                    known[after] = len(known)
                    todo.append(after)
                row.append(known[after])
            rows.append(row)
            if len(known) > MOST_STATES:
                raise ValueError("the patterns count too many characters at once for one automaton")
        self._minimise(np.array(rows), np.array([bool(ends & s) for s in known]))

    def _minimise(self, moves: np.ndarray, accepts: np.ndarray) -> None:
        """Merge states that no text tells apart; accepting ones get the last numbers."""
        group = accepts.astype(np.int64)
        while True:
            _, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)
            if finer.max() == group.max():
                break
            group = finer
        one = np.unique(group, return_index=True)[1]
        order = np.argsort(accepts[one], kind="stable")
        place = np.argsort(order)
        one = one[order]
        kinds = moves.shape[1]
        table = place[group[moves[one]]]
        self.start = int(place[group[0]]) * kinds
        self.accepting = int(np.count_nonzero(~accepts[one])) * kinds
        self.moves = (table * kinds).astype(np.int32).ravel()
        # After these bytes every search begins anew, whatever came before.
        self.resets = (table * kinds == self.start)[~accepts[one]].all(axis=0)[self.kind_of]

    def find(self, data: np.ndarray, offsets: np.ndarray, lane: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the stretches that hold a match, in order; no match reaches beyond its stretch.

        All stretches advance together, byte by byte.  ``offsets`` part the texts.
        Long texts are cut behind bytes that reset the search, between characters.
        """
        cuts = np.flatnonzero(self.resets[data[:-1]] & (data[1:] & 0xC0 != 0x80)) + 1
        if len(cuts):
            cuts = cuts[np.searchsorted(cuts, np.arange(lane, len(data), lane)).clip(max=len(cuts) - 1)]
        starts = np.union1d(cuts, offsets[:-1]).astype(np.int64)
        starts = starts[starts < len(data)]
        sizes = np.diff(starts, append=len(data))
        order = np.argsort(-sizes, kind="stable")
        begins, lengths = starts[order], sizes[order]
        kinds = self.kind_of[data]
        state = np.full(len(begins), self.start, np.int32)
        highest = state.copy()
        active = len(begins) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), "right")
        for step, n in enumerate(active.tolist()):
            now = self.moves.take(state[:n] + kinds.take(begins[:n] + step))
            state[:n] = now
            np.maximum(highest[:n], now, out=highest[:n])
        held = np.sort(order[highest >= self.accepting])
        return starts[held], starts[held] + sizes[held]
