"""Weighted acyclic automata that accept word sequences of one length and return their counts.

States with the same outgoing arcs, targets and weights are stored once, so the many contexts that
are followed by the same single word share a state.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reviewyard.llm.arrow_text import mix, spread


def summed(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``phrases`` in rising order, with their counts added."""
    order = np.lexsort(phrases.T[::-1])
    phrases = phrases[order]
    new = np.ones(len(phrases), dtype=bool)
    new[1:] = (phrases[1:] != phrases[:-1]).any(axis=1)
    first = np.flatnonzero(new)
    return phrases[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


@dataclass(frozen=True)
class CountAutomaton:
    """Per word position, the arcs of all states there.

    ``labels`` are word codes that rise within a state, ``targets`` are states of the next position
    or, at the last one, counts, and ``first`` tells where the arcs of each state start.
    """

    labels: Sequence[np.ndarray]
    targets: Sequence[np.ndarray]
    first: Sequence[np.ndarray]

    @classmethod
    def build(cls, phrases: np.ndarray, counts: np.ndarray) -> CountAutomaton:
        """Build from distinct sorted rows of word codes (int64), from the last word to the first."""
        layers = []
        targets = counts
        for place in range(phrases.shape[1] - 1, -1, -1):
            new = np.zeros(len(phrases), dtype=bool)
            new[:1] = True
            new[1:] = (phrases[1:, :place] != phrases[:-1, :place]).any(axis=1)
            start = np.flatnonzero(new)
            size = np.diff(np.append(start, len(phrases)))
            arcs = mix(phrases[:, place].view(np.uint64) ^ mix(targets.astype(np.uint64) + np.uint64(1)))
            state = mix((np.add.reduceat(arcs, start) if len(start) else arcs) + size.astype(np.uint64))
            _, kept, same = np.unique(state, return_index=True, return_inverse=True)
            arc = spread(start[kept], size[kept])
            layers.append((phrases[arc, place], targets[arc], np.append(0, np.cumsum(size[kept]))))
            phrases, targets = phrases[start], same.astype(np.int64)
        return cls(*zip(*reversed(layers), strict=True))

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All accepted sequences and their counts."""
        state = np.zeros(min(1, len(self.first[0]) - 1), np.int64)
        words: list[np.ndarray] = []
        for labels, targets, first in zip(self.labels, self.targets, self.first, strict=True):
            size = first[state + 1] - first[state]
            arc = spread(first[state], size)
            words = [np.repeat(x, size) for x in words] + [labels[arc]]
            state = targets[arc]
        return np.stack(words, axis=1), state

    def look_up(self, wanted: np.ndarray) -> np.ndarray:
        """The count of every row of ``wanted``; 0 where it is not accepted."""
        found = np.full(len(wanted), len(self.first[0]) > 1)
        state = np.zeros(len(wanted), np.int64)
        for place, (labels, targets, first) in enumerate(zip(self.labels, self.targets, self.first, strict=True)):
            low, end = first[state * found], first[state * found + found]
            high = end.copy()
            while (open_ := low < high).any():  # bisection over the arcs of each state
                middle = (low + high) // 2
                less = open_ & (labels[np.minimum(middle, len(labels) - 1)] < wanted[:, place])
                low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
            arc = np.minimum(low, len(labels) - 1)
            found &= (low < end) & (labels[arc] == wanted[:, place])
            state = np.where(found, targets[arc], 0)
        return state

    def to_bytes(self) -> bytes:
        """The length and bytes per number of every array, then the arrays; small numbers take four bytes."""
        parts = [x for layer in zip(self.labels, self.targets, self.first, strict=True) for x in layer]
        parts = [x.astype(np.int32 if len(x) and -2**31 <= x.min() and x.max() < 2**31 else np.int64) for x in parts]
        head = np.array([(len(x), x.itemsize) for x in parts], np.int64)
        return np.int64(len(parts)).tobytes() + head.tobytes() + b"".join(x.tobytes() for x in parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        count = int(np.frombuffer(data, np.int64, 1)[0])
        at, parts = 8 + 16 * count, []
        for size, width in np.frombuffer(data, np.int64, 2 * count, 8).reshape(-1, 2).tolist():
            parts.append(np.frombuffer(data, f"i{width}", size, at).astype(np.int64))
            at += size * width
        return cls(parts[0::3], parts[1::3], parts[2::3])


def union(automata: Sequence[CountAutomaton]) -> CountAutomaton:
    """One automaton that returns the sums of the counts of all."""
    parts = [x.phrases() for x in automata]
    return CountAutomaton.build(*summed(np.concatenate([x for x, _ in parts]), np.concatenate([x for _, x in parts])))
