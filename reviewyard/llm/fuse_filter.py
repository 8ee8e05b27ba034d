"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key."""

from __future__ import annotations

import math

import numpy as np

from reviewyard.llm.arrow_text import mix

_HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("segments", "<u4")])


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, in neighbouring segments, and its fingerprint."""
    hashed = mix(keys + np.uint64(seed))
    mask = np.uint64(segment - 1)
    first = ((hashed >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    second = (first + np.uint64(segment)) ^ ((hashed >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (hashed & mask)
    return np.stack([first, second, third]).astype(np.int64), (hashed ^ (hashed >> np.uint64(32))).astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of keys that are alone in a slot when the earlier rounds are gone."""
    count = np.bincount(slots.ravel(), minlength=size)
    who = np.zeros(size, np.int64)
    every = np.arange(slots.shape[1])
    for row in slots:
        np.bitwise_xor.at(who, row, every)
    left, rounds, free = slots.shape[1], [], np.flatnonzero(count == 1)
    while len(free):
        keys, at = np.unique(who[free], return_index=True)
        rounds.append((keys, free[at]))
        left -= len(keys)
        for row in slots:
            np.subtract.at(count, row[keys], 1)
            np.bitwise_xor.at(who, row[keys], keys)
        touched = np.unique(slots[:, keys])
        free = touched[count[touched] == 1]
    return None if left else rounds


def build(keys: np.ndarray) -> bytes:
    """A filter over distinct ``keys`` (unsigned 64-bit). An empty set gives a filter that holds nothing."""
    n = len(keys)
    if n == 0:
        return b""
    segment = 2 ** max(2, math.floor(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 2)))
    segments = max(1, math.ceil(n * factor / segment) - 2)
    seed = 0
    while True:
        seed += 1
        slots, prints = _slots(keys, seed, segment, segments)
        size = (segments + 2) * segment
        rounds = _peel(slots, size)
        if rounds is not None:
            break
        if seed % 10 == 0:
            segments += 1
    table = np.zeros(size, np.uint8)
    for at, own in reversed(rounds):
        a, b, c = table[slots[:, at]]
        table[own] = prints[at] ^ a ^ b ^ c  # the key's own slot is still zero
    return np.array([(seed, segment, segments)], _HEADER).tobytes() + table.tobytes()


def may_hold(data: bytes, keys: np.ndarray) -> np.ndarray:
    """True for every key of the set, and for about one in 256 others."""
    if not data:
        return np.zeros(len(keys), dtype=bool)
    seed, segment, segments = np.frombuffer(data, _HEADER, 1)[0].tolist()
    slots, prints = _slots(keys, seed, segment, segments)
    a, b, c = np.frombuffer(data, np.uint8, offset=_HEADER.itemsize)[slots]
    return (a ^ b ^ c) == prints
