"""Arrow text columns as flat NumPy arrays: bytes, words and per-text results."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once. Every array below is a small multiple of it,
# or of one text where that is longer.
SLICE_BYTES = 1_000_000

# Space, and tab to carriage return.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))
_power_cache: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``SLICE_BYTES`` of text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        offsets = flat(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of ``texts`` and the offset at which each text starts and ends.

    A null counts as an empty text.
    """
    if texts.null_count:
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data_buffer is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run of true values; no run spans two texts."""
    size = len(inside)
    if size == 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    border = np.zeros(size + 1, dtype=bool)
    border[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | border[1:size]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | border[1:size]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(offsets, first, side="right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word, a run of bytes that are not white space."""
    return runs(~_IS_SPACE[data], offsets)


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z as a to z."""
    return _LOWER[data]


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every range, one range after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))


def exact_sums(cells: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum 64-bit integers per cell. Doubles would round large sums, so both halves are added apart."""
    low = np.bincount(cells, values & 0xFFFFF, size).astype(np.int64)
    return (np.bincount(cells, values >> 20, size).astype(np.int64) << 20) + low


def _powers(kind: str, base: np.uint64, size: int) -> np.ndarray:
    """Powers of ``base``; only as many as a slice needs are kept for the next one."""
    known = _power_cache.get(kind)
    if known is None or len(known) < size:
        known = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) == SLICE_BYTES + 1:
            _power_cache[kind] = known
    return known[:size]


class SpanHashes:
    """64-bit hashes of spans of ``data``, with A to Z taken as a to z."""

    def __init__(self, data: np.ndarray):
        self._total = np.zeros(len(data) + 1, np.uint64)
        values = _BYTE_VALUES[_LOWER[data]]
        values *= _powers("up", _STEP, len(data))
        np.cumsum(values, out=self._total[1:])
        self._scale = _powers("down", _STEP_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (self._total[ends] - self._total[starts]) * self._scale[starts]
        return mix(hashes + (ends - starts).astype(np.uint64))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span of ``data``."""
    return SpanHashes(data)(starts, ends)


def hash_text(text: str) -> int:
    """The hash that :func:`hash_spans` gives to ``text``."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(hash_spans(data, np.array([0]), np.array([len(data)]))[0])


def list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of the given lengths."""
    ends = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), values)
