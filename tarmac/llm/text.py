"""Vectorised text helpers for tasks: byte views of Arrow strings, words and their hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_ROWS = np.random.default_rng(20)
_BYTE_CODES = _ROWS.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = _ROWS.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(kind)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[kind] = np.multiply.accumulate(steps)
    return known[:n]


class Rolling:
    """Hashes of any byte range of one buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _power("up", _BASE, n), out=self.sums[1:])
        self.down = _power("down", _BASE_INVERSE, n + 1)

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from each start, in order."""
        count = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:count]) * self.down[:count] + np.uint64(size))


def blocks(texts: pa.Array, most: int = 1 << 19) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: first row, bytes, and each text's offsets.

    A null counts as an empty text. A longer text is a run of its own.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def table(separators: tuple[int, ...] = WHITE) -> np.ndarray:
    """For each byte, whether it belongs to a word."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each text's place in them; no word spans two texts."""
    kept = np.zeros(len(data) + 2, bool)
    kept[1:-1] = inside[data]
    begins, ends = kept[1:] & ~kept[:-1], kept[:-1] & ~kept[1:]
    seams = offsets[1:-1]
    joined = seams[kept[seams] & kept[seams + 1]]
    begins[joined] = ends[joined] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray) -> np.ndarray:
    """One hash for the given columns of word hashes, in order (at most 16 columns)."""
    total = np.zeros(hashes.shape[0], np.uint64)
    for j in range(hashes.shape[1]):
        total += hashes[:, j] * _PLACES[j]
    return mix(total + np.uint64(hashes.shape[1]))


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and each text's place in them."""
    starts, ends, places = words(data, offsets, inside)
    return Rolling(data).ranges(starts, ends), places


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct ``size``-word shingles.

    A-Z count as a-z. A text with fewer words is one shingle; one without words has none.
    """
    inside = table()
    for _, data, offsets in blocks(texts):
        hashes, places = word_hashes(lower(data), offsets, inside)
        whole = shingles(np.lib.stride_tricks.sliding_window_view(hashes, size)) if len(hashes) >= size else hashes[:0]
        for a, b in zip(places[:-1], places[1:]):
            if b - a >= size:
                yield np.unique(whole[a : b - size + 1])
            else:
                yield shingles(hashes[None, a:b]) if b > a else hashes[:0]
