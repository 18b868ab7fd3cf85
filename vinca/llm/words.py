"""Words of whole texts as 64-bit hashes, computed over Arrow buffers.

A word is a run of bytes other than space, tab and line breaks. Every hash is a
difference of running sums, so no Python string is made for a word. The hashes
are the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"
_IS_WORD = bytes(0 if b in WHITE else 1 for b in range(256))
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_PARTS = bytes(1 if chr(b).isalpha() and b < 128 else 2 if b in b".,;:!?" else 0 for b in range(256))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
# A run of texts whose results stay apart: larger ones take more memory and no less time.
SMALL_RUN = 1 << 18


class Words(NamedTuple):
    """The words of a run of texts: hashes, first and past-the-end byte in
    ``data``, and for each text the number of its first word (one more at the
    end); ``edges`` has the texts' byte offsets in ``data``, and ``sums`` the
    running sums that hashes are taken from."""
    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray
    data: np.ndarray
    edges: np.ndarray
    sums: np.ndarray

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans of ``data``; equal bytes, equal hashes."""
        return mix((self.sums[stops] - self.sums[starts]) * _power_tables(len(self.data) + 1)[1][starts])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class HashIndex:
    """Numbers 64-bit keys in the order in which they are added.

    An open-addressing table with linear probing; all steps are vectorised.
    """

    def __init__(self, keys: np.ndarray | None = None):
        self.size, self.bits = 0, 12
        self.added = np.zeros(0, np.uint64)
        self._clear()
        if keys is not None:
            self.add(keys)

    def _clear(self) -> None:
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.numbers = np.full(1 << self.bits, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that are not in the table yet."""
        self.added = np.concatenate([self.added, keys])
        numbers = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        if self.size * 3 > 1 << self.bits:
            self.bits = int(self.size * 4).bit_length()
            self._clear()
            keys, numbers = self.added, np.arange(self.size, dtype=np.int32)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = left[self.numbers[slots[left]] < 0]
            self.numbers[slots[free]] = numbers[free]  # of several the last one stays
            left = left[self.numbers[slots[left]] != numbers[left]]
            slots[left] = (slots[left] + 1) & ((1 << self.bits) - 1)
        self.keys[slots] = keys

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of every key, or -1."""
        slots = self._slots(keys)
        numbers = self.numbers[slots]
        rest = np.flatnonzero((numbers >= 0) & (self.keys[slots] != keys))
        while len(rest):
            slots[rest] = (slots[rest] + 1) & ((1 << self.bits) - 1)
            numbers[rest] = self.numbers[slots[rest]]
            rest = rest[(numbers[rest] >= 0) & (self.keys[slots[rest]] != keys[rest])]
        return numbers


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def runs(column: pa.Array, max_bytes: int = 1 << 20):
    """Split a text column into slices of about ``max_bytes`` bytes, with the
    number of each slice's first row. Arrays made for one slice stay small; a
    longer text is a slice of its own."""
    column = column.cast(pa.large_string())
    sizes = np.diff(_edges(column))
    at, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > max_bytes:
            yield at, column.slice(at, i - at)
            at, held = i, 0
        held += size
    if at < len(column):
        yield at, column.slice(at)
    # Workers outlive their tasks; what this one no longer needs goes back.
    pa.default_memory_pool().release_unused()


def _edges(column: pa.Array) -> np.ndarray:
    raw = np.frombuffer(column.buffers()[1], np.int64)
    return raw[column.offset:column.offset + len(column) + 1]


def words(column: pa.Array, lower: bool = False, part: bool = False,
          unless: frozenset[bytes] = frozenset(),
          inside_word: bytes | Callable[[bytes], np.ndarray] = _IS_WORD) -> Words:
    """The words of every text of a ``large_string`` column; null texts have
    none. ``lower`` turns A-Z into a-z first, unless the texts hold one of the
    byte strings in ``unless``. ``part`` also begins a word at
    each punctuation mark ``.,;:!?`` behind a letter A-Z or a-z.
    ``inside_word`` has a 1 for every byte that words are made of, or tells for
    all bytes of a text whether they are inside a word."""
    edges = _edges(column) if len(column) else np.zeros(1, np.int64)
    buffer = column.buffers()[2]
    raw = memoryview(buffer)[edges[0]:edges[-1]].tobytes() if buffer else b""
    if lower and not any(mark in raw for mark in unless):
        raw = raw.translate(_LOWER)
    edges = edges - edges[0]
    data = np.frombuffer(raw, np.uint8)
    inside = inside_word(raw) if callable(inside_word) else np.frombuffer(raw.translate(inside_word), np.bool_)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins_text = edges[:-1][edges[:-1] < len(data)]
    begins[begins_text] = inside[begins_text]
    if part:
        kinds = np.frombuffer(raw.translate(_PARTS), np.uint8)
        begins[1:] |= (kinds[1:] == 2) & (kinds[:-1] == 1)
    starts = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    stops = np.flatnonzero(ends) + 1
    powers, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    found = Words(sums[:0], starts, stops, np.searchsorted(starts, edges), data, edges, sums)
    return found._replace(hashes=found.spans(starts, stops))


def _pieces(column: pa.Array, inside_word: bytes, max_bytes: int):
    """A column as one or more columns of about ``max_bytes``. A longer text is
    cut between words and its pieces follow each other as rows of their own."""
    edges = _edges(column)
    if not len(column) or edges[-1] - edges[0] <= 2 * max_bytes:
        yield column
        return
    data = memoryview(column.buffers()[2])
    at, end = int(edges[0]), int(edges[-1])
    while at < end:
        stop = min(at + max_bytes, end)
        while stop < end:
            ahead = data[stop:stop + 4096].tobytes().translate(inside_word)
            gap = ahead.find(0)
            stop = min(stop + (gap if gap >= 0 else len(ahead)), end)
            if gap >= 0:
                break
        bounds = np.array([at, *edges[(edges > at) & (edges < stop)], stop], np.int64)
        yield pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), column.buffers()[2])
        at = stop


def word_values(column: pa.Array, values: Callable[[Words], np.ndarray], lower: bool = False,
                inside_word: bytes = _IS_WORD, max_bytes: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """``values`` of the words of every text (one for each word, along the last
    axis), and for each text the number of its first word (one more at the
    end). Works through long texts in pieces, so that beside the values only
    what one piece needs is held."""
    edges = _edges(column) if len(column) else np.zeros(1, np.int64)
    parts, first, done = [], np.zeros(len(edges), np.int64), 0
    for piece in _pieces(column, inside_word, max_bytes):
        found = words(piece, lower, inside_word=inside_word)
        at = _edges(piece) if len(piece) else np.zeros(1, np.int64)
        ended = (edges > at[0]) & (edges <= at[-1])
        first[ended] = done + np.searchsorted(found.starts, edges[ended] - at[0])
        parts.append(values(found))
        done += len(found.hashes)
    return np.concatenate(parts, axis=-1) if parts else np.zeros(0, np.uint64), first


def word_hashes(column: pa.Array, lower: bool = False, inside_word: bytes = _IS_WORD,
                max_bytes: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """``word_values`` with the words' hashes."""
    return word_values(column, lambda found: found.hashes, lower, inside_word, max_bytes)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and the number of
    each text's first one. A text with fewer words, but some, has one run: all
    of its words."""
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], n)
    left = np.repeat(first[1:], n) - at
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        word = padded[at + i]
        if i:
            word = np.where(left > i, word, np.uint64(0))
        total = mix(total + word + np.uint64(i + 1))
    return total, bounds
