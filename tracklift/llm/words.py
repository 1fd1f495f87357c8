"""Vectorised word splitting for Arrow batches of texts.

A word is a maximal run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Words are found and hashed with a few numpy passes over
the UTF-8 bytes of a whole batch instead of one Python object per word. Work arrays
cover about a megabyte of text at a time, however long a document is; only a single
word longer than that needs more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
_CHUNK = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so its powers are invertible modulo 2**64

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LETTER_CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _LETTER_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _LETTER_CODES[ord("a"):ord("z") + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = [_powers(_MULTIPLIER, _CHUNK + 1), _powers(pow(_MULTIPLIER, -1, 2**64), _CHUNK + 1)]


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, for positions 0 to ``n``."""
    if n < len(_POWERS[0]):
        return _POWERS[0], _POWERS[1]
    return _powers(_MULTIPLIER, n + 1), _powers(pow(_MULTIPLIER, -1, 2**64), n + 1)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and each text's offsets; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of text, at least a row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        row = 0
        while row < len(ends):
            base = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(row, stop - row)
            row = stop


@dataclass
class Words:
    """Every word of a batch, in order."""

    data: np.ndarray      # UTF-8 bytes of all texts
    offsets: np.ndarray   # where each text starts in ``data``, and the end
    start: np.ndarray     # byte range of each word in ``data``
    end: np.ndarray
    hash: np.ndarray      # 64-bit hash of each word
    chars: np.ndarray     # code points in each word
    first: np.ndarray     # index of each text's first word, and the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def strings(self, index: np.ndarray) -> list[bytes]:
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(self.start[index].tolist(), self.end[index].tolist())]


def split_words(column: pa.Array, fold_case: bool = False) -> Words:
    """Words of each text; with ``fold_case`` A-Z hash as a-z."""
    data, offsets = flat_text(column)
    codes = _FOLDED_CODES if fold_case else _LETTER_CODES
    starts, ends, hashes, chars = [], [], [], []
    at, size = 0, _CHUNK
    while at < len(data):
        stop = min(len(data), at + size)
        if stop < len(data):
            blanks = np.flatnonzero(_SPACE[data[at:stop]])
            cut = max(at + blanks[-1] + 1 if len(blanks) else 0,
                      offsets[np.searchsorted(offsets, stop, "right") - 1])
            if cut <= at:        # one word fills the chunk: look further
                size *= 2
                continue
            stop = int(cut)
        part = data[at:stop]
        solid = ~_SPACE[part]
        edge = np.zeros(len(part) + 1, bool)
        inner = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop, "right")]
        edge[inner - at] = True
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1] | edge[1:-1]
        last[:-1] &= ~solid[1:] | edge[1:-1]
        s, e = np.flatnonzero(first), np.flatnonzero(last)
        power, inverse = power_tables(len(part))
        terms = codes[part] * power[:len(part)]
        sums = np.cumsum(terms, dtype=np.uint64)
        hashes.append(mix((sums[e] - sums[s] + terms[s]) * inverse[s]))
        points = np.cumsum((part & 0xC0) != 0x80, dtype=np.int64)
        chars.append(points[e] - points[s] + 1)
        starts.append(s + at)
        ends.append(e + at + 1)
        at, size = stop, _CHUNK
    joined = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    start = joined(starts, np.int64)
    return Words(data, offsets, start, joined(ends, np.int64), joined(hashes, np.uint64),
                 joined(chars, np.int64), np.searchsorted(start, offsets))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value its number in order of first appearance; and where each first appears."""
    import pandas as pd

    numbers, values = pd.factorize(hashes)
    where = np.empty(len(values), np.int64)
    where[numbers[::-1]] = np.arange(len(hashes) - 1, -1, -1)
    return numbers, where


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of per-word values over each text."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]
