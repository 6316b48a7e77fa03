"""Words of many texts at once: Arrow string columns to numpy arrays of word hashes.

A word is a run of bytes that are not separators. Its 64-bit hash depends on its
bytes alone, so equal words agree across batches, tasks and tables. Runs of
consecutive words (shingles, windows) hash from the word hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
LONG_WORD = 1 << 15  # bytes; longer words are hashed one by one
BATCH_BYTES = 1 << 22  # text that is turned into arrays at once

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(LONG_WORD, _BASE)]), dtype=np.uint64)
_INVERSES = np.cumprod(np.concatenate([[np.uint64(1)], np.full(LONG_WORD, _INVERSE)]), dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def separators(extra: bytes = b"") -> np.ndarray:
    """Table of the bytes that part words: white space and ``extra``."""
    table = np.zeros(256, dtype=bool)
    table[list(SPACES + extra)] = True
    return table


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and ends; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or ends[-1] == ends[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def slices(column: pa.Array, most: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """The column in slices of about ``most`` bytes of text, one text at least."""
    for at, count in slice_places(column, most):
        yield column.slice(at, count)


def slice_places(column: pa.Array, most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Where ``slices`` begin and how many texts they have."""
    return places(text_bytes(column)[1], most)


def places(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Where slices of about ``most`` values begin and how many rows they have; row k has the values ``bounds[k]:bounds[k+1]``."""
    at = 0
    while at < len(bounds) - 1:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield at, end - at
        at = end


def wide_space(data: np.ndarray) -> np.ndarray:
    """Where a white space character beyond ASCII ends; all False if there is none."""
    ends = np.zeros(len(data), dtype=bool)
    two = np.flatnonzero(data[:-1] == 0xC2)
    ends[two[(data[two + 1] == 0x85) | (data[two + 1] == 0xA0)] + 1] = True
    for first in (0xE1, 0xE2, 0xE3):  # U+1680, U+2000 to U+205F, U+3000; some that are none are harmless
        three = np.flatnonzero(data[:-2] == first)
        second = data[three + 1]
        ends[three[(second == 0x9A) | (second == 0x80) | (second == 0x81)] + 2] = True
    return ends


def fragments(data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """``data`` cut at ``bounds`` and ``cuts``, and at which fragment each bound lies."""
    here = np.zeros(len(data) + 1, dtype=bool)
    here[cuts] = True
    here[bounds] = True
    at = np.flatnonzero(here)
    whole, ends = data.tobytes(), at.tolist()
    return [whole[i:j] for i, j in zip(ends, ends[1:])], np.searchsorted(at, bounds)


class Words:
    """The words of a slice of texts: ``hashes`` in order, those of text k at ``first[k]:first[k+1]``."""

    def __init__(self, column: pa.Array, apart: np.ndarray, lower: bool = False):
        data, bounds = text_bytes(column)
        inside = ~apart[data]
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        edges = bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = inside[edges]  # a word never goes on from one text into the next
        closes[edges - 1] = inside[edges - 1]
        self.data, self.bounds = data, bounds
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self.hashes = self._hashes(lower)

    def _hashes(self, lower: bool) -> np.ndarray:
        values = _BYTE_VALUES.copy()
        if lower:
            values[65:91] = values[97:123]
        out, at, total = np.empty(len(self.starts), dtype=np.uint64), 0, len(self.starts)
        while at < total:
            low = self.starts[at]
            to = int(np.searchsorted(self.ends, low + LONG_WORD, "right"))
            if to <= at:
                word = self.data[low : self.ends[at]].tobytes()
                word = word.lower() if lower else word
                out[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
                at += 1
                continue
            part = self.data[low : self.ends[to - 1]]
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(values[part] * _POWERS[: len(part)], out=sums[1:])
            starts = self.starts[at:to] - low
            out[at:to] = (sums[self.ends[at:to] - low] - sums[starts]) * _INVERSES[starts]
            at = to
        return mix(out)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def runs(hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A hash of each ``length`` consecutive values, by doubling; empty if there are fewer."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    factor = np.uint64((0xD6E8FEB86659FD93 + 2 * seed) % 2**64)
    out, done, size, block = None, 0, 1, mix(hashes + np.uint64(seed))
    while True:
        if length & size:
            part = block[done : done + count]
            out = part if out is None else mix(out * factor + part)
            done += size
        if size * 2 > length:
            return out
        block = mix(block[: len(block) - size] * factor + block[size:])
        size *= 2


def whole_runs(words: Words, length: int) -> np.ndarray:
    """For each start of ``runs(words.hashes, length)``: whether the run stays inside one text."""
    last = words.first[1:][words.text_of_word()]
    at = np.arange(max(0, len(words.hashes) - length + 1))
    return at + length <= last[: len(at)]


def signed(values: np.ndarray) -> pa.Array:
    """64-bit hashes as Arrow longs."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))
