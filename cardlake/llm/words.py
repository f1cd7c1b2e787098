"""Vectorised word splitting and hashing over Arrow string columns.

A word is a maximal run of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``.
Words are represented by 64-bit hashes that are equal in every process and on every
machine, so that tasks can exchange them.  Work proceeds in segments of a few megabytes,
which bounds the memory of long texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_rng = np.random.default_rng(0x5EED)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODE_FOLDED = _BYTE_CODE.copy()
_BYTE_CODE_FOLDED[ord("A"):ord("Z") + 1] = _BYTE_CODE[ord("a"):ord("z") + 1]
_BASE = int(_rng.integers(2**61, 2**62, dtype=np.uint64)) * 8 + 5
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SEGMENT_BYTES * 2), np.uint64(base % 2**64), dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer (splitmix64), which spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a column of texts, in order.

    ``data`` holds the UTF-8 bytes of all texts, text i from ``bounds[i]`` to
    ``bounds[i + 1]``; word j covers ``starts[j]`` to ``ends[j]``, and text i has the
    words ``first[i]`` to ``first[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` treats A-Z as a-z."""
        codes = _BYTE_CODE_FOLDED if fold_case else _BYTE_CODE
        inverse = pow(_BASE, -1, 2**64)
        out = np.empty(len(self.starts), dtype=np.uint64)
        lo = 0
        while lo < len(out):
            at = self.starts[lo]
            hi = max(lo + 1, int(np.searchsorted(self.ends, at + SEGMENT_BYTES, side="right")))
            n = int(self.ends[hi - 1] - at)
            total = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(codes[self.data[at:at + n]] * _power_table(_BASE, n)[:n], out=total[1:])
            s, e = self.starts[lo:hi] - at, self.ends[lo:hi] - at
            out[lo:hi] = (total[e] - total[s]) * _power_table(inverse, n)[s] + (e - s).astype(np.uint64)
            lo = hi
        return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their bounds; a null text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), bounds - bounds[0]
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array) -> Words:
    data, bounds = text_bytes(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    follows = np.zeros(len(data) + 1, dtype=bool)
    follows[1:] = inside[:-1]
    follows[bounds] = False
    starts = np.flatnonzero(inside & ~follows)
    breaks = ~inside
    breaks[bounds] = True
    ends = np.flatnonzero(breaks[1:] & inside[:-1]) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words and the text of each; a text with fewer
    words, but at least one, has one window holding its whole sequence."""
    counts = words.counts()
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), windows)
    at = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + words.first[:-1][text]
    last = words.first[1:][text]
    out = np.zeros(len(text), dtype=np.uint64)
    for i in range(size):
        there = at + i < last
        part = np.where(there, hashes[np.minimum(at + i, max(len(hashes) - 1, 0))], np.uint64(i + 1)) if len(hashes) else out
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + part)
    return out, text


def sum_by_text(per_byte: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of a boolean per byte over each text."""
    total = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]
