"""Hashed word shingles of many texts at once, with numpy.

Words are runs of bytes other than ASCII white space, compared without regard
to the case of A-Z. A shingle is a sequence of consecutive words, hashed to 64
bits. Texts are processed in slices of bounded size; only a single text longer
than a slice takes more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The different values of a non-empty array, in order."""
    x = np.sort(x)
    new = np.ones(len(x), dtype=bool)
    np.not_equal(x[1:], x[:-1], out=new[1:])
    return x[new]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class Hasher:
    """Keeps the powers that the rolling hash needs between slices."""

    def __init__(self, width: int):
        self.width = width
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def _words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start offset and hash of each word."""
        if len(self.up) <= len(data):
            self.up, self.down = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = ~_BLANK[data]
        turns = np.diff(inside)
        first, last = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * self.up[: len(data)], out=sums[1:])
        return first, mix((sums[last] - sums[first]) * self.down[first] + (last - first).astype(np.uint64))

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The sorted distinct shingle hashes of each text, in order.

        A text with fewer words than a shingle takes has one shingle of all its
        words; a text without words, or null, has none.
        """
        texts = texts.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1)
            cuts = offsets[at : end + 1] - offsets[at]
            # A blank after each text keeps its last word apart from the next text's first.
            joined = np.insert(data[offsets[at] : offsets[end]], cuts[1:], 32)
            first, hashed = self._words(joined)
            bounds = np.searchsorted(first, cuts + np.arange(len(cuts)))
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield self._shingles(hashed[a:b])
            at = end

    def _shingles(self, words: np.ndarray) -> np.ndarray:
        if not len(words):
            return words
        width = min(self.width, len(words))
        total = np.zeros(len(words) - width + 1, dtype=np.uint64)
        for k in range(width):
            total = total * _BASE + words[k : k + len(total)]
        return distinct(mix(total + np.uint64(width)))


def signature(shingles: np.ndarray) -> np.int64:
    """A 64-bit hash of a whole set of shingles."""
    if not len(shingles):
        return np.int64(0)
    total = np.add.reduce(mix(shingles ^ _BASE)) + np.uint64(len(shingles))
    return mix(np.array([total], dtype=np.uint64)).view(np.int64)[0]
