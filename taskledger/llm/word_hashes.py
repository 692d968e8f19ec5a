"""64-bit hashes of the words of whole Arrow text columns, in vectorised numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at once; a longer text is hashed whole.
CHUNK_BYTES = 1 << 18
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)
# A base for polynomials modulo 2**64 and its inverse, for bytes within words and for words within shingles.
BASE, SHINGLE_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


@dataclass(frozen=True)
class HashedWords:
    """Words of some consecutive rows: row ``first_row + i`` has the hashes ``bounds[i]`` to ``bounds[i + 1]``."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray


class _Powers:
    """Powers of a base and of its inverse, as many as were needed so far."""

    def __init__(self, base: int) -> None:
        self.factors = np.uint64(base), np.uint64(pow(base, -1, 1 << 64))
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(n - 1, f)]) for f in self.factors)
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(BASE), _Powers(SHINGLE_BASE)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def _sections(values: np.ndarray, powers: _Powers, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each section of ``values``, wherever it lies."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; one hash of all words if there are fewer, none if there are no words."""
    if not len(words):
        return words
    starts = np.arange(max(1, len(words) - size + 1))
    return _sections(words, _WORD_POWERS, starts, np.minimum(starts + size, len(words)))


def hashed_words(texts: pa.Array, lower_case: bool = False) -> Iterator[HashedWords]:
    """Hash the words (runs other than ASCII white space) of every text, chunk by chunk; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        part, rows = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        if lower_case:
            part = LOWER[part]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~SPACE[part]
        begins, cut = inside[1:] & ~inside[:-1], np.zeros(len(part) + 1, bool)
        cut[rows] = True
        starts = np.flatnonzero(begins | (cut & inside[1:]))
        ends = np.flatnonzero((inside[:-1] & ~inside[1:]) | (cut & inside[:-1]))
        yield HashedWords(first, _sections(BYTE_VALUES[part], _BYTE_POWERS, starts, ends),
                          np.searchsorted(starts, rows))
        first = last
