"""Word shingles as 64-bit numbers, and their minimum hashes."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class WordHashes:
    """64-bit hashes of words."""

    @staticmethod
    def of(words: pa.StringArray) -> np.ndarray:
        """The words' hashes, in order; each distinct word is hashed once."""
        found = words.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False)
        hashes = [int.from_bytes(blake2b(word.encode(), digest_size=8).digest(), "little") for word in distinct]
        return np.array(hashes, np.uint64)[found.indices.to_numpy()]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64."""
    values = (values ^ (values >> np.uint64(32))) * _MIX[0]
    values = (values ^ (values >> np.uint64(29))) * _MIX[1]
    return values ^ (values >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word between white space, in order; A-Z count as a-z.

    Each byte of a word is multiplied by a number drawn for its place, and the products are
    summed for all words at once.
    """
    said = np.frombuffer((text or "").encode().lower(), np.uint8)
    in_word = (said != 0x20) & ((said < 0x09) | (said > 0x0D))
    ends = np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)
    lengths = ends[:, 1] - ends[:, 0]
    if not len(lengths):
        return np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    drawn = mixed(np.arange(1, lengths.max() + 1, dtype=np.uint64))
    return np.add.reduceat((said[in_word].astype(np.uint64) + np.uint64(1)) * drawn[place], first)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words.

    A text with fewer words is one run whole; one without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = mixed(runs) + words[i:i + len(runs)]
    return np.unique(mixed(runs))


class MinHash:
    """Minima of a shingle set under many universal hashes a * x + b modulo 2 ** 64."""

    def __init__(self, functions: int, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.a = draw.integers(0, 1 << 63, (functions, 1), np.uint64) * np.uint64(2) + np.uint64(1)
        self.b = draw.integers(0, 1 << 63, (functions, 1), np.uint64)

    def minima(self, shingles: np.ndarray, step: int = 1024) -> np.ndarray:
        """One minimum per function, taken ``step`` shingles at a time to bound memory."""
        least = np.full(len(self.a), np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(shingles), step):
            np.minimum(least, (self.a * shingles[i:i + step] + self.b).min(axis=1), out=least)
        return least
