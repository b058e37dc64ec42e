"""Words and word shingles of whole texts, as numpy arrays inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words remembered per task before the memory of them starts afresh.
REMEMBERED_WORDS = 400_000

_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_SHIFT = np.uint64(33)


def words_of(text: str | None, lower: bool = True) -> list[bytes]:
    """Runs of bytes other than space and U+0009 to U+000D; ``lower`` folds A-Z only."""
    if not text:
        return []
    raw = text.encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of MurmurHash3)."""
    for factor in _MIX:
        x = (x ^ (x >> _SHIFT)) * factor
    return x ^ (x >> _SHIFT)


class WordHashes(dict):
    """64-bit hash of each word, worked out once per task."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: str | None, width: int) -> np.ndarray:
        """Sorted distinct hashes of the text's ``width``-word shingles.

        A text with fewer words counts as one shingle, one without words has none.
        """
        words = words_of(text)
        if not words:
            return np.empty(0, np.uint64)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        span = min(width, len(hashes))
        rolled = np.full(len(hashes) - span + 1, span, np.uint64)
        for i in range(span):
            rolled = mix(rolled + hashes[i:len(hashes) - span + 1 + i])
        return np.unique(rolled)
