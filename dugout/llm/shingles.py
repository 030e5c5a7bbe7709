"""Hashed word shingles of whole texts, for code that runs in Python workers."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE = 5
CACHED_WORDS = 200_000
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                     0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


class WordHashes(dict):
    """64-bit hash of each lower-cased word, kept once computed."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of_text(self, text: str) -> np.ndarray:
        if len(self) > CACHED_WORDS:
            self.clear()
        words = text.lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


WORDS = WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xE7037ED1A0B428DB)
    return values ^ values >> np.uint64(29)


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one shingle, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total += mix(words[k:k + len(total)]) * _FACTORS[k % len(_FACTORS)] * np.uint64(2 * (k // 5) + 1)
    return mix(total)
