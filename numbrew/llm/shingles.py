"""Hashes of words and word shingles, as NumPy arrays.

Words are runs of bytes other than U+0020 and U+0009 to U+000D, with A-Z
lower-cased; a shingle is a run of ``n`` words.
"""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)
_SHIFT = np.uint64(29)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of the text, in order."""
    words = (text or "").encode().lower().split()  # of bytes, these are ASCII operations
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), dtype=np.uint64)


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words, in order; of fewer words, one for the whole sequence."""
    if not len(words):
        return words
    n = min(n, len(words))
    out = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        out = (out ^ words[i : len(words) - n + 1 + i]) * _ODD[i % 4]
        out ^= out >> _SHIFT
    return out
