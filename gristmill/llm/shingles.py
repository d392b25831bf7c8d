"""Sets of hashed word shingles, computed for whole Arrow batches."""

from __future__ import annotations

import numpy as np
import xxhash

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly over the whole range; equal values stay equal."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per word; words end at ASCII white space, and A to Z count as lower case."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` words, in order."""
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for at in range(size):
        runs = runs * _STEP + words[at:at + len(runs)]
    return mixed(runs)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, ascending; a shorter text is one shingle."""
    words = word_hashes(text)
    return np.unique(run_hashes(words, min(size, len(words)))) if len(words) else words
