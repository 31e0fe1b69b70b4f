"""Word shingles of whole texts as sets of 64-bit hashes."""

from __future__ import annotations

import re

import numpy as np
from xxhash import xxh64_intdigest

WORD = re.compile(rb"[^\x20\x09-\x0d]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of `size` consecutive units, in order of its start."""
    count = len(units) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = units[:count].copy()
    for n in range(1, size):
        total *= _STEP
        total += units[n:n + count]
    return mixed(total)


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of `size`-word shingles, A-Z lower-cased.

    A text with fewer words has its whole word sequence as the only shingle; a
    null text or one without words has none.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    units = word_hashes(words)
    return np.unique(window_hashes(units, min(size, len(units))))


def overlap(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sorted sets."""
    if not len(a) or not len(b):
        return 0, len(a) + len(b)
    at = np.searchsorted(a, b)
    common = int(np.count_nonzero(a[np.minimum(at, len(a) - 1)] == b))
    return common, len(a) + len(b) - common
