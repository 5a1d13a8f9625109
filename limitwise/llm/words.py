"""Words, shingles and minhash signatures of one text.

Words are runs of characters other than the six ASCII white-space ones;
only A-Z is lower-cased, so the rules are the same in every language.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SLICE = 4096


def lower_words(text: str | None) -> list[bytes]:
    """Words in UTF-8. Bytes are split and lower-cased by the ASCII rules, whatever the locale."""
    return (text or "").encode("utf-8", "replace").lower().split()


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's `width`-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = lower_words(text)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(hashes))
    if not width:
        return hashes
    rolled = np.full(len(hashes) - width + 1, width, np.uint64)
    for offset in range(width):
        rolled = (rolled ^ hashes[offset : offset + len(rolled)]) * _SPREAD
        rolled ^= rolled >> np.uint64(29)
    return np.unique(rolled * _MIX)


def min_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Smallest product with each odd multiplier, in slices so that long texts need little memory."""
    lowest = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), _SLICE):
        part = shingles[None, start : start + _SLICE] * multipliers[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return lowest


def similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether 100 * |intersection| >= percent * |union| for two sorted distinct sets."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= percent * (len(left) + len(right) - both)
