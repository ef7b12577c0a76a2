"""Vectorized 64-bit hashing of words, n-grams and byte strings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# Odd multipliers taken from the SplitMix64 generator.
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = left * _SPREAD
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX
    mixed ^= right
    mixed *= _SPREAD
    return mixed


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """Hash every n-gram of ``length`` items, given the hashes of all n-grams of ``covered`` items."""
    while covered < length:
        step = min(covered, length - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def substring_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, in offset order."""
    if min(length, len(data)) < 8:
        return ngram_hashes(np.frombuffer(data, np.uint8).astype(np.uint64), length)
    return ngram_hashes(
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy(), length, covered=8
    )
