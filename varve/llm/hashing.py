"""Vectorized 64-bit hash functions."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on uint64 in which every output bit depends on every input bit."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` values starting at each position, zero-padding past the end."""
    padded = np.concatenate([values, np.zeros(length - 1, np.uint64)])
    hashes = np.zeros(len(values), np.uint64)
    for offset in range(length):
        hashes = mix64(hashes + padded[offset : offset + len(values)])
    return hashes
