"""Compute 64-bit hashes of word shingles (n-grams)."""

import numpy as np
from xxhash import xxh3_64_intdigest

from stormledger.workspace import register_pickle_by_value

SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

register_pickle_by_value(__name__)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ values >> np.uint64(30)) * _MULTIPLIERS[0]
    values = (values ^ values >> np.uint64(27)) * _MULTIPLIERS[1]
    return values ^ values >> np.uint64(31)


def shingle_hashes(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash each shingle of ``width`` words after lowercasing and splitting on ASCII whitespace.

    Text with fewer than ``width`` words, including empty text, produces a single shingle.
    """
    words = text.lower().encode().split()
    words += [b""] * (width - len(words))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    combined = word_hashes[: len(words) - width + 1]
    for offset in range(1, width):
        combined = (
            combined * GOLDEN_GAMMA + word_hashes[offset : offset + len(combined)]
        )
    return mix64(combined)
