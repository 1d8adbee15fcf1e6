"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and their LSH band keys.

Each round hashes every element of a set into one bin, and a bin keeps the minimum value from the earliest round that
fills it. After as many rounds as there are bins, each further round assigns all elements to one fixed bin, so no bin
stays empty. Two sets match in a bin with probability equal to their Jaccard similarity, and the fraction of matching
bins obeys Chernoff bounds. A set of n elements needs about n + t log t hashes for t bins, versus n * t for MinHash.
"""

import math

import numpy as np

from stockloom.llm.arrays import WINDOW_MULTIPLIER, Lists

EMPTY = np.uint64(2**64 - 1)

# Number of low bits of a bin's value that hold the hash. The high bits hold the round number.
VALUE_BITS = 44

# The multipliers of the SplitMix64 finalizer.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sketch(sets: Lists, bins: int) -> np.ndarray:
    """Return one row of ``bins`` values per set of 64-bit elements. An empty set yields a row of ``EMPTY``."""
    sketches = np.full((len(sets.sizes), bins), EMPTY)
    elements = sets.values
    row_indices = sets.owners().astype(np.int64)
    next_round = 0
    while len(elements):
        # A later round never overwrites an earlier one, so rounds can be batched.
        rounds = np.arange(
            next_round, min(next_round + next_round // 2 + 1, 2 * bins), dtype=np.uint64
        )[:, None]
        bin_indices, values = assign_bins(elements, rounds, bins)
        np.minimum.at(
            sketches.ravel(), (row_indices * bins + bin_indices).ravel(), values.ravel()
        )
        has_empty_bin = (sketches.max(axis=1) == EMPTY)[row_indices]
        elements = elements[has_empty_bin]
        row_indices = row_indices[has_empty_bin]
        next_round = next_round + len(rounds)
    return sketches


def assign_bins(
    elements: np.ndarray, rounds: np.ndarray, bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and value of each element in each round."""
    hashes = _mix_hashes(elements + (rounds + np.uint64(1)) * WINDOW_MULTIPLIER)
    hashed_bins = (hashes >> VALUE_BITS) * np.uint64(bins) >> (64 - VALUE_BITS)
    bin_indices = np.where(rounds < bins, hashed_bins, rounds % np.uint64(bins))
    return bin_indices.view(np.int64), rounds << VALUE_BITS | hashes & np.uint64(
        2**VALUE_BITS - 1
    )


def band_keys(sketches: np.ndarray, bins_per_band: int) -> np.ndarray:
    """Hash each band of ``bins_per_band`` bins to a key. Keys match when the same band has the same values."""
    bands = sketches.reshape(len(sketches), -1, bins_per_band)
    keys = np.arange(bands.shape[1], dtype=np.uint64) * WINDOW_MULTIPLIER
    for bin_index in range(bins_per_band):
        keys = _mix_hashes(keys + bands[:, :, bin_index])
    return keys.view(np.int64)


def bands_needed(
    similarity: float, bins_per_band: int, false_negative_rate: float
) -> int:
    """Return the fewest bands that miss a pair of this similarity at no more than about ``false_negative_rate``."""
    return (
        1
        if similarity == 1
        else math.ceil(
            math.log(false_negative_rate) / math.log1p(-(similarity**bins_per_band))
        )
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> 30) * _MIX_MULTIPLIERS[0]
    hashes = (hashes ^ hashes >> 27) * _MIX_MULTIPLIERS[1]
    return hashes ^ hashes >> 31
