"""A compressed set of offsets supporting rank and select, based on Roaring bitmaps (Lemire et al., 2016).

Offsets are grouped by their high bits, and each group stores its low 16 bits in the smallest of three container
types. Arrays suit sparse line boundaries, bitmaps suit word boundaries, and runs suit character boundaries.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from stockloom.llm.arrays import prefix_sums

CONTAINER_BITS = 16
CONTAINER_SPAN = 1 << CONTAINER_BITS


class ArrayContainer(NamedTuple):
    members: np.ndarray

    @classmethod
    def of(cls, is_member: np.ndarray) -> "ArrayContainer":
        return cls(np.flatnonzero(is_member).astype(np.uint16))

    def rank(self, low_bits: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, low_bits)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks].astype(np.int64)


class BitmapContainer(NamedTuple):
    words: np.ndarray

    @classmethod
    def of(cls, is_member: np.ndarray) -> "BitmapContainer":
        return cls(
            np.packbits(
                np.pad(is_member, (0, CONTAINER_SPAN - len(is_member))),
                bitorder="little",
            ).view("<u8")
        )

    def rank(self, low_bits: np.ndarray) -> np.ndarray:
        word_idx, bit_idx = np.divmod(low_bits, 64)
        masked_words = self.words[word_idx] & (
            (np.uint64(1) << bit_idx.astype(np.uint64)) - np.uint64(1)
        )
        return prefix_sums(np.bitwise_count(self.words))[word_idx] + np.bitwise_count(
            masked_words
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_idx, local_ranks = _locate_ranks(
            prefix_sums(np.bitwise_count(self.words)), ranks
        )
        bits = np.unpackbits(
            self.words[word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        return word_idx * 64 + np.argmax(
            bits.cumsum(axis=1, dtype=np.uint8) > local_ranks[:, None], axis=1
        )


class RunContainer(NamedTuple):
    firsts: np.ndarray
    lasts: np.ndarray

    @classmethod
    def of(cls, is_member: np.ndarray) -> "RunContainer":
        edges = np.flatnonzero(np.diff(is_member, prepend=False, append=False))
        return cls(edges[::2].astype(np.uint16), (edges[1::2] - 1).astype(np.uint16))

    def rank(self, low_bits: np.ndarray) -> np.ndarray:
        run_idx = np.searchsorted(self.lasts, low_bits)
        return self._before()[run_idx] + np.maximum(
            low_bits - np.append(self.firsts, CONTAINER_SPAN)[run_idx], 0
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run_idx, local_ranks = _locate_ranks(self._before(), ranks)
        return self.firsts[run_idx] + local_ranks

    def _before(self) -> np.ndarray:
        return prefix_sums(self.lasts.astype(np.int64) - self.firsts + 1)


Container = ArrayContainer | BitmapContainer | RunContainer


class BoundarySet(NamedTuple):
    """Non-empty containers, with their high bits in ``keys`` and prefix sums of their cardinalities in ``before``."""

    keys: np.ndarray
    containers: list[Container]
    before: np.ndarray

    @classmethod
    def of(cls, is_member: np.ndarray) -> "BoundarySet":
        """Build the set of offsets at which ``is_member`` is true."""
        keys, containers, cardinalities = [], [], []
        for start in range(0, len(is_member), CONTAINER_SPAN):
            chunk = is_member[start : start + CONTAINER_SPAN]
            if count := np.count_nonzero(chunk):
                n_runs = count - np.count_nonzero(chunk[1:] & chunk[:-1])
                byte_sizes = {
                    ArrayContainer: 2 * count,
                    BitmapContainer: CONTAINER_SPAN // 8,
                    RunContainer: 4 * n_runs,
                }
                keys.append(start >> CONTAINER_BITS)
                containers.append(min(byte_sizes, key=byte_sizes.get).of(chunk))
                cardinalities.append(count)
        return cls(np.array(keys, np.int64), containers, prefix_sums(cardinalities))

    def rank(self, offsets: np.ndarray) -> np.ndarray:
        """Return the number of members strictly less than each offset."""
        high_bits, low_bits = np.divmod(offsets, CONTAINER_SPAN)
        container_indices = np.searchsorted(self.keys, high_bits)
        ranks = self.before[container_indices]
        for container_idx, positions in _group_positions(container_indices):
            if container_idx < len(self.keys):
                matched = positions[high_bits[positions] == self.keys[container_idx]]
                ranks[matched] += self.containers[container_idx].rank(low_bits[matched])
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        if len(ranks) and not 0 <= ranks.min() <= ranks.max() < self.before[-1]:
            raise IndexError(f"The set has only {self.before[-1]} members.")
        container_indices, local_ranks = _locate_ranks(self.before, ranks)
        members = self.keys[container_indices] << CONTAINER_BITS
        for container_idx, positions in _group_positions(container_indices):
            members[positions] += self.containers[container_idx].select(
                local_ranks[positions]
            )
        return members


def _locate_ranks(
    cumulative_sizes: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each rank's segment index and its local rank within that segment, given cumulative segment sizes."""
    segment_indices = np.searchsorted(cumulative_sizes, ranks, side="right") - 1
    return segment_indices, ranks - cumulative_sizes[segment_indices]


def _group_positions(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with the positions at which it occurs."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return zip(
        distinct.tolist(),
        (order[start:stop] for start, stop in pairwise([*starts, len(order)])),
    )
