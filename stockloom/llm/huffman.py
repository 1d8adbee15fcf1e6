"""Canonical, length-limited Huffman codes over token ids."""

from functools import cached_property

import numpy as np

from stockloom.llm.arrays import Lists, prefix_sums, run_start_mask

# Bounds the decoding table, which has one entry per bit pattern of the maximum code length.
LONGEST_SUPPORTED_CODE = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each id's optimal code length, at most ``max_bits``, using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_bits <= LONGEST_SUPPORTED_CODE or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded with a limit of {max_bits} bits."
        )

    leaves = counts[used_ids]
    packages = counts[:0]
    leaf_flags = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_flags.append(order < len(leaves))
        packages = weights[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_flags):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[used_ids[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code with the given code lengths, ordered by length and then by id.

    Each list of ids is encoded as a separate bit string, padded to a byte boundary. A checkpoint is the bit offset of
    a block of ``block_ids`` ids within that string, which allows each block to be decoded independently.
    """

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self._lengths = lengths
        self._block_ids = block_ids
        self._width = max(1, int(lengths.max(initial=0)))
        self._ranked = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        self._spans = 1 << (self._width - lengths[self._ranked].astype(np.int64))
        self._leading_codes = np.zeros(len(lengths), np.uint64)
        self._leading_codes[self._ranked] = prefix_sums(self._spans)[:-1].astype(
            np.uint64
        ) << (64 - self._width)

    def encode(self, ids: Lists) -> tuple[Lists, Lists]:
        """Return the encoded bytes and checkpoints for each list of ids."""
        bit_offsets = prefix_sums(self._lengths[ids.values])
        list_starts = bit_offsets[ids.offsets]
        byte_offsets = prefix_sums((np.diff(list_starts) + 7) // 8)
        block_offsets, list_indices, block_starts = self._blocks(ids.sizes)
        checkpoints = Lists(
            block_offsets,
            bit_offsets[ids.offsets[list_indices] + block_starts]
            - list_starts[list_indices],
        )

        # A code spans at most two consecutive 32-bit words, so align it within a 64-bit word pair.
        bit_offsets = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - list_starts)[:-1], ids.sizes
        )
        aligned_codes = self._leading_codes[ids.values] >> (bit_offsets & 31).view(
            np.uint64
        )
        word_indices = bit_offsets >> 5
        run_starts = np.flatnonzero(run_start_mask(word_indices))
        word_pairs = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        word_pairs[word_indices[run_starts]] = np.bitwise_or.reduceat(
            aligned_codes, run_starts
        )
        words = word_pairs >> 32
        words[1:] |= word_pairs[:-1] & 0xFFFFFFFF
        return (
            Lists(byte_offsets, words.astype(">u4").view(np.uint8)[: byte_offsets[-1]]),
            checkpoints,
        )

    def decode(self, payloads: Lists, checkpoints: Lists, sizes: np.ndarray) -> Lists:
        """Decode ``sizes[i]`` ids from payload ``i``, vectorized across all blocks with one table lookup per id."""
        padded = np.append(
            payloads.values, np.zeros(8 - len(payloads.values) % 4, np.uint8)
        )
        words = padded.view(">u4").astype(np.uint64)
        word_pairs = words[:-1] << 32 | words[1:]
        _, list_indices, block_starts = self._blocks(sizes)
        block_sizes = np.minimum(sizes[list_indices] - block_starts, self._block_ids)

        bit_offsets = 8 * payloads.offsets[list_indices] + checkpoints.values
        entries = np.empty((block_sizes.max(initial=0), len(bit_offsets)), np.int32)
        for step_entries in entries:
            lookahead = word_pairs.take(bit_offsets >> 5, mode="clip") << (
                bit_offsets & 31
            ).view(np.uint64)
            self._table.take(
                (lookahead >> (64 - self._width)).view(np.int64),
                mode="clip",
                out=step_entries,
            )
            bit_offsets += step_entries & 31
        return Lists.of_sizes(
            sizes, entries.T[np.arange(len(entries)) < block_sizes[:, None]] >> 5
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each lookahead bit pattern to ``id * 32 + code length`` for its leading code."""
        return np.repeat(
            (self._ranked << 5 | self._lengths[self._ranked]).astype(np.int32),
            self._spans,
        )

    def _blocks(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each list's block offset, and each block's list index and start position within that list."""
        offsets = prefix_sums(-(-sizes // self._block_ids))
        list_indices = np.repeat(np.arange(len(sizes)), np.diff(offsets))
        return (
            offsets,
            list_indices,
            (np.arange(len(list_indices)) - offsets[list_indices]) * self._block_ids,
        )
