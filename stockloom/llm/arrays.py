"""Flat array representations of text and list batches, for vectorized rather than word-by-word processing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Lists(NamedTuple):
    """A ragged array of numbers, stored contiguously. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sizes(cls, sizes: Sequence[int] | np.ndarray, values: np.ndarray) -> "Lists":
        return cls(prefix_sums(sizes), values)

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Lists":
        return cls.of_sizes(
            pc.list_value_length(lists).fill_null(0).to_numpy(),
            pc.list_flatten(lists).to_numpy(),
        )

    @classmethod
    def from_binary(cls, blobs: pa.Array | pa.ChunkedArray, dtype: str) -> "Lists":
        sizes = pc.binary_length(blobs).to_numpy() // np.dtype(dtype).itemsize
        return cls.of_sizes(sizes, np.frombuffer(b"".join(blobs.to_pylist()), dtype))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Lists":
        """Return a zero-copy byte view of a string or binary array, which must not contain nulls."""
        blobs = texts.cast(pa.binary())
        _, offset_buffer, data = blobs.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int32, len(blobs) + 1, 4 * blobs.offset
        ).astype(np.int64)
        return cls(
            offsets - offsets[0],
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def each(self) -> Iterator[np.ndarray]:
        """Iterate over the lists as array views."""
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.sizes)

    def where(self, mask: np.ndarray) -> "Lists":
        return Lists(
            self.offsets - np.searchsorted(np.flatnonzero(~mask), self.offsets),
            self.values[mask],
        )

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per list, given one weight per value."""
        return np.diff(prefix_sums(weights)[self.offsets])

    def expand(self, lookup: "Lists") -> "Lists":
        """Replace each value ``v`` with all elements of list ``v`` in ``lookup``."""
        gathered = lookup.to_arrow().take(pa.array(self.values))
        return Lists(
            gathered.offsets.to_numpy()[self.offsets].astype(np.int64),
            gathered.values.to_numpy(),
        )

    def ending_with(self, value: int) -> "Lists":
        return Lists(
            self.offsets + np.arange(len(self.offsets)),
            np.insert(self.values, self.offsets[1:], value),
        )

    def matrix(self, width: int, dtype: type = np.float64) -> np.ndarray:
        """Return a zero-padded matrix with one row per list."""
        padded = np.zeros((len(self.sizes), width), dtype)
        padded[np.arange(width) < self.sizes[:, None]] = self.values
        return padded

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self, dtype: str) -> pa.BinaryArray:
        offsets = pa.array(self.offsets * np.dtype(dtype).itemsize, pa.int32())
        data = pa.py_buffer(np.ascontiguousarray(self.values, dtype))
        return pa.Array.from_buffers(
            pa.binary(), len(offsets) - 1, [None, offsets.buffers()[1], data]
        )


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts. ``codes`` holds one list of indices into ``distinct`` per text."""

    codes: Lists
    distinct: pa.Array

    def rewritten(self, replacements: pa.Array) -> "Words":
        """Replace each distinct word with the words of its replacement text."""
        replacement_words = split_words(replacements)
        return Words(
            self.codes.expand(replacement_words.codes), replacement_words.distinct
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = (flat if is_word.all() else flat.filter(is_word)).dictionary_encode()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return Words(Lists(offsets, encoded.indices.to_numpy()), encoded.dictionary)


def merge_vocabularies(parts: Iterable[Words]) -> tuple[list[Lists], pa.Array]:
    """Remap each part's codes to one shared vocabulary. Splitting texts part by part uses far less memory."""
    codes, vocabularies = zip(*parts)
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    mappings = Lists.of_sizes(
        [len(words) for words in vocabularies], encoded.indices.to_numpy()
    ).each()
    return [
        Lists(part.offsets, mapping[part.values])
        for part, mapping in zip(codes, mappings)
    ], encoded.dictionary


def byte_slices(values: pa.Array, max_bytes: int) -> list[slice]:
    """Partition a string or binary array into even slices of up to about ``max_bytes``, never splitting a value."""
    offsets = prefix_sums(pc.binary_length(values).fill_null(0).to_numpy() + 1)
    split_points = np.searchsorted(
        offsets, np.linspace(0, offsets[-1], offsets[-1] // max_bytes + 2)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise(split_points.tolist())
        if stop > start
    ]


def bounded_batches(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield size-bounded batch slices, then release unused Arrow memory, since workers are reused across tasks."""
    yield from (
        batch[rows]
        for batch in batches
        for rows in byte_slices(batch[column], max_bytes)
    )
    pa.default_memory_pool().release_unused()


def release_memory() -> None:
    """Release memory freed by Arrow, NumPy and the tokenizers to the OS, since workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def prefix_sums(values: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:], dtype=np.int64)
    return totals


def text_hashes(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, texts.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(texts),
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position. Windows near the end are truncated."""
    combined = hashes.copy()
    for shift in range(1, width):
        combined[:-shift] *= WINDOW_MULTIPLIER
        combined[:-shift] += hashes[shift:]
    return combined


def window_start_mask(lists: Lists, width: int) -> np.ndarray:
    """Return a mask of the positions that start a full window of ``width`` values within their list."""
    mask = np.ones(len(lists.values), bool)
    for shift in range(1, width):
        mask[lists.offsets[1:][lists.sizes >= shift] - shift] = False
    return mask


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that start a run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask
