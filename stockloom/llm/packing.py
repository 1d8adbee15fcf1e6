"""Packing documents into training sequences by best-fit decreasing (Ding et al., 2024)."""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, inline, lit, pmod, substr, xxhash64

from stockloom.llm.arrays import Lists, prefix_sums
from stockloom.llm.steps import group_count, select_id_and_text
from stockloom.llm.tokens import (
    END_ID,
    WordTokenizer,
    id_dtype,
    broadcast_tokenizer,
    vocabulary,
)

SEQUENCE_TOKENS = 2048
PAD_ID = 0

# Target bytes of text per packing group. This gives thousands of chunks, enough to fill nearly every sequence.
GROUP_BYTES = 12 << 20

PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, tokens binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in PIECE_FIELDS)}>>"
)


def pack(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eos_id: int = END_ID,
    pad_id: int = PAD_ID,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``n_tokens``, ``tokens`` and chunk metadata in ``pieces``.

    ``tokens`` holds ``capacity`` little-endian 32-bit token ids, right-padded. Each document is tokenized and ends with
    ``eos_id``. Only documents longer than a sequence are split, into full-length chunks and a remainder. Chunks are
    hash-partitioned into groups of bounded size, each packed independently. Sequence ids are unique but have gaps.

    A null or empty text produces just the EOS token. Every row is packed, including duplicates and rows with a null id,
    and other columns are ignored. Chunks of equal length are ordered by document id. Empty input gives empty output.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    dtype = id_dtype(max(eos_id, *vocabulary(tokenizer.value)) + 1)

    def pack_group(key: tuple, chunks: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
        ]
        chunks = chunks.sort_by([("length", "descending"), *tiebreakers])
        bin_ids, offsets = best_fit(chunks["length"].to_pylist(), capacity)
        num_bins = bin_ids.max() + 1
        tokens = np.full((num_bins, capacity), pad_id, "<u4")
        for bin_id, offset, token_ids in zip(
            bin_ids, offsets, Lists.from_binary(chunks["ids"], dtype).each()
        ):
            tokens[bin_id, offset : offset + len(token_ids)] = token_ids
        metadata = chunks.append_column("offset", pa.array(offsets)).select(
            PIECE_FIELDS
        )
        sorted_metadata = (
            metadata.take(np.argsort(bin_ids, kind="stable"))
            .to_struct_array()
            .combine_chunks()
        )
        return pa.table(
            {
                "sequence_id": (key[0].as_py() << 32) + np.arange(num_bins),
                "n_tokens": np.bincount(bin_ids, chunks["length"]).astype(np.int64),
                "tokens": Lists(
                    np.arange(num_bins + 1) * capacity, tokens.ravel()
                ).to_binary("<u4"),
                "pieces": pa.ListArray.from_arrays(
                    prefix_sums(np.bincount(bin_ids)), sorted_metadata
                ),
            }
        )

    group_id = pmod(
        xxhash64("doc_id", "occurrence", "start"),
        lit(group_count(documents, group_bytes)),
    )
    chunks = _pieces(select_id_and_text(documents), tokenizer, capacity, eos_id, dtype)
    return (
        chunks.withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(pack_group, SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per chunk, with its token ``ids`` sliced from the sequence and their checksum.

    ``start`` is the chunk's token offset in its document, ``doc_tokens`` is the document's token count, and ``offset``
    is the chunk's token offset in the sequence.
    """
    chunks = sequences.select("sequence_id", "tokens", inline("pieces"))
    token_ids = substr("tokens", 4 * col("offset") + 1, 4 * col("length"))
    checksum = crc32(token_ids).alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        token_ids.alias("ids"),
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in. Return each item's bin id and offset in that bin."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins = _CapacitySegmentTree(capacity)
    num_bins = 0
    for i, length in enumerate(lengths):
        bin_id, remaining = open_bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[i], offsets[i] = bin_id, capacity - remaining
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bin_ids, offsets


class _CapacitySegmentTree:
    """A segment tree with one leaf per remaining capacity. Each node stores the maximum available in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << (capacity - 1).bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        self._with_room[remaining].append(bin_id)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._with_room[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        largest = remaining if self._with_room[remaining] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            node, largest = node // 2, max(largest, self._largest[node ^ 1])


def _pieces(
    texts: DataFrame, tokenizer: Broadcast, capacity: int, eos_id: int, dtype: str
) -> DataFrame:
    """Tokenize documents into full-length chunks and a remainder. ``occurrence`` distinguishes rows sharing an id."""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(tokenizer.value)
        hash_counts = Counter()

        def next_occurrence_id(row_hash: int) -> int:
            hash_counts[row_hash] += 1
            return row_hash ^ hash_counts[row_hash]

        for batch, encoded in encoder.encode(batches):
            token_ids = encoded.ending_with(eos_id)
            chunk_counts = -(-token_ids.sizes // capacity)
            rows = np.repeat(np.arange(len(batch)), chunk_counts)
            starts = (np.arange(len(rows)) - prefix_sums(chunk_counts)[rows]) * capacity
            chunks = Lists(
                np.append(token_ids.offsets[rows] + starts, token_ids.offsets[-1]),
                token_ids.values,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "occurrence": pc.take(
                        pa.array(
                            map(next_occurrence_id, batch["row_hash"].to_pylist())
                        ),
                        rows,
                    ),
                    "start": starts,
                    "length": chunks.sizes,
                    "doc_tokens": token_ids.sizes[rows],
                    "ids": chunks.to_binary(dtype),
                }
            )

    schema = "doc_id long, occurrence long, start long, length long, doc_tokens long, ids binary"
    return texts.withColumn("row_hash", xxhash64("doc_id", "text")).mapInArrow(
        chunk_partition, schema
    )
