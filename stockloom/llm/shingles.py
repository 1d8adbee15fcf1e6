"""Word shingle sets and prefix filtering for Jaccard similarity joins.

With shingles sorted by ascending global frequency, two sets that meet a Jaccard threshold must share one of their
first few shingles, their *prefix* (Chaudhuri et al., 2006). Most documents have only unique shingles in their prefix,
so they can safely be pruned from the candidates.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from stockloom.llm.arrays import (
    Lists,
    split_words,
    run_start_mask,
    window_start_mask,
    text_hashes,
    window_hashes,
)
from stockloom.llm.steps import group_count, select_id_and_text
from stockloom.llm.tallies import (
    MAX_FAN_OUT,
    PARTIAL_COUNT_SCHEMA,
    Exchange,
    totals_in_order,
)
from stockloom.session import shuffle_partitions

BLOCK_BYTES = 6 << 20

PROFILE_SCHEMA = "doc_id long, text_hash long, n_shingles long, digest binary, anchor long, prefix array<long>, shingles binary"


class _Block(NamedTuple):
    """Shingle sets for a block of documents, with each distinct shingle and the count of distinct sets containing it."""

    sets: Lists
    digests: list[bytes]
    shingles: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, documents: pa.Table, width: int) -> "_Block":
        sets = shingle_sets(documents["text"].combine_chunks(), width)
        digests = [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets.each()]
        sorted_hashes = np.sort(
            np.concatenate(list(dict(zip(digests, sets.each())).values()))
        )
        starts = np.flatnonzero(run_start_mask(sorted_hashes))
        return cls(
            sets,
            digests,
            sorted_hashes[starts],
            np.diff(starts, append=len(sorted_hashes)).astype(np.int32),
        )


def shingle_sets(texts: pa.Array, width: int) -> Lists:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    word_ids, vocabulary = split_words(pc.ascii_lower(texts))
    words = Lists(word_ids.offsets, text_hashes(vocabulary)[word_ids.values])
    hashes = window_hashes(words.values, width)
    is_shingle = window_start_mask(words, width)
    is_short = (words.sizes > 0) & (words.sizes < width)
    for start, size in zip(words.offsets[:-1][is_short], words.sizes[is_short]):
        hashes[start], is_shingle[start] = (
            window_hashes(words.values[start : start + size], size)[0],
            True,
        )

    shingles = Lists(words.offsets, hashes).where(is_shingle)
    for doc_shingles in shingles.each():
        doc_shingles.sort()
    is_first_occurrence = run_start_mask(shingles.values)
    is_first_occurrence[shingles.offsets[:-1][shingles.sizes > 0]] = True
    return shingles.where(is_first_occurrence)


def build_shingle_profiles(
    documents: DataFrame,
    width: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles`` and the shingle set's ``digest`` for each row.

    Rows that may match a different set also get their ``shingles``, the shared shingles in their ``prefix``, and an
    ``anchor`` that their near-duplicates are likely to share. Counts are pre-aggregated per block of documents, so
    even a shingle that occurs in every document is shuffled only once per block.
    """
    n_partitions = shuffle_partitions(documents.sparkSession)
    n_blocks = max(n_partitions, group_count(documents, block_bytes))
    exchange = Exchange.among(n_blocks, fan_out)

    def count_shingles(block: pa.Table) -> pa.Table:
        _, _, shingles, counts = _Block.of(block, width)
        return exchange.tally(block["block"][0].as_py(), shingles, counts)

    def build_block_profiles(block: pa.Table, totals: pa.Table) -> pa.Table:
        sets, digests, shingles, _ = _Block.of(block, width)
        global_counts = totals_in_order(totals)
        is_shared = global_counts > 1
        shared_indices = (
            pc.index_in(sets.values, pa.array(shingles[is_shared]))
            .fill_null(-1)
            .to_numpy()
        )
        frequencies = Lists(
            sets.offsets, np.append(global_counts[is_shared], 1)[shared_indices]
        )
        prefix_sizes = (
            sets.sizes
            + 1
            + (-sets.sizes * threshold.numerator) // threshold.denominator
        )
        unshared_counts = sets.totals(shared_indices < 0)
        candidates = [
            (
                _build_candidate(hashes, counts, n_unshared, size)
                if n_unshared < size <= len(hashes)
                else (None, None, None)
            )
            for hashes, counts, n_unshared, size in zip(
                sets.each(), frequencies.each(), unshared_counts, prefix_sizes
            )
        ]
        anchors, prefixes, packed_shingles = zip(*candidates)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "n_shingles": sets.sizes.astype(np.int64),
                "digest": digests,
                "anchor": pa.array(anchors, pa.int64()),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "shingles": pa.array(packed_shingles, pa.binary()),
            }
        )

    hashed = select_id_and_text(documents).withColumn("text_hash", xxhash64("text"))
    with_block = hashed.withColumn(
        "block", pmod(xxhash64("doc_id", "text_hash"), lit(n_blocks))
    )
    by_block = with_block.repartition(n_partitions, "block").groupBy("block")
    totals = exchange.answers(
        by_block.applyInArrow(count_shingles, PARTIAL_COUNT_SCHEMA)
    )
    return by_block.cogroup(totals.groupBy("block")).applyInArrow(
        build_block_profiles, PROFILE_SCHEMA
    )


def _build_candidate(
    shingles: np.ndarray, frequencies: np.ndarray, n_unshared: int, prefix_size: int
) -> tuple:
    """Return a candidate's anchor, shared prefix shingles and serialised shingle set.

    The anchor is the minimum hash among shingles of near-median frequency, which avoids both edits and boilerplate.
    """
    frequency_order = np.argsort(frequencies, kind="stable")
    median_frequency = int(frequencies[frequency_order[len(shingles) // 2]])
    anchor_index = np.argmax(
        (frequencies > median_frequency // 2) & (frequencies <= 2 * median_frequency)
    )
    signed_hashes = shingles.view(np.int64)
    return (
        int(signed_hashes[anchor_index]),
        signed_hashes[frequency_order[n_unshared:prefix_size]],
        shingles.tobytes(),
    )
