import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from stockloom.llm import packing, queries
from tests.llm.corpus import EDGE_DOCUMENTS, create_documents_df, reference_token_ids
from tests.support import read_table


@pytest.mark.parametrize("capacity", [1, 2, 7, 64, 100])
def test_best_fit_picks_fullest_bin_with_enough_space(capacity):
    lengths = sorted(
        random.Random(capacity).choices(range(1, capacity + 1), k=400), reverse=True
    )
    free_space = []
    for length, bin_index, offset in zip(lengths, *packing.best_fit(lengths, capacity)):
        best_fit_space = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if bin_index == len(free_space):
            free_space.append(capacity)
        assert free_space[bin_index] == best_fit_space == capacity - offset
        free_space[bin_index] -= length


def test_splits_only_oversized_documents_and_packs_each_token_once(
    odd_documents, tokenizer
):
    capacity, actual = 64, Counter()
    sequences = packing.pack(
        odd_documents, capacity, pad_id=3, group_bytes=50_000
    ).collect()
    for sequence in sequences:
        tokens = np.frombuffer(sequence.tokens, "<u4").tolist()
        used = 0
        for piece in sequence.pieces:
            assert piece.offset == used
            used += piece.length
            actual[
                piece.doc_id,
                piece.start,
                piece.doc_tokens,
                tuple(tokens[piece.offset : used]),
            ] += 1
        assert sequence.n_tokens == used and tokens[used:] == [3] * (capacity - used)

    documents = [
        (doc_id, [*reference_token_ids(tokenizer, text), 1])
        for doc_id, text in EDGE_DOCUMENTS
    ]
    assert actual == Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + capacity]))
        for doc_id, ids in documents
        for start in range(0, len(ids), capacity)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_duplicate_rows_are_distributed_across_groups(spark):
    sequences = packing.pack(
        create_documents_df(spark, [(1, "same")] * 600), group_bytes=20_000
    ).collect()
    assert sum(len(sequence.pieces) for sequence in sequences) == 600
    assert max(len(sequence.pieces) for sequence in sequences) < 250


def test_empty_input_returns_no_sequences(no_documents):
    assert packing.pack(no_documents).collect() == []


def test_packed_corpus_has_under_one_percent_padding(spark, generated_dir, tokenizer):
    documents = read_table(generated_dir, "documents")
    ids = {
        doc["doc_id"]: np.array(
            [*reference_token_ids(tokenizer, doc["text"]), 1], "<u4"
        )
        for doc in documents
    }
    sequence_lengths = defaultdict(int)
    for piece in (
        queries.packed_pieces(spark, generated_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 2048
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )
