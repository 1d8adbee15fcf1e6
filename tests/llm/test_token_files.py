import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stockloom.llm import queries
from stockloom.llm.arrays import Lists
from stockloom.llm.huffman import HuffmanCode, code_lengths
from stockloom.llm.token_files import read_tokens, write_tokens
from tests.llm.corpus import EDGE_DOCUMENTS, create_documents_df, reference_token_ids
from tests.support import read_table


@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 3, 5, 8], [1, 10, 100, 1000, 10000, 100000], [4] * 6, [7, 1]]
)
@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(candidate, counts)
        for candidate in candidates
        if sum(0.5**bits for bits in candidate) <= 1
    )
    lengths = code_lengths(np.array(counts), max_bits)
    assert (
        lengths.max() <= max_bits
        and (0.5**lengths).sum() == 1
        and np.dot(lengths, counts) == min_cost
    )


def test_code_lengths_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError, match="limit"):
        code_lengths(np.ones(9, int), 3)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([2, 1, 0, 3, 3], np.uint8), 8)
    payloads, _ = code.encode(Lists.of_sizes([4], np.array([0, 1, 3, 4])))
    assert (
        "".join(f"{byte:08b}" for byte in payloads.values)
        == "10" + "0" + "110" + "111" + "0000000"
    )


def test_encoding_round_trips_and_blocks_decode_independently():
    rng = np.random.default_rng(1)
    sizes = np.array([0, 1, 15, 16, 17, 0, 5000])
    token_ids = Lists.of_sizes(sizes, rng.zipf(1.3, sizes.sum()) % 900)
    code = HuffmanCode(code_lengths(np.bincount(token_ids.values), 10), block_ids=16)
    payloads, checkpoints = code.encode(token_ids)
    assert (
        code.decode(payloads, checkpoints, sizes).values.tolist()
        == token_ids.values.tolist()
    )

    *_, payload = payloads.each()
    *_, offsets = checkpoints.each()
    payload[: offsets[100] // 8] = 0
    block = code.decode(
        Lists.of_sizes([len(payload)], payload),
        Lists.of_sizes([1], offsets[100:101]),
        np.array([16]),
    )
    assert block.values.tolist() == token_ids.values[-5000:][1600:1616].tolist()


def test_edge_case_documents_round_trip_in_id_order_with_contiguous_offsets(
    spark, at_scale, odd_documents, tokenizer, tmp_path
):
    write_tokens(odd_documents, str(tmp_path))
    rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert Counter(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in rows
    ) == Counter(
        (doc_id, (*reference_token_ids(tokenizer, text), 1))
        for doc_id, text in EDGE_DOCUMENTS
    )
    sorted_doc_ids = sorted(
        (doc_id for doc_id, _ in EDGE_DOCUMENTS), key=lambda x: (x is None, x or 0)
    )
    assert (
        [row.doc_id for row in rows]
        == sorted_doc_ids
        == pq.read_table(tmp_path / "parts")["doc_id"].to_pylist()
    )
    assert [row.start for row in rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in rows[:-1]),
    ]
    assert read_tokens(spark, str(tmp_path), col("doc_id") == 9).collect() == [
        row for row in rows if row.doc_id == 9
    ]


@pytest.mark.parametrize("rows", [[], [(7, None), (8, "")]])
def test_empty_or_single_symbol_corpus_round_trips(spark, rows, tmp_path):
    write_tokens(create_documents_df(spark, rows), str(tmp_path))
    expected = [
        (doc_id, start, 1, b"\1\0\0\0") for start, (doc_id, _) in enumerate(rows)
    ]
    assert sorted(map(tuple, read_tokens(spark, str(tmp_path)).collect())) == expected


def test_index_matches_reference_tokenizer(spark, generated_dir, tokenizer):
    expected, start = [], 0
    for document in sorted(
        read_table(generated_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        token_ids = np.array(
            [*reference_token_ids(tokenizer, document["text"]), 1], "<u4"
        )
        expected.append(
            (document["doc_id"], start, len(token_ids), zlib.crc32(token_ids))
        )
        start += len(token_ids)
    assert (
        sorted(map(tuple, queries.token_file_index(spark, generated_dir).collect()))
        == expected
    )
