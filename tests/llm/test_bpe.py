from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from stockloom.llm import bpe, queries
from stockloom.llm.tokens import (
    PLAIN_LETTERS,
    PLAIN_MARKS,
    WordTokenizer,
    read_tokenizer,
)
from stockloom.sources.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_DOCUMENTS,
    create_documents_df,
    reference_token_ids,
    with_clashing_columns,
)
from tests.support import plan_of, read_table, session_settings

FRAGMENTS = st.sampled_from(
    [*PLAIN_LETTERS, *PLAIN_MARKS, *" \n'" * 20, "'s", "<|endoftext|>", "́", " "]
)
TEXTS = st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=30).map("".join)


def test_per_word_encoding_matches_full_text_encoding(tokenizer):
    encoder = WordTokenizer(read_tokenizer())

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(st.lists(TEXTS | st.none(), max_size=4))
    def check(texts):
        batches = encoder.encode(
            [pa.record_batch({"text": pa.array(texts, pa.string())})]
        )
        encoded = [ids.tolist() for _, batch in batches for ids in batch.each()]
        assert encoded == [reference_token_ids(tokenizer, text) for text in texts]

    check()


def test_rejects_tokenizer_without_end_of_word_suffix():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer(Tokenizer(models.BPE()).to_str())


@pytest.mark.parametrize("block_bytes", [300, 30_000, bpe.BLOCK_BYTES])
def test_encoding_matches_reference_for_any_block_size(
    odd_documents, tokenizer, block_bytes
):
    encoded = bpe.encode(odd_documents, block_bytes=block_bytes).collect()
    assert Counter((doc_id, tuple(ids)) for doc_id, ids in encoded) == Counter(
        (doc_id, tuple(reference_token_ids(tokenizer, text)))
        for doc_id, text in EDGE_DOCUMENTS
    )


def test_encoding_reuses_shuffle_exchange(spark, at_scale, generated_dir):
    encoded_df = bpe.encode(spark.read.parquet(f"{generated_dir}/documents.parquet"))
    encoded_df.collect()
    assert "ReusedExchange" in plan_of(encoded_df)


@pytest.mark.parametrize("batch_rows", ["1", "7", "10000"])
def test_decoding_concatenates_tokens_across_batches_without_shuffle(
    spark, tokenizer, batch_rows
):
    id_lists = [
        None,
        [],
        [5, 49407, 5],
        [10**6],
        [None, 7, 10**6, 8],
        list(range(300, 340)),
        [],
        [9],
        [9],
    ]
    encoded_df = create_local_df(
        spark, list(enumerate(id_lists)), "row int, ids array<int>"
    ).coalesce(2)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        decoded_df = bpe.decode(encoded_df)
        texts = dict(decoded_df.collect())
    non_null_ids = [
        [token_id for token_id in ids or [] if token_id is not None] for ids in id_lists
    ]
    assert texts == dict(
        enumerate(tokenizer.decode_batch(non_null_ids, skip_special_tokens=False))
    )
    assert "Exchange" not in plan_of(decoded_df)


def test_null_and_blank_texts_decode_to_empty_and_preserve_other_columns(spark):
    encoded_df = with_clashing_columns(
        bpe.encode(create_documents_df(spark, [(1, None), (2, " ")])).toDF(
            "doc_id", "own"
        )
    )
    encoded_df = encoded_df.drop("ids").withColumnRenamed("own", "ids")
    expected = [(*row, "") for row in encoded_df.drop("ids").collect()]
    assert sorted(map(tuple, bpe.decode(encoded_df).collect())) == sorted(expected)


def test_empty_input_returns_no_rows(no_documents):
    assert bpe.decode(bpe.encode(no_documents)).collect() == []


def test_round_trip_matches_reference_tokenizer(spark, generated_dir, tokenizer):
    def build_expected_row(document):
        ids = reference_token_ids(tokenizer, document["text"])
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            document["doc_id"],
            len(ids),
            *[sha256(text.encode()).hexdigest() for text in texts],
        )

    expected = sorted(map(build_expected_row, read_table(generated_dir, "documents")))
    assert (
        sorted(map(tuple, queries.token_round_trip(spark, generated_dir).collect()))
        == expected
    )
