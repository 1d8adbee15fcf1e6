import json
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stockloom.llm import alignment, queries
from stockloom.llm.tokenizer_pair import TokenizerPair, read_tokenizer_pair
from tests.llm.corpus import EDGE_DOCUMENTS, create_documents_df, with_clashing_columns
from tests.support import assert_rows, read_table

FRAGMENTS = st.sampled_from(
    [
        *" " * 12,
        *"\n\r\t\xa0　\x85'sé7.",
        "the",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "日本",
    ]
)
TEXTS = st.lists(FRAGMENTS | FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map(
    "".join
)
EDGE_TEXTS = [
    "a \N{LOWER ONE EIGHTH BLOCK} b",
    " ",
    "  a  b ",
    "</s> <unk>",
    "ab" * 3000,
    "a" + "=" * 3001,
    "ha" * 999,
]


class ReferenceAligner:
    """Reference implementation that encodes full texts with both libraries and aligns the tokens by byte offset."""

    def __init__(self):
        a_file, b_file = read_tokenizer_pair()
        self.a = Tokenizer.from_buffer(a_file)
        self.b = SentencePieceProcessor(model_proto=b_file)
        self.a.encode_special_tokens = True
        code_points = sorted(map(ord, ByteLevel.alphabet()))
        self.byte_of = dict(
            zip(
                code_points,
                sorted(range(256), key=lambda byte: byte not in code_points),
            )
        )

    def tokens(self, text):
        encoded = self.a.encode(f" {text}", add_special_tokens=False)
        a = [
            (n, bytes(self.byte_of[ord(c)] for c in self.a.id_to_token(n)))
            for n in encoded.ids
        ]
        pieces = [(n, self.b.id_to_piece(n)) for n in self.b.encode(text or "")]
        b = [
            (
                n,
                (
                    bytes([int(p[1:-1], 16)])
                    if self.b.is_byte(n)
                    else p.replace("▁", " ").encode()
                ),
            )
            for n, p in pieces
        ]
        is_lossless = all(
            b"".join(data for _, data in side) == f" {text}".encode() for side in (a, b)
        )
        return (a, b) if text and is_lossless else ([], [])

    def groups(self, text):
        sides = [side[::-1] for side in self.tokens(text)]
        groups = []
        offset_diff = 0
        while any(sides):
            if offset_diff == 0:
                groups.append(([], []))
            side = int(offset_diff > 0)
            token_id, data = sides[side].pop()
            groups[-1][side].append(token_id)
            offset_diff += -len(data) if side else len(data)
        return groups

    def rows(self, documents):
        groups_per_doc = [self.groups(text) for _, text in documents]
        links_per_doc = [
            Counter(pair for group in groups for pair in product(*group))
            for groups in groups_per_doc
        ]
        counts = Counter(pair for links in links_per_doc for pair in links)
        max_counts = Counter()
        for (a_id, _), count in counts.items():
            max_counts[a_id] = max(max_counts[a_id], count)
        for (doc_id, _), groups, links in zip(documents, groups_per_doc, links_per_doc):
            sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
            text = ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            )
            n_best = sum(
                occurrences
                for pair, occurrences in links.items()
                if counts[pair] == max_counts[pair[0]]
            )
            yield doc_id, *sizes, len(groups), links.total(), text, n_best, sum(
                counts[p] * n for p, n in links.items()
            )


@pytest.fixture(scope="module")
def plain():
    return ReferenceAligner()


def test_per_word_encoding_matches_full_text_encoding(plain):
    pair = TokenizerPair(*read_tokenizer_pair())

    @settings(max_examples=600, deadline=None, database=None, derandomize=True)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def check(texts):
        batches = pair.encode(pa.array(texts), run_bytes=30)
        actual = [
            list(sides)
            for _, a, b in batches
            for sides in zip(a.to_pylist(), b.to_pylist())
        ]
        assert actual == [
            [[token_id for token_id, _ in side] for side in plain.tokens(text)]
            for text in texts
        ]

    check()


def test_rejects_tokenizer_without_pre_tokenizer():
    a_file, b_file = read_tokenizer_pair()
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            json.dumps({**json.loads(a_file), "pre_tokenizer": None}).encode(), b_file
        )


def test_counts_links_in_large_group_without_materializing_them():
    token_sizes = pa.array([1, 2], pa.int32())
    ids_type = pa.list_(pa.int32())
    a_ids = pa.array([[0] + [1] * 100_000], ids_type)
    b_ids = pa.array([[1] * 100_000 + [0]], ids_type)
    (actual,) = pa.table(
        alignment.align_ids(a_ids, token_sizes, b_ids, token_sizes)
    ).to_pylist()
    assert (actual["n_groups"], actual["n_links"]) == (1, 100_001**2)
    assert actual["links"] == {
        "a_ids": [0, 0, 1, 1],
        "b_ids": [0, 1, 0, 1],
        "times": [1, 10**5, 10**5, 10**10],
    }


@pytest.mark.parametrize("common_pairs", [1, 500, alignment.MAX_COMMON_PAIRS])
def test_edge_cases_match_reference_for_any_broadcast_size(
    spark, at_scale, plain, common_pairs
):
    documents = EDGE_DOCUMENTS + list(enumerate(EDGE_TEXTS, start=100))
    scored_df = alignment.score_links(
        alignment.align(create_documents_df(spark, documents)), common_pairs
    )
    assert Counter(map(tuple, scored_df.collect())) == Counter(plain.rows(documents))


def test_scoring_preserves_other_columns_and_overwrites_existing_scores(spark):
    aligned_df = with_clashing_columns(
        alignment.align(create_documents_df(spark, [(1, None), (2, "")]))
    )
    scored_df = alignment.score_links(aligned_df.withColumn("n_best", lit("stale")))
    assert sorted(map(tuple, scored_df.collect())) == sorted(
        (*row, 0, 0) for row in aligned_df.drop("links").collect()
    )


def test_empty_input_returns_no_rows(no_documents):
    assert alignment.score_links(alignment.align(no_documents)).collect() == []


def test_token_alignments_query_matches_reference(spark, generated_dir, plain):
    documents = [
        (doc["doc_id"], doc["text"]) for doc in read_table(generated_dir, "documents")
    ]
    expected = [
        (*row[:5], *row[6:], row[5] and sha256(row[5].encode()).hexdigest())
        for row in plain.rows(documents)
    ]
    assert sorted(
        map(tuple, queries.token_alignments(spark, generated_dir).collect())
    ) == sorted(expected)


def test_vocabulary_map_normalizes_document_counts_per_token_id(
    spark, at_scale, plain, no_documents
):
    pairs_per_doc = (
        {pair for group in plain.groups(text) for pair in product(*group)}
        for _, text in EDGE_DOCUMENTS
    )
    counts = Counter(pair for pairs in pairs_per_doc for pair in pairs)
    a_counts = defaultdict(list)
    b_counts = defaultdict(list)
    for (a_id, b_id), count in counts.items():
        a_counts[a_id].append(count)
        b_counts[b_id].append(count)
    expected = [
        (
            a,
            b,
            n,
            n == max(a_counts[a]),
            n / sum(a_counts[a]),
            n / sum(b_counts[b]),
            n == max(a_counts[a] + b_counts[b]),
        )
        for (a, b), n in counts.items()
    ]
    assert_rows(
        alignment.vocabulary_map(
            alignment.align(create_documents_df(spark, EDGE_DOCUMENTS))
        ),
        expected,
    )
    assert alignment.vocabulary_map(alignment.align(no_documents)).collect() == []
