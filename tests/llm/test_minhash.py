from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pytest

from stockloom.llm import circles, minhash, queries, sketches, sql
from stockloom.llm.arrays import Lists
from stockloom.sources.scratch import create_local_df
from tests.llm.corpus import EDGE_DOCUMENTS, create_documents_df, generate_text
from tests.llm.similarity import compare_all_pairs, generate_near_duplicates
from tests.support import assert_rows


def expected_rows(documents: list[tuple], width: int, similarity: str) -> Counter:
    rows = compare_all_pairs(documents, width, similarity).elements()
    return Counter(
        (doc_id, size, min_id, doc_id is not None and doc_id == min_id)
        for doc_id, size, min_id, _ in rows
    )


def as_lists(sets: list[np.ndarray]) -> Lists:
    return Lists.of_sizes([len(members) for members in sets], np.concatenate(sets))


@pytest.mark.parametrize("bins", [1, 7, 64])
def test_sketch_keeps_minimum_per_bin_across_all_rounds(bins):
    rng = np.random.default_rng(bins)
    sets = [
        rng.integers(2**64, size=size, dtype=np.uint64)
        for size in (1, 0, 2, 5, 40, 700)
    ]
    for members, actual in zip(sets, sketches.sketch(as_lists(sets), bins)):
        expected = [sketches.EMPTY] * bins
        for round_index in range(2 * bins):
            for bin_index, value in zip(
                *sketches.assign_bins(members, np.array([round_index], np.uint64), bins)
            ):
                expected[bin_index] = min(expected[bin_index], value)
        assert list(actual) == expected and (sketches.EMPTY in actual) == (
            len(members) == 0
        )


@pytest.mark.parametrize("union", [20, 200, 4000])
def test_sketches_match_minhash_accuracy_and_band_collision_rate(union):
    rng = np.random.default_rng(union)
    n_shared = union * 85 // 100
    bands = sketches.bands_needed(0.85, 6, 1e-9)
    unions = rng.integers(2**64, size=(400, union), dtype=np.uint64)
    n_left_only = (union - n_shared) // 2
    left = sketches.sketch(
        as_lists(list(unions[:, : n_left_only + n_shared])), 6 * bands
    )
    right = sketches.sketch(as_lists(list(unions[:, n_left_only:])), 6 * bands)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.85, abs=0.005)
    assert estimates.var() < 1.25 * 0.85 * 0.15 / (6 * bands)
    collisions = sketches.band_keys(left, 6) == sketches.band_keys(right, 6)
    assert collisions.any(axis=1).all() and collisions.mean() == pytest.approx(
        0.85**6, abs=0.015
    )


@pytest.mark.parametrize(
    ("width", "similarity", "block_shingles"), [(3, "0.85", 500), (5, "0.8", 1 << 17)]
)
def test_components_match_brute_force(
    spark, at_scale, width, similarity, block_shingles
):
    documents = EDGE_DOCUMENTS + generate_near_duplicates(width)
    documents_df = create_documents_df(spark, documents)
    actual_df = minhash.near_duplicates(
        documents_df, width, float(similarity), block_shingles=block_shingles
    )
    assert Counter(map(tuple, actual_df.collect())) == expected_rows(
        documents, width, similarity
    )


def test_links_similar_candidates_when_none_match_the_group_centre(spark):
    chain = {node: list(range(node, node + 19)) for node in range(1, 30)}
    sets = {
        0: [-1, -2],
        **chain,
        40: list(range(500, 520)),
        41: list(range(500, 517)),
        42: list(range(504, 520)),
    }
    members = [(0, node, len(shingles)) for node, shingles in sets.items()]
    candidates_df = create_local_df(spark, members, "centre long, node long, size long")
    shingles_df = create_local_df(
        spark, list(sets.items()), "node long, shingles array<long>"
    )
    parents_df = circles.find_components(
        candidates_df, shingles_df, Fraction("0.85"), block_shingles=100
    )
    assert dict(parents_df.collect()) == dict.fromkeys(range(2, 30), 1) | {41: 40}


def test_dense_clusters_and_boilerplate_need_no_cross_block_comparisons(
    spark, monkeypatch
):
    first_cluster = [f"{generate_text(7, 200)} ending{i}" for i in range(150)]
    second_cluster = [
        f"{generate_text(7, 170)} {generate_text(8, 30)} ending{i}" for i in range(100)
    ]
    boilerplate = [
        f"{generate_text(9, 200)} {generate_text(1000 + i, 24)}" for i in range(150)
    ]
    documents = list(enumerate(first_cluster + second_cluster + boilerplate))
    pair_dfs = []
    plan_block_pairs = circles._stray_meetings
    monkeypatch.setattr(
        circles,
        "_stray_meetings",
        lambda *args: pair_dfs.append(plan_block_pairs(*args)) or pair_dfs[-1],
    )
    actual_df = minhash.near_duplicates(
        create_documents_df(spark, documents), 3, 0.85, block_shingles=1000
    )
    assert Counter(map(tuple, actual_df.collect())) == expected_rows(
        documents, 3, "0.85"
    )
    assert pair_dfs[0].count() == 0


def test_empty_input_returns_no_rows(no_documents):
    assert minhash.near_duplicates(no_documents).collect() == []


def test_sketched_duplicates_query_matches_sql(spark, generated_dir):
    expected = duckdb.read_parquet(f"{generated_dir}/documents.parquet").query(
        "documents", sql.SKETCHED_DUPLICATES
    )
    actual_df = queries.sketched_duplicates(spark, generated_dir)
    assert actual_df.columns == expected.columns
    assert_rows(actual_df, expected.fetchall())


def test_deduplication_preserves_originals_and_drops_duplicates_with_reused_ids(
    spark, at_scale, no_documents
):
    original = generate_text(70, 300)
    unique_docs = [(70, original), (72, generate_text(71, 300))]
    duplicate_docs = [
        (71, original.upper()),
        (72, f"{original} and more"),
        *[(73, original)] * 900,
    ]
    expected = [doc for doc in EDGE_DOCUMENTS if doc[0] not in (None, 10)] + unique_docs
    actual_df = minhash.deduplicate(
        create_documents_df(spark, EDGE_DOCUMENTS + unique_docs + duplicate_docs)
    )
    assert actual_df.columns == no_documents.columns
    assert Counter(actual_df.collect()) == Counter(
        create_documents_df(spark, expected).collect()
    )
    assert minhash.deduplicate(no_documents).collect() == []
