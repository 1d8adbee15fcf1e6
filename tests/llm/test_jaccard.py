import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from stockloom.llm import jaccard, queries
from stockloom.llm.arrays import Lists
from stockloom.llm.components import connected_components
from stockloom.llm.divide_skip import InvertedIndex
from stockloom.llm.shingles import build_shingle_profiles
from stockloom.llm.tallies import Exchange
from stockloom.sources.scratch import create_local_df
from tests.llm.corpus import EDGE_DOCUMENTS, create_documents_df, generate_text
from tests.llm.similarity import compare_all_pairs, generate_near_duplicates
from tests.support import read_table


@pytest.mark.parametrize("seed", range(5))
def test_index_returns_exactly_the_documents_with_required_overlap(seed):
    rng = np.random.default_rng(seed)
    has_term = rng.random((700, 60)) < rng.random(60) ** 3
    index = InvertedIndex(
        Lists.of_sizes(has_term.sum(axis=1), np.nonzero(has_term)[1].astype(np.uint64))
    )
    for query in has_term[:40]:
        start = rng.integers(300)
        min_overlaps = rng.integers(1, 3, 350) + rng.integers(query.sum())
        expected = start + np.flatnonzero(
            (has_term & query).sum(axis=1)[start : start + 350] >= min_overlaps
        )
        assert sorted(
            index.search(np.flatnonzero(query).astype(np.uint64), start, min_overlaps)
        ) == list(expected)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(1).sample(range(1, 61), 60)
    edges = [
        *itertools.pairwise(chain),
        *[(500, leaf) for leaf in range(100, 200)],
        (7, 7),
        (None, 3),
        (900, 900),
    ]
    expected = dict.fromkeys(range(2, 61), 1) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    labels_df = connected_components(
        create_local_df(spark, edges, "node int, parent int")
    )
    assert sorted(labels_df.collect()) == [*expected.items()]


@pytest.mark.parametrize(
    ("width", "similarity", "shard_shingles"), [(4, "0.85", 600), (5, "0.8", 1 << 18)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, at_scale, width, similarity, shard_shingles
):
    documents = EDGE_DOCUMENTS + generate_near_duplicates(width)
    actual_df = jaccard.cluster_by_similarity(
        create_documents_df(spark, documents), width, float(similarity), shard_shingles
    )
    assert Counter(map(tuple, actual_df.collect())) == compare_all_pairs(
        documents, width, similarity
    )


def test_dense_clusters_match_brute_force_with_few_shard_probes(spark, monkeypatch):
    dense_cluster = [
        (1000 + i, f"{generate_text(7, 200)} ending{i}") for i in range(150)
    ]
    documents = generate_near_duplicates(1) + dense_cluster
    probe_dfs = []
    plan_probes = jaccard._visits
    monkeypatch.setattr(
        jaccard,
        "_visits",
        lambda *args: probe_dfs.append(plan_probes(*args)) or probe_dfs[-1],
    )
    actual_df = jaccard.cluster_by_similarity(
        create_documents_df(spark, documents), shard_shingles=300, count_links=False
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        row[:3] for row in compare_all_pairs(documents, 5, "0.8")
    )
    assert probe_dfs[0].where("n_shingles = 197").count() < 2 * len(dense_cluster)


def test_multi_level_and_direct_aggregation_produce_same_profiles(spark):
    documents_df = create_documents_df(
        spark, [(1, None), (2, ""), *generate_near_duplicates(2)]
    )
    direct, multi_level = (
        build_shingle_profiles(
            documents_df, 4, Fraction("0.85"), 4000, fan_out
        ).collect()
        for fan_out in (1000, 3)
    )
    assert any(row.prefix for row in direct) and sorted(
        map(repr, multi_level)
    ) == sorted(map(repr, direct))


@pytest.mark.parametrize("blocks", [1, 5000, 170_000, 17_000_000])
def test_shuffle_rows_per_block_are_bounded_for_any_corpus_size(blocks):
    exchange = Exchange.among(blocks)
    hashes = np.unique(
        np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    )
    assert exchange.fan_out**exchange.levels >= blocks
    assert len(exchange.tally(0, hashes, np.ones(len(hashes)))) <= min(blocks, 5000)


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    near_duplicates = [
        (30, generate_text(13, 81)),
        (31, generate_text(11, 61)),
        (31, generate_text(11, 61).upper()),
        (40, "Two"),
        (40, "two"),
    ]
    documents_df = create_documents_df(
        spark, EDGE_DOCUMENTS + near_duplicates + [(41, "again")] * 3
    )
    deduplicated = jaccard.deduplicate_by_similarity(documents_df).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(1, 10), -4, 11, 11, 30, 40, 41, None, 2**62]
    )
    assert set(deduplicated) <= set(documents_df.collect())


def test_empty_input_returns_no_clusters(no_documents):
    assert jaccard.cluster_by_similarity(no_documents).collect() == []


def test_corpus_clusters_match_brute_force(spark, generated_dir):
    documents = [
        (doc["doc_id"], doc["text"]) for doc in read_table(generated_dir, "documents")
    ]
    actual = queries.near_duplicate_classes(spark, generated_dir).collect()
    expected = compare_all_pairs(documents, 4, "0.85")
    assert Counter(map(tuple, actual)) == Counter(
        row[:3] for row in expected.elements()
    )
    with_link_counts_df = jaccard.cluster_by_similarity(
        spark.read.parquet(f"{generated_dir}/documents.parquet"), 4, 0.85
    )
    assert Counter(map(tuple, with_link_counts_df.collect())) == expected
