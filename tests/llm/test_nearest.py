import math

import duckdb
import numpy as np
import pytest

from stockloom.llm import nearest, queries, sql
from stockloom.llm.cover_tree import CoverTree, DualTreeSearch
from stockloom.sources.scratch import create_local_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def generate_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 40, (25, dimensions))
    return np.floor(
        centres[rng.integers(25, size=count)] + rng.normal(0, 1.5, (count, dimensions))
    )


def test_each_node_covers_its_members_and_children_partition_them():
    points = generate_clustered_vectors(0, 2000, 5)
    tree = CoverTree(points, leaf_points=10)
    for members, centre, radius, children in zip(
        tree.members, tree.centre, tree.radius, tree.children
    ):
        assert (
            centre in members
            and np.linalg.norm(points[members] - points[centre], axis=1).max() == radius
        )
        if len(children):
            assert tree.centre[children[0]] == centre
            assert sorted(
                np.concatenate([tree.members[child] for child in children])
            ) == list(members)


@pytest.mark.parametrize(
    ("dimensions", "k"), [(1, 3), (2, 20), (8, 1), (8, 20), (64, 5)]
)
def test_search_prunes_most_pairs_and_matches_brute_force_including_ties(dimensions, k):
    points = generate_clustered_vectors(dimensions, 4000, dimensions)
    ids = np.arange(len(points))
    search = DualTreeSearch(
        CoverTree(points[::7], 8), ids[::7], CoverTree(points, 16), ids, k
    )
    scores = np.where(ids[::7, None] == ids, -np.inf, points[::7] @ points.T)
    assert (search.found == np.argsort(-scores, axis=1, kind="stable")[:, :k]).all()
    assert search.evaluated < scores.size / 4


def test_search_avoids_all_pairs_comparison_of_duplicate_vectors():
    points = generate_clustered_vectors(3, 6000, 8)
    points[::3] = 2 * np.abs(points).max()
    ids = np.arange(len(points)) // 2
    search = DualTreeSearch(
        CoverTree(points[::4]), ids[::4], CoverTree(points), ids, 20
    )
    scores = np.where(ids[::4, None] == ids, -np.inf, points[::4] @ points.T)
    assert (search.found == np.argsort(-scores, axis=1, kind="stable")[:, :20]).all()
    duplicate_search = DualTreeSearch(
        CoverTree(points[::3]), ids[::3], CoverTree(points[::3]), ids[::3], 20
    )
    assert duplicate_search.evaluated == 2000 * 21


def test_top_k_handles_edge_case_vectors_across_blocks(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (3, [2.0]),
        (4, []),
        (5, [-1.0, 3.0, 9.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_clashing_columns(
        create_local_df(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)
    )
    actual_df = nearest.top_k(
        df.where("vec_id IN (1, 2, 6, 8)"),
        df,
        9,
        queries_per_block=1,
        vectors_per_shard=2,
    )
    expected = {
        1: [(3, 2), (2, 1), (2, 1), (4, 0), (5, -1)],
        2: [(3, 2), (1, 1), (4, 0), (5, -1)],
    }
    assert_rows(
        actual_df,
        [
            (query, rank, *hit)
            for query in expected
            for rank, hit in enumerate(expected[query], start=1)
        ],
    )
    assert (
        nearest.top_k(df.limit(0), df, 3).collect()
        == nearest.top_k(df, df.limit(0), 3).collect()
        == []
    )


def test_queries_probe_few_shards_regardless_of_cluster_count(spark, monkeypatch):
    probe_counts = []
    original_search = nearest._search
    monkeypatch.setattr(
        nearest,
        "_search",
        lambda *args: probe_counts.append(args[0].count()) or original_search(*args),
    )
    for n_clusters in (20, 80):
        rng = np.random.default_rng(n_clusters)
        centres = rng.normal(size=(n_clusters, 32))
        centres *= 500 / np.linalg.norm(centres, axis=1, keepdims=True)
        points = (
            np.repeat(centres, 100, axis=0) + rng.normal(0, 3, (100 * n_clusters, 32))
        ).astype(np.int64)
        df = create_local_df(
            spark,
            list(enumerate(points.tolist())),
            "vec_id long, embedding array<long>",
        )
        actual_df = nearest.top_k(
            df.where("vec_id % 20 = 0"), df, 5, vectors_per_shard=64
        ).orderBy("query_id", "rank")
        ids = np.arange(len(points))
        scores = np.where(ids[::20, None] == ids, -np.inf, points[::20] @ points.T)
        assert [row.vec_id for row in actual_df.collect()] == np.argsort(
            -scores, kind="stable"
        )[:, :5].ravel().tolist()
        assert sum(probe_counts[-2:]) < 4 * len(scores)


def test_large_integer_scores_are_exact(spark):
    vectors = [(1, [2**30, 1]), (2, [2**30, 1]), (3, [2**30, 2]), (4, [-(2**40), 0])]
    df = create_local_df(spark, vectors, "vec_id long, embedding array<long>")
    expected = [(1, 1, 3, 2**60 + 2), (1, 2, 2, 2**60 + 1), (1, 3, 4, None)]
    assert_rows(nearest.top_k(df.where("vec_id = 1"), df, 5), expected)


@pytest.mark.parametrize("source", ["crowded", "generated"])
def test_nearest_vectors_query_matches_sql(spark, generated_dir, tmp_path, source):
    vectors = [
        (n, [0.5, -0.25] if n % 3 else (point / 50).tolist())
        for n, point in enumerate(generate_clustered_vectors(1, 900, 2))
    ]
    vectors += [
        (-20, [0.001, -0.001]),
        (1000, [math.nan, 1.0]),
        (1020, None),
        (1040, [None, 2.0]),
    ]
    create_local_df(spark, vectors, VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    data_dir = generated_dir if source == "generated" else str(tmp_path)
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet").toArrow()
    expected = (
        duckdb.from_arrow(table).query("embeddings", sql.NEAREST_VECTORS).fetchall()
    )
    assert_rows(queries.nearest_vectors(spark, data_dir), expected)
