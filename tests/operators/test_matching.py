"""Test the similarity join, leader clustering and pair counting against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest

from stockloom.operators import leaders, similarity
from stockloom.operators.baskets import find_frequent_pairs
from stockloom.sources.scratch import create_local_df
from tests import brute_force
from tests.support import assert_rows


def misspelt_names() -> list[str]:
    """Generate names from a small alphabet, each with a chain of typos and about half with a common prefix."""
    rng = random.Random(6)
    names = {"", "a", "a" * 20, "a" * 24}
    for length in [*range(2, 26), 60]:
        name = rng.choice(["", "house "]) + "".join(rng.choices("abcé ", k=length))
        for _ in range(9):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos] + rng.choice(["", "a", "d"]) + name[pos + rng.randrange(2) :]
            )
            names.add(name)
    return sorted(names)


def assert_finds_all_pairs(spark, threshold, gap):
    names = misspelt_names()
    expected = [
        (a, b, 200 * brute_force.common_length(a, b) / (len(a) + len(b)))
        for a, b in combinations(names, 2)
        if brute_force.is_similar(a, b, threshold)
        and (gap is None or abs(len(a) - len(b)) <= gap)
    ]
    names_df = create_local_df(
        spark, [(name,) for name in [*names, names[9], None]], "name string"
    )
    assert len(expected) > 200
    assert_rows(
        similarity.find_similar_pairs(names_df, "name", threshold, gap), expected
    )


@pytest.mark.parametrize(("threshold", "gap"), [(90, None), (90, 1), (75, None)])
def test_similar_pairs_are_complete(spark, threshold, gap):
    assert_finds_all_pairs(spark, threshold, gap)


def test_long_near_duplicates_are_scored_exactly(spark):
    name = "".join(random.Random(2).choices("abcdefgh ", k=6000))
    misspelt = "".join("x" if pos % 20 == 0 else char for pos, char in enumerate(name))
    pairs_df = similarity.find_similar_pairs(
        create_local_df(spark, [(name,), (misspelt,)], "name string"), "name"
    )
    assert_rows(pairs_df, [(name, misspelt, 95)])


def test_splitting_and_tiling_preserve_all_pairs(spark, at_scale, monkeypatch):
    monkeypatch.setattr(similarity, "COMPARISONS_PER_SHUFFLED_ROW", 0)
    monkeypatch.setattr(similarity, "MAX_SPLITS", 2)
    monkeypatch.setattr(similarity, "TEXTS_PER_TILE", 3)
    assert_finds_all_pairs(spark, 90, None)


def assert_leaders_match_reference(spark, edges):
    expected = brute_force.leaders_of(
        sorted({node for edge in edges for node in edge}), lambda a, b: (a, b) in edges
    )
    assignments_df = leaders.assign_leaders(
        create_local_df(spark, sorted(edges), "earlier long, later long")
    )
    assert_rows(
        assignments_df,
        [(node, leader) for node, leader in expected.items() if node != leader],
    )


def test_leaders_match_reference_on_random_graph(spark, at_scale, monkeypatch):
    monkeypatch.setattr(leaders, "LINKS_PER_RANGE", 40)
    rng = random.Random(8)
    nodes = range(2**62, 2**62 + 200)
    assert_leaders_match_reference(
        spark, {tuple(sorted(rng.sample(nodes, 2))) for _ in range(350)}
    )


def test_sweeps_on_long_chain_are_bounded_by_task_count(spark, at_scale, monkeypatch):
    calls, original_sweep = [], leaders._sweep
    monkeypatch.setattr(
        leaders, "_sweep", lambda *args: calls.append(args) or original_sweep(*args)
    )
    monkeypatch.setattr(leaders, "LINKS_PER_RANGE", 250)
    assert_leaders_match_reference(spark, {(node, node + 1) for node in range(1000)})
    assert len(calls) <= 4


def test_graph_without_edges_has_no_leader_assignments(spark):
    assert_leaders_match_reference(spark, set())


@pytest.mark.parametrize(("min_count", "ordinary_items"), [(3, 200), (3, 4), (1, 4)])
def test_frequent_pairs_are_exact_regardless_of_basket_size_threshold(
    spark, min_count, ordinary_items
):
    rng = random.Random(9)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 12, 9, 5, *[1, 2, 3, 4] * 15]
    ]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    pairs_df = find_frequent_pairs(
        create_local_df(spark, rows, "basket int, item long"), min_count, ordinary_items
    )
    assert_rows(
        pairs_df,
        [(*pair, count) for pair, count in counts.items() if count >= min_count],
    )


def test_oversized_basket_does_not_cause_pair_explosion(spark):
    oversized_df = spark.range(200_000).selectExpr("0 AS basket", "id AS item")
    small_df = create_local_df(
        spark, [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)], "basket int, item long"
    )
    assert_rows(find_frequent_pairs(oversized_df.union(small_df), 3), [(5, 6, 3)])
