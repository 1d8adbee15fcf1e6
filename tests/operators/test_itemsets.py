import math
import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.operators.closed_sets import (
    Basket,
    closed_itemsets,
    enumerate_closed_itemsets,
)
from stockloom.operators.fp_tree import mine_frequent_patterns
from stockloom.operators.itemsets import frequent_itemsets
from stockloom.plans import sales
from stockloom.sources.scratch import create_local_df
from tests.support import assert_rows


def enumerate_frequent_itemsets(
    baskets: list[set], min_count: int, max_size: float = math.inf
) -> dict[tuple, int]:
    subsets = (
        subset
        for items in baskets
        for n in range(len(items))
        for subset in combinations(sorted(items), n + 1)
    )
    return {
        items: count
        for items, count in Counter(subsets).items()
        if count >= min_count and len(items) <= max_size
    }


def enumerate_closed(baskets: list[set], min_count: int) -> list[tuple]:
    def compute_closure(items: tuple) -> set:
        return set.intersection(
            *[basket for basket in baskets if basket.issuperset(items)]
        )

    return sorted(
        entry
        for entry in enumerate_frequent_itemsets(baskets, min_count).items()
        if compute_closure(entry[0]) == set(entry[0])
    )


def run_miner(
    spark, baskets: list[set], *args, miner=frequent_itemsets, **kwargs
) -> list[tuple]:
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    itemsets_df = miner(
        create_local_df(spark, rows, "basket long, item long"), *args, **kwargs
    )
    return sorted((tuple(items), count) for items, count in itemsets_df.collect())


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.sets(st.integers(0, 6)), st.integers(1, 3)), max_size=8),
    st.integers(1, 5),
)
def test_fp_growth_matches_brute_force(weighted_baskets, min_count):
    actual = sorted(
        (tuple(sorted(items)), count)
        for items, count in mine_frequent_patterns(
            weighted_baskets, min_count, math.inf
        )
    )
    baskets = [items for items, weight in weighted_baskets for _ in range(weight)]
    assert actual == sorted(enumerate_frequent_itemsets(baskets, min_count).items())


@pytest.mark.parametrize(
    ("max_size", "options"),
    [
        (math.inf, {}),
        (math.inf, {"ordinary_items": 5, "tree_items": 40}),
        (3, {"tree_items": 1}),
    ],
)
def test_frequent_itemsets_match_brute_force_regardless_of_partitioning(
    spark, at_scale, max_size, options
):
    rng = random.Random(3)
    baskets = [
        {-(2**62), *rng.sample(range(-3, 14), rng.choice([0, 1, 2, 4, 11]))}
        for _ in range(60)
    ]
    expected = enumerate_frequent_itemsets(baskets, 3, max_size)
    assert run_miner(spark, baskets, 3, max_size, **options) == sorted(expected.items())
    assert max(map(len, expected)) >= min(max_size, 7)


def test_large_baskets_are_counted_without_pairwise_expansion(spark):
    baskets = [
        set(range(30_000)),
        set(range(30_000)),
        {5, 70, 900, 29_999},
        *({item} for item in range(30_000)),
    ]
    non_singletons = [
        entry for entry in run_miner(spark, baskets, 3) if len(entry[0]) > 1
    ]
    assert non_singletons == sorted(
        (items, 3)
        for items in enumerate_frequent_itemsets([baskets[2]], 1)
        if len(items) > 1
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.sets(st.integers(0, 6)), st.integers(1, 3)), max_size=8),
    st.integers(1, 5),
)
def test_each_closed_itemset_is_enumerated_exactly_once(weighted_baskets, min_count):
    actual = enumerate_closed_itemsets(
        [Basket(frozenset(items), weight) for items, weight in weighted_baskets],
        min_count,
    )
    baskets = [items for items, weight in weighted_baskets for _ in range(weight)]
    assert sorted(
        (tuple(sorted(itemset.items)), itemset.weight) for itemset in actual
    ) == enumerate_closed(baskets, min_count)


@pytest.mark.parametrize("options", [{}, {"ordinary_items": 5, "task_items": 40}])
def test_closed_itemsets_match_brute_force_regardless_of_partitioning(
    spark, at_scale, options
):
    rng = random.Random(3)
    baskets = [
        {-(2**62), *rng.sample(range(-3, 14), rng.choice([0, 1, 2, 4, 11]))}
        for _ in range(60)
    ]
    assert run_miner(
        spark, baskets, 3, miner=closed_itemsets, **options
    ) == enumerate_closed(baskets, 3)


@pytest.mark.parametrize("options", [{}, {"task_items": 50}])
def test_recurring_bulk_order_yields_one_closed_itemset(spark, options):
    baskets = [{*range(120), 1000 + i // 2} for i in range(5)] + [{3, 4}]
    assert run_miner(spark, baskets, 3, miner=closed_itemsets, **options) == [
        (tuple(range(120)), 5),
        ((3, 4), 6),
    ]


def test_single_antecedent_rules_match_basket_pairs(spark, awkward_dir):
    rules_df = sales.basket_rules(spark, awkward_dir, max_size=2).where(
        "bigint(antecedent) < consequent"
    )
    pairs_df = sales.basket_pairs(spark, awkward_dir).drop("confidence_b_to_a")
    assert_rows(
        pairs_df,
        [
            (int(antecedent), consequent, *metrics)
            for antecedent, consequent, _, *metrics in rules_df.collect()
        ],
    )
