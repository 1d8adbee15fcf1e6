import math
import random
import zlib
from collections import defaultdict
from fractions import Fraction
from itertools import product

import pytest

from stockloom.operators.containment import count_itemset_support
from stockloom.operators.significance import (
    compute_fdr_threshold,
    hypergeometric_upper_tail,
)
from stockloom.plans import sales
from stockloom.sources.scratch import create_local_df
from tests.support import read_table, rows_of, write_tables


def exact_tail(overlap: int, count_a: int, count_b: int, total: int) -> float:
    smaller, larger = sorted((count_a, count_b))
    numerator = sum(
        math.comb(larger, k) * math.comb(total - larger, smaller - k)
        for k in range(overlap, smaller + 1)
    )
    return float(Fraction(numerator, math.comb(total, smaller)))


def reference_fdr_threshold(p_values: list[float], alpha: float) -> float:
    return max(
        (
            p
            for rank, p in enumerate(sorted(p_values), 1)
            if p * len(p_values) <= rank * alpha
        ),
        default=-1,
    )


def test_itemset_support_matches_brute_force(spark, at_scale):
    rng = random.Random(1)
    baskets = [{0, *rng.sample(range(12), rng.randint(0, 6))} for _ in range(150)] + [
        set(range(400))
    ]
    itemsets = [sorted(rng.sample(range(14), rng.randint(1, 5))) for _ in range(120)]
    itemsets += [[999], [0, 999], list(range(300))]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    baskets_df = create_local_df(spark, rows, "basket long, item long")
    support_df = count_itemset_support(
        create_local_df(spark, [(items,) for items in itemsets], "items array<long>"),
        baskets_df,
        tile_side=7,
    )
    expected = {
        tuple(items): sum(basket >= set(items) for basket in baskets)
        for items in itemsets
    }
    assert rows_of(support_df) == sorted(
        (list(items), count) for items, count in expected.items()
    )


def test_hypergeometric_tail_matches_exact_calculation():
    small_cases = [
        (overlap, count_a, count_b, 7)
        for count_a, count_b, overlap in product(range(8), repeat=3)
    ]
    large_cases = [(overlap, 900, 1400, 3000) for overlap in (0, 380, 420, 470, 700)]
    for counts in [
        (0, 0, 0, 0),
        (3, 3, 3, 10**12),
        (1, 40, 10**11, 10**12),
        *small_cases,
        *large_cases,
    ]:
        assert hypergeometric_upper_tail(*counts) == pytest.approx(
            exact_tail(*counts), rel=1e-9, abs=0
        )


def test_hypergeometric_tail_matches_normal_approximation_for_large_counts():
    size, total = 10**8, 10**9
    stddev = math.sqrt(size * 0.1 * 0.9 * 0.9)
    assert hypergeometric_upper_tail(
        round(size / 10 + 2 * stddev), size, size, total
    ) == pytest.approx(0.02275, rel=0.005)


@pytest.mark.parametrize(
    "p_values", [[0.9, 0.2], [0.011, 0.02, 0.02, 0.039, 0.5, None], [0.0, 1.0]]
)
def test_fdr_threshold_matches_benjamini_hochberg(spark, p_values):
    df = create_local_df(spark, [(p,) for p in p_values], "p_value double")
    assert compute_fdr_threshold(df, 0.05) == reference_fdr_threshold(
        [p for p in p_values if p is not None], 0.05
    )


def test_rule_trials_match_brute_force_counts_on_holdout_orders(spark, generated_dir):
    splits = [defaultdict(set), defaultdict(set)]
    for row in read_table(generated_dir, "fact_sales"):
        if row["order_id"] is not None and row["product_id"] is not None:
            splits[zlib.crc32(row["order_id"].encode()) % 100 < 50][
                row["product_id"]
            ].add(row["order_id"])
    train, holdout = splits
    total = len(set().union(*holdout.values()))
    rules = sales.basket_rule_trials(spark, generated_dir).collect()
    threshold = reference_fdr_threshold([rule.p_value for rule in rules], 0.05)
    assert max(rule.antecedent_size for rule in rules) > 1
    for rule in rules:
        items = list(map(int, rule.antecedent.split(",")))
        lhs_orders = set.intersection(*(holdout[item] for item in items))
        rhs_orders = holdout[rule.consequent]
        assert rule.basket_count == len(
            train[rule.consequent].intersection(*(train[item] for item in items))
        )
        assert (rule.trial_baskets, rule.trial_hits) == (
            len(lhs_orders),
            len(lhs_orders & rhs_orders),
        )
        assert rule.p_value == pytest.approx(
            hypergeometric_upper_tail(
                rule.trial_hits, len(lhs_orders), len(rhs_orders), total
            )
        )
        assert rule.is_confirmed == (rule.p_value <= threshold)


def test_confirms_injected_itemset_and_rejects_spurious_rules(
    spark, at_scale, tmp_path
):
    rng = random.Random(2)
    injected_itemset = [501, 502, 503]
    baskets = [rng.sample(range(60), 3) for _ in range(1500)] + [injected_itemset] * 40
    order_lines = [
        {"order_id": f"o{n}", "product_id": item}
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    rules = sales.basket_rule_trials(
        spark, write_tables(tmp_path, fact_sales=order_lines)
    ).collect()
    assert len(rules) > 300
    assert sorted(rule.consequent for rule in rules if rule.is_confirmed) == sorted(
        injected_itemset * 3
    )
