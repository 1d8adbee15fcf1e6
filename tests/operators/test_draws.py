import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from stockloom.operators import sampling
from stockloom.operators.alias_table import build_alias_table, with_weighted_choice
from stockloom.plans import sales
from stockloom.plans.sales.samples import MONTH_WEIGHTS
from stockloom.sources.scratch import create_local_df
from tests.support import (
    assert_rows,
    read_table,
    rows_of,
    session_settings,
    write_tables,
)

WEIGHT_SCHEMA = "choice long, weight double"


def assert_frequencies(samples: list, weights: dict) -> None:
    counts = Counter(samples)
    total_weight = sum(weights.values())
    assert all(weights.get(choice) for choice in counts)
    for choice, weight in weights.items():
        prob = weight / total_weight
        assert (
            abs(counts[choice] - len(samples) * prob)
            <= 5 * math.sqrt(len(samples) * prob * (1 - prob)) + 4
        )


@pytest.mark.parametrize(
    "weights",
    [
        [3],
        [2, 2, 2],
        [1, 3, 1, 3, 2],
        [1e9, *[1] * 50],
        [1e-3, *[5] * 50],
        [1 / (n + 1) ** 2 for n in range(300)],
    ],
)
def test_alias_table_probabilities_match_normalized_weights(spark, weights):
    random.Random(1).shuffle(weights)
    slots = build_alias_table(
        create_local_df(spark, list(enumerate(map(float, weights))), WEIGHT_SCHEMA)
    ).collect()
    probs = Counter()
    for _, choice, prob, alias in slots:
        assert 0 <= prob <= 1
        probs[choice] += prob / len(slots)
        probs[alias] += (1 - prob) / len(slots)
    assert sorted(slot.slot for slot in slots) == list(range(1, len(weights) + 1))
    assert probs == pytest.approx(
        {choice: weight / sum(weights) for choice, weight in enumerate(weights)}
    )


def test_weighted_choice_follows_weights_and_is_independent_of_partitioning(
    spark, at_scale
):
    weight_rows = [
        (1, 5.0),
        (2, 0.0),
        (3, None),
        (4, 1.0),
        (4, 2.0),
        (None, 1.0),
        *[(n, 0.01) for n in range(10, 400)],
    ]
    samples = with_weighted_choice(
        spark.range(20_000),
        ["id"],
        create_local_df(spark, weight_rows, WEIGHT_SCHEMA),
        "choice",
        1,
    )
    samples = dict(samples.collect())
    assert_frequencies(list(samples.values()), {**dict(weight_rows), 3: 0, 4: 3})
    repartitioned_weights_df = create_local_df(
        spark, weight_rows[::-1], WEIGHT_SCHEMA
    ).repartition(5)
    resampled_df = with_weighted_choice(
        spark.range(0, 900, 3, 2), ["id"], repartitioned_weights_df, "choice", 1
    )
    assert dict(resampled_df.collect()).items() <= samples.items()


def test_zero_total_weight_yields_null_and_invalid_weights_raise(spark):
    sampled_df = with_weighted_choice(
        spark.range(2),
        ["id"],
        create_local_df(spark, [(1, 0.0)], WEIGHT_SCHEMA),
        "choice",
        1,
    )
    assert rows_of(sampled_df) == [(0, None), (1, None)]
    for weight in (-1.0, math.inf, math.nan):
        with pytest.raises(ValueError, match="finite"):
            build_alias_table(
                create_local_df(spark, [(1, 1.0), (2, weight)], WEIGHT_SCHEMA)
            )


def test_weighted_table_draw_samples_days_and_products_independently(
    spark, generated_dir
):
    line_items = read_table(generated_dir, "fact_sales")
    rows = sales.weighted_table_draw(spark, generated_dir).collect()
    category_by_product = {
        row["product_id"]: row["category_id"]
        for row in read_table(generated_dir, "dim_product")
    }
    product_weights = Counter(
        line["product_id"]
        for line in line_items
        if line["product_id"] in category_by_product
    )
    day_weights = {
        day: MONTH_WEIGHTS.get(day.month, 1)
        for day in (date(2024, 11, 23) + timedelta(n) for n in range(366))
    }
    joint_weights = Counter()
    for day, day_weight in day_weights.items():
        for product_id, product_weight in product_weights.items():
            joint_weights[day.month, category_by_product[product_id]] += (
                day_weight * product_weight
            )
    assert sorted(row.order_id for row in rows) == sorted(
        {line["order_id"] for line in line_items} - {None}
    )
    assert_frequencies([row.drawn_day for row in rows], day_weights)
    assert_frequencies([row.drawn_product_id for row in rows], product_weights)
    assert_frequencies(
        [
            (row.drawn_day.month, category_by_product[row.drawn_product_id])
            for row in rows
        ],
        joint_weights,
    )


def test_reservoirs_keep_lowest_hashes_when_built_or_merged(spark, monkeypatch):
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 1 WHEN id < 5000 THEN 2 END AS team"
    )
    expected = []
    for team in (1, 2, None):
        lowest_hash_rows = (
            df.where(col("team").eqNullSafe(team))
            .orderBy(sampling.uniform(5, "id"))
            .take(40)
        )
        expected += [(*row, rank) for rank, row in enumerate(lowest_hash_rows, 1)]

    monkeypatch.setattr(sampling, "MERGE_FAN_IN", 3)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "10"}):
        reservoirs = [
            sampling.build_reservoirs(df.where(predicate), ["team"], "id", 40, 5)
            for predicate in ("id < 4000", "id > 1")
        ]
        assert rows_of(sampling.build_reservoirs(df, ["team"], "id", 40, 5)) == sorted(
            expected
        )
    assert rows_of(
        sampling.merge_reservoirs(reservoirs, ["team"], "id", 40, 5)
    ) == sorted(expected)


def test_sales_sample_is_uniform_within_each_store(spark, data_dir):
    amounts_by_store = defaultdict(dict)
    samples_by_store = defaultdict(list)
    for line in read_table(data_dir, "fact_sales"):
        amounts_by_store[line["store_id"]][line["transaction_id"]] = line[
            "total_amount"
        ] and float(line["total_amount"])
    for row in (
        sales.store_sales_sample(spark, data_dir, size=100).orderBy("draw_no").collect()
    ):
        samples_by_store[row.store_id].append(row)
    assert set(samples_by_store) == set(amounts_by_store)
    for store_id, amounts in amounts_by_store.items():
        sample_size, median_id = (
            min(100, len(amounts)),
            sorted(amounts)[len(amounts) // 2],
        )
        assert [row.draw_no for row in samples_by_store[store_id]] == list(
            range(1, sample_size + 1)
        )
        assert (
            len({row[2:4] for row in samples_by_store[store_id]} & amounts.items())
            == sample_size
        )
        assert {row[4:] for row in samples_by_store[store_id]} == {
            (len(amounts), len(amounts) / sample_size)
        }
        assert abs(
            sum(row.transaction_id < median_id for row in samples_by_store[store_id])
            - sample_size / 2
        ) <= 2 * math.sqrt(sample_size)


def test_weighted_samples_match_reference_priority_sampling_before_and_after_merge(
    spark,
):
    df = spark.range(900).selectExpr(
        "id", "IF(id < 4, 1, NULL) AS team", "pow(id % 30 + 1, 3) AS w"
    )
    invalid_weight_rows = [
        (-1, 1, 0.0),
        (-2, 1, None),
        (-3, 1, math.nan),
        (-4, 2, -1.0),
    ]
    invalid_weights_df = create_local_df(
        spark, invalid_weight_rows, "id long, team int, w double"
    )
    hashed_rows = df.withColumn("hash", sampling.uniform(5, "id")).collect()
    expected = []
    for team in (1, None):
        ranked = sorted(
            (row for row in hashed_rows if row.team == team),
            key=lambda row: -row.w / row.hash,
        )
        threshold = ranked[200].w / ranked[200].hash if len(ranked) > 200 else 0
        expected += [
            (*row[:3], rank, max(1.0, threshold / row.w))
            for rank, row in enumerate(ranked[:200], 1)
        ]
    assert_rows(
        sampling.sample_by_weight(
            df.union(invalid_weights_df), ["team"], "id", 200, 5, col("w")
        ),
        expected,
    )

    reservoir_args = (["team"], "id", 201, 5, col("w"))
    reservoirs = [
        sampling.build_reservoirs(df.where(predicate), *reservoir_args)
        for predicate in ("id < 600", "id > 300")
    ]
    merged_df = sampling.merge_reservoirs(reservoirs, *reservoir_args)
    assert_rows(
        sampling.sample_by_weight(merged_df, ["team"], "id", 200, 5, col("w")), expected
    )


def test_revenue_estimates_are_unbiased_with_calibrated_standard_errors(
    spark, tmp_path
):
    amounts = [
        *np.random.default_rng(0).lognormal(3, 1, 96).round(2).tolist(),
        90_000,
        -40_000,
        0,
        None,
    ]
    line_items = [
        {
            "transaction_id": store_id * 100 + i,
            "store_id": store_id,
            "total_amount": amount,
        }
        for store_id in range(400)
        for i, amount in enumerate(amounts)
    ]
    line_items += [{"transaction_id": -1, "total_amount": 7}] * 2
    sample = sales.value_weighted_sample(
        spark, write_tables(tmp_path, fact_sales=line_items), size=20
    ).toPandas()
    null_store_sample = sample[sample.store_id.isna()]
    sample = sample.dropna()
    assert null_store_sample.iloc[:, 1:].values.tolist() == [[1, -1, 7, 1, 7, 0]]
    assert (
        len(sample) == 400 * 20
        and sample[sample.total_amount.abs() > 30_000].sample_weight.tolist()
        == [1] * 800
    )

    estimates = sample.groupby("store_id").first()
    empirical_std = estimates.estimated_revenue.std()
    assert abs(
        estimates.estimated_revenue.mean() - sum(amounts[:-1])
    ) < 4 * empirical_std / math.sqrt(len(estimates))
    assert math.sqrt((estimates.standard_error**2).mean()) == pytest.approx(
        empirical_std, rel=0.15
    )
