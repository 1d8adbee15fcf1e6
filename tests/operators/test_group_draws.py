import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, nullif

from stockloom.operators.guide_table import with_grouped_weighted_choice
from stockloom.plans import sales
from stockloom.sources.scratch import create_local_df
from tests.operators.test_draws import assert_frequencies
from tests.support import plan_of, read_table

WEIGHT_SCHEMA = "shop long, choice long, weight double"
WEIGHTS_BY_SHOP = {
    0: {1: 5.0, 2: 0.0, 3: 1.0, **dict.fromkeys(range(10, 300), 0.01)},
    1: {1: 1e-30, 2: 3e-30},
    2: {7: 1e300},
    3: {1: 0.0},
    None: {None: 1.0, 8: 2.0},
}


def create_visits_df(spark, step: int = 1):
    return spark.range(0, 30_000, step).withColumn(
        "shop", nullif(col("id") % 6, lit(5))
    )


def test_each_group_is_sampled_independently_by_its_weights(spark, at_scale):
    weight_rows = [
        (shop, choice, weight / 2)
        for shop, weights in WEIGHTS_BY_SHOP.items()
        for choice, weight in weights.items()
    ] * 2
    weights = create_local_df(spark, [*weight_rows, (0, 4, None)], WEIGHT_SCHEMA)
    sampled_df = with_grouped_weighted_choice(
        create_visits_df(spark), ["id"], weights, ["shop"], "choice", seed=1
    )
    assert "NestedLoop" not in plan_of(sampled_df)
    rows = sampled_df.collect()
    samples_by_shop = defaultdict(list)
    for _, shop, choice in rows:
        samples_by_shop[shop].append(choice)
    assert sorted(row.id for row in rows) == list(range(30_000))
    assert set(samples_by_shop[3]) == set(samples_by_shop[4]) == {None}
    for shop in (0, 1, 2, None):
        assert_frequencies(samples_by_shop[shop], WEIGHTS_BY_SHOP[shop])

    extended_weights_df = create_local_df(
        spark, [(-1, 1, 9.0), *weight_rows[::-1]], WEIGHT_SCHEMA
    ).repartition(5)
    resampled_df = with_grouped_weighted_choice(
        create_visits_df(spark, 7),
        ["id"],
        extended_weights_df,
        ["shop"],
        "choice",
        seed=1,
        rows_per_cell=2,
    )
    assert set(resampled_df.collect()) == {row for row in rows if row.id % 7 == 0}


@pytest.mark.parametrize("weight", [-1.0, math.inf, math.nan])
def test_invalid_weights_raise(spark, weight):
    weights_df = create_local_df(spark, [(0, 1, 1.0), (1, 1, weight)], WEIGHT_SCHEMA)
    with pytest.raises(ValueError, match="finite"):
        with_grouped_weighted_choice(
            create_visits_df(spark), ["id"], weights_df, ["shop"], "choice", seed=1
        )


def test_store_demand_draw_samples_products_sold_in_same_store_and_month(
    spark, data_dir
):
    line_items = {
        line["transaction_id"]: line for line in read_table(data_dir, "fact_sales")
    }
    valid_product_ids = {
        product["product_id"] for product in read_table(data_dir, "dim_product")
    }
    sales_counts = defaultdict(Counter)
    for line in line_items.values():
        if line["product_id"] in valid_product_ids:
            sales_counts[line["store_id"], f"{line['order_date']:%Y-%m}"][
                line["product_id"]
            ] += 1
    rows = sales.store_demand_draw(spark, data_dir).collect()
    assert sorted(row.transaction_id for row in rows) == sorted(line_items)
    expected = Counter()
    for group, size in Counter((row.store_id, row.year_month) for row in rows).items():
        expected.update(
            {
                product: size * count / sales_counts[group].total()
                for product, count in sales_counts[group].items()
            }
        )
    assert all(
        row.drawn_product_id in (sales_counts[row.store_id, row.year_month] or [None])
        for row in rows
    )
    assert_frequencies(
        [row.drawn_product_id for row in rows if row.drawn_product_id is not None],
        expected,
    )
