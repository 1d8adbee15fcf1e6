import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import median

import pytest

from stockloom.plans import inventory
from stockloom.plans.inventory.counts import merge_stock_counts
from stockloom.plans.inventory.replenishment import estimate_demand
from stockloom.sources.warehouse import open_tables
from tests.support import (
    assert_rows,
    read_table,
    rows_of,
    create_table_df,
    write_tables,
)


def test_stock_count_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, warehouse
):
    stock_counts = read_table(awkward_dir, "fact_inventory")
    for batch in (
        stock_counts[1::3],
        stock_counts[::3],
        [],
        stock_counts[2::3],
        stock_counts[::3],
    ):
        merge_stock_counts(warehouse, create_table_df(spark, "fact_inventory", batch))
    rows_by_arrival = sorted(tuple(row.values()) for row in stock_counts)
    assert_rows(
        warehouse.read("fact_inventory"),
        {row[1:4]: row for row in rows_by_arrival}.values(),
    )


def test_tracked_products_are_sampled_uniformly(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dim_product=[(product_id, f"S{product_id}") for product_id in range(6000)],
    )
    sample = rows_of(inventory.tracked_product_sample(spark, data_dir))
    assert [rank for rank, _, _ in sample] == list(range(1, 2001))
    assert (
        len({product_id for _, product_id, sku in sample if sku == f"S{product_id}"})
        == 2000
    )
    assert abs(
        sum(product_id < 3000 for _, product_id, _ in sample[:1000]) - 500
    ) <= 2.5 * math.sqrt(1000)


def test_snapshots_resample_physical_stores_and_include_all_products_for_others(
    spark, data_dir
):
    products = {row["product_id"] for row in read_table(data_dir, "dim_product")}
    is_physical = {
        row["store_id"]: row["store_type"] == "Physical"
        for row in read_table(data_dir, "dim_store")
    }
    assortments = defaultdict(list)
    for day, store, product, is_sampled in inventory.snapshot_assortment(
        spark, data_dir
    ).collect():
        assert is_sampled == is_physical[store]
        assortments[day, store].append(product)

    snapshot_dates = [
        date(2025, 11, 23),
        *[date(2024, 11, 23) + timedelta(days=30 * step) for step in range(12)],
    ]
    assert set(assortments) == {
        (day, store) for day in snapshot_dates for store in is_physical
    }
    for (_, store), ids in assortments.items():
        assert (
            len(ids)
            == len(set(ids) & products)
            == min(500 if is_physical[store] else math.inf, len(products))
        )

    samples = [
        frozenset(ids) for (_, store), ids in assortments.items() if is_physical[store]
    ]
    median_id = median(products)
    below_median = [product < median_id for sample in samples for product in sample]
    assert abs(sum(below_median) - len(below_median) / 2) <= 2.5 * math.sqrt(
        len(below_median)
    )
    assert len(set(samples)) == (len(samples) if len(products) >= 600 else 1)


def test_demand_estimate_outperforms_store_product_average_on_holdout(
    spark, generated_dir
):
    tables = open_tables(spark, generated_dir)
    sales = {
        row["transaction_id"]: row for row in read_table(generated_dir, "fact_sales")
    }.values()
    order_dates = [sale["order_date"].date() for sale in sales]
    cutoff = max(order_dates) - timedelta(days=89)
    train, holdout = Counter(), Counter()
    for sale, day in zip(sales, order_dates):
        (train if day < cutoff else holdout)[
            sale["store_id"], sale["product_id"]
        ] += max(sale["quantity"] or 0, 0)

    store_product_df = (
        tables.read("fact_inventory").select("store_id", "product_id").distinct()
    )
    estimates = estimate_demand(
        tables.read("fact_sales").where(f"order_date < '{cutoff}'"), store_product_df
    ).collect()
    history_days = (cutoff - min(order_dates)).days
    model_error = sum(
        (90 * demand - holdout[store, product]) ** 2
        for store, product, demand in estimates
    )
    baseline_error = sum(
        (90 * train[row[:2]] / history_days - holdout[row[:2]]) ** 2
        for row in estimates
    )
    assert model_error < baseline_error


def test_replenishment_orders_up_to_target_stock(spark, tmp_path):
    today = date(2025, 6, 30)
    sales = [
        {
            "transaction_id": days_ago,
            "order_date": datetime(2025, 6, 30) - timedelta(days=days_ago),
            "quantity": 2,
        }
        | {"store_id": 1, "product_id": 1}
        for days_ago in range(100)
    ]
    stock = [
        (1, today, 1, 1, 99, 5),
        (2, today, 1, 1, 10, 5),
        (3, today, 1, 2, -3, 5),
        (4, today, 1, 3, 40, None),
        (5, today, 1, 4, None, 5),
        (6, today - timedelta(days=200), 2, 1, 0, 5),
        (7, today - timedelta(days=30), 1, 5, 1, 5),
    ]
    plan_df = inventory.replenishment_plan(
        spark, write_tables(tmp_path, fact_sales=sales * 2, fact_inventory=stock)
    )
    target_stock = math.ceil(2 * 44 + 1.645 * math.sqrt(2 * 44))
    assert rows_of(
        plan_df,
        "store_id",
        "product_id",
        "daily_demand",
        "target_stock",
        "order_quantity",
    ) == [
        (1, 1, pytest.approx(2), target_stock, target_stock - 10),
        (1, 2, 0, 6, 6),
        (1, 3, 0, 0, 0),
        (1, 4, 0, 6, None),
        (1, 5, 0, 6, 5),
        (2, 1, 0, 6, 6),
    ]
    flagged_rows = rows_of(
        plan_df.where("count_status != 'current'"),
        "store_id",
        "product_id",
        "count_status",
    )
    assert flagged_rows == [(1, 4, "unrecorded"), (2, 1, "stale")]
