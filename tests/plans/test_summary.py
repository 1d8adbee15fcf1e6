"""Tests for filtered KPIs from the summary table, bitmap summaries, split trees and stock transfer plans."""

import random
from datetime import date, timedelta

from pyspark.sql.functions import lit

from stockloom.cli import main
from stockloom.operators.bitmaps import merge_bitmap_summary, build_bitmap_summary
from stockloom.operators.reshape import union_by_name
from stockloom.operators.split_tree import build_greedy_tree
from stockloom.plans import dashboard, inventory
from stockloom.plans.dashboard.selection import Selection
from stockloom.plans.dashboard.summary import (
    SUMMARY_TABLE,
    compute_filtered_kpis,
    store_summary,
)
from stockloom.sources.scratch import create_local_df
from stockloom.sources.warehouse import open_tables
from tests.awkward import CATEGORIES, STORES
from tests.support import assert_rows, plan_of, rows_of, write_tables


def test_filtered_kpis_match_sales_kpis_without_scanning_sales(
    spark, awkward_dir, warehouse, capsys
):
    for _ in range(2):
        store_summary(open_tables(spark, awkward_dir), warehouse)
    rng = random.Random(5)
    filters = {"all": Selection(), "unknown": Selection(store="Nowhere")}
    for i in range(20):
        start_date = date(2024, 9, 15) + timedelta(rng.randrange(200))
        date_range = rng.choice([None, start_date]), rng.choice(
            [None, start_date + timedelta(rng.randrange(90))]
        )
        dimension_values = rng.choice([None, rng.choice(STORES)[1]]), rng.choice(
            [None, rng.choice(CATEGORIES)]
        )
        filters[str(i)] = Selection(*date_range, *dimension_values)

    actual_df = union_by_name(
        compute_filtered_kpis(warehouse, spec).select(lit(name).alias("name"), "*")
        for name, spec in filters.items()
    )
    expected_df = dashboard.sales_kpis(spark, awkward_dir, filters)
    assert_rows(actual_df, expected_df.drop("revenue_text", "margin_text").collect())
    assert all(SUMMARY_TABLE in file for file in actual_df.inputFiles())
    assert "GreaterThanOrEqual(order_date" in plan_of(
        compute_filtered_kpis(warehouse, Selection(date(2025, 1, 1)))
    )
    main(["figures", "--data", warehouse.root, "--store", "Kiosk"])
    assert "basket_size" in capsys.readouterr().out


def test_bitmap_summary_packs_only_values_shared_across_cells(spark, at_scale):
    shared_df = spark.range(12_800).selectExpr(
        "explode(array(id % 2, 2)) AS cell", "xxhash64(id) AS value"
    )
    df = shared_df.union(spark.range(5000).selectExpr("3", "nullif(id, 0)")).withColumn(
        "amount", lit(1)
    )
    summary = build_bitmap_summary(df, ["cell"], "value", ["amount"]).cache()
    assert summary.count() == 4 + 2 * 12_800 // 64
    assert rows_of(merge_bitmap_summary(summary, [], ["amount"], "values")) == [
        (30_600, 12_800 + 4999)
    ]
    assert rows_of(
        merge_bitmap_summary(summary.where("cell IN (0, 3)"), [], ["amount"], "values")
    ) == [(11_400, 6400 + 4999)]


def test_greedy_tree_selects_split_per_branch(spark, at_scale):
    rows = [
        ("x", "p", "u", 5),
        ("x", "p", "v", 5),
        (None, "q", "w", 4),
        (None, "r", "w", 4),
        ("x", "s", "t", 1),
    ]
    df = create_local_df(spark, rows, "a string, b string, c string, sold long")
    tree_df = build_greedy_tree(df, ["a", "b", "c"], ["sold"], by="sold", depth=2)
    internal_nodes = [("", None, "a", 19), ("a", "x", "b", 11), ("a", None, "c", 8)]
    leaf_nodes = [("a>b", "x", None, 1), ("a>b", "x", None, 10), ("a>c", None, None, 8)]
    assert (
        rows_of(tree_df, "split_path", "a", "next_split", "sold")
        == internal_nodes + leaf_nodes
    )


def test_transfers_fill_largest_shortfall_first_without_understocking_source_stores(
    spark, tmp_path
):
    stock_levels = {
        1: (13, 5),
        2: (9, 5),
        3: (-2, 5),
        4: (2, 5),
        5: (2, 5),
        6: (None, 5),
        7: (6, 5),
    }
    snapshots = [
        (store, "2025-02-01", store, 1, *level) for store, level in stock_levels.items()
    ]
    superseded = [(0, "2025-02-01", 6, 1, 90, 5), (99, "2025-01-01", 1, 1, 90, 5)]
    stores = [(store,) for store in stock_levels]
    data_dir = write_tables(
        tmp_path,
        dim_store=stores,
        dim_product=[(1, "a")],
        fact_inventory=snapshots + superseded,
    )
    assert rows_of(inventory.stock_transfer_plan(spark, data_dir)) == [
        (1, 1, 3, 7),
        (1, 2, 3, 1),
        (1, 2, 4, 2),
    ]
