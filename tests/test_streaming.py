"""Streaming results must match batch results despite out-of-order data and a crash before the checkpoint commit."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockloom import cli
from stockloom.sources.sql_warehouse import DEFINITION_FOLDER, SqlWarehouse
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import Warehouse, open_tables
from stockloom.streaming import products, sales, stock
from stockloom.streaming.runner import Landing
from tests import brute_force
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    read_table,
    rows_of,
    session_settings,
    get_shuffle_partitionings,
    create_table_df,
    write_tables,
)


@pytest.fixture(params=[Warehouse, SqlWarehouse])
def deliver(request, spark, awkward_dir, tmp_path: Path):
    def run(table: str, start_stream, *args) -> Tables:
        """Stream a table in random order as three micro-batches, replaying the second by deleting its commit file.

        For a SQL warehouse, also delete that batch's bookmark to simulate a crash between appending the data and
        writing the table definitions.
        """
        rows = read_table(awkward_dir, table)
        random.Random(1).shuffle(rows)
        landing_dir = tmp_path / "landing"
        root = tmp_path / "warehouse"
        landing_dir.mkdir()
        request.param(spark, str(root))

        def ingest_batches(*batch_ids: int) -> None:
            for batch_id in batch_ids:
                pq.write_table(
                    arrow_table(table, rows[batch_id::3]),
                    landing_dir / f"{batch_id}.parquet",
                )
            start_stream(
                spark, Landing(str(landing_dir), files_per_batch=1), str(root), *args
            ).awaitTermination()

        ingest_batches(0, 1)
        (commits_dir,) = root.glob("_streams/*/commits")
        (commits_dir / "1").unlink()
        (commits_dir / ".1.crc").unlink(missing_ok=True)
        for latest_definition in sorted(root.glob(f"{DEFINITION_FOLDER}/*/*.json"))[
            -1:
        ]:
            latest_definition.unlink()
            latest_definition.with_name(f".{latest_definition.name}.crc").unlink(
                missing_ok=True
            )
        ingest_batches(2)
        return open_tables(spark, str(root))

    return run


def test_sales_are_loaded_or_quarantined_exactly_once(deliver, awkward_dir):
    warehouse = deliver("fact_sales", sales.start_sales_load, awkward_dir)
    valid_ids = {
        name: {row[f"{name}_id"] for row in read_table(awkward_dir, f"dim_{name}")}
        | allowed
        for name, allowed in (
            ("product", set()),
            ("store", {None}),
            ("customer", {None}),
        )
    }
    errors_by_row = {
        tuple(row.values()): [
            f"unknown_{name}"
            for name, ids in valid_ids.items()
            if row[f"{name}_id"] not in ids
        ]
        for row in read_table(awkward_dir, "fact_sales")
    }
    assert_rows(
        warehouse.read(sales.SALES_TABLE),
        [row for row, errors in errors_by_row.items() if not errors],
    )
    assert_rows(
        warehouse.read(sales.QUARANTINE_TABLE),
        [(*row, errors[0]) for row, errors in errors_by_row.items() if errors],
    )


@pytest.fixture
def dimensions(spark, tmp_path: Path) -> Tables:
    """Create dimension tables for product 1, store 2 and customer 3, with duplicate IDs and a null product ID."""
    dimension_rows = {
        "dim_product": [(1,), (1,), (None,)],
        "dim_store": [(2,), (2,)],
        "dim_customer": [(3,), (3,)],
    }
    return open_tables(spark, write_tables(tmp_path / "dimensions", **dimension_rows))


def sales_lines(spark, *keys: tuple):
    columns = ("transaction_id", "product_id", "store_id", "customer_id")
    return create_table_df(
        spark, "fact_sales", [dict(zip(columns, row)) for row in keys]
    )


def test_large_dimension_join_does_not_shuffle_sales_by_foreign_key(spark, tmp_path):
    dimension_rows = [(i,) for i in range(5000)]
    dimensions = open_tables(
        spark,
        write_tables(tmp_path, dim_product=dimension_rows, dim_customer=dimension_rows),
    )
    sales_df = sales_lines(spark, *[(i, i, None, i) for i in range(5001)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        orphans_df = sales.find_orphan_transactions(sales_df, dimensions)
        assert all(
            "hashpartitioning(transaction_id" in partitioning
            for partitioning in get_shuffle_partitionings(orphans_df, "transaction_id")
        )
        assert rows_of(orphans_df) == [(5000, "unknown_product")]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_reports_first_unknown_foreign_key_for_each_duplicate(
    spark, dimensions, broadcast_limit
):
    valid_rows = [(1, 1, 2, 3), (2, 1, None, None)]
    wrong_dimension_rows = [(3, 2, 2, 3), (4, 1, 1, 1), (5, 1, 2, 2)]
    duplicate_rows = [
        (6, None, 9, 9),
        (6, None, 9, 9),
        (7, 1, 2, 3),
        (7, 1, 9, 9),
        (7, 1, 2, 9),
    ]
    sales_df = sales_lines(
        spark, *valid_rows, *wrong_dimension_rows, *duplicate_rows, (None, 9, 9, 9)
    )
    expected = [
        (3, "product"),
        (4, "store"),
        (5, "customer"),
        (6, "product"),
        (7, "store"),
        (7, "customer"),
    ]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_rows(
            sales.find_orphan_transactions(sales_df, dimensions),
            [(txn_id, f"unknown_{name}") for txn_id, name in expected],
        )


def test_empty_and_duplicate_batches_add_no_rows(spark, warehouse, dimensions):
    sales_df = sales_lines(spark, (1, 1, 2, 3), (2, 9, 2, 3))
    for batch_id, batch_df in enumerate([sales_lines(spark), sales_df, sales_df]):
        sales.load_sales(warehouse, batch_df, {"load": batch_id}, dimensions.root)
    assert rows_of(warehouse.read(sales.SALES_TABLE), "transaction_id") == [(1,)]
    assert rows_of(
        warehouse.read(sales.QUARANTINE_TABLE), "transaction_id", "status"
    ) == [(2, "unknown_product")]


def test_daily_revenue_counts_order_split_across_batches_once(deliver, awkward_dir):
    warehouse = deliver("fact_sales", sales.start_daily_revenue, awkward_dir)
    query = """SELECT order_date::DATE AS order_day, store_type, sum(total_amount) AS revenue,
                   sum(profit) AS profit, count(*) AS line_count, count(DISTINCT order_id) AS order_count
               FROM fact_sales LEFT JOIN dim_store USING (store_id) GROUP BY ALL"""
    assert_matches_sql(warehouse.read(sales.DAILY_TABLE), awkward_dir, query)


def test_keeps_first_row_per_sku_regardless_of_arrival_order(deliver, awkward_dir):
    warehouse = deliver("raw_catalog", products.start_catalog_products)
    raw_rows = read_table(awkward_dir, "raw_catalog")
    sku_counts = Counter(row["sku"] for row in brute_force.parse_scraped_rows(raw_rows))
    first_rows = brute_force.scraped_products(raw_rows).values()
    expected = [
        (
            row["sku"],
            row["id_raw"],
            row["product_name"],
            row["price"],
            sku_counts[row["sku"]],
        )
        for row in first_rows
    ]
    assert_rows(warehouse.read("scraped_products"), expected)


def test_late_arriving_snapshot_does_not_overwrite_newer_snapshot(deliver, awkward_dir):
    warehouse = deliver("fact_inventory", stock.start_stock_levels)
    query = """SELECT * EXCLUDE (last_restock_date), coalesce(stock_on_hand <= reorder_point, false) AS is_low
               FROM fact_inventory
               QUALIFY row_number() OVER (
                   PARTITION BY store_id, product_id ORDER BY snapshot_date DESC, inventory_id DESC) = 1"""
    assert_matches_sql(warehouse.read("stock_levels"), awkward_dir, query)


def test_small_batch_appends_only_its_own_rows_until_compaction(
    spark, warehouse, tmp_path
):
    (landing_dir := tmp_path / "landing").mkdir()
    for first_id, batch_size in ((0, 5000), (5000, 100)):
        rows = [{"id_raw": first_id + i, "sku_raw": f"s{i}"} for i in range(batch_size)]
        pq.write_table(
            arrow_table("raw_catalog", rows), landing_dir / f"{batch_size}.parquet"
        )
        products.start_catalog_products(
            spark, Landing(str(landing_dir)), warehouse.root
        ).awaitTermination()
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(warehouse.root).rglob("*.parquet")
        )
        == 5100
    )

    rows_before_compaction = products.current_products(
        Warehouse(spark, warehouse.root)
    ).collect()
    cli.main(["compact", products.PRODUCT_LOG, "--warehouse", warehouse.root])
    assert_rows(
        Warehouse(spark, warehouse.root).read(products.PRODUCT_LOG),
        rows_before_compaction,
    )
