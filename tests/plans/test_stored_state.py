"""Tests for jobs that run against existing warehouse tables, or tables that changed after a result was stored."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from stockloom.plans import (
    brands,
    catalog,
    customers,
    dashboard,
    products,
    quality,
    sales,
)
from stockloom.plans.catalog import sql as catalog_sql
from stockloom.plans.maintenance.setup import load_tables
from stockloom.schemas import WAREHOUSE_TABLES
from stockloom.sources.warehouse import Warehouse, open_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_table,
    rows_of,
    create_table_df,
    write_tables,
)

DERIVED_REPORTS = (
    customers.segment_shares,
    customers.segment_category_matrix,
    customers.champion_influencers,
    brands.brand_parents,
    brands.brand_family_revenue,
    brands.canonical_brand_revenue,
    products.cluster_performance,
)


def test_upsert_after_setup_preserves_ids(spark, awkward_dir, warehouse):
    warehouse.create(WAREHOUSE_TABLES)
    merged_df = catalog.product_upsert(spark, awkward_dir, warehouse.root)
    assert_matches_sql(merged_df, awkward_dir, catalog_sql.PRODUCT_UPSERT)


@pytest.mark.parametrize(
    "job",
    [catalog.product_upsert, catalog.catalog_incremental_load, brands.brand_rebuild],
)
def test_rewrite_preserves_undeclared_product_columns(spark, tmp_path, warehouse, job):
    raw_rows = [{"id_raw": 1, "sku_raw": "a"}]
    data_dir = write_tables(
        tmp_path / "data", dim_product=[(7, "a", "Abc coat")], raw_catalog=raw_rows
    )
    path = f"{data_dir}/dim_product.parquet"
    pq.write_table(
        pq.read_table(path)
        .append_column("material_id", [[3]])
        .append_column("buyer", [["Kim"]]),
        path,
    )
    job(spark, data_dir, warehouse.root)
    stored_df = open_tables(spark, warehouse.root).read("dim_product")
    assert rows_of(stored_df, "product_id", "material_id", "buyer") == [(7, 3, "Kim")]


def test_dashboard_includes_sale_of_upserted_product(spark, tmp_path, warehouse):
    raw_row = {
        "id_raw": 1,
        "sku_raw": "new",
        "category_raw": "Capes",
        "description_raw": "[{'Brand': 'Abc'}]",
    }
    data_dir = write_tables(
        tmp_path / "data",
        dim_product=[(7, "old")],
        raw_catalog=[raw_row],
        dim_store=[(1,)],
    )
    catalog.product_upsert(spark, data_dir, warehouse.root)
    load_tables(
        open_tables(spark, data_dir),
        warehouse,
        {"dim_store": "append", "dim_customer": "append"},
    )
    sale = {
        "transaction_id": 1,
        "order_date": "2025-01-01",
        "store_id": 1,
        "product_id": 8,
    }
    warehouse.write("fact_sales", create_table_df(spark, "fact_sales", [sale]))
    assert rows_of(
        dashboard.sales_star(spark, warehouse.root), "category_name", "brand_name"
    ) == [("Capes", "Abc")]


def test_invalid_stored_brand_master_fails_verification(spark, tmp_path, warehouse):
    product = {"product_id": 1, "sku": "a", "brand_id": 1}
    data_dir = write_tables(
        tmp_path / "data", dim_product=[product], dim_brand=[(1, "ABC")]
    )
    masters = pa.table({"brand_master_id": [1, 2], "brand_canonical": ["ABC", "abc"]})
    pq.write_table(masters, f"{data_dir}/brand_master.parquet")
    load_tables(
        open_tables(spark, data_dir),
        warehouse,
        {"brand_master": "append", "dim_product": "append"},
    )
    expected = [
        ("normalized_duplicates", 1, "FAIL"),
        ("family_distinct", 0, "WARNING"),
        ("link_coverage", 0, "FAIL"),
    ]
    for folder in (data_dir, warehouse.root):
        assert_rows(brands.brand_master_verify(spark, folder), expected)


def test_reports_include_rows_appended_after_results_were_stored(
    spark, awkward_dir, warehouse
):
    source = open_tables(spark, awkward_dir)
    incremental_tables = ("fact_sales", "dim_brand", "dim_product")

    def append_hash_bucket(bucket: int) -> None:
        for name in incremental_tables:
            df = source.read(name)
            df = df.where("order_date < '2024-10-10'") if name == "fact_sales" else df
            Warehouse(spark, warehouse.root).write(
                name, df.where(pmod(xxhash64(df[0]), lit(2)) == bucket)
            )

    load_tables(source, warehouse, {"dim_category": "append", "dim_customer": "append"})
    append_hash_bucket(0)
    for job in (
        brands.brand_master_build,
        customers.rfm_segmentation,
        products.product_features,
    ):
        job(spark, warehouse.root, warehouse.root)
    stored_shares = customers.segment_shares(spark, warehouse.root).collect()
    append_hash_bucket(1)

    fresh = Warehouse(spark, f"{warehouse.root}-fresh")
    load_modes = dict.fromkeys(
        [*incremental_tables, "dim_category", "dim_customer"], "append"
    )
    load_tables(open_tables(spark, warehouse.root), fresh, load_modes)
    for report in DERIVED_REPORTS:
        assert_rows(report(spark, warehouse.root), report(spark, fresh.root).collect())
    # Linking matches the same products as a fresh build, but reuses the stored brand master records.
    linked_df, rebuilt_df = (
        brands.brand_master_link(spark, root).dropna()
        for root in (warehouse.root, fresh.root)
    )
    assert rows_of(linked_df, "product_id") == rows_of(rebuilt_df, "product_id")
    stored_df = (
        open_tables(spark, warehouse.root)
        .read("dim_product")
        .select("product_id", "brand_master_id")
        .dropna()
    )
    assert set() < set(rows_of(stored_df)) < set(rows_of(linked_df, *stored_df.columns))
    assert stored_shares
    assert_rows(
        customers.segment_shares(spark, warehouse.root, use_stored=True), stored_shares
    )


def test_repeated_export_contains_only_current_rows(spark, awkward_dir, tmp_path: Path):
    for job in (brands.brand_export_csv, sales.report_model_refresh) * 2:
        job(spark, awkward_dir, export_dir=str(tmp_path))
    assert len(csv_records(tmp_path / "dim_brand")) == len(
        read_table(awkward_dir, "dim_brand")
    )
    columns = [
        "transaction_id",
        "order_id",
        "store_id",
        "customer_id",
        "product_id",
        "quantity",
        "profit",
    ]
    exported_df = spark.read.parquet(
        f"{tmp_path}/model_sales", recursiveFileLookup=True
    ).select(columns)
    assert_rows(
        exported_df,
        [map(line.get, columns) for line in read_table(awkward_dir, "fact_sales")],
    )


def test_brand_audit_reports_all_collisions(spark, generated_dir, tmp_path: Path):
    brands.brand_fuzzy_audit(spark, generated_dir, export_dir=str(tmp_path))
    reported = csv_records(tmp_path / "brand_colliding_spellings")
    collisions = brands.brand_name_collisions(spark, generated_dir).collect()
    assert len(collisions) > 10
    assert sorted(row["brand_name"] for row in reported) == sorted(
        name for row in collisions for name in row.spellings
    )


def test_reconciliation_stores_deduplicated_exceptions_with_violated_rules(
    spark, tmp_path, warehouse
):
    valid_line = {
        "order_date": "2025-01-31",
        "quantity": 2,
        "unit_price": 5,
        "total_amount": 10,
    }
    lines = [
        valid_line | {"transaction_id": 1, "order_id": "a"},
        valid_line | {"transaction_id": 2, "order_id": "b"},
    ]
    lines += [
        valid_line
        | {"transaction_id": 3, "order_id": "b", "store_id": 1, "total_amount": 9}
    ] * 2
    data_dir = write_tables(tmp_path / "data", fact_sales=lines)
    for _ in range(2):
        quality.sales_reconciliation(spark, data_dir, warehouse.root)
    exceptions = rows_of(
        open_tables(spark, warehouse.root).read("sales_exceptions"),
        "transaction_id",
        "broken_rules",
    )
    assert exceptions == [(2, ["order_header"]), (3, ["amount", "order_header"])]


def csv_records(folder: Path) -> list[dict]:
    records = []
    for file in folder.rglob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records
