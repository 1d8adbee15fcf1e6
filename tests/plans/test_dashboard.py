from datetime import date

from stockloom.plans import dashboard, sales
from stockloom.plans.dashboard import sql
from stockloom.plans.dashboard.selection import Selection
from stockloom.plans.sales.overview import Slicers
from stockloom.sources.warehouse import open_tables
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_sql, plan_of, read_table, write_tables

KIOSK_IN_AUTUMN = Selection(date(2024, 10, 1), date(2024, 12, 31), "Kiosk")


def test_filtered_refresh_matches_sql_on_prefiltered_tables(
    spark, awkward_dir, tmp_path, warehouse
):
    tables = generate_edge_case_tables()
    tables["dim_store"] = [
        store for store in tables["dim_store"] if store[1] == "Kiosk"
    ]
    tables["fact_sales"] = [
        sale
        for sale in tables["fact_sales"]
        if sale[2].year == 2024 and sale[2].month >= 10
    ]
    filtered_dir = write_tables(tmp_path / "filtered", **tables)

    dashboard.dashboard_refresh(spark, awkward_dir, warehouse.root)
    dashboard.dashboard_refresh(spark, awkward_dir, warehouse.root, KIOSK_IN_AUTUMN)
    stored_tables = open_tables(spark, warehouse.root)
    assert len(stored_tables.names()) == 13
    for name in stored_tables.names():
        assert_matches_sql(
            stored_tables.read(name), filtered_dir, getattr(sql, name.upper())
        )


def test_nothing_is_published_without_sales(spark, empty_dir, warehouse):
    assert dashboard.dashboard_refresh(spark, empty_dir, warehouse.root).isEmpty()
    assert open_tables(spark, warehouse.root).names() == []


def test_scans_use_predicate_pushdown_and_column_pruning(spark, generated_dir):
    plan = plan_of(dashboard.store_performance(spark, generated_dir, KIOSK_IN_AUTUMN))
    assert "GreaterThanOrEqual(order_date,2024-10-01T00:00)" in plan
    assert "LessThan(order_date,2025-01-01T00:00)" in plan
    assert "EqualTo(store_name,Kiosk)" in plan
    assert not any(
        column in plan
        for column in ("payment_method", "product_name", "description_clean")
    )


def test_null_region_slicer_selects_unknown_customers_without_filtering_stock(
    spark, awkward_dir
):
    regions = {
        row["customer_id"]: row["customer_region"]
        for row in read_table(awkward_dir, "dim_customer")
    }
    null_region_count = sum(
        regions.get(row["customer_id"]) is None
        for row in read_table(awkward_dir, "fact_sales")
    )
    total_stock = sum(
        row["stock_on_hand"] or 0 for row in read_table(awkward_dir, "fact_inventory")
    )

    months = sales.sliced_measures(
        spark, awkward_dir, Slicers(members={"customer_region": [None]})
    ).collect()
    assert sum(month.line_count for month in months) == null_region_count
    assert sum(month.stock_on_hand or 0 for month in months) == total_stock


def test_size_slicer_counts_line_once_when_multiple_sizes_match(spark, generated_dir):
    uk_slicers = Slicers(members={"size_region": ["UK"]})
    by_material_df = sales.sales_measures(
        spark, generated_dir, ["material_main"], ["line_count"], uk_slicers
    )
    query = """SELECT count(*) AS line_count FROM fact_sales WHERE product_id IN (
                   SELECT product_id FROM bridge_product_size JOIN dim_size USING (size_id)
                   WHERE contains(size_label, 'UK'))"""
    assert_matches_sql(
        by_material_df.selectExpr("sum(line_count) AS line_count"), generated_dir, query
    )
