"""Check that running ID-preserving jobs in sequence retains stored rows and refreshes derived data."""

import pytest

from stockloom.plans import brands, catalog, maintenance
from stockloom.plans.maintenance.refresh import CHECKLIST_TABLE
from stockloom.plans.maintenance.setup import load_tables
from stockloom.plans.model_sql import ENRICHED_PRODUCTS
from stockloom.plans.products.sql import PREMIUM_BRANDS
from stockloom.sources.tables import MissingTableError
from stockloom.sources.warehouse import open_tables, open_warehouse
from tests import brute_force
from tests.support import (
    assert_rows,
    collect_tables,
    read_table,
    rows_of,
    run_sql,
    create_table_df,
    write_tables,
)

CATALOG_TABLES = (
    "dim_product",
    "dim_brand",
    "dim_category",
    "dim_color",
    "dim_size",
    "bridge_product_size",
)

# Immutable key columns for each table whose rows must be preserved across loads.
KEY_COLUMNS = {
    "dim_product": ("product_id", "sku"),
    "dim_brand": ("brand_id", "brand_name"),
    "dim_material": ("material_id", "material_desc"),
    "brand_master": ("brand_master_id", "brand_canonical"),
    "brand_alias": ("alias_id", "alias_text", "brand_master_id"),
}


@pytest.fixture
def live(spark, awkward_dir, warehouse) -> str:
    load_tables(
        open_tables(spark, awkward_dir),
        warehouse,
        dict.fromkeys([*CATALOG_TABLES, "raw_catalog"], "append"),
    )
    return warehouse.root


def read_table_keys(spark, root: str) -> set[tuple]:
    tables = open_tables(spark, root)
    return {
        (name, *row)
        for name, columns in KEY_COLUMNS.items()
        for row in rows_of(tables.read(name), *columns)
    }


def assert_derived_tables_current(spark, result_df, root: str, export_dir) -> None:
    """Assert that the result matches a SQL and Python recomputation from the stored products, lookups and aliases."""
    tables = open_tables(spark, root)
    data_dir = write_tables(
        export_dir,
        **{name: tables.read(name).toArrow().to_pylist() for name in CATALOG_TABLES},
    )
    master_ids = dict(
        rows_of(tables.read("brand_alias"), "alias_text", "brand_master_id")
    )
    names = dict(
        rows_of(tables.read("brand_master"), "brand_master_id", "brand_canonical")
    )
    query = f"""SELECT product_id, sku, p.brand_id, p.brand_name, description_clean, base_price, price_bucket,
                    length(description_clean),
                    coalesce(regexp_matches(lower(color_name), 'black|white|grey|beige'), false),
                    coalesce(is_premium_brand, false)
                FROM {ENRICHED_PRODUCTS} p LEFT JOIN ({PREMIUM_BRANDS}) USING (brand_id)"""
    expected = []
    for product_id, sku, brand_id, brand, description, *attributes in run_sql(
        data_dir, query
    )[1]:
        master_id = master_ids.get(brand)
        material = brute_force.extract_material(description)
        expected.append(
            (
                product_id,
                sku,
                brand_id,
                brand,
                master_id,
                names.get(master_id),
                material,
                *attributes,
            )
        )
    assert_rows(result_df, expected)


def test_reingest_extracts_brands_from_titles_and_is_idempotent(
    spark, awkward_dir, live, tmp_path
):
    result_df = maintenance.catalog_reingest(spark, live, live)
    assert_derived_tables_current(spark, result_df, live, tmp_path / "plain")
    upserted_df = catalog.product_upsert(spark, awkward_dir)
    assert rows_of(result_df, "product_id", "sku", "price") == rows_of(
        upserted_df, "product_id", "sku", "base_price"
    )
    scraped_products = brute_force.scraped_products(
        read_table(awkward_dir, "raw_catalog")
    ).values()
    title_brands = {
        (row["sku"], brute_force.extract_title_brand(row["product_name"]))
        for row in scraped_products
    }
    assert title_brands <= set(rows_of(result_df, "sku", "brand_name"))
    assert all(
        row.brand_master_id or not brute_force.normalize_name(row.brand_name or "")
        for row in result_df.collect()
    )

    first_run_tables = collect_tables(spark, live)
    initial_masters = brute_force.resolve_brand_masters(
        brand["brand_name"] for brand in read_table(awkward_dir, "dim_brand")
    )
    assert (
        set(initial_masters.values())
        <= {row[:2] for row in first_run_tables["brand_master"]}
        and len(first_run_tables[CHECKLIST_TABLE]) == 3
    )
    maintenance.catalog_reingest(spark, live, live)
    assert collect_tables(spark, live) == first_run_tables


def test_reingest_refreshes_stale_derived_data_and_preserves_ids(spark, live, tmp_path):
    for job in (
        maintenance.warehouse_upgrade,
        catalog.product_upsert,
        catalog.catalog_incremental_load,
    ):
        job(spark, live, live)
    keys_before = read_table_keys(spark, live)
    new_row = {
        "id_raw": 1,
        "sku_raw": "new",
        "product_name": "Zephyr Lane cape",
        "price_raw": "9000",
    }
    open_warehouse(spark, live).write(
        "raw_catalog", create_table_df(spark, "raw_catalog", [new_row]), mode="replace"
    )
    assert_derived_tables_current(
        spark, maintenance.catalog_reingest(spark, live, live), live, tmp_path / "plain"
    )
    assert keys_before < read_table_keys(spark, live)


def test_brand_linking_after_load_preserves_masters_and_aliases(spark, live):
    for job in (
        maintenance.warehouse_upgrade,
        catalog.catalog_incremental_load,
        brands.brand_master_update,
    ):
        job(spark, live, live)
    keys_before = read_table_keys(spark, live)
    linked_df = brands.brand_master_link(spark, live, live)
    assert keys_before < read_table_keys(spark, live)
    brand_names = dict(rows_of(open_tables(spark, live).read("dim_brand")))
    for row in linked_df.collect():
        assert bool(row.brand_master_id) == bool(
            brute_force.normalize_name(brand_names.get(row.brand_id, ""))
        )


def test_reingest_without_raw_catalog_raises_and_leaves_tables_unchanged(
    spark, warehouse
):
    warehouse.create(CATALOG_TABLES)
    with pytest.raises(MissingTableError):
        maintenance.catalog_reingest(spark, warehouse.root, warehouse.root)
    assert collect_tables(spark, warehouse.root) == {
        name: [] for name in CATALOG_TABLES
    }
