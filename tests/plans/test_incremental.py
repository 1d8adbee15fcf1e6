"""Check catalog load, update, upgrade, publish and audit jobs against plain Python reference results."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from stockloom.plans import brands, catalog, maintenance, products, quality
from stockloom.plans.maintenance import upgrade
from stockloom.plans.model_sql import ENRICHED_PRODUCTS
from stockloom.plans.products import sql as products_sql
from stockloom.sources.exports import export_tables
from stockloom.sources.scratch import create_local_df
from stockloom.sources.tables import MissingTableError
from stockloom.sources.warehouse import open_tables
from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_rows,
    collect_tables,
    plan_of,
    read_table,
    rows_of,
    run_sql,
    write_tables,
)


def stored_labels(data_dir: str) -> dict[int, set[str]]:
    labels = {
        size["size_id"]: size["size_label"] for size in read_table(data_dir, "dim_size")
    }
    labels_by_product = defaultdict(set)
    for row in read_table(data_dir, "bridge_product_size"):
        labels_by_product[row["product_id"]] |= (
            {labels[row["size_id"]]} if row["size_id"] in labels else set()
        )
    return labels_by_product


def test_incremental_load_preserves_ids_and_is_idempotent(spark, data_dir, warehouse):
    raw_rows = read_table(data_dir, "raw_catalog")
    lookups = {}
    for dim in ("brand", "category", "color"):
        lookups[dim] = dict(
            sorted(tuple(row.values()) for row in read_table(data_dir, f"dim_{dim}"))
        )
        for name in brute_force.assign_ids(
            row[dim] for row in brute_force.parse_scraped_rows(raw_rows)
        ):
            if name not in lookups[dim].values():
                lookups[dim][max(lookups[dim], default=0) + 1] = name

    expected = read_table(data_dir, "dim_product")
    labels = stored_labels(data_dir)
    for row in brute_force.scraped_products(raw_rows).values():
        if all(product["sku"] != row["sku"] for product in expected):
            expected.append(
                {
                    "product_id": max(record["product_id"] for record in expected) + 1,
                    "sku": row["sku"],
                }
            )
        sizes = (
            []
            if row["size_raw"] is None
            else [label.strip() for label in row["size_raw"].split(",")]
        )
        for product in (record for record in expected if record["sku"] == row["sku"]):
            for dim, members in lookups.items():
                product[f"{dim}_id"] = next(
                    (key for key, name in members.items() if name == row[dim]), None
                )
            product.update(
                url=row["url"],
                num_sizes=len(sizes),
                num_images=len(brute_force.parse_list(row["images_raw"])),
            )
            labels[product["product_id"]] = set(sizes)
    for product in expected:
        product.update(
            {f"{dim}_name": lookups[dim].get(product[f"{dim}_id"]) for dim in lookups}
        )
        product["size_labels"] = sorted(labels[product["product_id"]])

    loaded_df = catalog.catalog_incremental_load(spark, data_dir, warehouse.root)
    assert_rows(
        loaded_df, [map(product.get, loaded_df.columns) for product in expected]
    )
    first_run_tables = collect_tables(spark, warehouse.root)
    catalog.catalog_incremental_load(spark, data_dir, warehouse.root)
    with pytest.raises(MissingTableError, match="raw_catalog"):
        catalog.catalog_incremental_load(spark, warehouse.root, warehouse.root)
    assert collect_tables(spark, warehouse.root) == first_run_tables


def test_new_brand_aliases_match_existing_masters_or_create_new_ones(
    spark, tmp_path, warehouse
):
    titles = [
        "Tarnwold coat",
        "TARNWOLD coat",
        "Tarnwolde hat",
        "Abcdefghij top",
        "ABCDEFGHIX top",
        "& more",
        None,
    ]
    raw_rows = [
        {"id_raw": i, "product_name": title} for i, title in enumerate(titles * 2)
    ]
    data_dir = write_tables(
        tmp_path / "data", dim_brand=[(5, "Tarnwold"), (6, "Zed")], raw_catalog=raw_rows
    )
    expected = [
        ("Tarnwold", 1, "Tarnwold", "kept"),
        ("Zed", 2, "Zed", "kept"),
        ("TARNWOLD", 1, "Tarnwold", "same_form"),
        ("Tarnwolde", 1, "Tarnwold", "similar"),
        ("Abcdefghij", 3, "ABCDEFGHIX", "new_master"),
        ("ABCDEFGHIX", 3, "ABCDEFGHIX", "new_master"),
    ]
    assert_rows(brands.brand_master_update(spark, data_dir, warehouse.root), expected)
    first_run_tables = collect_tables(spark, warehouse.root)
    assert_rows(
        brands.brand_master_update(spark, data_dir, warehouse.root),
        [(*row[:3], "kept") for row in expected],
    )
    assert collect_tables(spark, warehouse.root) == first_run_tables
    assert [alias[0] for alias in first_run_tables["brand_alias"]] == [1, 2, 3, 4, 5, 6]


def test_upgrade_backfills_idempotently_and_later_loads_refresh_attributes(
    spark, awkward_dir, warehouse
):
    product_rows = sorted(
        read_table(awkward_dir, "dim_product"),
        key=lambda product: product["product_id"],
    )
    material_ids = brute_force.assign_ids(
        brute_force.extract_material(p["description_clean"]) for p in product_rows
    )
    masters = brute_force.resolve_brand_masters(
        brand["brand_name"] for brand in read_table(awkward_dir, "dim_brand")
    )
    query = f"""SELECT p.brand_name, num_sizes > 1, price_bucket, length(description_clean),
                    coalesce(regexp_matches(lower(color_name), 'black|white|grey|beige'), false),
                    coalesce(is_premium_brand, false)
                FROM {ENRICHED_PRODUCTS} p LEFT JOIN ({products_sql.PREMIUM_BRANDS}) USING (brand_id)
                ORDER BY product_id"""
    expected = []
    for product, (brand, is_multi_size, *attributes) in zip(
        product_rows, run_sql(awkward_dir, query)[1], strict=True
    ):
        name = brute_force.extract_material(product["description_clean"])
        material = material_ids.get(name), name, name.split(",")[0] if name else None
        master_id = masters.get(brand, [None])[0]
        expected.append(
            (
                product["product_id"],
                product["sku"],
                *material,
                is_multi_size,
                master_id,
                *attributes,
            )
        )
    assert_rows(
        maintenance.warehouse_upgrade(spark, awkward_dir, warehouse.root), expected
    )

    warehouse.write("dim_brand", open_tables(spark, awkward_dir).read("dim_brand"))
    first_run_tables = collect_tables(spark, warehouse.root)
    maintenance.warehouse_upgrade(spark, warehouse.root, warehouse.root)
    assert collect_tables(spark, warehouse.root) == first_run_tables

    loaded_df = catalog.catalog_incremental_load(spark, awkward_dir, warehouse.root)
    attributes_df = open_tables(spark, warehouse.root).read("fact_product_attributes")
    assert rows_of(attributes_df, "product_id", "num_images") == rows_of(
        loaded_df, "product_id", "num_images"
    )


def test_republish_adds_no_duplicates_and_reporting_table_reconciles_with_sales(
    spark, awkward_dir
):
    profiles_df = maintenance.bi_tables_publish(spark, awkward_dir).cache()
    query = """SELECT count(*), count(DISTINCT product_id), sum(total_amount) AS revenue, sum(profit), sum(quantity),
                   count(DISTINCT order_id) AS orders, sum(profit) / revenue, revenue / orders FROM fact_sales"""
    (metrics,) = run_sql(awkward_dir, query)[1]
    assert_rows(
        profiles_df.where("revenue IS NOT NULL"),
        [("fact_sales", *metrics), ("model_sales", *metrics)],
    )
    counts = dict(rows_of(profiles_df, "table_name", "row_count"))
    assert (
        len(counts) == 11 and counts["fact_product_attributes"] == counts["dim_product"]
    )
    assert all(
        counts[name] == len(rows)
        for name, rows in generate_edge_case_tables().items()
        if name in counts
    )


@pytest.mark.parametrize("given", ["awkward_dir", "empty_dir"])
def test_republish_exports_same_rows_without_recomputing_joins(
    spark, monkeypatch, request, given
):
    plans, exports = [], []

    def export_and_read(spark, tables, folder):
        plans.append("".join(map(plan_of, tables.values())))
        export_tables(spark, tables, folder)
        written = {
            name: pq.read_table(f"{folder.removeprefix('file:')}/{name}")
            for name in tables
        }
        exports.append(
            {
                name: (tbl.schema.types, Counter(map(str, tbl.to_pylist())))
                for name, tbl in written.items()
            }
        )

    monkeypatch.setattr(upgrade, "export_tables", export_and_read)
    maintenance.bi_tables_publish(spark, request.getfixturevalue(given))
    first_export, second_export = exports
    assert len(second_export) == 11 and second_export == first_export
    assert "Join" in plans[0] and "Join" not in plans[1]


def test_fresh_build_passes_audit_except_for_unlinked_products(spark, awkward_dir):
    checks = quality.built_tables_audit(spark, awkward_dir).collect()
    scraped_products = brute_force.scraped_products(
        read_table(awkward_dir, "raw_catalog")
    )
    titles = [row["product_name"] for row in scraped_products.values()]
    num_unlinked = sum(
        not brute_force.normalize_name(brute_force.extract_title_brand(title) or "")
        for title in titles
    )
    failed_checks = [tuple(check) for check in checks if not check.passed]
    assert len(checks) == 24
    assert failed_checks == [
        ("dim_product", "brand_master_id", "not_null", len(titles), num_unlinked, False)
    ]


def test_audit_reports_violations_in_stored_tables(spark, warehouse):
    warehouse.create(["dim_product", "brand_alias"])
    aliases = [(1, 9, "a"), (1, 9, ""), (2, None, None)]
    schema = "alias_id long, brand_master_id long, alias_text string"
    warehouse.write("brand_alias", create_local_df(spark, aliases, schema))
    failed_df = (
        quality.built_tables_audit(spark, warehouse.root)
        .where("NOT passed")
        .drop("table_name", "passed")
    )
    expected = [("alias_id", "unique", 3, 1), ("alias_text", "not_null", 3, 1)]
    assert_rows(failed_df, [*expected, ("brand_master_id", "foreign_key", 2, 2)])


def test_audit_does_not_rebuild_warehouse_without_built_tables(
    spark, awkward_dir, warehouse
):
    source = open_tables(spark, awkward_dir)
    bridge_df = source.read("bridge_product_size")
    warehouse.publish(
        {
            "raw_catalog": source.read("raw_catalog"),
            "bridge_product_size": bridge_df.union(bridge_df),
        }
    )
    df = quality.built_tables_audit(spark, warehouse.root).where("column_name = 'pair'")
    assert rows_of(df, "checked_rows", "violations", "passed") == [
        (2 * bridge_df.count(), bridge_df.count(), False)
    ]


def test_measures_by_material_and_size(spark, data_dir):
    labels = stored_labels(data_dir)
    members_by_product = {}
    for product in read_table(data_dir, "dim_product"):
        sizes, material = labels[product["product_id"]], brute_force.extract_material(
            product["description_clean"]
        )
        regions = {
            next((name for name in ("UK", "US", "EU") if name in size), "Other")
            for size in sizes
        }
        main_material = [material.split(",")[0]] if material else []
        members_by_product[product["product_id"]] = {
            "material": main_material,
            "size": sizes,
            "size_region": regions,
        }
    inventory_rows = read_table(data_dir, "fact_inventory")
    latest_date = max(row["snapshot_date"] for row in inventory_rows)
    snapshot = [row for row in inventory_rows if row["snapshot_date"] == latest_date]

    groups = defaultdict(lambda: ([], [], []))
    for index, rows in enumerate(
        [
            read_table(data_dir, "dim_product"),
            read_table(data_dir, "fact_sales"),
            snapshot,
        ]
    ):
        for row in rows:
            for dimension in ("material", "size", "size_region"):
                for member in members_by_product.get(row["product_id"], {}).get(
                    dimension
                ) or [None]:
                    groups[dimension, member][index].append(row)

    def sum_non_null(rows: list[dict], column: str):
        values = [row[column] for row in rows if row[column] is not None]
        return sum(values) if values else None

    expected = []
    for member, (product_rows, sales_rows, stock_rows) in groups.items():
        revenue = sum_non_null(sales_rows, "total_amount")
        profit = sum_non_null(sales_rows, "profit")
        margin = profit / revenue if revenue and profit is not None else None
        num_orders = len({sale["order_id"] for sale in sales_rows} - {None})
        total_stock = sum_non_null(stock_rows, "stock_on_hand")
        expected.append(
            (
                *member,
                len(product_rows),
                len(sales_rows),
                num_orders,
                revenue,
                profit,
                margin,
                total_stock,
            )
        )
    assert_rows(products.material_size_measures(spark, data_dir), expected)
