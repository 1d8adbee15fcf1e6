"""Ingest a new catalog scrape into a live warehouse and refresh the data derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockloom.functions.brands import brand_from_title
from stockloom.operators.joins import join_dimensions
from stockloom.plans.brands.audit import check_master
from stockloom.plans.brands.update import cover_brands, append_brand_aliases
from stockloom.plans.catalog.upsert import ATTRIBUTE_TABLE, load_scrape
from stockloom.plans.maintenance.refresh import CHECKLIST_TABLE, report_checklist
from stockloom.plans.maintenance.upgrade import (
    derive_product_columns,
    extend_schema,
    grow_materials,
)
from stockloom.session import run_in_parallel
from stockloom.sources.scratch import materialize, step_scratch
from stockloom.sources.tables import StagedTables
from stockloom.sources.warehouse import open_tables, open_warehouse


def reingest(tables: StagedTables, raw_catalog: DataFrame) -> None:
    """Load the scrape with brands extracted from titles, then recompute all product foreign keys and attributes.

    Existing records are assigned brand masters and materials first, so those ids do not depend on the scrape.
    """

    def backfill_materials() -> None:
        if not tables.is_loaded("dim_material"):
            grow_materials(tables)

    def update_brand_master() -> None:
        cover_brands(tables, existing_brands)
        append_brand_aliases(
            tables, raw_catalog.select(brand.alias("brand_name")), "raw_catalog"
        )
        tables.update(
            {
                name: materialize(tables.read(name))
                for name in ("brand_master", "brand_alias")
            }
        )

    def upsert_products() -> DataFrame:
        backfill_materials()
        load_scrape(tables, raw_catalog, brand)
        return grow_materials(tables)

    brand = brand_from_title(col("product_name"))
    existing_brands = tables.read("dim_brand")
    extend_schema(tables)
    product_materials = run_in_parallel(
        tables.spark, {"products": upsert_products, "masters": update_brand_master}
    )["products"]
    derive_product_columns(tables, product_materials, keep_stored=False)
    tables.update(
        {
            CHECKLIST_TABLE: check_master(
                tables.read("brand_master"), tables.read("dim_product")
            )
        }
    )


def catalog_reingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest a new scrape, preserving all ids and aliases while refreshing foreign keys, prices and buckets.

    Bucket boundaries and premium brands are computed over all products, so products absent from the scrape may also
    change. The update is atomic and idempotent, and is a no-op if there is no scrape. Brand quality check results are
    stored and logged. Returns every product with its brand, material and attributes.
    """
    source = open_tables(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    tables = StagedTables(warehouse, source)
    with step_scratch(spark):
        reingest(tables, source.read("raw_catalog"))
        warehouse.publish(tables.changes)
    report_checklist(warehouse)

    attribute_columns = [
        "price",
        "price_bucket",
        "desc_length_chars",
        "has_neutral_color",
        "is_premium_brand",
    ]
    lookups = {
        "brand_id": warehouse.read("dim_brand").select("brand_id", "brand_name"),
        "brand_master_id": warehouse.read("brand_master").select(
            "brand_master_id", "brand_canonical"
        ),
        "material_id": warehouse.read("dim_material").select(
            "material_id", "material_desc"
        ),
        "product_id": warehouse.read(ATTRIBUTE_TABLE).select(
            "product_id", *attribute_columns
        ),
    }
    products = join_dimensions(
        warehouse.read("dim_product").select("sku", *lookups),
        optional=lookups,
        spread_by="product_id",
    )
    brand_columns = ["brand_id", "brand_name", "brand_master_id", "brand_canonical"]
    return products.select(
        "product_id", "sku", *brand_columns, "material_desc", *attribute_columns
    )
