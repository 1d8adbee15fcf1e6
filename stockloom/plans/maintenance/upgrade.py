"""Upgrade a loaded warehouse to the full catalog schema and publish its tables for BI tools."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from stockloom.functions.measures import measures
from stockloom.operators.joins import join_dimensions
from stockloom.operators.reshape import (
    cast_decimals_to_double,
    conform_to_schema,
    union_by_name,
)
from stockloom.plans.brands.update import cover_brands
from stockloom.plans.catalog.attributes import (
    get_derived_columns,
    grow_lookup,
    get_member_keys,
    build_product_attributes,
)
from stockloom.plans.catalog.upsert import ATTRIBUTE_TABLE
from stockloom.plans.model import load_products
from stockloom.plans.sales.overview import MODEL_SALES_TABLE, model_sales
from stockloom.schemas import SCHEMAS
from stockloom.session import run_in_parallel
from stockloom.sources.exports import export_tables
from stockloom.sources.scratch import (
    create_local_df,
    materialize,
    scratch_path,
    step_scratch,
)
from stockloom.sources.tables import StagedTables
from stockloom.sources.warehouse import open_tables, open_warehouse

BI_TABLES = (
    "fact_sales",
    "fact_inventory",
    "dim_customer",
    "dim_store",
    "dim_brand",
    "dim_product",
    "dim_category",
    "dim_size",
    "brand_master",
    ATTRIBUTE_TABLE,
    MODEL_SALES_TABLE,
)

_SALES_FIGURES = ("revenue", "profit", "units", "order_count", "margin", "aov")
_PROFILE = """table_name string, row_count bigint, product_count bigint, revenue double, profit double, units bigint,
    order_count bigint, margin double, aov double"""


def upgrade(tables: StagedTables) -> None:
    """Add missing tables and columns and backfill nulls, preserving existing rows, IDs and values."""
    extend_schema(tables)
    steps = {
        "described": partial(grow_materials, tables),
        "masters": partial(cover_brands, tables, tables.read("dim_brand")),
    }
    derive_product_columns(
        tables, run_in_parallel(tables.spark, steps)["described"], keep_stored=True
    )
    tables.update({name: tables.read(name) for name in ("brand_master", "brand_alias")})


def extend_schema(tables: StagedTables) -> None:
    """Backfill derived columns in the lookup tables and create the material and attribute tables if missing."""
    for lookup in ("category", "color", "size"):
        tables.update(
            {
                f"dim_{lookup}": _backfill_columns(
                    tables.read(f"dim_{lookup}"), get_derived_columns(lookup)
                )
            }
        )
    for name in ("dim_material", ATTRIBUTE_TABLE):
        if not tables.has(name):
            tables.update({name: create_local_df(tables.spark, [], SCHEMAS[name])})


def grow_materials(tables: StagedTables) -> DataFrame:
    """Insert new materials from descriptions and return each product's ``material_desc`` and ``brand_name``."""
    described = materialize(load_products(tables, "material_desc", "brand_name"))
    product_materials = described.select("material_desc", "product_id")
    tables.update(
        {
            "dim_material": grow_lookup(
                tables.read("dim_material"), "material", product_materials
            )
        }
    )
    return described


def derive_product_columns(
    tables: StagedTables, described: DataFrame, keep_stored: bool
) -> None:
    """Derive each product's material, brand master and attributes. With ``keep_stored``, only backfill nulls."""
    aliases = tables.read("brand_alias").groupBy(col("alias_text").alias("brand_name"))
    lookups = {
        "material_desc": get_member_keys(tables.read("dim_material"), "material"),
        "brand_name": aliases.agg(F.min("brand_master_id").alias("brand_master_id")),
    }
    foreign_keys = join_dimensions(
        described, optional=lookups, spread_by="product_id"
    ).drop(*lookups)
    assign_columns = (
        _backfill_columns
        if keep_stored
        else lambda rows, values: rows.withColumns(values)
    )
    products = _upsert_derived_rows(
        tables.read("dim_product"), foreign_keys, assign_columns
    )
    tables.update(
        {
            "dim_product": assign_columns(
                products, {"has_multiple_sizes": col("num_sizes") > 1}
            ),
            ATTRIBUTE_TABLE: _upsert_derived_rows(
                tables.read(ATTRIBUTE_TABLE),
                build_product_attributes(tables),
                assign_columns,
            ),
        }
    )


def warehouse_upgrade(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Atomically backfill materials, brand masters and product attributes, and return the upgraded products.

    Pass the same warehouse as ``data_dir`` and ``warehouse_dir`` to upgrade it in place. The upgrade is idempotent.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    tables = StagedTables(warehouse, open_tables(spark, data_dir))
    with step_scratch(spark):
        upgrade(tables)
        warehouse.publish(tables.changes)

    attribute_columns = [
        "price_bucket",
        "desc_length_chars",
        "has_neutral_color",
        "is_premium_brand",
    ]
    lookups = {
        "material_id": warehouse.read("dim_material"),
        "product_id": warehouse.read(ATTRIBUTE_TABLE).select(
            "product_id", *attribute_columns
        ),
    }
    material_columns = ["material_id", "material_desc", "material_main"]
    products = join_dimensions(
        warehouse.read("dim_product"), optional=lookups, spread_by="product_id"
    )
    return products.select(
        "product_id",
        "sku",
        *material_columns,
        "has_multiple_sizes",
        "brand_master_id",
        *attribute_columns,
    )


def bi_tables_publish(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the eleven BI tables to ``export_dir/NAME`` and profile each by reading it back as plain Parquet.

    All tables come from one consistent snapshot, upgraded without modifying the source. Without ``export_dir``, this
    is a dry run in scratch space that exports twice to show that a rerun overwrites rather than appends.
    """
    tables = StagedTables(open_tables(spark, data_dir))
    tables.update({MODEL_SALES_TABLE: model_sales(tables)})
    upgrade(tables)
    output_dir = export_dir or scratch_path(spark, "bi")
    bi_tables = {name: tables.read(name) for name in BI_TABLES}
    export_tables(spark, bi_tables, output_dir)
    if not export_dir:
        # Exports are staged before replacing the target, so the rerun can safely read the first run's derived tables.
        derived_tables = {
            name: spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
            for name, df in bi_tables.items()
            if name in tables.changes
        }
        export_tables(spark, bi_tables | derived_tables, output_dir)
    return union_by_name(
        _profile_table(
            name, spark.read.parquet(f"{output_dir}/{name}", recursiveFileLookup=True)
        )
        for name in BI_TABLES
    )


def _profile_table(name: str, rows: DataFrame) -> DataFrame:
    agg_exprs = [lit(name).alias("table_name"), count("*").alias("row_count")]
    if "product_id" in rows.columns:
        agg_exprs.append(count_distinct("product_id").alias("product_count"))
    if name in ("fact_sales", MODEL_SALES_TABLE):
        agg_exprs += measures(*_SALES_FIGURES)
    return conform_to_schema(cast_decimals_to_double(rows.agg(*agg_exprs)), _PROFILE)


def _backfill_columns(rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Add missing columns and fill nulls in existing columns from ``values``."""
    coalesced = {
        name: coalesce(name, value)
        for name, value in values.items()
        if name in rows.columns
    }
    return rows.withColumns({**values, **coalesced})


def _upsert_derived_rows(
    existing: DataFrame,
    derived: DataFrame,
    assign_columns: Callable[[DataFrame, dict], DataFrame],
) -> DataFrame:
    """Upsert ``derived`` into ``existing`` on ``product_id``, applying the values with ``assign_columns``."""
    value_columns = [name for name in derived.columns if name != "product_id"]
    joined = existing.join(
        derived.select("product_id", struct(*value_columns).alias("_derived")),
        "product_id",
        "full",
    )
    return assign_columns(
        joined, {name: col("_derived")[name] for name in value_columns}
    ).drop("_derived")
