"""Warehouse creation, loading and migration, with dry runs on a scratch copy of the data."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stockloom.operators.reshape import cast_decimals_to_double, union_by_name
from stockloom.sources.loads import Load, TableExistsError, WritableTables
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables, open_warehouse

logger = logging.getLogger(__name__)

TRADING_TABLES = (
    "dim_store",
    "dim_customer",
    "dim_product",
    "fact_sales",
    "fact_inventory",
)

# Tables that the dry run reloads, one per write mode.
RELOAD_MODES = {
    "fact_sales": "replace",
    "fact_inventory": "append",
    "dim_customer": "fail",
}


def load_tables(
    source: Tables, warehouse: WritableTables, modes: Mapping[str, str]
) -> dict[str, str]:
    """Copy tables into the warehouse in a single commit, each in ``append``, ``replace`` or ``fail`` mode.

    Returns the outcome per table. A rejected load is logged, leaves its table unchanged and does not block the others.
    """
    changes, outcomes = {}, {}
    for name, mode in modes.items():
        try:
            changes[name] = warehouse.change_for(name, source.read(name), mode)
            outcomes[name] = (
                "appended" if isinstance(changes[name], Load) else "replaced"
            )
        except TableExistsError as error:
            logger.warning("Load refused: %s", error)
            outcomes[name] = "refused"
    warehouse.publish(changes)
    return outcomes


def migrate_brand_schema(warehouse: WritableTables) -> None:
    """Add the ``brand_master`` and ``brand_alias`` tables and ``dim_product.brand_master_id``, skipping any that exist."""
    warehouse.create(["brand_master", "brand_alias"])
    warehouse.add_column("dim_product", "brand_master_id", "bigint")


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an initial load, a repeated setup and all three write modes; return row and distinct id counts per table."""
    source = open_tables(spark, data_dir)
    warehouse = open_warehouse(spark, None)
    warehouse.create(TRADING_TABLES)
    load_tables(source, warehouse, dict.fromkeys(TRADING_TABLES, "append"))
    warehouse.create(TRADING_TABLES)
    outcomes = load_tables(source, warehouse, RELOAD_MODES)
    return union_by_name(
        warehouse.sql(
            f"""SELECT :name AS table_name, :outcome AS second_load,
                       count(*) AS row_count, count(DISTINCT {warehouse.schema(name).names[0]}) AS distinct_ids
                FROM {{{name}}}""",
            name=name,
            outcome=outcomes.get(name, "none"),
        )
        for name in TRADING_TABLES
    )


def brand_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the brand migration twice on a copy of ``dim_product`` and return the migrated products."""
    warehouse = open_warehouse(spark, None)
    warehouse.write("dim_product", open_tables(spark, data_dir).read("dim_product"))
    migrate_brand_schema(warehouse)
    migrate_brand_schema(warehouse)
    products = warehouse.read("dim_product")
    return cast_decimals_to_double(
        products.select(
            "product_id", "sku", "brand_id", "base_price", "brand_master_id"
        )
    )
