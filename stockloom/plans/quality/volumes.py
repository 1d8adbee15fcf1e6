"""Row counts and volume checks for loaded tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, struct

from stockloom.functions.measures import measures
from stockloom.functions.numbers import sum_or_zero
from stockloom.operators.joins import count_orphan_keys
from stockloom.operators.reshape import union_by_name
from stockloom.sources.scratch import create_local_df
from stockloom.sources.warehouse import open_tables

logger = logging.getLogger(__name__)

COUNTED_TABLES = (
    "dim_product",
    "dim_customer",
    "dim_image",
    "dim_store",
    "fact_sales",
    "fact_inventory",
)


def table_counts(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = COUNTED_TABLES
) -> DataFrame:
    """Return the row count of each table. Missing tables are reported as ``missing`` instead of raising an error."""
    tables = open_tables(spark, data_dir)
    existing_tables = tables.names()
    logger.info("Tables in %s: %s", data_dir, ", ".join(existing_tables))
    missing_rows = [
        (name, "missing", None) for name in table_names if name not in existing_tables
    ]
    missing_df = create_local_df(
        spark, missing_rows, "table_name string, status string, row_count bigint"
    )
    count_dfs = [
        tables.read(name)
        .agg(lit(name), lit("ok"), count("*"))
        .toDF(*missing_df.columns)
        for name in table_names
        if name in existing_tables
    ]
    return union_by_name([*count_dfs, missing_df])


def volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting orders, lines, inventory rows, stocked products and lines with no matching product."""
    tables = open_tables(spark, data_dir)
    sales = tables.read("fact_sales")
    inventory_counts = tables.read("fact_inventory").agg(
        struct(
            count("*").alias("inventory_rows"),
            count_distinct("product_id").alias("stocked_products"),
        )
    )
    orphan_count = count_orphan_keys(
        sales, tables.read("dim_product"), "product_id"
    ).agg(sum_or_zero("count"))
    return (
        sales.agg(*measures("order_count", "line_count"))
        .withColumns(
            {"stock": inventory_counts.scalar(), "orphan_lines": orphan_count.scalar()}
        )
        .select("order_count", "line_count", "stock.*", "orphan_lines")
    )
