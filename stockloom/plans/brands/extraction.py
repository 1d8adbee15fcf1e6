"""Brand extraction from product titles, which are a more reliable source than the scraped descriptions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockloom.functions.brands import brand_from_title
from stockloom.operators.joins import join_dimensions, update_from
from stockloom.operators.ordering import with_row_number
from stockloom.sources.loads import WritableTables
from stockloom.sources.scratch import create_local_df
from stockloom.sources.warehouse import open_tables, open_warehouse

logger = logging.getLogger(__name__)


def rebuild_brands(products: DataFrame, warehouse: WritableTables) -> bool:
    """Atomically replace ``dim_brand`` and relink ``dim_product``. Return False if there are no products."""
    if products.isEmpty():
        logger.warning("There are no products, so the brands were left as they are.")
        return False
    products_with_brand = products.withColumn(
        "brand_name", brand_from_title(col("product_name"))
    )
    first_product_ids = (
        products_with_brand.groupBy("brand_name")
        .agg(F.min("product_id").alias("first"))
        .dropna()
    )
    brands = with_row_number(first_product_ids, ["first"], "brand_id").select(
        "brand_id", "brand_name"
    )
    updated_products = update_from(
        products_with_brand, brands, "brand_name", spread_by="product_id"
    ).drop("brand_name")
    warehouse.publish({"dim_brand": brands, "dim_product": updated_products})
    return True


def brand_rebuild(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the brand dimension from product titles and return each product's brand."""
    warehouse = open_warehouse(spark, warehouse_dir)
    if not rebuild_brands(open_tables(spark, data_dir).read("dim_product"), warehouse):
        return create_local_df(
            spark, [], "product_id bigint, brand_id bigint, brand_name string"
        )
    dimensions = {"brand_id": warehouse.read("dim_brand")}
    products = join_dimensions(
        warehouse.read("dim_product"), optional=dimensions, spread_by="product_id"
    )
    return products.select("product_id", "brand_id", "brand_name")


def brand_preview(spark: SparkSession, data_dir: str, num_rows: int = 20) -> DataFrame:
    """Preview the brands extracted for the first ``num_rows`` products, or raw catalog rows if none are loaded."""
    tables = open_tables(spark, data_dir)
    table, id_col = (
        ("dim_product", "product_id")
        if tables.is_loaded("dim_product")
        else ("raw_catalog", "id_raw")
    )
    return (
        tables.read(table)
        .select(
            col(id_col).alias("row_id"),
            lit(table).alias("source_table"),
            "product_name",
        )
        .orderBy("row_id")
        .limit(num_rows)
        .withColumn("brand_name", brand_from_title(col("product_name")))
    )
