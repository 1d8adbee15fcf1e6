"""Jobs that build the full catalog or individual tables from the staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stockloom.functions.products import main_material
from stockloom.plans.catalog import snowflake
from stockloom.plans.model import price_bucket
from stockloom.sources.scratch import materialize, step_scratch
from stockloom.sources.warehouse import open_tables, open_warehouse


def catalog_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite all eight catalog tables together, and return the products with their lookup keys.

    The returned price is the unrounded value from ``fact_product_attributes``; ``dim_product`` rounds it to pence.
    """
    raw = _read_raw_catalog(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    with step_scratch(spark):
        warehouse.publish(snowflake.build_snowflake(raw))
    foreign_keys = [f"{name}_id" for name in snowflake.LOOKUPS]
    products = warehouse.read("dim_product").select(
        "product_id", "sku", "product_name", "url", *foreign_keys
    )
    prices = warehouse.read("fact_product_attributes").select(
        "product_id", col("price").alias("base_price")
    )
    return products.join(prices, "product_id")


def catalog_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraped brands, categories, colours and materials, with ids in order of first appearance."""
    members = snowflake.build_lookup_members(
        snowflake.clean_rows(_read_raw_catalog(spark, data_dir))
    )
    material_main = when(
        col("dimension") == "material", main_material(col("member_name"))
    )
    return members.withColumn("material_main", material_main)


def catalog_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size dimension: each distinct scraped label with its size system and numeric value."""
    return snowflake.size_dimension(_read_raw_catalog(spark, data_dir))


def catalog_size_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the many-to-many bridge table between scraped products and their sizes."""
    raw = _read_raw_catalog(spark, data_dir)
    return snowflake.build_size_bridge(
        raw, snowflake.number_products(raw), snowflake.size_dimension(raw)
    )


def catalog_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scraped product's price bucket, size and image counts, clean description and neutral colour flag."""
    raw = _read_raw_catalog(spark, data_dir)
    count_columns = ["num_sizes", "has_multiple_sizes", "num_images"]
    attributes = [
        *count_columns,
        "description_clean",
        "desc_length_chars",
        "has_neutral_color",
    ]
    products = snowflake.select_product_rows(
        snowflake.clean_rows(raw), snowflake.number_products(raw)
    )
    products = materialize(products.select("product_id", "price", *attributes))
    return products.select(
        "product_id",
        "price",
        price_bucket(products, "price").alias("price_bucket"),
        *attributes,
    )


def catalog_images(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the image dimension: one row per product image, with its position."""
    raw = _read_raw_catalog(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    warehouse.write(
        "dim_image",
        snowflake.build_image_dimension(raw, snowflake.number_products(raw)),
        mode="replace",
    )
    return warehouse.read("dim_image")


def _read_raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir).read("raw_catalog")
