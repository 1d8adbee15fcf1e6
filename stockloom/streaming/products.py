"""Streaming deduplication of scraped catalog rows by SKU."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from stockloom.functions.products import clean_price
from stockloom.plans.catalog.snowflake import scraped_sku
from stockloom.sources.loads import Load, Progress, WritableTables
from stockloom.sources.tables import Tables
from stockloom.streaming.runner import Landing, start_stream

PRODUCT_VIEW = "scraped_products"
PRODUCT_LOG = "scraped_product_changes"


def start_catalog_products(
    spark: SparkSession, landing: Landing, warehouse_dir: str
) -> StreamingQuery:
    """Start a stream that tracks each SKU's row count and first row by ``id_raw``, regardless of arrival order.

    Each micro-batch appends one row per SKU to a change log. The ``scraped_products`` view merges the log
    into one row per SKU.
    """

    def load_batch(
        warehouse: WritableTables, batch: DataFrame, progress: Progress
    ) -> None:
        records = batch.select(
            scraped_sku(),
            "id_raw",
            "product_name",
            clean_price(col("price_raw")).alias("base_price"),
            lit(1).cast("long").alias("times_seen"),
        )
        warehouse.publish({PRODUCT_LOG: Load(merge_product_records(records))}, progress)

    return start_stream(
        spark, "catalog_products", "raw_catalog", landing, warehouse_dir, load_batch
    )


def current_products(tables: Tables) -> DataFrame:
    return tables.read(PRODUCT_VIEW)


def merge_product_records(records: DataFrame) -> DataFrame:
    """Keep the first record per SKU and sum ``times_seen``. Pre-aggregating subsets gives the same result."""
    first_record = F.min(struct("id_raw", "product_name", "base_price"))
    products = records.groupBy("sku").agg(
        first_record.alias("first"), F.sum("times_seen").alias("times_seen")
    )
    return products.select("sku", "first.*", "times_seen")
