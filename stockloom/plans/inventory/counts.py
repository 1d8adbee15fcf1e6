"""Plan stock counts and merge their results into the snapshot table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, sequence

from stockloom.functions.dates import day_literal
from stockloom.operators.dedupe import keep_last
from stockloom.operators.joins import join_dimensions
from stockloom.operators.ordering import with_row_number
from stockloom.operators.sampling import sample_exactly, sample_from_shared_population
from stockloom.plans.model import load_products
from stockloom.sources.loads import WritableTables
from stockloom.sources.warehouse import open_tables

SNAPSHOT_TABLE = "fact_inventory"
SNAPSHOT_GRAIN = ("snapshot_date", "store_id", "product_id")

# One year of snapshots, in days before the as-of date: twelve at 30-day intervals, plus the as-of date.
SNAPSHOT_DAY_OFFSETS = (*range(365, 5, -30), 0)


def merge_stock_counts(warehouse: WritableTables, counts: DataFrame) -> None:
    """Upsert a batch of stock counts, keeping the highest ``inventory_id`` per date, store and product.

    Only the affected snapshots are rewritten. The merge is idempotent and independent of batch order,
    so an interrupted load can be resumed by replaying its batches.
    """
    load = warehouse.merged(
        SNAPSHOT_TABLE,
        counts,
        lambda df: keep_last(df, SNAPSHOT_GRAIN, ["inventory_id"]),
    )
    warehouse.publish({SNAPSHOT_TABLE: load})


def tracked_product_sample(
    spark: SparkSession, data_dir: str, size: int = 2000, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of exactly ``size`` products to track in stock counts."""
    products = load_products(open_tables(spark, data_dir), "sku")
    return sample_exactly(products, size, "product_id", seed).select(
        "draw_no", "product_id", "sku"
    )


def snapshot_assortment(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2025, 11, 23),
    size: int = 500,
    seed: int = 42,
) -> DataFrame:
    """Plan a year of stock counts: ``size`` products sampled per date and physical store, all products for other stores."""
    tables = open_tables(spark, data_dir)
    products = load_products(tables)
    dates = array(
        *[
            day_literal(as_of - timedelta(days=offset))
            for offset in SNAPSHOT_DAY_OFFSETS
        ]
    )
    visits = tables.read("dim_store").select(
        explode(dates).alias("snapshot_date"),
        "store_id",
        col("store_type").eqNullSafe("Physical").alias("is_sampled"),
    )
    sampled = sample_from_shared_population(
        visits.where("is_sampled"), products, size, "product_id", seed
    )
    plan = sampled.unionByName(
        _cross_join_visits_with_products(visits.where(~col("is_sampled")), products)
    )
    return plan.select("snapshot_date", "store_id", "product_id", "is_sampled")


def _cross_join_visits_with_products(
    visits: DataFrame, products: DataFrame
) -> DataFrame:
    """Cross join store visits with products, generating the rows within the existing product partitions."""
    numbered_visits = with_row_number(visits, ["snapshot_date", "store_id"], "visit_no")
    visit_numbers = sequence(lit(1), lit(max(numbered_visits.count(), 1)))
    product_visits = products.withColumn("visit_no", explode(visit_numbers))
    return join_dimensions(
        product_visits, required={"visit_no": numbered_visits}, spread_by="product_id"
    ).drop("visit_no")
