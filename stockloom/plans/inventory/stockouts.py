"""Stockout history by channel and best-seller status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lag, lit, max_by

from stockloom.functions.measures import measures
from stockloom.functions.numbers import ratio
from stockloom.operators.joins import join_dimensions
from stockloom.operators.ordering import with_running_total
from stockloom.plans.inventory.counts import SNAPSHOT_GRAIN
from stockloom.sources.scratch import materialize
from stockloom.sources.warehouse import open_tables


def find_best_sellers(sales: DataFrame, top_percent: int) -> DataFrame:
    """Rank products with positive net units by units sold and return the top ``top_percent`` percent, including ties."""
    totals = materialize(
        sales.groupBy("product_id")
        .agg(*measures("units"))
        .dropna()
        .where(col("units") > 0)
    )
    histogram = with_running_total(
        totals.groupBy("units").count(), [desc("units")], "count", "at_least"
    )
    top_bins = histogram.where(
        100 * (col("at_least") - col("count")) < top_percent * totals.count()
    )
    best_sellers = totals.where(col("units") >= top_bins.agg(F.min("units")).scalar())
    return materialize(
        best_sellers.select("product_id", lit(True).alias("is_best_seller"))
    )


def channel_stockouts(
    spark: SparkSession, data_dir: str, top_percent: int = 20
) -> DataFrame:
    """Return counts and rates of total and new stockouts per snapshot, channel and best-seller flag.

    A recount supersedes earlier counts in the same snapshot. A stockout is new if the previous count for that store
    and product had stock, regardless of its age.
    """
    tables = open_tables(spark, data_dir)
    history_window = Window.partitionBy("store_id", "product_id").orderBy(
        "snapshot_date"
    )
    counts = (
        tables.read("fact_inventory")
        .groupBy(*SNAPSHOT_GRAIN)
        .agg(
            F.max("inventory_id").alias("count_id"),
            (max_by("stock_on_hand", "inventory_id") <= 0).alias("is_out"),
        )
        .dropna()
        .withColumn("was_stocked", ~lag("is_out").over(history_window))
    )
    dimensions = {
        "store_id": tables.read("dim_store").select("store_id", "store_type"),
        "product_id": find_best_sellers(tables.read("fact_sales"), top_percent),
    }
    enriched = join_dimensions(
        materialize(counts), optional=dimensions, spread_by="count_id"
    ).fillna({"is_best_seller": False})
    stockout_count = count_if("is_out")
    previously_stocked_count = count_if("was_stocked")
    new_stockout_count = count_if(col("was_stocked") & col("is_out"))
    return enriched.groupBy("snapshot_date", "store_type", "is_best_seller").agg(
        count("*").alias("shelf_count"),
        stockout_count.alias("out_count"),
        ratio(stockout_count, count("*")).alias("out_rate"),
        previously_stocked_count.alias("stocked_before"),
        new_stockout_count.alias("ran_out"),
        ratio(new_stockout_count, previously_stocked_count).alias("run_out_rate"),
    )
