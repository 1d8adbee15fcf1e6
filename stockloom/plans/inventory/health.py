"""Stock health reports: low stock, days since restock, sales velocity and stockout risk."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping,
    lit,
    to_date,
)

from stockloom.functions.numbers import mean, ratio, ratio_or_zero, sum_or_zero
from stockloom.operators.joins import join_dimensions
from stockloom.operators.timeseries import get_date_range
from stockloom.operators.topk import top_k
from stockloom.plans.model import (
    get_latest_snapshot,
    needs_reorder,
    load_products,
    stock_rows,
)
from stockloom.sources.scratch import materialize
from stockloom.sources.warehouse import open_tables


def stock_vs_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total stock with total reorder points per snapshot at chain, store and store-product level."""
    hierarchy = ["snapshot_date", "store_id", "product_id"]
    drill_level = 2 - grouping("store_id") - grouping("product_id")
    return (
        open_tables(spark, data_dir)
        .read("fact_inventory")
        .groupingSets([hierarchy[:1], hierarchy[:2], hierarchy], *hierarchy)
        .agg(
            drill_level.cast("int").alias("drill_level"),
            F.sum("stock_on_hand").alias("total_stock"),
            F.sum("reorder_point").alias("total_reorder"),
            _is_total_below_reorder_point().alias("is_low"),
        )
        .select("drill_level", *hierarchy, "total_stock", "total_reorder", "is_low")
    )


def low_stock_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of SKUs below their reorder point in the latest snapshot, by store and category."""
    tables = open_tables(spark, data_dir)
    store_products = (
        get_latest_snapshot(tables.read("fact_inventory"))
        .groupBy("store_id", "product_id")
        .agg(_is_total_below_reorder_point().alias("is_low"))
    )
    return (
        join_dimensions(
            store_products,
            optional={"product_id": load_products(tables, "category_name")},
        )
        .groupBy("store_id", "category_name")
        .agg(count("*").alias("sku_count"), count_if("is_low").alias("low_sku_count"))
        .withColumn("low_pct", ratio(col("low_sku_count") * 100, "sku_count"))
    )


def days_since_restock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days from the last restock to the latest snapshot per store and product, with the store average."""
    inventory = open_tables(spark, data_dir).read("fact_inventory")
    as_of = inventory.agg(F.max("snapshot_date")).scalar()
    store_products = materialize(
        inventory.groupBy("store_id", "product_id")
        .agg(to_date(F.max("last_restock_date")).alias("last_restock_day"))
        .withColumn("days_since", datediff(as_of, "last_restock_day"))
    )
    store_averages = materialize(
        store_products.groupBy("store_id").agg(
            mean("days_since").alias("store_avg_days")
        )
    )
    return join_dimensions(
        store_products, required={"store_id": store_averages}, spread_by="product_id"
    )


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold product's net units, in total and per calendar day of the full sales history."""
    return _compute_sales_velocity(open_tables(spark, data_dir).read("fact_sales"))


def stockout_risk(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` fastest-selling SKUs at or below their reorder point in any store in the latest snapshot."""
    tables = open_tables(spark, data_dir)
    low_stock = (
        get_latest_snapshot(stock_rows(tables, "sku"))
        .where(needs_reorder())
        .groupBy("product_id", "sku")
        .agg(count_distinct("store_id").alias("low_store_count"))
    )
    candidates = low_stock.join(
        _compute_sales_velocity(tables.read("fact_sales")), "product_id", "left"
    )
    return top_k(
        candidates.fillna(0, ["units", "velocity"]), top_n, "units", "product_id"
    )


def _compute_sales_velocity(sales: DataFrame) -> DataFrame:
    days = get_date_range(sales, "order_date").select("days").scalar()
    return (
        sales.where(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(sum_or_zero("quantity").alias("units"))
        .withColumn("velocity", ratio_or_zero("units", days))
    )


def _is_total_below_reorder_point() -> Column:
    """Check if total stock is strictly below the total reorder point. Row-level alerts use ``<=`` instead."""
    return coalesce(F.sum("stock_on_hand") < F.sum("reorder_point"), lit(False))
