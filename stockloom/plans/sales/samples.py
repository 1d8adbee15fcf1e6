"""Reproducible random sampling for demand scenarios and audits."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, sqrt, substring, to_date

from stockloom.functions.dates import day_literal
from stockloom.operators.alias_table import with_weighted_choice
from stockloom.operators.guide_table import with_grouped_weighted_choice
from stockloom.operators.joins import join_dimensions
from stockloom.operators.reshape import cast_decimals_to_double
from stockloom.operators.sampling import sample_by_weight, sample_per_group
from stockloom.plans.model import load_products
from stockloom.sources.scratch import materialize
from stockloom.sources.warehouse import open_tables

# Sampling weight per day in peak and off-peak months. All other months default to 1.
MONTH_WEIGHTS = {1: 0.8, 2: 0.8, 11: 1.5, 12: 1.5}


def weighted_table_draw(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 11, 23),
    last_day: date = date(2025, 11, 23),
    month_weights: Mapping[int, float] = MONTH_WEIGHTS,
    seed: int = 42,
) -> DataFrame:
    """Simulate demand by independently sampling a day (by seasonal weight) and product (by line count) per order."""
    tables = open_tables(spark, data_dir)
    sales = tables.read("fact_sales")
    day = date_add(day_literal(first_day), col("id").cast("int"))
    weight_array = lit([float(month_weights.get(month, 1)) for month in range(1, 13)])
    days = spark.range(0, (last_day - first_day).days + 1, numPartitions=1).select(
        day, weight_array[F.month(day) - 1]
    )
    products = join_dimensions(
        sales.groupBy("product_id").count(),
        required={"product_id": load_products(tables)},
    )

    orders = materialize(sales.select("order_id").dropna().distinct())
    for output_col, weights in {
        "drawn_day": days,
        "drawn_product_id": products,
    }.items():
        orders = with_weighted_choice(orders, ["order_id"], weights, output_col, seed)
    return orders


def store_demand_draw(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Simulate demand by sampling a product for each sales line, preserving the product mix per store and month.

    Products are weighted by their line count in that store and month. Duplicate lines count once, and a null store
    forms its own group. The sampled product is null if the store sold no known products that month.
    """
    tables = open_tables(spark, data_dir)
    group_cols = ["store_id", "year_month"]
    month = substring(to_date("order_date").cast("string"), 1, 7).alias("year_month")
    sales = materialize(
        tables.read("fact_sales")
        .select("transaction_id", "store_id", month, "product_id")
        .distinct()
    )
    counts = join_dimensions(
        sales.groupBy(*group_cols, "product_id").count(),
        required={"product_id": load_products(tables)},
    )
    weights = counts.select(*group_cols, "product_id", "count")
    return with_grouped_weighted_choice(
        sales.drop("product_id"),
        ["transaction_id"],
        weights,
        group_cols,
        "drawn_product_id",
        seed,
    )


def store_sales_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 42
) -> DataFrame:
    """Draw a stratified audit sample of ``size`` sales lines per store, with weights that scale to store totals.

    Duplicate lines count once. Null and unknown store IDs are sampled like any other store.
    """
    sample = sample_per_group(
        _distinct_lines(spark, data_dir), ["store_id"], "transaction_id", size, seed
    )
    line_cols = ["store_id", "draw_no", "transaction_id", "total_amount"]
    return cast_decimals_to_double(
        sample.select(
            *line_cols, col("group_rows").alias("store_lines"), "sample_weight"
        )
    )


def value_weighted_sample(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 42
) -> DataFrame:
    """Draw an audit sample of ``size`` sales lines per store, weighted by absolute amount, and estimate revenue.

    Large sales and refunds are always sampled, and lines without an amount never are. Each row includes its
    store's unbiased ``estimated_revenue`` and its ``standard_error``, which is 0 if all lines were sampled.
    """
    if size < 2:
        raise ValueError("An error can only be estimated from at least two lines.")
    amount = col("total_amount")
    weight = col("sample_weight")
    store_window = Window.partitionBy("store_id")
    sales = cast_decimals_to_double(_distinct_lines(spark, data_dir))
    return sample_by_weight(
        sales, ["store_id"], "transaction_id", size, seed, F.abs(amount)
    ).select(
        *["store_id", "draw_no", "transaction_id", amount, weight],
        F.sum(amount * weight).over(store_window).alias("estimated_revenue"),
        sqrt(F.sum(amount * amount * weight * (weight - 1)).over(store_window)).alias(
            "standard_error"
        ),
    )


def _distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = open_tables(spark, data_dir).read("fact_sales")
    return materialize(
        sales.select("store_id", "transaction_id", "total_amount").distinct()
    )
