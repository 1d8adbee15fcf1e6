"""Reports on revenue lost to markdowns and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stockloom.functions.dates import year_month
from stockloom.functions.numbers import ratio, sum_or_zero
from stockloom.operators.joins import join_dimensions
from stockloom.operators.reshape import cast_decimals_to_double
from stockloom.plans.model import load_products, with_attributes
from stockloom.sources.warehouse import open_tables


def discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare selling prices with list prices by category and month, reporting the ``markdown`` in pounds.

    Includes only lines with a positive quantity, a non-null unit price and a positive list price. Sales above the
    list price reduce the markdown. Products with an unknown category are grouped under null.
    """
    tables = open_tables(spark, data_dir)
    units = col("units")
    unit_price = col("unit_price")
    list_price = col("base_price")
    price_points = (
        tables.read("fact_sales")
        .where((col("quantity") > 0) & unit_price.isNotNull())
        .groupBy("product_id", year_month("order_date").alias("year_month"), unit_price)
        .agg(F.sum("quantity").alias("units"))
    )
    products = load_products(tables, "category_name", "base_price").where(
        list_price > 0
    )
    markdown = F.sum(units * (list_price - unit_price))
    return cast_decimals_to_double(
        join_dimensions(price_points, required={"product_id": products})
        .groupBy("category_name", "year_month")
        .agg(
            F.sum(units).alias("units_sold"),
            F.sum(units * list_price).alias("list_value"),
            markdown.alias("markdown"),
            ratio(markdown, F.sum(units * list_price)).alias("discount_depth"),
            ratio(
                sum_or_zero(when(unit_price < list_price, units)), F.sum(units)
            ).alias("discounted_unit_share"),
        )
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit return rate and refund share of gross revenue by category, brand and channel.

    Lines with a negative quantity are returns; lines with a zero or null quantity are excluded. Unknown dimension
    values are grouped under null. The ratios are null for groups with no sales.
    """
    tables = open_tables(spark, data_dir)
    quantity = col("quantity")
    amount = col("total_amount")
    measure_exprs = {
        "units_sold": when(quantity > 0, quantity),
        "units_returned": when(quantity < 0, -quantity),
        "gross_revenue": when(quantity > 0, amount),
        "refunds": when(quantity < 0, -amount),
    }
    product_store_totals = (
        tables.read("fact_sales")
        .where(quantity != 0)
        .groupBy("product_id", "store_id")
        .agg(*[F.sum(expr).alias(name) for name, expr in measure_exprs.items()])
    )
    group_cols = ["category_name", "brand_name", "store_type"]
    ratios = {
        "return_rate": ratio("units_returned", "units_sold"),
        "refund_share": ratio("refunds", "gross_revenue"),
    }
    return cast_decimals_to_double(
        with_attributes(tables, product_store_totals, group_cols, "product_id")
        .groupBy(*group_cols)
        .agg(*[sum_or_zero(name).alias(name) for name in measure_exprs])
        .withColumns(ratios)
    )
