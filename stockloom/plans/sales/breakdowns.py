"""Sales by category, brand, channel and price."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from stockloom.functions.dates import period_start, year_month
from stockloom.functions.measures import measures
from stockloom.functions.numbers import fixed_bin, sum_or_zero
from stockloom.operators.joins import join_null_safe
from stockloom.operators.ordering import with_row_number, with_rank
from stockloom.operators.reshape import (
    cast_decimals_to_double,
    cube_with_flags,
    rollup_with_level,
)
from stockloom.operators.split_tree import build_greedy_tree
from stockloom.operators.topk import top_k_with_ties
from stockloom.plans.model import aggregate_sales_by_product, load_enriched_sales
from stockloom.sources.scratch import materialize
from stockloom.sources.warehouse import open_tables

DRILL_PATH = ("store_type", "customer_region", "category_group", "brand_name")


def category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit per category, numbered in descending order of profit."""
    categories = (
        aggregate_sales_by_product(
            open_tables(spark, data_dir), ["profit"], ["category_name"]
        )
        .where(col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(sum_or_zero("profit").alias("profit"))
    )
    ranked = with_row_number(
        categories, [desc("profit"), "category_name"], "list_order"
    )
    return cast_decimals_to_double(
        ranked.withColumn("list_order", col("list_order").cast("int"))
    )


def category_group_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, profit and average unit price of each category group."""
    lines = load_enriched_sales(open_tables(spark, data_dir), "category_group")
    return cast_decimals_to_double(
        lines.groupBy("category_group").agg(
            *measures("order_count", "profit", "avg_unit_price")
        )
    )


def margin_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return margin by category group and month, with row, column and grand totals recomputed from the sums."""
    amounts = ["total_amount", "profit"]
    month = period_start("order_date", "month").alias("month")
    monthly_totals = (
        aggregate_sales_by_product(
            open_tables(spark, data_dir), amounts, ["category_group"], by=[month]
        )
        .groupBy("category_group", "month")
        .agg(*[F.sum(amount).alias(amount) for amount in amounts])
        .withColumn("year_month", year_month("month"))
    )
    flags = {"category_group": "all_groups", "year_month": "all_months"}
    return cast_decimals_to_double(
        cube_with_flags(monthly_totals, flags, measures("revenue", "profit", "margin"))
    )


def revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by channel, customer region, category group and brand, including the grand total."""
    lines = load_enriched_sales(open_tables(spark, data_dir), *DRILL_PATH)
    leaf_totals = lines.groupBy(*DRILL_PATH).agg(
        F.sum("total_amount").alias("total_amount")
    )
    return cast_decimals_to_double(
        rollup_with_level(leaf_totals, DRILL_PATH, "tree_level", measures("revenue"))
    )


def revenue_split_tree(
    spark: SparkSession, data_dir: str, attributes: Sequence[str] = DRILL_PATH
) -> DataFrame:
    """Build a revenue tree that greedily splits each node on the attribute whose top value has the highest revenue."""
    lines = load_enriched_sales(open_tables(spark, data_dir), *attributes)
    amounts = {"line_count": lit(1), "revenue": coalesce("total_amount", lit(0))}
    return cast_decimals_to_double(
        build_greedy_tree(
            lines.withColumns(amounts), attributes, list(amounts), by="revenue"
        )
    )


def top_brand_revenue(
    spark: SparkSession, data_dir: str, top_n: int = 12, rank_by: str = "revenue"
) -> DataFrame:
    """Return the ``top_n`` raw brands by revenue, including ties. Unbranded sales are ranked as a null brand.

    With ``rank_by="name"``, select the brands whose names sort last instead, then rank them by revenue.
    """
    if rank_by not in ("revenue", "name"):
        raise ValueError(f"Brands cannot be ranked by {rank_by!r}.")
    totals = aggregate_sales_by_product(
        open_tables(spark, data_dir), ["total_amount"], ["brand_name"]
    )
    if rank_by == "name":
        brand_totals = (
            totals.groupBy("brand_name")
            .agg(F.sum("total_amount").alias("total_amount"))
            .dropna()
        )
        totals = brand_totals.orderBy(desc("brand_name")).limit(top_n)
    return cast_decimals_to_double(_top_brands(totals, top_n))


def last_named_brand_revenue(
    spark: SparkSession, data_dir: str, top_n: int = 12
) -> DataFrame:
    """Return revenue for the ``top_n`` brands with sales whose names sort last, matching a top-N filter on name."""
    return top_brand_revenue(spark, data_dir, top_n, rank_by="name")


def category_brand_revenue(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return revenue by category group and short brand name for the ``top_n`` raw brands by revenue."""
    group_cols = ["brand_name", "category_group", "short_brand"]
    totals = materialize(
        aggregate_sales_by_product(
            open_tables(spark, data_dir), ["total_amount"], group_cols
        )
        .groupBy(*group_cols)
        .agg(F.sum("total_amount").alias("total_amount"))
    )
    top_brand_totals = join_null_safe(
        totals, _top_brands(totals, top_n).select("brand_name"), ["brand_name"]
    )
    return cast_decimals_to_double(
        top_brand_totals.groupBy("category_group", "short_brand").agg(
            *measures("revenue")
        )
    )


def brand_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and rank per short brand name, to show how rankings change over time."""
    month = period_start("order_date", "month").alias("month")
    brand_revenue = (
        aggregate_sales_by_product(
            open_tables(spark, data_dir), ["total_amount"], ["short_brand"], by=[month]
        )
        .groupBy("month", "short_brand")
        .agg(*measures("revenue"))
        .where(col("revenue").isNotNull())
    )
    ranked = with_rank(brand_revenue, "revenue", "revenue_rank", by=["month"])
    return cast_decimals_to_double(
        ranked.select(
            year_month("month").alias("year_month"),
            "short_brand",
            "revenue",
            "revenue_rank",
        )
    )


def orders_by_price_bin(
    spark: SparkSession, data_dir: str, width: int = 10
) -> DataFrame:
    """Count orders per unit price bin. An order is counted in every bin in which it has a line."""
    sales = open_tables(spark, data_dir).read("fact_sales")
    return sales.groupBy(fixed_bin(col("unit_price"), width).alias("price_bin")).agg(
        *measures("order_count")
    )


def order_value_bins(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Count lines and orders per bin, separately for the line's total amount and its unit price."""
    sales = open_tables(spark, data_dir).read("fact_sales")
    unpivoted = sales.unpivot(
        "order_id", ["total_amount", "unit_price"], "measure_name", "value"
    )
    bins = unpivoted.groupBy(
        "measure_name", fixed_bin(col("value"), width).alias("bin_low")
    )
    return bins.agg(*measures("line_count", "order_count"))


def _top_brands(totals: DataFrame, top_n: int) -> DataFrame:
    brand_revenue = totals.groupBy("brand_name").agg(*measures("revenue"))
    return top_k_with_ties(brand_revenue, top_n, "revenue", "revenue_rank")
