"""Sales time series and trend reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    lit,
    sequence,
    to_date,
    year,
)

from stockloom.functions.dates import period_start, year_month
from stockloom.functions.measures import measures
from stockloom.functions.numbers import sum_or_zero
from stockloom.operators.reshape import cast_decimals_to_double, complete_grid
from stockloom.operators.timeseries import build_date_dimension, get_date_range
from stockloom.plans.model import aggregate_sales_by_product, load_enriched_sales
from stockloom.sources.scratch import materialize
from stockloom.sources.warehouse import open_tables


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the full years spanned by the facts, with daily sales and inventory row counts."""
    tables = open_tables(spark, data_dir)
    sales = tables.read("fact_sales").select(to_date("order_date"), lit(True))
    stock = tables.read("fact_inventory").select("snapshot_date", lit(False))
    daily_counts = materialize(
        sales.union(stock)
        .toDF("calendar_date", "is_sale")
        .groupBy("calendar_date")
        .agg(
            count_if("is_sale").alias("sales_rows"),
            count_if(~col("is_sale")).alias("stock_rows"),
        )
    )
    date_dim = build_date_dimension(get_date_range(daily_counts, "calendar_date"))
    return date_dim.join(daily_counts, "calendar_date", "left").fillna(
        0, ["sales_rows", "stock_rows"]
    )


def revenue_trend(
    spark: SparkSession, data_dir: str, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Aggregate revenue and profit at each time grain. Coarser grains are rolled up from daily totals."""
    daily_totals = (
        open_tables(spark, data_dir)
        .read("fact_sales")
        .groupBy(to_date("order_date").alias("day"))
        .agg(
            F.sum("total_amount").alias("total_amount"), F.sum("profit").alias("profit")
        )
    )
    start_by_grain = create_map(
        *[expr for grain in grains for expr in (lit(grain), period_start("day", grain))]
    )
    periods = daily_totals.select(
        "*", explode(start_by_grain).alias("grain", "period_start")
    )
    return cast_decimals_to_double(
        periods.groupBy("grain", "period_start").agg(*measures("revenue", "profit"))
    )


def revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and month-over-month change per calendar month, through the month after the last sale."""
    monthly_revenue = materialize(
        open_tables(spark, data_dir)
        .read("fact_sales")
        .groupBy(period_start("order_date", "month").alias("month"))
        .agg(*measures("revenue"))
    )
    month_spine = sequence(
        "first_day", add_months("last_day", 1), F.expr("INTERVAL 1 MONTH")
    )
    prev_revenue = monthly_revenue.select(
        add_months("month", 1).alias("month"), col("revenue").alias("previous")
    )
    change = coalesce("revenue", lit(0)) - col("previous")
    return cast_decimals_to_double(
        get_date_range(monthly_revenue, "month")
        .select(explode(month_spine).alias("month"))
        .join(monthly_revenue, "month", "left")
        .join(prev_revenue, "month", "left")
        .select(
            year_month("month").alias("year_month"),
            "revenue",
            change.alias("revenue_change"),
        )
    )


def monthly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a month-by-year revenue grid for year-over-year comparison, with nulls where there are no sales."""
    monthly_revenue = (
        open_tables(spark, data_dir)
        .read("fact_sales")
        .groupBy(
            F.month("order_date").alias("month_no"), year("order_date").alias("year_no")
        )
        .agg(sum_or_zero("total_amount").alias("revenue"))
    )
    return cast_decimals_to_double(
        complete_grid(monthly_revenue, "year_no", "month_no").select(
            *monthly_revenue.columns
        )
    )


def category_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonal revenue by category and month of year across all years, filling gaps with zero."""
    month = F.month("order_date").alias("month_no")
    monthly_revenue = (
        aggregate_sales_by_product(
            open_tables(spark, data_dir),
            ["total_amount"],
            ["category_name"],
            by=[month],
        )
        .where(col("category_name").isNotNull())
        .groupBy("category_name", "month_no")
        .agg(*measures("revenue"))
    )
    return cast_decimals_to_double(
        complete_grid(monthly_revenue, "category_name", "month_no")
    ).fillna(0.0, ["revenue"])


def category_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category, omitting days on which the category had no sales."""
    return cast_decimals_to_double(
        load_enriched_sales(open_tables(spark, data_dir), "category_name")
        .where(col("category_name").isNotNull())
        .groupBy("category_name", to_date("order_date").alias("order_day"))
        .agg(sum_or_zero("total_amount").alias("revenue"))
    )
