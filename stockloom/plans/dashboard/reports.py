"""Standalone dashboard reports, computed directly from the source tables with an optional filter."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, to_date

from stockloom.operators.joins import join_dimensions_wide
from stockloom.operators.ordering import with_row_number
from stockloom.operators.reshape import cast_decimals_to_double
from stockloom.plans.dashboard import panels
from stockloom.plans.dashboard.selection import NO_FILTER, SAVED_FILTERS, Selection
from stockloom.plans.model import (
    load_categorised_products,
    get_latest_matching_snapshot,
)
from stockloom.sources.scratch import materialize
from stockloom.sources.warehouse import open_tables


def sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize sales: inner join store, product and category, and left join brand and customer."""
    tables = open_tables(spark, data_dir)
    sales = tables.read("fact_sales")
    products = load_categorised_products(
        tables, "product_name", "sku", "base_price", "brand_name"
    )
    joined = join_dimensions_wide(
        sales,
        required={"store_id": tables.read("dim_store"), "product_id": products},
        optional={"customer_id": tables.read("dim_customer")},
        spread_by="transaction_id",
    )
    store_columns = ["store_name", "store_region", "store_type"]
    product_columns = [
        "product_name",
        "sku",
        "base_price",
        "category_name",
        "brand_name",
    ]
    customer_columns = ["gender", "age", "customer_region", "loyalty_score"]
    return cast_decimals_to_double(
        joined.select(
            *sales.columns, *store_columns, *product_columns, *customer_columns
        )
    )


def inventory_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize inventory: inner join the product and store dimensions to add their attributes."""
    inventory_columns = [
        "inventory_id",
        "snapshot_date",
        "stock_on_hand",
        "reorder_point",
        "last_restock_date",
    ]
    product_columns = ["product_name", "sku"]
    return _load_stock(spark, data_dir, NO_FILTER, *product_columns).select(
        *inventory_columns, *product_columns, "store_name", "store_type"
    )


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filter options: the first and last order dates, and the sorted stores and categories with sales."""
    date_ranges = materialize(
        _load_sales_lines(spark, data_dir)
        .groupBy(
            col("store_name").alias("store"), col("category_name").alias("category")
        )
        .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    )
    date_bounds = date_ranges.agg(
        array(to_date(F.min("first")), to_date(F.max("last"))).alias("days")
    )
    dates = date_bounds.select(lit("date"), explode(col("days").cast("array<string>")))
    dimension_values = date_ranges.unpivot(
        [], ["store", "category"], "filter_name", "choice"
    ).distinct()
    choices = with_row_number(
        dimension_values.union(dates).dropna(),
        ["choice"],
        "list_order",
        by=["filter_name"],
    )
    return choices.select("filter_name", col("list_order").cast("int"), "choice")


def sales_kpis(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = SAVED_FILTERS,
) -> DataFrame:
    """Return revenue, profit, orders, margin, average order value and basket size per filter, with display strings."""
    return panels.sales_kpis(_load_sales_lines(spark, data_dir), selections)


def channel_revenue(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return revenue and revenue share per store type (online vs. physical)."""
    return panels.channel_revenue(_load_sales_lines(spark, data_dir, selection))


def order_heatmap(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Count orders by weekday and trading hour to show peak times. The count is null where there are no sales."""
    return panels.order_heatmap(_load_sales_lines(spark, data_dir, selection))


def payment_volume(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Count orders per payment method."""
    return panels.payment_volume(_load_sales_lines(spark, data_dir, selection))


def product_profitability(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return revenue, cost, profit and margin per product name, ranking the top ten by profit."""
    return panels.product_profitability(
        _load_sales_lines(spark, data_dir, selection, "product_name")
    )


def recency_tiers(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return each customer's RFM metrics and recency tertile, ranking the top ten by spend."""
    return panels.recency_tiers(_load_sales_lines(spark, data_dir, selection))


def basket_sizes(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Count orders by basket size (lines per order)."""
    return panels.basket_sizes(_load_sales_lines(spark, data_dir, selection))


def bulk_categories(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return the top ten categories by average quantity per sales line."""
    return panels.bulk_categories(_load_sales_lines(spark, data_dir, selection))


def store_performance(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return revenue, order count and average order value per store name."""
    return panels.store_performance(_load_sales_lines(spark, data_dir, selection))


def revenue_moving_average(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return daily revenue with trailing moving averages over seven calendar days and seven trading days."""
    return panels.revenue_moving_average(_load_sales_lines(spark, data_dir, selection))


def stock_trend(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return total stock per snapshot date, chain-wide and by store name."""
    return panels.stock_trend(
        panels.compute_snapshot_totals(_load_stock(spark, data_dir, selection))
    )


def stock_status(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return total stock and low-stock alert counts, chain-wide and by store name, each at its own latest snapshot."""
    return panels.stock_status(
        panels.compute_snapshot_totals(_load_stock(spark, data_dir, selection))
    )


def low_stock_alerts(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTER
) -> DataFrame:
    """Return the latest snapshot's rows that are at or below their reorder point, numbered by ascending stock."""
    tables = open_tables(spark, data_dir)
    return panels.low_stock_alerts(
        get_latest_matching_snapshot(tables, selection.stock(tables, "product_name"))
    )


def _load_sales_lines(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTER,
    *product_columns: str
) -> DataFrame:
    return selection.lines(open_tables(spark, data_dir), *product_columns)


def _load_stock(
    spark: SparkSession, data_dir: str, selection: Selection, *product_columns: str
) -> DataFrame:
    return selection.stock(open_tables(spark, data_dir), *product_columns)
