"""Refresh and publish all dashboard pages in a single run."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stockloom.operators.joins import join_dimensions
from stockloom.operators.reshape import union_by_name
from stockloom.plans.dashboard import panels
from stockloom.plans.dashboard.selection import NO_FILTER, SAVED_FILTERS, Selection
from stockloom.plans.model import (
    read_facts_between,
    get_latest_matching_snapshot,
    load_star_lines,
)
from stockloom.session import run_in_parallel
from stockloom.sources.scratch import create_local_df, materialize, step_scratch
from stockloom.sources.tables import Tables
from stockloom.sources.warehouse import open_tables, open_warehouse

logger = logging.getLogger(__name__)

# (page number, input dataset, panel function). Each result is stored under its function's name.
PANELS = (
    (1, "orders", panels.sales_kpis),
    (1, "orders", panels.channel_revenue),
    (2, "orders", panels.order_heatmap),
    (2, "orders", panels.payment_volume),
    (3, "products", panels.product_profitability),
    (4, "snapshots", panels.stock_trend),
    (4, "snapshots", panels.stock_status),
    (4, "latest_stock", panels.low_stock_alerts),
    (5, "orders", panels.recency_tiers),
    (6, "orders", panels.basket_sizes),
    (6, "products", panels.bulk_categories),
    (7, "orders", panels.store_performance),
    (8, "orders", panels.revenue_moving_average),
)

_ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "order_time",
    "store_id",
    "customer_id",
    "payment_method",
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    selection: Selection = NO_FILTER,
) -> DataFrame:
    """Publish the results for all eight pages and return each result's name, page number and row count.

    Panels read sales pre-aggregated by order and by product. All results are published together, so every page
    reflects a consistent snapshot of the input. If the unfiltered input has no sales, nothing is written and an
    empty DataFrame is returned.
    """
    tables = open_tables(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    source_builders = {
        "orders": partial(_order_sums, tables, selection),
        "products": partial(_product_sums, tables, selection),
        "snapshots": lambda: materialize(
            panels.compute_snapshot_totals(selection.stock(tables))
        ),
        "latest_stock": lambda: get_latest_matching_snapshot(
            tables, selection.stock(tables, "product_name")
        ),
    }
    with step_scratch(spark):
        sources = run_in_parallel(spark, source_builders)
        if sources["products"].isEmpty() and load_star_lines(tables).isEmpty():
            logger.warning(
                "There are no sales in %s, so the dashboard was not refreshed.",
                data_dir,
            )
            return create_local_df(
                spark, [], "result_name string, page_no int, row_count bigint"
            )
        warehouse.publish(
            {
                panel.__name__: partial(panel, sources[source])
                for _, source, panel in PANELS
            }
        )
    return union_by_name(
        warehouse.read(panel.__name__).agg(
            lit(panel.__name__).alias("result_name"),
            lit(page).alias("page_no"),
            count("*").alias("row_count"),
        )
        for page, _, panel in PANELS
    )


def _order_sums(tables: Tables, selection: Selection) -> DataFrame:
    """Aggregate sales by order, keeping separate rows only for categories used in the saved filters."""
    filter_categories = [
        saved_filter.category
        for saved_filter in SAVED_FILTERS.values()
        if saved_filter.category
    ]
    category = when(
        col("category_name").isin(filter_categories), col("category_name")
    ).alias("category_name")
    sum_exprs = [
        F.sum(name).alias(name) for name in ("total_amount", "profit", "line_count")
    ]
    orders = materialize(
        selection.lines(tables).groupBy(*_ORDER_COLUMNS, category).agg(*sum_exprs)
    )
    stores = tables.read("dim_store").select("store_id", "store_name", "store_type")
    return join_dimensions(orders, required={"store_id": stores}, spread_by="order_id")


def _product_sums(tables: Tables, selection: Selection) -> DataFrame:
    """Aggregate sales by product before joining the product dimension, so no hot key detection is needed."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("quantity", "total_amount", "total_cost", "profit")
    ]
    sales = read_facts_between(
        tables, "fact_sales", selection.first_day, selection.last_day
    )
    sales = join_dimensions(
        sales,
        required={"store_id": selection.stores(tables)},
        spread_by="transaction_id",
    )
    totals = sales.groupBy("product_id").agg(
        *sum_exprs, count("quantity").alias("quantity_count")
    )
    return materialize(
        join_dimensions(
            totals, required={"product_id": selection.products(tables, "product_name")}
        )
    )
