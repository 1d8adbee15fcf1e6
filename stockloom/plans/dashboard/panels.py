"""Dashboard panel metrics, computed from denormalized sales lines, stock rows or snapshot totals.

Panels exclude null grouping keys, and sums default to 0. A row of ``lines`` may be pre-aggregated from several sales
lines: ``line_count`` holds the number of source lines, and ``quantity_count`` the number with a non-null quantity.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    hour,
    lit,
    struct,
    to_date,
    when,
)

from stockloom.functions.dates import WEEKDAYS, weekday_number
from stockloom.functions.measures import measures
from stockloom.functions.numbers import (
    format_money,
    format_percent,
    ratio,
    ratio_or_zero,
    sum_or_zero,
)
from stockloom.operators.ordering import with_row_number
from stockloom.operators.quantiles import (
    bin_label,
    equal_frequency_probabilities,
    compute_quantiles,
)
from stockloom.operators.reshape import cast_decimals_to_double, complete_grid
from stockloom.operators.timeseries import fill_missing_days, trailing_mean
from stockloom.operators.topk import mark_top_k, top_k
from stockloom.plans.customers.rfm import compute_rfm_metrics
from stockloom.plans.dashboard.selection import SAVED_FILTERS, Selection
from stockloom.plans.model import needs_reorder
from stockloom.sources.scratch import create_local_df, materialize

TOP_N = 10
RECENCY_TIERS = ("High", "Mid", "Low")


def sales_kpis(
    lines: DataFrame, selections: Mapping[str, Selection] = SAVED_FILTERS
) -> DataFrame:
    """Compute one KPI row per named filter in a single pass, including filters that match no sales."""
    matching_filters = array(
        *[when(selection.matches(), name) for name, selection in selections.items()]
    )
    totals = (
        lines.withColumn("selection", explode(matching_filters))
        .where(col("selection").isNotNull())
        .groupBy("selection")
        .agg(
            *measures("revenue", "profit", "order_count"),
            F.sum("line_count").alias("line_count")
        )
    )
    filter_names = create_local_df(
        lines.sparkSession, [(name,) for name in selections], "selection string"
    )
    zero_filled = {name: coalesce(name, lit(0)) for name in totals.columns[1:]}
    ratios = kpi_ratios()
    display_columns = {
        "revenue_text": format_money(col("revenue")),
        "margin_text": format_percent(ratios["margin_pct"]),
    }
    return cast_decimals_to_double(
        filter_names.join(totals, "selection", "left")
        .withColumns(zero_filled)
        .withColumns({**ratios, **display_columns})
    )


def kpi_ratios() -> dict[str, Column]:
    """Return the KPI ratio expressions derived from ``revenue``, ``profit``, ``order_count`` and ``line_count``."""
    return {
        "margin_pct": ratio_or_zero(col("profit") * 100, "revenue"),
        "aov": ratio_or_zero("revenue", "order_count"),
        "basket_size": ratio_or_zero("line_count", "order_count"),
    }


def channel_revenue(lines: DataFrame) -> DataFrame:
    channels = _group_by_non_null(lines, "store_type").agg(
        sum_or_zero("total_amount").alias("revenue")
    )
    total_revenue = channels.agg(F.sum("revenue")).scalar()
    return cast_decimals_to_double(
        channels.withColumn("revenue_share", ratio("revenue", total_revenue))
    )


def order_heatmap(lines: DataFrame) -> DataFrame:
    order_counts = (
        lines.where(col("order_time").isNotNull())
        .groupBy(
            weekday_number("order_date").alias("weekday_no"),
            hour("order_time").alias("order_hour"),
        )
        .agg(*measures("order_count"))
    )
    weekdays = create_local_df(
        lines.sparkSession,
        list(enumerate(WEEKDAYS, 1)),
        "weekday_no int, weekday_name string",
    )
    return complete_grid(order_counts, "weekday_no", "order_hour", members=weekdays)


def payment_volume(lines: DataFrame) -> DataFrame:
    return _group_by_non_null(lines, "payment_method").agg(*measures("order_count"))


def product_profitability(lines: DataFrame) -> DataFrame:
    products = _group_by_non_null(lines, "product_name").agg(
        sum_or_zero("total_amount").alias("revenue"),
        sum_or_zero("total_cost").alias("cost"),
        sum_or_zero("profit").alias("profit"),
        sum_or_zero("quantity").alias("units"),
    )
    products = materialize(products).withColumn("margin", ratio("profit", "revenue"))
    return cast_decimals_to_double(
        mark_top_k(products, TOP_N, "profit", "product_name")
    )


def recency_tiers(lines: DataFrame) -> DataFrame:
    customers = compute_rfm_metrics(lines)
    tier = bin_label(
        col("recency"),
        compute_quantiles(customers, "recency", equal_frequency_probabilities(3)),
        RECENCY_TIERS,
    )
    tiered_customers = customers.withColumn("recency_tier", tier)
    return cast_decimals_to_double(
        mark_top_k(tiered_customers, TOP_N, "monetary", "customer_id")
    )


def basket_sizes(lines: DataFrame) -> DataFrame:
    orders = _group_by_non_null(lines, "order_id").agg(
        F.sum("line_count").alias("lines_per_order")
    )
    return orders.groupBy("lines_per_order").agg(count("*").alias("order_count"))


def bulk_categories(lines: DataFrame) -> DataFrame:
    avg_quantity = ratio(F.sum("quantity"), F.sum("quantity_count"))
    categories = lines.groupBy("category_name").agg(avg_quantity.alias("avg_quantity"))
    return top_k(categories, TOP_N, "avg_quantity", "category_name")


def store_performance(lines: DataFrame) -> DataFrame:
    stores = _group_by_non_null(lines, "store_name").agg(
        sum_or_zero("total_amount").alias("revenue"), *measures("order_count")
    )
    return cast_decimals_to_double(
        stores.withColumn("aov", ratio("revenue", "order_count"))
    )


def revenue_moving_average(lines: DataFrame) -> DataFrame:
    trading_days = (
        lines.groupBy(to_date("order_date").alias("order_day"))
        .agg(sum_or_zero("total_amount").alias("revenue"))
        .withColumn("avg_7_trading_days", trailing_mean("revenue", "order_day", 7))
    )
    calendar_days = fill_missing_days(trading_days, "order_day").withColumn(
        "revenue", coalesce("revenue", lit(0))
    )
    calendar_mean = trailing_mean("revenue", "order_day", 7).alias("avg_7_days")
    return cast_decimals_to_double(
        calendar_days.select(
            "order_day", "revenue", calendar_mean, "avg_7_trading_days"
        )
    )


def stock_trend(snapshots: DataFrame) -> DataFrame:
    return snapshots.drop("low_stock_rows")


def stock_status(snapshots: DataFrame) -> DataFrame:
    snapshot = struct(
        col("snapshot_date").alias("latest_date"), "total_stock", "low_stock_rows"
    )
    latest_snapshots = snapshots.groupBy("all_stores", "store_name").agg(
        F.max(snapshot).alias("latest")
    )
    return latest_snapshots.select("all_stores", "store_name", "latest.*")


def low_stock_alerts(latest_stock: DataFrame) -> DataFrame:
    low_stock = latest_stock.where(needs_reorder())
    alerts = low_stock.select(
        "inventory_id", "store_name", "product_name", "stock_on_hand", "reorder_point"
    )
    return with_row_number(alerts, ["stock_on_hand", "inventory_id"], "list_order")


def compute_snapshot_totals(stock: DataFrame) -> DataFrame:
    """Sum stock and alerts per snapshot, by store name and chain-wide. Chain totals include null store names."""
    store_totals = stock.groupBy("store_name", "snapshot_date").agg(
        F.sum("stock_on_hand").alias("stock"), count_if(needs_reorder()).alias("alerts")
    )
    return (
        store_totals.groupingSets(
            [["store_name", "snapshot_date"], ["snapshot_date"]],
            "store_name",
            "snapshot_date",
        )
        .agg(
            (grouping("store_name") == 1).alias("all_stores"),
            sum_or_zero("stock").alias("total_stock"),
            F.sum("alerts").alias("low_stock_rows"),
        )
        .where(col("all_stores") | col("store_name").isNotNull())
        .select(
            "all_stores", "store_name", "snapshot_date", "total_stock", "low_stock_rows"
        )
    )


def _group_by_non_null(lines: DataFrame, group_key: str) -> GroupedData:
    return lines.where(col(group_key).isNotNull()).groupBy(group_key)
