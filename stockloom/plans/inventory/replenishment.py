"""Reorder proposals based on estimated demand and current stock."""

import math
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    exp,
    expm1,
    greatest,
    sqrt,
    to_date,
    try_divide,
    when,
)

from stockloom.functions.numbers import ratio_or_zero
from stockloom.operators.dedupe import keep_last
from stockloom.operators.joins import join_dimensions
from stockloom.operators.timeseries import get_date_range
from stockloom.sources.scratch import materialize
from stockloom.sources.warehouse import open_tables

STORE_PRODUCT_KEYS = ["store_id", "product_id"]


@dataclass(frozen=True)
class ReorderPolicy:
    """Parameters for demand estimation and target stock levels.

    ``cover_days`` is the lead time plus the review period. ``service_level`` is the target probability
    of no stockout in that time. A sale's weight halves every ``half_life_days``. A store's own sales
    outweigh the chain-level prior once its expected sales of the product exceed ``prior_units``. Stock
    counts older than ``max_count_age_days`` are flagged as stale.
    """

    cover_days: int = 44
    service_level: float = 0.95
    half_life_days: float = 180.0
    prior_units: float = 20.0
    max_count_age_days: int = 90


DEFAULT_POLICY = ReorderPolicy()


def estimate_demand(
    sales: DataFrame, store_products: DataFrame, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add the expected ``daily_demand`` to each row of ``store_products``.

    Store-level sales are too sparse to estimate demand for most products. The prior is therefore the
    product's chain-wide sales times the store's share of all sales, and a gamma-Poisson update moves it
    towards the store's own sales as evidence grows. Refunds and duplicate records are excluded.
    """
    date_range = get_date_range(sales, "order_date")
    decay_rate = math.log(2) / policy.half_life_days
    age_days = datediff(date_range.select("last_day").scalar(), to_date("order_date"))
    effective_days = date_range.select(
        expm1(-decay_rate * col("days")) / math.expm1(-decay_rate)
    ).scalar()
    weighted_sales = materialize(
        sales.where(col("quantity") > 0)
        .select("transaction_id", *STORE_PRODUCT_KEYS, "order_date", "quantity")
        .dropna()
        .distinct()
        .withColumn("units", col("quantity") * exp(-decay_rate * age_days))
        .groupBy(*STORE_PRODUCT_KEYS)
        .agg(F.sum("units").alias("units"))
    )
    product_totals = weighted_sales.groupBy("product_id").agg(
        F.sum("units").alias("product_units")
    )
    store_totals = materialize(
        weighted_sales.groupBy("store_id").agg(F.sum("units").alias("store_units"))
    )

    store_share = ratio_or_zero(
        "store_units", store_totals.agg(F.sum("store_units")).scalar()
    )
    expected_units = col("product_units") * store_share
    demand_factor = (col("units") + policy.prior_units) / (
        expected_units + policy.prior_units
    )
    return (
        join_dimensions(
            store_products, optional={"store_id": store_totals}, spread_by="product_id"
        )
        .join(product_totals, "product_id", "left")
        .join(weighted_sales, STORE_PRODUCT_KEYS, "left")
        .fillna(0.0, ["units", "product_units", "store_units"])
        .select(
            *store_products.columns,
            ratio_or_zero(expected_units * demand_factor, effective_days).alias(
                "daily_demand"
            ),
        )
    )


def replenishment_plan(
    spark: SparkSession, data_dir: str, policy: ReorderPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the order quantity for every store-product pair in the inventory history from its latest count.

    ``projected_stock`` is the counted stock minus expected demand since the count. ``target_stock`` covers
    demand over the policy's period plus safety stock, and always exceeds the store's reorder point. The
    order quantity is the shortfall. ``count_status`` is ``current``, ``stale`` if a recount is needed before
    ordering, or ``unrecorded`` if ``stock_on_hand`` is null, in which case the order quantity is also null.
    """
    tables = open_tables(spark, data_dir)
    latest = materialize(
        keep_last(
            tables.read("fact_inventory"),
            STORE_PRODUCT_KEYS,
            ["snapshot_date", "inventory_id"],
        )
    )
    store_products = latest.withColumn(
        "count_age",
        datediff(latest.agg(F.max("snapshot_date")).scalar(), "snapshot_date"),
    )
    status = (
        when(col("stock_on_hand").isNull(), "unrecorded")
        .when(col("count_age") > policy.max_count_age_days, "stale")
        .otherwise("current")
    )
    daily_demand = F.round("daily_demand", 6)
    period_demand = daily_demand * policy.cover_days
    safety_stock = NormalDist().inv_cdf(policy.service_level) * sqrt(period_demand)
    target_stock = greatest(
        ceil(period_demand + safety_stock), col("reorder_point") + 1
    )
    remaining_stock = col("stock_on_hand") - F.round(
        daily_demand * col("count_age")
    ).cast("long")
    projected_stock = when(remaining_stock < 0, 0).otherwise(remaining_stock)
    return estimate_demand(tables.read("fact_sales"), store_products, policy).select(
        *STORE_PRODUCT_KEYS,
        col("snapshot_date").alias("counted_on"),
        status.alias("count_status"),
        "stock_on_hand",
        "reorder_point",
        daily_demand.alias("daily_demand"),
        projected_stock.alias("projected_stock"),
        try_divide(projected_stock, daily_demand).alias("days_of_cover"),
        target_stock.alias("target_stock"),
        when(projected_stock >= target_stock, 0)
        .otherwise(target_stock - projected_stock)
        .alias("order_quantity"),
    )
