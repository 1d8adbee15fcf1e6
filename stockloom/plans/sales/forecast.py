"""Demand forecasts per category, and per store and product."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    sqrt,
    to_date,
    unix_date,
    when,
)

from stockloom.operators.forecasting import forecast_days
from stockloom.operators.intermittent import forecast_intermittent
from stockloom.plans.model import load_enriched_sales
from stockloom.sources.scratch import materialize
from stockloom.sources.warehouse import open_tables

logger = logging.getLogger(__name__)

INTERVAL_COVERAGE = 0.9


def demand_forecast(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Forecast daily units per category for the next ``horizon`` days and backtest on the last ``horizon`` days.

    The backtest is fitted only on earlier days, so its error indicates how reliable the future forecast is.
    Returns no rows if the history is shorter than two horizons.
    """
    daily_units = materialize(
        load_enriched_sales(open_tables(spark, data_dir), "category_name")
        .where(col("category_name").isNotNull())
        .groupBy("category_name", to_date("order_date").alias("day"))
        .agg(F.sum("quantity").alias("value"))
    )
    date_bounds = {
        "first": daily_units.agg(F.min("day")).scalar(),
        "last": daily_units.agg(F.max("day")).scalar(),
    }
    is_backtest = col("phase") == "backtest"
    history_end = when(is_backtest, date_sub("last", horizon)).otherwise(col("last"))
    series = (
        daily_units.select("category_name")
        .distinct()
        .withColumns(date_bounds)
        .where(datediff("last", "first") + 1 >= 2 * horizon)
        .withColumn("phase", explode(lit(["backtest", "future"])))
        .withColumn("day", explode(sequence("first", date_add(history_end, horizon))))
        .select(
            "category_name",
            "phase",
            "day",
            (col("day") <= history_end).alias("is_history"),
        )
        .join(daily_units, ["category_name", "day"], "left")
        .fillna(0, ["value"])
    )
    return forecast_days(series, "category_name", "phase").select(
        "category_name",
        col("day").alias("forecast_day"),
        "phase",
        when(is_backtest, col("value")).alias("actual_units"),
        col("forecast").alias("forecast_units"),
    )


def store_product_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 30, num_backtests: int = 3
) -> DataFrame:
    """Forecast ``horizon``-day demand per store and product, with a 90% prediction interval and rolling backtests.

    Demand is the total units on lines with a positive quantity. Each backtest uses only sales up to its origin and
    includes the ``actual_units`` sold afterwards. Logs the errors and coverage that ``forecast_backtests`` returns.
    """
    forecasts = materialize(
        _forecast_store_products(spark, data_dir, horizon, num_backtests)
    )
    for backtest in sorted(_backtest_scores(forecasts).collect()):
        logger.info("Backtest: %s", backtest)
    return forecasts


def forecast_backtests(
    spark: SparkSession, data_dir: str, horizon: int = 30, num_backtests: int = 3
) -> DataFrame:
    """Return the errors, coverage and interval score of the store-product forecasts at each backtest origin."""
    return _backtest_scores(
        _forecast_store_products(spark, data_dir, horizon, num_backtests)
    )


def _forecast_store_products(
    spark: SparkSession, data_dir: str, horizon: int, num_backtests: int
) -> DataFrame:
    key_cols = ["store_id", "product_id"]
    sales = (
        open_tables(spark, data_dir)
        .read("fact_sales")
        .withColumn("day", unix_date(to_date("order_date")))
    )
    first_day, last_day = (
        day or 0 for day in sales.agg(F.min("day"), F.max("day")).first()
    )
    positive_sales = sales.where(col("quantity") > 0).dropna(subset=[*key_cols, "day"])
    demand = positive_sales.groupBy(*key_cols, "day").agg(
        F.sum("quantity").alias("units")
    )
    forecasts = forecast_intermittent(
        demand, key_cols, first_day, last_day, horizon, num_backtests, INTERVAL_COVERAGE
    )
    unit_cols = [
        col(name).alias(f"{name}_units")
        for name in ("actual", "forecast", "lower", "upper")
    ]
    return forecasts.select(
        date_from_unix_date("origin").alias("origin_day"), *key_cols, *unit_cols
    )


def _backtest_scores(forecasts: DataFrame) -> DataFrame:
    """Compute forecast accuracy metrics per backtest origin.

    The interval score is the interval width plus a penalty for each unit outside it (Gneiting and Raftery, 2007).
    """
    actual = col("actual_units")
    lower = col("lower_units")
    upper = col("upper_units")
    error = col("forecast_units") - actual
    miss_distance = greatest(lower - actual, actual - upper, lit(0))
    return (
        forecasts.where(actual.isNotNull())
        .groupBy("origin_day")
        .agg(
            count("*").alias("series_count"),
            avg(error).alias("mean_error"),
            sqrt(avg(error * error)).alias("rms_error"),
            avg((miss_distance == 0).cast("int")).alias("coverage"),
            avg(upper - lower + 2 / (1 - INTERVAL_COVERAGE) * miss_distance).alias(
                "interval_score"
            ),
        )
    )
