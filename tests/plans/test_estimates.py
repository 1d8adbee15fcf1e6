"""Check approximate and model-based results against their error bounds and invariants."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from stockloom.plans import products, sales
from stockloom.plans.model_sql import ENRICHED_SALES, ENRICHED_PRODUCTS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_table,
    rows_of,
    run_sql,
    write_tables,
)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """SELECT grouping(store_id) = 1, grouping(year_month) = 1, store_id, year_month, count(*),
               count(DISTINCT order_id), count(DISTINCT customer_id)
           FROM (SELECT *, strftime(order_date, '%Y-%m') AS year_month FROM fact_sales)
           GROUP BY CUBE (store_id, year_month)""",
    )
    estimates = {
        row[:5]: row[5:]
        for row in rows_of(sales.approx_distinct_buyers(spark, data_dir))
    }
    assert estimates == {
        row[:5]: pytest.approx(row[5:], rel=0.05, abs=2) for row in exact_rows
    }


def test_grand_total_is_zero_for_empty_sales(spark, empty_dir):
    assert_rows(
        sales.approx_distinct_buyers(spark, empty_dir),
        [(True, True, None, None, 0, 0, 0)],
    )


def test_unit_price_quantiles_are_within_rank_error(spark, data_dir):
    query = f"""SELECT category_name, list(unit_price::DOUBLE) FROM {ENRICHED_SALES}
                WHERE category_name IS NOT NULL AND unit_price IS NOT NULL GROUP BY category_name"""
    prices = {
        category: np.array(values) for category, values in run_sql(data_dir, query)[1]
    }
    estimates = rows_of(products.approx_price_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (name, pct) for name in sorted(prices) for pct in (25, 33, 50, 66, 75)
    ]
    for category, percentile, line_count, price in estimates:
        assert line_count == len(prices[category]) and price in prices[category]
        assert (prices[category] < price).sum() <= (
            percentile / 100 + 0.005
        ) * line_count + 1
        assert (prices[category] <= price).sum() >= (
            percentile / 100 - 0.005
        ) * line_count - 1


def test_margin_bands_increase_with_margin(spark, data_dir):
    scorecard_df = sales.sku_scorecard(spark, data_dir)
    query = """SELECT product_id, sku, product_name, avg(unit_price) AS avg_unit_price, sum(quantity) AS units,
                   sum(total_amount) AS revenue, sum(profit) AS profit, sum(profit) / nullif(revenue, 0) AS margin
               FROM fact_sales JOIN dim_product USING (product_id) GROUP BY product_id, sku, product_name"""
    assert_matches_sql(scorecard_df.drop("margin_band"), data_dir, query)

    margin_bands = rows_of(scorecard_df, "margin", "margin_band")
    assert all((margin is None) == (band is None) for margin, band in margin_bands)
    levels = [["Low", "Med", "High"].index(band) for _, band in margin_bands if band]
    assert levels == sorted(levels) and set(levels) == {0, 1, 2}


def test_every_product_with_known_color_has_color_family(spark, data_dir):
    families_df = products.color_families(spark, data_dir)
    query = f"""SELECT product_id, color_name,
                    coalesce(regexp_matches(lower(color_name), 'black|white|grey|beige'), false) AS is_neutral
                FROM {ENRICHED_PRODUCTS}"""
    assert_matches_sql(families_df.drop("color_family"), data_dir, query)
    assert all(
        (row.color_name is None) == (row.color_family is None)
        for row in families_df.collect()
    )


def daily_units(data_dir: str) -> tuple[date, dict[str, np.ndarray]]:
    query = f"""SELECT category_name, order_date::DATE, coalesce(sum(quantity), 0) FROM {ENRICHED_SALES}
                WHERE category_name IS NOT NULL GROUP BY ALL"""
    _, daily_sales = run_sql(data_dir, query)
    start_date = min(row[1] for row in daily_sales)
    end_date = max(row[1] for row in daily_sales)
    series = defaultdict(lambda: np.zeros((end_date - start_date).days + 1))
    for category, day, units in daily_sales:
        series[category][(day - start_date).days] = units
    return start_date, series


def assert_forecast_comparable_to_linear_baseline(spark, data_dir, error_ratio=1.1):
    start_date, series = daily_units(data_dir)
    forecast = rows_of(sales.demand_forecast(spark, data_dir))
    assert len(forecast) == len({row[:2] for row in forecast}) == 60 * len(series)

    squared_errors, totals = np.zeros(2), np.zeros(2)
    for category, day, phase, actual, predicted in forecast:
        history = series[category][:-30] if phase == "backtest" else series[category]
        day_index = (day - start_date).days
        baseline = max(
            np.polyval(np.polyfit(np.arange(len(history)), history, 1), day_index), 0
        )
        assert predicted >= 0 and len(history) <= day_index < len(history) + 30
        assert actual == (series[category][day_index] if phase == "backtest" else None)
        if phase == "backtest":
            squared_errors += np.square([predicted - actual, baseline - actual])
        else:
            totals += [predicted, baseline]
    assert squared_errors[0] <= error_ratio * squared_errors[1]
    assert totals[1] / 2 <= totals[0] <= 2 * totals[1]


def test_forecast_is_comparable_to_linear_baseline(spark, data_dir):
    assert_forecast_comparable_to_linear_baseline(spark, data_dir)


def test_forecast_outperforms_linear_baseline_on_seasonal_sales(spark, generated_dir):
    assert_forecast_comparable_to_linear_baseline(
        spark, generated_dir, error_ratio=0.98
    )


@pytest.mark.parametrize("position", [0.1, 0.6, 0.9])
def test_forecast_is_robust_to_single_day_outlier(
    spark, generated_dir, tmp_path, position
):
    tables = {
        name: read_table(generated_dir, name)
        for name in ("fact_sales", "dim_product", "dim_category")
    }
    sales_rows = tables["fact_sales"]
    sales_rows += [sales_rows[int(position * len(sales_rows))]] * (len(sales_rows) // 4)
    assert_forecast_comparable_to_linear_baseline(
        spark, write_tables(tmp_path, **tables)
    )


def test_backtest_does_not_leak_holdout_data(spark, awkward_dir, tmp_path):
    def run_backtest(num_days: int, holdout_quantity: int) -> list[tuple]:
        sales_rows = [
            {
                "transaction_id": day,
                "order_date": date(2025, 1, 1) + timedelta(days=day),
                "product_id": 1,
                "quantity": holdout_quantity if day >= num_days - 30 else 5 + day % 7,
            }
            for day in range(num_days)
        ]
        data_dir = write_tables(
            tmp_path / f"{num_days}-{holdout_quantity}",
            fact_sales=sales_rows,
            dim_product=[{"product_id": 1, "sku": "a", "category_id": 1}],
            dim_category=read_table(awkward_dir, "dim_category"),
        )
        predictions_df = sales.demand_forecast(spark, data_dir).where(
            "phase = 'backtest'"
        )
        return rows_of(predictions_df, "forecast_day", "forecast_units")

    zero_holdout_forecast = run_backtest(60, 0)
    assert len(zero_holdout_forecast) == 30 and zero_holdout_forecast == run_backtest(
        60, 500
    )
    assert run_backtest(59, 0) == []
