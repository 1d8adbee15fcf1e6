from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from stockloom.operators.intermittent import (
    PROBABILITY_ALPHAS,
    SIZE_ALPHA,
    forecast_intermittent,
)
from stockloom.plans import sales
from stockloom.sources.scratch import create_local_df
from tests.support import assert_rows, read_table


def forecasts(spark, units: np.ndarray, **options):
    rows = [
        (int(series), int(day), int(units[series, day]))
        for series, day in zip(*np.nonzero(units))
    ]
    demand_df = create_local_df(spark, rows, "series int, day int, units long")
    return forecast_intermittent(
        demand_df, ["series"], 0, units.shape[1] - 1, **options
    )


def reference_forecast(units: np.ndarray, alpha: float) -> float:
    probability = probability_weight = size = size_weight = 0
    for demand in units:
        probability += alpha * ((demand > 0) - probability)
        probability_weight += alpha * (1 - probability_weight)
        if demand:
            size += SIZE_ALPHA * (demand - size)
            size_weight += SIZE_ALPHA * (1 - size_weight)
    return 30 * probability / probability_weight * size / size_weight


def generate_demand(probabilities: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(6)
    return (rng.random(probabilities.shape) < probabilities) * rng.integers(
        1, 4, probabilities.shape
    )


@pytest.mark.parametrize("is_steady", [True, False])
def test_forecasts_match_reference_with_best_alpha(spark, is_steady):
    seasonality = np.sin(np.arange(600) / 60 + np.arange(80)[:, None])
    units = generate_demand(
        np.full(seasonality.shape, 0.04) if is_steady else 0.5 * (seasonality > 0)
    )
    alpha = PROBABILITY_ALPHAS[0 if is_steady else -1]
    expected = [
        (
            day,
            series,
            row[day + 1 :][:30].sum() if day < 599 else None,
            reference_forecast(row[: day + 1], alpha),
        )
        for day in (509, 539, 569, 599)
        for series, row in enumerate(units)
    ]
    assert_rows(forecasts(spark, units).drop("lower", "upper"), expected)


def test_prediction_intervals_have_90_percent_coverage_without_data_leakage(spark):
    units = generate_demand(
        np.repeat(np.linspace(0.15, 0.6, 400)[:, None], 420, axis=1)
    )
    forecast_df = forecasts(spark, units).cache()
    covered = [
        row.lower <= row.actual <= row.upper for row in forecast_df.dropna().collect()
    ]
    assert np.mean(covered) == pytest.approx(0.9, abs=0.03)
    truncated_forecast_df = forecasts(spark, units[:, :360], backtests=0)
    assert_rows(
        truncated_forecast_df.drop("actual"),
        forecast_df.where("origin = 359").drop("actual").collect(),
    )


def test_store_product_forecast_is_complete_and_competitive_with_mean_baseline(
    spark, generated_dir
):
    lines = read_table(generated_dir, "fact_sales")
    demand = defaultdict(Counter)
    first_date, *_, last_date = sorted(line["order_date"].date() for line in lines)
    for line in lines:
        if (line["quantity"] or 0) > 0 and None not in (
            key := (line["store_id"], line["product_id"])
        ):
            demand[key][line["order_date"].date()] += line["quantity"]
    rows = sales.store_product_forecast(spark, generated_dir).collect()
    origins = [last_date - timedelta(days) for days in (0, 30, 60, 90)]
    expected = [
        (origin, *key)
        for origin in origins
        for key, history in demand.items()
        if min(history) <= origin
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)

    def compute_losses(
        actual: int, forecast: float, lower: float, upper: float
    ) -> np.ndarray:
        return np.array(
            [
                (forecast - actual) ** 2,
                upper - lower + 20 * max(lower - actual, actual - upper, 0),
            ]
        )

    model_losses = defaultdict(list)
    baseline_losses = []
    for origin, store, product, actual, *predicted in rows:
        assert 0 <= predicted[1] <= predicted[2] < np.inf and 0 <= predicted[0] < np.inf
        history = demand[store, product].items()
        if origin < last_date:
            assert actual == sum(
                units for day, units in history if 0 < (day - origin).days <= 30
            )
            mean = (
                30
                * sum(units for day, units in history if day <= origin)
                / ((origin - first_date).days + 1)
            )
            model_losses[origin].append(compute_losses(actual, *predicted))
            baseline_losses.append(
                compute_losses(
                    actual, mean, max(mean - 2 * mean**0.5, 0), mean + 2 * mean**0.5
                )
            )
    assert np.all(
        np.concatenate(list(model_losses.values())).sum(axis=0)
        <= 1.05 * np.sum(baseline_losses, axis=0)
    )

    scores = sales.forecast_backtests(spark, generated_dir).collect()
    for row in scores:
        assert [row.rms_error**2, row.interval_score] == pytest.approx(
            np.mean(model_losses[row.origin_day], axis=0)
        )
    assert len(scores) == 3 and all(0.9 <= row.coverage <= 0.99 for row in scores)
