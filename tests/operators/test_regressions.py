"""Test the distributed regressions against NumPy reference fits with explicit dummy variables."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stockloom.operators import logistic
from stockloom.operators.fixed_effects import fit_fixed_effects
from stockloom.plans import sales
from stockloom.plans.model_sql import ENRICHED_SALES
from stockloom.plans.sales.sql import PROFIT_LINES
from stockloom.sources.scratch import create_local_df
from tests.support import assert_rows, run_sql

FEATURES = ("price_bucket", "category_group", "has_neutral_color", "is_premium_brand")


def reference_odds(rows: list[tuple], features: tuple[str, ...]) -> dict[tuple, tuple]:
    labels, *columns = zip(*rows)
    terms = {("intercept", None): [1] * len(rows)}
    baselines = {}
    for name, column in zip(features, columns):
        values = [
            str(value).lower() if isinstance(value, bool) else value for value in column
        ]
        counts = Counter(values)
        baseline, *other_levels = sorted(
            counts, key=lambda value: (-counts[value], value is None, value)
        )
        baselines[name, baseline] = counts[baseline], True, 1, None
        terms |= {
            (name, level): [value == level for value in values]
            for level in other_levels
        }
    design = np.array(list(terms.values()), float).T
    coefficients = np.zeros(len(terms))
    for _ in range(40):
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        covariance = np.linalg.inv(
            design.T * (probabilities * (1 - probabilities)) @ design
            + np.eye(len(terms))
        )
        coefficients += covariance @ (
            design.T @ (labels - probabilities) - coefficients
        )
    fits = zip(
        design.sum(axis=0),
        [False] * len(terms),
        np.exp(coefficients),
        np.sqrt(np.diag(covariance)),
    )
    return baselines | dict(zip(terms, fits))


def assert_odds(result_df, expected: dict) -> None:
    actual = {row[:2]: row[2:] for row in result_df.collect()}
    assert actual == {
        term: fit if fit[1] else pytest.approx(fit, rel=1e-6)
        for term, fit in expected.items()
    }


def fit_odds(spark, rows: list[tuple], features: tuple[str, ...]):
    df = create_local_df(
        spark, rows, ", ".join(["hit int", *[f"{name} string" for name in features]])
    )
    return logistic.fit_adjusted_odds(
        df, {name: col(name) for name in features}, lit(1), col("hit")
    )


def reference_slope(rows: list[tuple]) -> tuple:
    units, periods, x, y = map(np.array, zip(*rows))
    dummies = np.hstack(
        [keys[:, None] == np.unique(keys) for keys in (units, periods)]
    ).astype(float)
    xy = np.stack([x, y], axis=1).astype(float)
    coefficients, _, rank, _ = np.linalg.lstsq(dummies, xy)
    x, y = (xy - dummies @ coefficients).T
    if x @ x < 1e-6:
        return len(rows), len(set(units)), None, None
    slope, dof = x @ y / (x @ x), len(rows) - rank - 1
    std_error = np.sqrt(np.sum((y - slope * x) ** 2) / dof / (x @ x)) if dof else None
    return len(rows), len(set(units)), slope, std_error


def test_profit_odds_match_row_level_reference_fit(spark, data_dir):
    assert_odds(
        sales.profit_driver_odds(spark, data_dir),
        reference_odds(run_sql(data_dir, PROFIT_LINES)[1], FEATURES),
    )


def test_adjusting_for_confounder_removes_spurious_effect(spark):
    rng = np.random.default_rng(2)
    confounder = rng.random(20_000) < 0.4
    proxy = confounder ^ (rng.random(len(confounder)) < 0.15)
    labels = rng.random(len(confounder)) < np.where(confounder, 0.75, 0.25)
    rows = [
        (int(label), str(x1), str(x2))
        for label, x1, x2 in zip(labels, proxy, confounder)
    ]

    def fit_odds_ratios(*features: str) -> dict:
        odds_df = fit_odds(spark, [row[: len(features) + 1] for row in rows], features)
        return {
            row.attribute_name: row.odds_ratio
            for row in odds_df.where("attribute_value = 'True'").collect()
        }

    assert fit_odds_ratios("companion")["companion"] > 3
    assert fit_odds_ratios("companion", "cause") == pytest.approx(
        {"companion": 1, "cause": 9}, rel=0.12
    )


def test_fit_is_finite_with_perfect_separation_collinearity_and_tied_baselines(spark):
    rows = [(1, "b", "b"), (0, "a", "a"), (0, None, None)] * 3000
    assert_odds(
        fit_odds(spark, rows, ("one", "twin")), reference_odds(rows, ("one", "twin"))
    )


def test_rejects_high_cardinality_features(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_COEFFICIENTS", 5)
    with pytest.raises(ValueError, match="too many values"):
        fit_odds(spark, [(1, str(i)) for i in range(6)], ("code",))


def test_price_effects_match_dummy_variable_regression(spark, awkward_dir):
    query = f"""SELECT category_group, product_id::VARCHAR, strftime(order_date, '%Y-%m'), unit_price, quantity
                FROM {ENRICHED_SALES} WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND quantity IS NOT NULL"""
    rows_by_scope = defaultdict(list)
    for group, *row in run_sql(awkward_dir, query)[1]:
        for scope in filter(None, ("All", group)):
            rows_by_scope[scope].append(row)
    expected = [
        (scope, *reference_slope(scope_rows))
        for scope, scope_rows in rows_by_scope.items()
    ]
    assert_rows(sales.within_product_price_effect(spark, awkward_dir), expected)


def test_recovers_known_slope_and_returns_nulls_for_degenerate_designs(spark):
    rng, panel = np.random.default_rng(4), []
    for unit, period in rng.integers(0, [60, 12], (4000, 2)).tolist():
        price = 3 * unit + period + rng.normal()
        panel.append(
            (
                unit,
                period,
                price,
                5 * unit + period**2 - 0.7 * price + rng.normal(0, 0.3),
            )
        )
    scopes = {
        "planted": panel,
        "islands": [row for row in panel if row[0] % 3 == row[1] % 3],
        "explained": [
            (unit, period, 1e6 * unit + 0.37 * period, y)
            for unit, period, _, y in panel
        ],
        "saturated": [(1, 1, 2.0, 1.0), (1, 1, 4.0, 7.0), (2, 2, 1.0, 1.0)],
    }
    rows = [
        (scope, *row) for scope, scope_rows in scopes.items() for row in scope_rows
    ] + [("planted", 1, 1, None, 9.0)]
    df = create_local_df(
        spark, rows, "scope string, unit int, month int, price double, sold double"
    )
    fits_df = fit_fixed_effects(df, "price", "sold", "unit", col("month"), col("scope"))
    assert_rows(
        fits_df,
        [(scope, *reference_slope(scope_rows)) for scope, scope_rows in scopes.items()],
    )
    estimates = {row.scope: row[3:] for row in fits_df.collect()}
    assert estimates["planted"][0] == pytest.approx(-0.7, abs=0.02)
    assert estimates["explained"] == (None, None) and estimates["saturated"] == (
        3,
        None,
    )
