"""Logistic regression on categorical attributes using iteratively reweighted least squares (IRLS).

Rows are first aggregated into cells, one per combination of attribute values. Each iteration is a single pass in
which tasks sum the weighted cross-products of their cells, so the size of the matrix collected to the driver depends
only on the number of coefficients.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, posexplode

from stockloom.operators.matrices import sum_over_batches
from stockloom.sources.scratch import create_local_df, materialize

# Caps the dimension of the square matrix that each task and the solver hold in memory.
MAX_COEFFICIENTS = 2000
MAX_STEPS = 200
TOLERANCE = 1e-9

INTERCEPT = "intercept"
_SCHEMA = """attribute_name string, attribute_value string, case_count bigint, is_reference boolean, odds_ratio double,
    std_error double"""


def fit_adjusted_odds(
    rows: DataFrame,
    attributes: Mapping[str, Column],
    cases: Column,
    hits: Column,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a logistic regression and return the adjusted odds ratio of each attribute value, plus the intercept.

    Each row represents ``cases`` trials with ``hits`` successes. Values are cast to strings, and null is its own
    level. Each attribute's most frequent value is its reference level, with ties broken in code point order, nulls
    last. The fit maximises the log-likelihood minus an L2 penalty (``penalty`` / 2 times the sum of squared
    coefficients), so a solution exists even with perfect separation or collinear attributes. ``std_error`` is the
    standard error of the log odds ratio.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive.")
    values_col = array(
        *[column.cast("string") for column in attributes.values()]
    ).alias("values")
    cells = materialize(
        rows.groupBy(values_col).agg(
            F.sum(cases).alias("cases"), F.sum(hits).alias("hits")
        )
    )
    level_counts_df = (
        cells.select(posexplode("values"), "cases")
        .groupBy("pos", "col")
        .agg(F.sum("cases"))
    )
    levels = level_counts_df.take(MAX_COEFFICIENTS + len(attributes))
    if len(levels) - len(attributes) >= MAX_COEFFICIENTS:
        raise ValueError(
            f"The attributes have too many values: at most {MAX_COEFFICIENTS} coefficients are fitted."
        )
    if not levels:
        return create_local_df(rows.sparkSession, [], _SCHEMA)

    # The intercept is at index 1. All reference levels share index 0, whose coefficient is fixed at 0.
    coef_indices, size = defaultdict(dict), 2
    for attr_idx, value, _ in sorted(
        levels, key=lambda level: (level[0], -level[2], level[1] is None, level[1])
    ):
        is_reference = not coef_indices[attr_idx]
        coef_indices[attr_idx][value], size = (
            (0, size) if is_reference else (size, size + 1)
        )
    coefficients, information = _maximise_likelihood(
        lambda point: _evaluate_log_likelihood(cells, dict(coef_indices), point),
        size - 1,
        penalty,
    )

    odds_ratios = [1.0, *np.exp(coefficients).tolist()]
    std_errors = [None, *np.sqrt(np.diag(np.linalg.inv(information))).tolist()]
    attr_names = list(attributes)
    terms = [
        (attr_names[attr_idx], value, count, coef_indices[attr_idx][value])
        for attr_idx, value, count in levels
    ]
    terms.append(
        (
            INTERCEPT,
            None,
            sum(count for attr_idx, _, count in levels if attr_idx == 0),
            1,
        )
    )
    return create_local_df(
        rows.sparkSession,
        [(*term, idx == 0, odds_ratios[idx], std_errors[idx]) for *term, idx in terms],
        _SCHEMA,
    )


def _maximise_likelihood(
    sums: Callable[[np.ndarray], tuple], size: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised log-likelihood with Newton's method, halving any step that lowers the objective.

    Return the fitted coefficients and the penalised Fisher information matrix.
    """
    point = np.zeros(size)
    step = np.zeros(size)
    best_objective = -np.inf
    for _ in range(MAX_STEPS):
        candidate = point + step
        log_likelihood, gradient, information = sums(candidate)
        objective = log_likelihood - penalty * candidate @ candidate / 2
        if objective < best_objective - 1e-12 * abs(best_objective):
            step = step / 2
            continue
        point = candidate
        best_objective = objective
        information = information + penalty * np.eye(size)
        step = np.linalg.solve(information, gradient - penalty * point)
        if np.abs(
            step
        ).max() < TOLERANCE or step @ information @ step < TOLERANCE**2 * abs(
            best_objective
        ):
            return point + step, information
    raise ArithmeticError(f"The regression has not converged in {MAX_STEPS} steps.")


def _evaluate_log_likelihood(
    cells: DataFrame, coef_indices: Mapping[int, dict], point: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, its gradient and its negative Hessian at the coefficient vector ``point``."""
    coefficients = np.append(0, point)
    size = len(coefficients)

    def compute_batch_totals(batch: pa.RecordBatch) -> np.ndarray:
        active_indices = np.array(
            [
                [1, *(coef_indices[attr_idx][v] for attr_idx, v in enumerate(row))]
                for row in batch["values"].to_pylist()
            ]
        )
        cases = batch["cases"].to_numpy()
        hits = batch["hits"].to_numpy()
        log_odds = coefficients[active_indices].sum(axis=1)
        log_p_hit = -np.logaddexp(0, -log_odds)
        log_p_miss = -np.logaddexp(0, log_odds)
        totals = np.zeros((size + 2, size))
        np.add.at(
            totals,
            (active_indices[:, :, None], active_indices[:, None, :]),
            (cases * np.exp(log_p_hit + log_p_miss))[:, None, None],
        )
        np.add.at(
            totals[size], active_indices, (hits - cases * np.exp(log_p_hit))[:, None]
        )
        totals[size + 1, 0] = hits @ log_p_hit + (cases - hits) @ log_p_miss
        return totals

    totals = sum_over_batches(cells, compute_batch_totals, (size + 2, size))
    return totals[size + 1, 0], totals[size, 1:], totals[1:size, 1:]
