"""Two-way fixed effects regression (unit and period) without dummy columns.

Alternating projections demean by unit and by period until convergence. The number of units is unbounded, but there
are few periods, so one iteration acts on the period effects as a small matrix. A first pass over the units aggregates
that matrix, its fixed point gives the period effects, and a second pass computes the residual sums of squares.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    explode,
    regr_sxx,
    regr_sxy,
    regr_syy,
    struct,
)

from stockloom.operators.matrices import sum_over_batches
from stockloom.sources.scratch import create_local_df, materialize

# Each task holds one period-by-period matrix per scope. This caps their total number of entries.
MAX_MATRIX_ENTRIES = 10_000_000

# Below this residual sum of squares, x is collinear with the fixed effects and the slope is undefined.
MIN_VARIATION = 1e-6

_SCHEMA = (
    "scope string, row_count bigint, unit_count bigint, slope double, std_error double"
)


def fit_fixed_effects(
    df: DataFrame, x: str, y: str, unit: str, period: Column, scope: Column
) -> DataFrame:
    """Regress y on x per ``scope``, returning row and unit counts, the ``slope`` and its classical ``std_error``.

    Rows with a null in any of the five inputs are dropped. The result matches a full dummy-variable regression, whose
    rank accounts for disconnected groups of units and periods. The error is null if no degrees of freedom remain.
    """
    values = [F.col(x).cast("double"), F.col(y).cast("double")]
    valid = (
        df.select(scope.cast("string"), unit, period, *values)
        .toDF("scope", "unit", "period", "x", "y")
        .dropna()
    )
    moments = {"x": avg("x"), "y": avg("y"), "n": count("*")}
    moments |= {
        "xx": regr_sxx("y", "x"),
        "xy": regr_sxy("y", "x"),
        "yy": regr_syy("y", "x"),
    }
    cells = valid.groupBy("scope", "unit", "period").agg(
        *[expr.alias(name) for name, expr in moments.items()]
    )
    history = collect_list(
        struct(F.col("period").cast("string").alias("period"), *moments)
    ).alias("cells")
    units = materialize(cells.groupBy("scope", "unit").agg(history).drop("unit"))

    grid = (
        units.select("scope", explode("cells.period"))
        .distinct()
        .limit(MAX_MATRIX_ENTRIES + 1)
        .toArrow()
    )
    scopes, periods = (pc.unique(column).sort() for column in grid.columns)
    size = len(periods)
    if len(scopes) * size**2 > MAX_MATRIX_ENTRIES:
        raise ValueError("There are too many scopes or periods. Use longer periods.")
    if not size:
        return create_local_df(df.sparkSession, [], _SCHEMA)

    def demean(batch: pa.RecordBatch, effects: np.ndarray) -> tuple:
        """Return the cells, their unit, scope and period indices, their row counts and their residuals.

        The residuals are each cell's mean x and y after subtracting the period effects and the unit mean.
        """
        unit_idx = pc.list_parent_indices(batch["cells"]).to_numpy()
        flat = pc.list_flatten(batch["cells"])
        scope_idx = pc.index_in(batch["scope"], scopes).to_numpy()[unit_idx]
        period_idx = pc.index_in(flat.field("period"), periods).to_numpy()
        n = flat.field("n").to_numpy()
        means = (
            np.stack([flat.field("x"), flat.field("y")], axis=1)
            - effects[scope_idx, period_idx]
        )
        unit_means = np.stack(
            [
                np.bincount(unit_idx, n * col) / np.bincount(unit_idx, n)
                for col in means.T
            ],
            axis=1,
        )
        return flat, unit_idx, scope_idx, period_idx, n, means - unit_means[unit_idx]

    def build_period_system(batch: pa.RecordBatch) -> np.ndarray:
        _, unit_idx, scope_idx, period_idx, n, resid = demean(
            batch, np.zeros((len(scopes), size, 2))
        )
        totals = np.zeros((len(scopes), size, size + 2))
        cell_counts = np.zeros((len(batch), size))
        np.add.at(totals[:, :, size:], (scope_idx, period_idx), n[:, None] * resid)
        cell_counts[unit_idx, period_idx] = n
        for i in np.unique(scope_idx):
            scope_counts = cell_counts[np.unique(unit_idx[scope_idx == i])]
            totals[i, :, :size] = (
                scope_counts / scope_counts.sum(axis=1, keepdims=True)
            ).T @ scope_counts
        return totals

    def sum_moments(batch: pa.RecordBatch) -> np.ndarray:
        flat, unit_idx, scope_idx, _, n, resid = demean(batch, effects)
        pairs = {"xx": (0, 0), "xy": (0, 1), "yy": (1, 1)}
        squares = [
            flat.field(name).to_numpy() + n * resid[:, a] * resid[:, b]
            for name, (a, b) in pairs.items()
        ]
        is_new_unit = np.diff(unit_idx, prepend=-1)
        return np.stack(
            [
                np.bincount(scope_idx, stat, len(scopes))
                for stat in (n, is_new_unit, *squares)
            ],
            axis=1,
        )

    systems = sum_over_batches(
        units, build_period_system, (len(scopes), size, size + 2)
    )
    effects, ranks = map(
        np.array,
        zip(*[_solve_period_effects(mat[:, :size], mat[:, size:]) for mat in systems]),
    )
    fits = map(
        _estimate_slope,
        sum_over_batches(units, sum_moments, (len(scopes), 5)).tolist(),
        ranks.tolist(),
    )
    return create_local_df(
        df.sparkSession,
        [(name, *fit) for name, fit in zip(scopes.to_pylist(), fits)],
        _SCHEMA,
    )


def _solve_period_effects(
    overlap: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the converged period effects and the number of free effects (all but one per connected component)."""
    adjacency = (overlap > 0) | np.eye(len(overlap), dtype=bool)
    labels = np.arange(len(overlap))
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency, labels, len(labels)).min(axis=1),
            labels,
        )
    free = np.flatnonzero(labels != np.arange(len(overlap)))
    effects = np.zeros_like(sums)
    effects[free] = np.linalg.solve(
        (np.diag(overlap.sum(axis=1)) - overlap)[np.ix_(free, free)], sums[free]
    )
    return effects, len(free)


def _estimate_slope(
    totals: list[float], free_periods: int
) -> tuple[int, int, float | None, float | None]:
    row_count, unit_count, xx, xy, yy = totals
    if xx < MIN_VARIATION:
        return round(row_count), round(unit_count), None, None
    dof = round(row_count - unit_count) - free_periods - 1
    std_error = (max(yy - xy * xy / xx, 0) / dof / xx) ** 0.5 if dof > 0 else None
    return round(row_count), round(unit_count), xy / xx, std_error
