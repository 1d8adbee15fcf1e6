"""Exact quantiles of a column of any size, without a global sort or a shuffle to a single partition.

The first pass builds a histogram with narrow logarithmic bins and finds the bins containing a target rank. Each
later pass subdivides only those bins, until the value at the rank is a bin's minimum or maximum.
Every pass is a map-side aggregation into a histogram of bounded size, from which only the few target
bins are collected. One or two passes are usually enough.
"""

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    floor,
    get,
    lit,
    log1p,
    signum,
    struct,
    when,
)

Number = int | float | Decimal

COARSE_BINS_PER_E_FOLD = 4096
FINE_BINS = 65536


@dataclass(frozen=True)
class Quantile:
    """A quantile defined by two adjacent column values and the interpolation ``fraction`` between them."""

    lower: Number
    upper: Number
    fraction: Fraction

    @property
    def value(self) -> Fraction:
        """The linearly interpolated quantile, with no rounding error."""
        return Fraction(self.lower) + self.fraction * (
            Fraction(self.upper) - Fraction(self.lower)
        )


def equal_frequency_probabilities(count: int) -> list[Fraction]:
    """Return the probabilities that split a column into ``count`` equal-frequency bins."""
    return [Fraction(step, count) for step in range(1, count)]


def compute_quantiles(
    rows: DataFrame,
    value_col: str,
    probabilities: Sequence[Fraction],
    weight: str | None = None,
) -> list[Quantile]:
    """Return quantiles of the non-null values, with an optional frequency ``weight``, or ``[]`` if there are none."""
    flagged_df = rows.withColumn("_has_value", col(value_col).isNotNull())
    return compute_grouped_quantiles(
        flagged_df, value_col, probabilities, "_has_value", weight
    ).get(True, [])


def compute_grouped_quantiles(
    rows: DataFrame,
    value_col: str,
    probabilities: Sequence[Fraction],
    by: str,
    weight: str | None = None,
    rank_error: float = 0.0,
) -> dict[Hashable, list[Quantile]]:
    """Compute quantiles per group of a low-cardinality ``by`` column. All groups share each pass over ``rows``.

    A non-zero ``rank_error`` saves passes by allowing each rank to be off by that fraction of its group's rows.
    """
    values = rows.select(
        col(by).alias("group"),
        col(value_col).alias("value"),
        (col(weight) if weight else lit(1)).alias("weight"),
    ).dropna(subset="value")

    bins = _collect_quantile_bins(_assign_coarse_bins(values), probabilities)
    positions = {
        bin_row.group: [p * (bin_row.total - 1) for p in probabilities]
        for bin_row in bins
    }

    rank_values = {}
    while bins:
        unresolved_bins = []
        for bin_row in bins:
            for rank, value in _resolve_rank_values(
                bin_row, positions[bin_row.group], rank_error
            ).items():
                rank_values[bin_row.group, rank] = value
                if value is None and bin_row not in unresolved_bins:
                    unresolved_bins.append(bin_row)
        bins = (
            _collect_quantile_bins(
                _assign_fine_bins(values, unresolved_bins), probabilities
            )
            if unresolved_bins
            else []
        )

    return {
        group: [
            Quantile(
                rank_values[group, math.floor(pos)],
                rank_values[group, math.ceil(pos)],
                pos % 1,
            )
            for pos in group_positions
        ]
        for group, group_positions in positions.items()
    }


def bin_number(value: Column, edges: Sequence[Quantile]) -> Column:
    """Return 1 plus the number of ``edges`` strictly below ``value``, which must come from the edges' source column.

    No such value lies between an edge and its ``lower`` bound, so comparing with that bound is exact.
    Equal values always share a bin, which ``ntile`` does not guarantee.
    """
    return sum(
        ((value > lit(edge.lower)).cast("int") for edge in edges),
        when(value.isNotNull(), 1),
    )


def bin_label(
    value: Column, edges: Sequence[Quantile], labels: Sequence[str]
) -> Column:
    """Return the label of the value's bin, with ``labels`` ordered from the lowest bin to the highest."""
    return get(lit(list(labels)), bin_number(value, edges) - 1)


def _resolve_rank_values(
    bin_row: Row, positions: Sequence[Fraction], rank_error: float
) -> dict[int, Number | None]:
    """Map each target rank in a bin to its value, or to ``None`` if the bin needs further refinement."""
    first_rank = bin_row.first
    last_rank = bin_row.first + bin_row.size - 1

    def get_value_at(rank: int) -> Number | None:
        if rank == last_rank:
            return bin_row.high
        is_within_tolerance = (
            bin_row.low == bin_row.high
            or rank - first_rank <= rank_error * bin_row.total
        )
        return bin_row.low if is_within_tolerance else None

    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    return {
        rank: get_value_at(rank) for rank in ranks if first_rank <= rank <= last_rank
    }


def _assign_coarse_bins(values: DataFrame) -> DataFrame:
    value = col("value").cast("double")
    bin_index = floor(signum(value) * log1p(F.abs(value)) * COARSE_BINS_PER_E_FOLD)
    return values.withColumns({"bin": bin_index, "below": lit(0), "above": lit(0)})


def _assign_fine_bins(values: DataFrame, parents: list[Row]) -> DataFrame:
    """Re-bin only the values within ``parents``, adding the row counts ``below`` and ``above`` each parent bin."""
    value = col("value")
    bin_exprs = []
    for parent in parents:
        is_in_parent = col("group").eqNullSafe(parent.group) & value.between(
            parent.low, parent.high
        )
        scaled_value = (value - parent.low).cast("double") / float(
            parent.high - parent.low
        )
        bin_struct = struct(
            floor(scaled_value * FINE_BINS).alias("bin"),
            lit(parent.first).alias("below"),
            lit(parent.total - parent.first - parent.size).alias("above"),
        )
        bin_exprs.append(when(is_in_parent, bin_struct))
    binned_df = values.withColumn("place", coalesce(*bin_exprs)).where(
        col("place").isNotNull()
    )
    return binned_df.select(*values.columns, "place.*")


def _collect_quantile_bins(
    binned_df: DataFrame, probabilities: Sequence[Fraction]
) -> list[Row]:
    """Collect the bins at or adjacent to a quantile, each with its zero-based ``first`` rank and group ``total``."""
    bin_window = Window.partitionBy("group", "below").orderBy("bin")
    size = col("size")
    first_rank = col("first")
    total = col("total")
    unbounded_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "first": col("below") + F.sum(size).over(bin_window) - size,
        "total": col("below") + F.sum(size).over(unbounded_window) + col("above"),
    }
    probability_array = lit([float(probability) for probability in probabilities])
    return (
        binned_df.groupBy("group", "below", "above", "bin")
        .agg(
            F.sum("weight").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(rank_cols)
        .where(
            exists(
                probability_array,
                lambda p: (p * (total - 1)).between(first_rank - 1, first_rank + size),
            )
        )
        .collect()
    )
