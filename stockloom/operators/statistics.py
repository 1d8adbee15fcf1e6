"""Descriptive statistics for histograms, box plots and scatter plots, computed as aggregations."""

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    explode,
    inline,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    var_pop,
    when,
)

from stockloom.functions.numbers import mean, ratio
from stockloom.operators.joins import join_dimensions
from stockloom.operators.quantiles import (
    equal_frequency_probabilities,
    compute_grouped_quantiles,
)
from stockloom.sources.scratch import create_local_df, materialize

WHISKER_IQR_MULTIPLIER = Fraction(3, 2)


def with_zscore(
    rows: DataFrame, value: str, by: str, output_col: str, spread_by: str
) -> DataFrame:
    """Add the per-group z-score of ``value`` using the sample standard deviation; 0 for constant groups.

    The group statistics are aggregated and joined back because a window would put a whole group in one task.
    """
    stddev = when(_has_variation(col(value)), stddev_samp(value))
    stats = materialize(
        rows.groupBy(by).agg(mean(value).alias("_mean"), stddev.alias("_deviation"))
    )
    zscore = coalesce(
        ratio(col(value).cast("double") - col("_mean"), "_deviation"), lit(0.0)
    )
    return join_dimensions(rows, optional={by: stats}, spread_by=spread_by).select(
        *rows.columns, zscore.alias(output_col)
    )


def standardise(rows: DataFrame, value: str) -> Column:
    """Return ``value`` scaled to zero mean and unit variance over all ``rows``, or 0 if it is constant."""
    mean_value, stddev = rows.agg(
        avg(value), when(_has_variation(col(value)), stddev_pop(value))
    ).first()
    return (col(value) - mean_value) / stddev if stddev else lit(0.0)


def histogram(rows: DataFrame, value: str, bins: int) -> DataFrame:
    """Count the values of an integer or monetary column in ``bins`` equal-width bins, including empty bins.

    Each bin includes its lower edge, and the last also includes the maximum. Binning uses exact decimal
    arithmetic, so rounding errors cannot assign a value on an edge to the previous bin.
    """
    values = rows.select(col(value).cast("decimal(24,4)").alias("value")).dropna()
    low, high = values.agg(F.min("value"), F.max("value")).first()
    bin_schema = "bin_no int, bin_low double, bin_high double"
    if low is None:
        return create_local_df(
            rows.sparkSession, [], f"{bin_schema}, value_count bigint"
        )
    if low == high:
        low, high = low - Decimal("0.5"), high + Decimal("0.5")

    bin_index = call_function("div", (col("value") - low) * bins, lit(high - low))
    counts = values.groupBy(
        least(bin_index + 1, lit(bins)).cast("int").alias("bin_no")
    ).count()
    edges = [float(low + (high - low) * i / bins) for i in range(bins + 1)]
    return (
        create_local_df(
            rows.sparkSession,
            list(zip(range(1, bins + 1), edges, edges[1:])),
            bin_schema,
        )
        .join(counts, "bin_no", "left")
        .select(
            "bin_no",
            "bin_low",
            "bin_high",
            coalesce("count", lit(0)).alias("value_count"),
        )
    )


def density(rows: DataFrame, value: str, num_points: int) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth at evenly spaced points over the value range.

    Values are pre-aggregated, so the kernel is evaluated once per distinct value and point. Returns no rows
    if there are fewer than two distinct values.
    """
    values = rows.select(col(value).cast("double").alias("value")).dropna()
    sample_size, low, high, stddev = values.agg(
        count("*"), F.min("value"), F.max("value"), stddev_samp("value")
    ).first()
    if low == high:
        return create_local_df(
            rows.sparkSession, [], f"point_no int, {value} double, density double"
        )

    bandwidth = stddev * sample_size**-0.2
    point = low + (high - low) * (col("point_no") - 1) / (num_points - 1)
    distance = (point - col("value")) / bandwidth
    kde = F.sum(col("count") * exp(distance * distance / -2)) / (
        sample_size * bandwidth * math.sqrt(math.tau)
    )
    return (
        values.groupBy("value")
        .count()
        .withColumn("point_no", explode(sequence(lit(1), lit(num_points))))
        .groupBy("point_no")
        .agg(point.alias(value), kde.alias("density"))
    )


def compute_box_stats(rows: DataFrame, value: str, by: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of a monetary column, grouped by a low-cardinality string.

    The whiskers end at the outermost values within 1.5 interquartile ranges of the box. ``rows`` is read
    more than once.
    """
    box_stats = []
    for group, quartiles in compute_grouped_quantiles(
        rows, value, equal_frequency_probabilities(4), by
    ).items():
        q1, median, q3 = (quartile.value for quartile in quartiles)
        margin = WHISKER_IQR_MULTIPLIER * (q3 - q1)
        fences = (
            Decimal(fence.numerator) / fence.denominator
            for fence in (q1 - margin, q3 + margin)
        )
        box_stats.append((group, float(q1), float(median), float(q3), *fences))
    schema = f"{by} string, q1 double, median double, q3 double, _low decimal(28,6), _high decimal(28,6)"

    is_inlier = col(value).between(col("_low"), col("_high"))
    return (
        rows.join(broadcast(create_local_df(rows.sparkSession, box_stats, schema)), by)
        .groupBy(by, "q1", "median", "q3")
        .agg(
            count(value).alias("value_count"),
            F.min(when(is_inlier, col(value))).alias("whisker_low"),
            F.max(when(is_inlier, col(value))).alias("whisker_high"),
            count_if(~is_inlier).alias("outlier_count"),
        )
    )


def fit_line(rows: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the least-squares fit of ``y`` on ``x``, over the ``pair_count`` non-null pairs."""
    pairs = rows.select(
        col(x).cast("double").alias("x"), col(y).cast("double").alias("y")
    ).dropna()
    x_varies = _has_variation(col("x"))
    return pairs.agg(
        count("*").alias("pair_count"),
        when(x_varies, regr_slope("y", "x")).alias("slope"),
        when(x_varies, regr_intercept("y", "x")).alias("intercept"),
        F.pow(_pearson(col("x"), col("y")), 2).alias("r_squared"),
    )


def compute_correlations(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each pair of ``features`` in one pass, excluding nulls pairwise."""

    def correlate_pair(first: str, second: str) -> Column:
        x, y = (
            when(col(b).isNotNull(), col(a).cast("double"))
            for a, b in ((first, second), (second, first))
        )
        names = [lit(first).alias("feature_a"), lit(second).alias("feature_b")]
        return struct(
            *names, count(x).alias("pair_count"), _pearson(x, y).alias("correlation")
        )

    pairs = array(*[correlate_pair(*pair) for pair in combinations(features, 2)])
    return rows.agg(pairs.alias("pairs")).select(inline("pairs"))


def compute_attribute_lift(
    rows: DataFrame,
    attributes: Mapping[str, Column],
    case_count: Column,
    hit_count: Column,
) -> DataFrame:
    """Compute the lift of each attribute value: its hit rate divided by the overall hit rate.

    Each row represents ``case_count`` cases with ``hit_count`` hits, so the input may be pre-aggregated.
    """
    attribute_cols = [
        value.cast("string").alias(name) for name, value in attributes.items()
    ]
    counts = (
        rows.select(
            case_count.alias("_size"), hit_count.alias("_hits"), *attribute_cols
        )
        .unpivot(
            ["_size", "_hits"], list(attributes), "attribute_name", "attribute_value"
        )
        .groupBy("attribute_name", "attribute_value")
        .agg(F.sum("_size").alias("case_count"), F.sum("_hits").alias("hit_count"))
    )
    counts = materialize(counts)
    overall_rate = counts.agg(ratio(F.sum("hit_count"), F.sum("case_count"))).scalar()
    hit_rate = ratio("hit_count", "case_count")
    return counts.withColumns(
        {"hit_rate": hit_rate, "lift": ratio(hit_rate, overall_rate)}
    )


def _has_variation(value: Column) -> Column:
    """Check for at least two distinct values. Rounding errors can give a constant column a nonzero variance."""
    return F.min(value) < F.max(value)


def _pearson(x: Column, y: Column) -> Column:
    """Return the Pearson correlation, or null if either side is constant (where ``corr`` fails in ANSI mode)."""
    stddev_product = sqrt(var_pop(x) * var_pop(y))
    return when(
        _has_variation(x) & _has_variation(y), ratio(covar_pop(x, y), stddev_product)
    )
