"""Distributed exact tests of association and false discovery rate (FDR) control."""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct

from stockloom.operators.joins import join_dimensions
from stockloom.operators.ordering import with_running_total
from stockloom.session import shuffle_partitions
from stockloom.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# By Hoeffding's bound, overlap probabilities underflow a double at this factor * sqrt(smaller set size) from the mean.
TAIL_CUTOFF_FACTOR = 20


def with_fisher_test(
    df: DataFrame,
    overlap_col: str,
    size_a_col: str,
    size_b_col: str,
    total: int,
    spread_by: str,
) -> DataFrame:
    """Add the one-sided Fisher's exact test ``p_value``: P(overlap >= ``overlap_col``) under independence.

    ``size_a_col`` and ``size_b_col`` hold the sizes of two sets among ``total`` observations. Each distinct triple of
    counts is tested once, and rows with a null count get a null p-value. ``df`` is read more than once.
    """

    def compute_p_values(*counts: pa.Array) -> pa.Array:
        triples = zip(*(column.to_pylist() for column in counts))
        return pa.array(
            [hypergeometric_upper_tail(*triple, total) for triple in triples],
            pa.float64(),
        )

    count_cols = [overlap_col, size_a_col, size_b_col]
    distinct_counts_df = (
        df.select(*count_cols)
        .dropna()
        .distinct()
        .repartition(shuffle_partitions(df.sparkSession), *count_cols)
    )
    p_values_df = distinct_counts_df.select(
        struct(*count_cols).alias("_counts"),
        arrow_udf(compute_p_values, "double")(*count_cols).alias("p_value"),
    )
    keyed_df = df.drop("p_value").withColumn("_counts", struct(*count_cols))
    return join_dimensions(
        keyed_df, optional={"_counts": materialize(p_values_df)}, spread_by=spread_by
    ).drop("_counts")


def compute_fdr_threshold(p_values_df: DataFrame, fdr: float) -> float:
    """Return the largest significant ``p_value`` under the Benjamini-Hochberg (1995) procedure, or -1 if none.

    The threshold controls the false discovery rate at ``fdr``, provided the tests are independent or
    positively dependent. Equal p-values are aggregated before ranking, and nulls do not count as tests.
    """
    if not 0 < fdr < 1:
        raise ValueError("The share of false findings must lie between 0 and 1.")
    value_counts_df = materialize(
        p_values_df.where(col("p_value").isNotNull()).groupBy("p_value").count()
    )
    num_tests = value_counts_df.agg(F.sum("count")).first()[0] or 0
    ranked_df = with_running_total(value_counts_df, ["p_value"], "count", "rank")
    significant_df = ranked_df.where(col("p_value") * num_tests <= col("rank") * fdr)
    return significant_df.agg(coalesce(F.max("p_value"), lit(-1.0))).first()[0]


def hypergeometric_upper_tail(
    overlap: int, size_a: int, size_b: int, total: int
) -> float:
    """Return the upper-tail probability P(X >= ``overlap``) of the hypergeometric distribution.

    Terms are computed by recurrence, because log-factorials lose all precision at billions of observations.
    """
    mean = size_a * size_b // max(total, 1)
    max_deviation = math.ceil(TAIL_CUTOFF_FACTOR * math.sqrt(min(size_a, size_b))) + 1
    min_overlap = max(0, size_a + size_b - total, mean - max_deviation)
    max_overlap = min(size_a, size_b, mean + max_deviation)
    overlaps = np.arange(min_overlap, max_overlap, dtype=np.float64)
    ratios = (
        (size_a - overlaps)
        * (size_b - overlaps)
        / ((overlaps + 1) * (total - size_a - size_b + overlaps + 1))
    )
    log_weights = np.append(0, np.cumsum(np.log(ratios)))
    weights = np.exp(log_weights - log_weights.max())
    return min(
        1.0, float(weights[max(overlap - min_overlap, 0) :].sum() / weights.sum())
    )
