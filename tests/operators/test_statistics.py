from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from stockloom.operators.kmeans import with_clusters
from stockloom.operators.statistics import (
    compute_box_stats,
    compute_correlations,
    density,
    fit_line,
    histogram,
    with_zscore,
)
from stockloom.operators.timeseries import fill_missing_days, trailing_mean
from stockloom.sources.scratch import create_local_df
from tests.support import assert_rows, rows_of


def prices(spark, *amounts):
    return create_local_df(
        spark,
        [("a", Decimal(amount)) for amount in amounts],
        "team string, x decimal(18,2)",
    )


def test_zscores_are_zero_for_constant_groups(spark):
    rows = [(1, 10.0), (1, 20.0), (1, 30.0), (2, 0.1), (2, 0.1), (2, 0.1), (3, 7.0)]
    scored_df = with_zscore(
        create_local_df(spark, rows, "team int, x double"),
        "x",
        "team",
        "z",
        spread_by="x",
    )
    assert_rows(scored_df, [(*row, z) for row, z in zip(rows, [-1, 0, 1, 0, 0, 0, 0])])


def test_value_on_bin_edge_belongs_to_upper_bin(spark):
    bins_df = histogram(prices(spark, "0.10", "0.30", "0.30", "0.40"), "x", 3)
    assert_rows(bins_df, [(1, 0.1, 0.2, 1), (2, 0.2, 0.3, 0), (3, 0.3, 0.4, 3)])


def test_constant_values_yield_unit_range_histogram_and_empty_density(spark):
    assert_rows(
        histogram(prices(spark, 5, 5), "x", 2), [(1, 4.5, 5, 0), (2, 5, 5.5, 2)]
    )
    assert density(prices(spark, 5, 5), "x", 10).collect() == []


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    stats_df = compute_box_stats(
        prices(spark, "-0.01", "0.30", "0.40", "0.50", "0.80"), "x", "team"
    )
    assert_rows(stats_df, [("a", 0.3, 0.4, 0.5, 5, 0.3, 0.8, 1)])


def test_constant_columns_yield_nulls_without_raising(spark):
    df = create_local_df(
        spark, [(1, 0.1, 2), (2, 0.1, 4), (3, 0.1, None)], "x int, flat double, y int"
    )
    expected = [("x", "flat", 3, None), ("x", "y", 2, 1), ("flat", "y", 2, None)]
    assert_rows(compute_correlations(df, df.columns), expected)
    assert_rows(fit_line(df, "flat", "x"), [(3, None, None, None)])
    assert_rows(fit_line(df, "x", "flat"), [(3, 0, 0.1, None)])


def test_moving_average_over_gap_filled_days(spark):
    sales_df = create_local_df(
        spark, [(date(2024, 1, 1), 70), (date(2024, 1, 8), 140)], "day date, x long"
    )
    daily_df = (
        fill_missing_days(sales_df, "day")
        .fillna(0)
        .withColumn("x", trailing_mean("x", "day", 7))
    )
    assert [mean for _, mean in rows_of(daily_df)] == [*[None] * 6, 10, 20]


def cluster_labels(spark, points: np.ndarray, num_partitions: int) -> list[int]:
    centred = (points - points.mean(axis=0)).tolist()
    df = create_local_df(
        spark, list(enumerate(centred)), "key long, x array<double>"
    ).repartition(num_partitions)
    return [
        cluster
        for _, cluster in rows_of(
            with_clusters(df, "key", "x", "cluster", clusters=3, starts=4, seed=1)
        )
    ]


@pytest.mark.parametrize("tasks", [1, 5])
def test_kmeans_recovers_well_separated_clusters(spark, tasks):
    true_labels = np.arange(300) % 3
    points = 20 * np.eye(3)[true_labels] + np.random.default_rng(1).normal(
        size=(300, 3)
    )
    assert cluster_labels(spark, points, tasks) == true_labels.tolist()


def test_kmeans_uses_as_many_clusters_as_distinct_points_allow(spark):
    assert cluster_labels(spark, np.array([[0.0]] * 50_000 + [[1.0], [2.0]]), 3)[
        -3:
    ] == [0, 1, 2]
    assert cluster_labels(spark, np.array([[4.0], [4.0]]), 3) == [0, 0]
