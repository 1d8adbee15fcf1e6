"""Check PCA and clustering product features against in-memory reference implementations."""

import numpy as np
import pytest

from stockloom.plans import products
from stockloom.plans.products.sql import DESCRIPTION_TFIDF
from stockloom.sources.warehouse import open_tables
from tests.support import assert_rows, rows_of, run_sql, write_tables

PRICE_SCORES = """
SELECT product_id, coalesce((base_price - avg(base_price) OVER own) / nullif(stddev(base_price) OVER own, 0), 0)
FROM dim_product JOIN dim_category USING (category_id) WHERE base_price IS NOT NULL
WINDOW own AS (PARTITION BY category_id) ORDER BY product_id
"""


def exact_components(data_dir: str) -> np.ndarray:
    """Return the top 50 principal component scores for priced products, ordered by product ID."""
    row_indices = {
        product_id: index
        for index, (product_id, _) in enumerate(run_sql(data_dir, PRICE_SCORES)[1])
    }
    term_indices = {}
    tfidf = np.zeros((len(row_indices), 500))
    for product_id, term, _, weight in run_sql(data_dir, DESCRIPTION_TFIDF)[1]:
        tfidf[
            row_indices[product_id], term_indices.setdefault(term, len(term_indices))
        ] = weight
    left_vectors, singular_values, _ = np.linalg.svd(
        tfidf - tfidf.mean(axis=0), full_matrices=False
    )
    return (left_vectors * np.where(singular_values > 1e-9, singular_values, 0))[:, :50]


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, np.newaxis] - centroids, axis=2).argmin(axis=1)


def explained(points: np.ndarray, labels: np.ndarray) -> float:
    return np.unique(labels, return_counts=True)[1] @ np.square(
        cluster_means(points, labels)
    ).sum(axis=1)


def test_description_components_match_exact_pca_variances(spark, data_dir):
    components = np.array(
        [row[1] for row in rows_of(products.description_components(spark, data_dir))]
    )
    variances = exact_components(data_dir).var(axis=0, ddof=1)
    assert np.abs(components.mean(axis=0)).max() < 1e-9
    np.testing.assert_allclose(np.cov(components.T), np.diag(variances), atol=1e-9)
    assert not components[:, variances == 0].any()


def test_cluster_quality_is_comparable_to_reference_kmeans(spark, data_dir, warehouse):
    features_df = products.product_features(spark, data_dir, warehouse.root)
    price_scores = run_sql(data_dir, PRICE_SCORES)[1]
    assert_rows(features_df.drop("cluster_id"), price_scores)
    assert rows_of(
        open_tables(spark, warehouse.root).read("fact_product_features")
    ) == rows_of(features_df)

    points = np.column_stack(
        [[score for _, score in price_scores], exact_components(data_dir)]
    )
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0) > 0, points.std(axis=0), 1
    )
    labels = np.array([cluster_id for *_, cluster_id in rows_of(features_df)])
    assert set(labels) == set(range(5))
    assert (
        assign_nearest_centroids(points, cluster_means(points, labels)) == labels
    ).mean() >= 0.95

    for seed in range(10):
        ref_labels = assign_nearest_centroids(
            points, np.random.default_rng(seed).choice(points, 5, replace=False)
        )
        for _ in range(40):
            ref_labels = assign_nearest_centroids(
                points, cluster_means(points, ref_labels)
            )
        assert explained(points, labels) >= 0.8 * explained(points, ref_labels)


def test_cluster_totals_match_members_and_assignments_are_deterministic(
    spark, awkward_dir, request
):
    assignments = rows_of(
        products.product_features(spark, awkward_dir), "product_id", "cluster_id"
    )
    request.getfixturevalue("at_scale")
    performance_df = products.cluster_performance(spark, awkward_dir)
    assert rows_of(performance_df, "product_id", "cluster_id") == assignments

    query = """SELECT product_id, sum(total_amount), sum(profit), sum(profit) / nullif(sum(total_amount), 0)
               FROM dim_product JOIN dim_category USING (category_id) LEFT JOIN fact_sales USING (product_id)
               WHERE base_price IS NOT NULL GROUP BY product_id"""
    assert_rows(
        performance_df.select(*performance_df.columns[:4]),
        run_sql(awkward_dir, query)[1],
    )
    rows = performance_df.collect()
    for row in rows:
        members = [other for other in rows if other.cluster_id == row.cluster_id]
        assert row.cluster_revenue == pytest.approx(
            sum(member.revenue or 0 for member in members)
        )
        assert row.cluster_profit == pytest.approx(
            sum(member.profit or 0 for member in members)
        )
        assert row.cluster_margin == pytest.approx(
            row.cluster_profit / row.cluster_revenue
        )


def test_product_without_description_gets_features_and_empty_run_preserves_them(
    spark, tmp_path, empty_dir, warehouse
):
    product = {"product_id": 1, "sku": "a", "category_id": 1, "base_price": 5}
    data_dir = write_tables(
        tmp_path / "data", dim_product=[product], dim_category=[(1, "Coats")]
    )
    assert_rows(products.product_features(spark, data_dir, warehouse.root), [(1, 0, 0)])
    assert products.product_features(spark, empty_dir, warehouse.root).isEmpty()
    assert_rows(
        open_tables(spark, warehouse.root).read("fact_product_features"), [(1, 0, 0)]
    )
