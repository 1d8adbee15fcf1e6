"""K-means with multiple random initializations (starts) that share each pass over the data.

MLlib fits one start at a time, so ten starts would read and cache the points ten times. Here each task
compares its points with the centroids of all starts in one matrix product, and Spark aggregates the partial sums.
"""

import logging
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, arrow_udf, col, lit, min_by

from stockloom.operators.matrices import sum_over_batches
from stockloom.operators.sampling import uniform
from stockloom.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

MAX_PASSES = 300

# A start has converged when an iteration's relative gain in explained variance falls below this threshold.
TOLERANCE = 0.002


def with_clusters(
    rows: DataFrame,
    key: str,
    features_col: str,
    name: str,
    *,
    clusters: int,
    starts: int,
    seed: int
) -> DataFrame:
    """Replace the mean-centred array ``features_col`` with the cluster label from the best of ``starts`` fits.

    Clusters are numbered from 0 in order of their minimum ``key``. Assignments are independent of row order
    and partitioning. Logs a warning if the fit does not converge. ``rows`` must not be empty.
    """
    points = materialize(rows)
    cached_points = points.select(features_col, key).persist()
    try:
        best_centroids = _run_lloyd_iterations(
            cached_points.select(features_col),
            _init_centroids(cached_points, clusters, starts, seed),
        )
    finally:
        cached_points.unpersist()

    @arrow_udf("long")
    def predict_cluster(column: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centroids(_as_matrix(column), best_centroids[np.newaxis])[
                :, 0
            ]
        )

    labelled_df = materialize(
        points.withColumn(name, predict_cluster(features_col)).drop(features_col)
    )
    min_keys = labelled_df.groupBy(name).agg(F.min(key)).collect()
    label_order = [label for label, _ in sorted(min_keys, key=lambda row: row[1])]
    return labelled_df.withColumn(
        name, (array_position(lit(label_order), col(name)) - 1).cast("int")
    )


def _init_centroids(
    points: DataFrame, clusters: int, starts: int, seed: int
) -> np.ndarray:
    """Run k-means++ with one full pass per centroid. Returns fewer centroids if there are too few distinct points."""
    features_col, key = points.columns
    centroids = []
    for step in range(clusters):
        uniform_draws = array(
            *[uniform(seed, key, lit(step * starts + start)) for start in range(starts)]
        )
        new_centroids = _sample_centroids(
            points.select(features_col, uniform_draws.alias("lots")), centroids
        )
        if len(new_centroids) < starts:
            break
        centroids.append(new_centroids)
    return np.stack(centroids, axis=1)


def _sample_centroids(points: DataFrame, centroids: list[np.ndarray]) -> np.ndarray:
    """Sample one point per start, weighted by squared distance to that start's nearest existing centroid.

    Each point gets an exponentially distributed sampling key with its weight as the rate; the minimum is selected.
    """

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix, uniform_draws = map(_as_matrix, batch.columns)
            rates = (
                _min_squared_distances(matrix, np.stack(centroids, axis=1))
                if centroids
                else np.ones_like(uniform_draws)
            )
            sampling_keys = np.divide(
                -np.log1p(-uniform_draws),
                rates,
                out=np.full_like(uniform_draws, np.inf),
                where=rates > 0,
            )
            candidates = list(matrix[sampling_keys.argmin(axis=0)])
            yield pa.record_batch(
                {
                    "start": np.arange(len(candidates)),
                    "wait": sampling_keys.min(axis=0),
                    "point": candidates,
                }
            )

    candidates_df = points.mapInArrow(
        select_candidates, "start long, wait double, point array<double>"
    ).where(col("wait") < np.inf)
    return np.array(
        [
            point
            for _, point in sorted(
                candidates_df.groupBy("start").agg(min_by("point", "wait")).collect()
            )
        ]
    )


def _run_lloyd_iterations(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until all starts converge, and return the centroids of the best start."""
    explained = np.zeros(len(centroids))
    for _ in range(MAX_PASSES):
        totals = _compute_cluster_totals(points, centroids)
        sums, sizes = totals[..., :-1], totals[..., -1:]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
        prev_explained = explained
        explained = (sizes * np.square(centroids)).sum(axis=(1, 2))
        if np.all(explained - prev_explained <= TOLERANCE * explained):
            break
    else:
        logger.warning(
            "K-means had not converged after %d passes; its clusters are the best so far.",
            MAX_PASSES,
        )
    clusters_used = np.count_nonzero(sizes, axis=(1, 2))
    return centroids[np.lexsort((explained.round(6), clusters_used))[-1]]


def _compute_cluster_totals(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the feature sums of the assigned points, followed by their count, for each start and cluster."""
    starts, clusters, num_features = centroids.shape

    def compute_batch_totals(batch: pa.RecordBatch) -> np.ndarray:
        matrix = _as_matrix(batch.column(0))
        membership = np.eye(clusters)[_find_nearest_centroids(matrix, centroids)]
        return np.tensordot(
            membership, np.column_stack([matrix, np.ones(len(matrix))]), axes=(0, 0)
        )

    return sum_over_batches(
        points, compute_batch_totals, (starts, clusters, num_features + 1)
    )


def _find_nearest_centroids(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point and start."""
    dot_products = np.tensordot(matrix, centroids, axes=(1, 2))
    return np.argmin(np.square(centroids).sum(axis=2) - 2 * dot_products, axis=2)


def _min_squared_distances(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance to the nearest centroid per point and start, treating rounding error as 0."""
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)[:, None, None] + np.square(
        centroids
    ).sum(axis=2)
    squared_distances = squared_norms - 2 * np.tensordot(matrix, centroids, axes=(1, 2))
    return np.where(
        squared_distances > 1e-12 * squared_norms, squared_distances, 0
    ).min(axis=2)


def _as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)
