import numpy as np

from stockloom.operators import kmeans
from stockloom.sources.scratch import create_local_df
from tests.support import rows_of


def cluster_labels(spark, points: np.ndarray) -> list[int]:
    centred = (points - points.mean(axis=0)).tolist()
    df = create_local_df(
        spark, list(enumerate(centred)), "id long, features array<double>"
    )
    clustered_df = kmeans.with_clusters(
        df, "id", "features", "cluster", clusters=5, starts=10, seed=42
    )
    return [cluster for _, cluster in rows_of(clustered_df)]


def test_small_outlier_group_forms_separate_cluster(spark):
    points = np.random.default_rng(0).normal(size=(20_000, 4))
    points[-10:] += 60
    labels = cluster_labels(spark, points)
    assert len(set(labels[-10:])) == 1 and labels.count(labels[-1]) == 10


def test_non_convergence_is_logged(spark, monkeypatch, caplog):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    cluster_labels(spark, np.random.default_rng(1).normal(size=(50, 2)))
    assert "had not converged" in caplog.text
