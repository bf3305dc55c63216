"""Tests that operators relying on row numbering or partitioning give the same results when stages are recomputed."""

import numpy as np
import pytest

from isoclime.operators import grouping
from isoclime.operators.centroids import Centroids, assign_clusters
from isoclime.operators.evaluation import silhouettes
from isoclime.operators.outliers import OutlierModel
from tests import brute_force, samples
from tests.support import make_points_df

VECTORS = np.vstack(
    [
        samples.climate_vectors(400, noise=2),
        np.repeat(samples.climate_vectors(1), 200, axis=0),
    ]
)


@pytest.fixture
def points(spark, monkeypatch):
    """Return a points DataFrame and simulate executor loss by dropping all shuffle output before each checkpoint."""
    df = make_points_df(spark, VECTORS)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_checkpoint = type(df).checkpoint

    def checkpoint_after_executor_loss(input_df):
        input_df._jdf.queryExecution().executedPlan().execute()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_checkpoint(input_df)

    monkeypatch.setattr(type(df), "checkpoint", checkpoint_after_executor_loss)
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(grouping, "ROWS_PER_SALT", 50)
    return df


def test_outlier_factors(points):
    scores = OutlierModel(points).scores().orderBy("station").toPandas()
    assert np.allclose(
        scores.lof, brute_force.local_outlier_factors(VECTORS), rtol=1e-9
    )


def test_silhouettes(points):
    labels, _ = brute_force.assign(VECTORS, VECTORS[:4])
    membership = labels[:, None] == np.arange(4)
    mean_distances = (
        brute_force.distances(VECTORS, VECTORS)
        @ membership
        / (membership.sum(axis=0) - membership)
    )
    intra_cluster = mean_distances[membership]
    inter_cluster = np.where(membership, np.inf, mean_distances).min(axis=1)
    result = (
        silhouettes(assign_clusters(points, Centroids.of(VECTORS[:4])))
        .orderBy("station")
        .toPandas()
    )
    assert np.allclose(
        result.silhouette,
        (inter_cluster - intra_cluster) / np.maximum(intra_cluster, inter_cluster),
        rtol=1e-9,
    )
