"""Online k-means: update centroids in a single pass over a stream of profiles."""

import numpy as np
from pyspark.sql import DataFrame

from isoclime.functions.vectors import MANHATTAN
from isoclime.operators import kmeans
from isoclime.operators.centroids import Centroids
from isoclime.operators.profiles import to_points
from isoclime.session import create_small_dataframe
from isoclime.sources.batch_tables import AppendTable
from isoclime.sources.folders import Folder
from isoclime.streaming.job import StreamJob


class OnlineKMeans(StreamJob):
    """Assigns each batch of complete profiles to the current centroids and saves the updated model.

    Each centroid is the running mean of its assigned profiles, counted in `members`. An empty cluster keeps
    its initial centroid. Each batch builds on the model saved before it, so retries are idempotent.
    """

    def __init__(self, folder: Folder, start: Centroids, metric: str = MANHATTAN):
        super().__init__(folder)
        self.initial = start
        self.metric = metric
        self.models = AppendTable(
            folder / "models", "cluster_id long, features array<double>, members long"
        )

    def model(self) -> tuple[Centroids, np.ndarray]:
        """Return the latest centroids and the number of profiles assigned to each."""
        rows = sorted(self.models.read_batches(self.models.batches()[-1:]).collect())
        if not rows:
            return self.initial, np.zeros(len(self.initial), dtype=int)
        return Centroids.of({row.cluster_id: row.features for row in rows}), np.array(
            [row.members for row in rows]
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        if self.models.has(batch):
            return
        centroids, counts = self.model()
        step = kmeans.step(to_points(batch_df), centroids, self.metric)
        counts = counts + step.members
        batch_weight = (step.members / np.maximum(counts, 1))[:, None]
        new_centroids = centroids.moved_to(
            centroids.vectors * (1 - batch_weight) + step.after.vectors * batch_weight
        )
        self.models.append(self._as_rows(new_centroids, counts).coalesce(1), batch)

    def result(self) -> DataFrame:
        return self._as_rows(*self.model())

    def _as_rows(self, centroids: Centroids, counts: np.ndarray) -> DataFrame:
        return create_small_dataframe(
            self.folder.spark,
            zip(centroids.ids, centroids.vectors, counts),
            self.models.schema,
        )
