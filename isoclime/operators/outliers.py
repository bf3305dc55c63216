"""Local Outlier Factor (Breunig et al., SIGMOD 2000) under Euclidean distance.

A point's `kdist` is the distance to its k-th nearest neighbour. Its reachability distance to a
neighbour is the larger of their distance and that neighbour's `kdist`. Its local reachability density
is the inverse of its mean reachability distance. Its `lof` is the mean density of its neighbours
divided by its own: near 1 inside a cluster, higher for isolated points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.functions.vectors import EUCLIDEAN, TIE_TOLERANCE
from isoclime.operators import kmeans
from isoclime.operators.centroids import Centroids, assign_clusters
from isoclime.operators.grouping import skew_aware_join
from isoclime.operators.neighbours import NeighbourIndex, assign_point_ids
from isoclime.operators.quantiles import bounded_quantiles
from isoclime.session import materialise

NEIGHBOURS = 30
CONTAMINATION = 0.05
UNUSUAL, NORMAL = -1, 1

# Keeps the density finite when all of a point's neighbours are duplicates of it.
_REACHABILITY_EPSILON = 1e-10


class OutlierModel:
    """LOF scores for a set of points, and the threshold that the `contamination` fraction of them exceeds.

    With fewer than two points there are no neighbours, so no scores are produced.
    """

    def __init__(
        self,
        points: DataFrame,
        keys: Sequence[str] = ("station",),
        neighbours: int = NEIGHBOURS,
        contamination: float = CONTAMINATION,
        exact: bool = True,
    ):
        if not 0 <= contamination <= 1:
            raise ValueError("contamination must be between 0 and 1")
        self._index = NeighbourIndex(points, keys, EUCLIDEAN, neighbours, exact)
        self._neighbours = min(neighbours, self._index.size - 1)

        edges = materialise(self._index.within())
        kth_edges = edges.filter(F.col("rank") == self._neighbours)
        k_distances = kth_edges.select(
            F.col("point").alias("neighbour"), F.col("distance").alias("kdist")
        )
        grouped_edges = skew_aware_join(edges, k_distances, ["neighbour"]).groupBy(
            "point"
        )
        densities = materialise(
            grouped_edges.agg(
                F.max("distance").alias("kdist"),
                _local_reachability_density().alias("density"),
            )
        )
        self._as_neighbours = densities.withColumnRenamed("point", "neighbour")
        self._factors = self._index.for_all_points(self._factors_from(edges))

        lof_values = self._factors.select(
            F.lit("lof").alias("score"), F.col("lof").alias("value")
        )
        quantile_row = bounded_quantiles(
            lof_values, ["score"], 1 - contamination, self._index.size
        ).first()
        self.threshold = quantile_row.value if quantile_row else float("inf")

    def scores(self) -> DataFrame:
        """Return the keys, `lof` and `anomaly` for the training points."""
        return self._flag(self._factors)

    def score_new(self, points: DataFrame) -> DataFrame:
        """Score new points independently of each other, without updating the model.

        New points use the same number of neighbours as the training points, even if one more is available.
        """
        queries = assign_point_ids(points)
        factors = self._factors_from(
            self._index.around(queries).filter(F.col("rank") <= self._neighbours)
        )
        return self._flag(queries.drop("features").join(factors, "point").drop("point"))

    def _factors_from(self, edges: DataFrame) -> DataFrame:
        grouped_edges = skew_aware_join(
            edges, self._as_neighbours, ["neighbour"]
        ).groupBy("point")
        return grouped_edges.agg(
            (F.avg("density") / _local_reachability_density()).alias("lof")
        )

    def _flag(self, scores: DataFrame) -> DataFrame:
        is_outlier = F.col("lof") - self.threshold > TIE_TOLERANCE
        return scores.withColumn(
            "anomaly", F.when(is_outlier, UNUSUAL).otherwise(NORMAL)
        )


def _local_reachability_density() -> Column:
    return 1 / (_REACHABILITY_EPSILON + F.avg(F.greatest("distance", "kdist")))


def outlier_counts(scores: DataFrame) -> DataFrame:
    """Return the point count and the minimum and maximum score for each `anomaly` label."""
    return scores.groupBy("anomaly").agg(
        F.count("*").alias("points"),
        F.min("lof").alias("lowest_lof"),
        F.max("lof").alias("highest_lof"),
    )


def cluster_without_outliers(
    points: DataFrame, initial_centroids: Centroids
) -> DataFrame:
    """Fit k-means on the inliers only, and return (station, anomaly, cluster_id, distance) for all stations."""
    flagged_df = materialise(
        points.join(OutlierModel(points).scores().drop("lof"), "station")
    )
    fit = kmeans.fit(flagged_df.filter(F.col("anomaly") == NORMAL), initial_centroids)
    return assign_clusters(flagged_df, fit.centroids).drop("features")
