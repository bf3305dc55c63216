"""Metrics for clustering quality and for agreement between two clusterings."""

from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from math import comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isoclime.functions.vectors import total
from isoclime.operators.centroids import with_argmin
from isoclime.operators.grouping import with_running_totals
from isoclime.session import materialise, create_small_dataframe


def silhouettes(labelled: DataFrame, key: str = "station") -> DataFrame:
    """Return exact Manhattan silhouette scores as (key, cluster_id, neighbour_id, silhouette).

    Manhattan distance is a sum over coordinates. Along one coordinate, the distances from `x` to a
    cluster's values add up to `sum(values) - n * x + 2 * shortfall`, where the shortfall is the sum
    of `x - value` over the values below `x`. Running totals in sorted order give every shortfall,
    so this costs one sort and needs no pairwise comparisons.

    A point scores 0 if it is in a singleton cluster or there is only one cluster.
    """
    points = materialise(
        labelled.select(
            F.monotonically_increasing_id().alias("point"),
            key,
            "cluster_id",
            "features",
        )
    )
    feature_sum = total(F.col("features"))
    clusters = sorted(
        points.groupBy("cluster_id")
        .agg(F.count("*").alias("size"), F.sum(feature_sum).alias("mass"))
        .collect()
    )
    if len(clusters) < 2:
        default_cols = {
            "neighbour_id": F.lit(None).cast("long"),
            "silhouette": F.lit(0.0),
        }
        return points.select(key, "cluster_id").withColumns(default_cols)

    membership_flags = [
        F.col("cluster_id") == cluster.cluster_id for cluster in clusters
    ]
    values = points.select(
        "point", "cluster_id", F.posexplode("features").alias("coordinate", "value")
    )
    sum_exprs = {}
    for i, is_member in enumerate(membership_flags):
        sum_exprs[f"count_{i}"] = is_member.cast("long")
        sum_exprs[f"sum_{i}"] = F.when(is_member, F.col("value")).otherwise(0.0)
    running_totals = with_running_totals(values, ["coordinate"], ["value"], sum_exprs)
    shortfalls = [
        F.sum(F.col("value") * F.col(f"count_{i}") - F.col(f"sum_{i}"))
        for i in range(len(clusters))
    ]
    point_stats = points.withColumn("mass", feature_sum).join(
        running_totals.groupBy("point").agg(F.array(*shortfalls).alias("shortfalls")),
        "point",
    )

    intra_distances, inter_distances = [], {}
    for i, (cluster, is_member) in enumerate(zip(clusters, membership_flags)):
        distance_sum = F.greatest(
            cluster.mass - cluster.size * F.col("mass") + 2 * F.col("shortfalls")[i],
            F.lit(0.0),
        )
        intra_distances.append(
            F.when(is_member, F.try_divide(distance_sum, F.lit(cluster.size - 1)))
        )
        inter_distances[cluster.cluster_id] = F.when(
            ~is_member, distance_sum / cluster.size
        )
    with_nearest = with_argmin(
        point_stats.withColumn("own", F.coalesce(*intra_distances)),
        inter_distances,
        "neighbour_id",
        "other",
    )
    score = F.try_divide(F.col("other") - F.col("own"), F.greatest("own", "other"))
    return with_nearest.select(
        key,
        "cluster_id",
        "neighbour_id",
        F.coalesce(score, F.lit(0.0)).alias("silhouette"),
    )


def overlap(labels: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Count the `stations` shared by each pair of clusters."""
    return labels.groupBy(first_col, second_col).agg(F.count("*").alias("stations"))


def overlap_shares(labels: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return `overlap` with each count's `share` of its cluster in the first clustering."""
    share = F.col("stations") / F.sum("stations").over(Window.partitionBy(first_col))
    return overlap(labels, first_col, second_col).withColumn("share", share)


def agreement(labels: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return `overlap` with the overall `adjusted_rand` index of the two clusterings on every row."""
    counts = overlap(labels, first_col, second_col)
    cluster_pairs = counts.collect()
    ari = F.lit(adjusted_rand(cluster_pairs))
    return create_small_dataframe(
        labels.sparkSession, cluster_pairs, counts.schema
    ).withColumn("adjusted_rand", ari)


def adjusted_rand(contingency: Iterable[tuple[int, int, int]]) -> float:
    """Compute the adjusted Rand index from (first id, second id, count) in exact arithmetic; 1 if undefined."""
    first_sizes = Counter()
    second_sizes = Counter()
    shared_pairs = 0
    for first_id, second_id, count in contingency:
        first_sizes[first_id] += count
        second_sizes[second_id] += count
        shared_pairs += comb(count, 2)
    first_pairs, second_pairs = (
        sum(comb(size, 2) for size in sizes.values())
        for sizes in (first_sizes, second_sizes)
    )
    expected_pairs = Fraction(
        first_pairs * second_pairs, comb(first_sizes.total(), 2) or 1
    )
    denominator = Fraction(first_pairs + second_pairs, 2) - expected_pairs
    return float((shared_pairs - expected_pairs) / denominator) if denominator else 1.0
