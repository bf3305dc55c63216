"""Report tables for a fitted model: cluster membership, iteration history, cluster summaries and plot data."""

from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isoclime.functions.vectors import TIE_TOLERANCE, total
from isoclime.operators.centroids import Centroids
from isoclime.operators.grouping import with_running_totals
from isoclime.operators.kmeans import Fit, Step
from isoclime.operators.profiles import plane, to_profiles
from isoclime.schemas import MEASURES
from isoclime.session import materialise, shuffle_partitions, create_small_dataframe

# Spark rows are limited to 2 GB. Each name in an array adds up to 16 bytes of overhead.
MAX_LIST_BYTES = 2_000_000_000
_BYTES_PER_NAME = 16


def cluster_members(labels: DataFrame, list_bytes: int | None = None) -> DataFrame:
    """Return (cluster_id, part, stations) for each non-empty cluster, with stations sorted in byte order.

    By default each cluster has one row, part 0. Its names are range-partitioned and sorted in parallel, so
    the final task only concatenates sorted runs. A cluster over the row size limit raises an error. To write
    such clusters, pass `list_bytes`, which starts a new part after every `list_bytes` bytes of names.
    """
    members = labels.select("cluster_id", "station")
    sorted_stations = F.sort_array(F.collect_list("station")).alias("stations")
    if list_bytes:
        size_bytes = F.octet_length("station") + 1
        cumulative_df = with_running_totals(
            members, ["cluster_id"], ["station"], {"bytes": size_bytes}
        )
        return cumulative_df.groupBy(
            "cluster_id",
            F.floor((F.col("bytes") - size_bytes) / list_bytes).alias("part"),
        ).agg(sorted_stations)

    num_partitions = shuffle_partitions(labels.sparkSession)
    # Salt with the source partition ID so a heavily duplicated name can span range partitions.
    members = members.withColumn("origin", F.spark_partition_id())
    partitioned_df = members.repartitionByRange(
        num_partitions, "cluster_id", "station", "origin"
    )
    size_bytes = F.sum(F.octet_length("station") + _BYTES_PER_NAME).alias("bytes")
    sorted_runs = (
        partitioned_df.withColumn("run", F.spark_partition_id())
        .groupBy("cluster_id", "run")
        .agg(sorted_stations, size_bytes)
    )

    error_message = "the stations of a cluster don't fit in one row; pass list_bytes, or use the labels"
    # Range-partition by cluster ID so the merged lists can be written in order without another shuffle.
    sorted_runs = sorted_runs.repartitionByRange("cluster_id")
    sorted_runs = sorted_runs.withColumn(
        "bytes", F.sum("bytes").over(Window.partitionBy("cluster_id"))
    )
    sorted_runs = sorted_runs.filter(
        F.assert_true(F.col("bytes") <= MAX_LIST_BYTES, error_message).isNull()
    )
    merged_stations = F.flatten(
        F.sort_array(F.collect_list(F.struct("run", "stations")))["stations"]
    )
    return sorted_runs.groupBy("cluster_id").agg(
        F.lit(0).cast("long").alias("part"), merged_stations.alias("stations")
    )


def history(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return the updated centroid, member count, centroid shift and `converged` flag per iteration and cluster."""
    rows = [
        (
            iteration,
            cluster_id,
            vector,
            member_count,
            shift,
            fit.converged and iteration == fit.rounds,
        )
        for iteration, step in enumerate(fit.steps, start=1)
        for cluster_id, vector, member_count, shift in zip(
            step.after.ids, step.after.vectors, step.members, step.shifts
        )
    ]
    schema = "round int, cluster_id long, features array<double>, members long, shift double, converged boolean"
    return create_small_dataframe(spark, rows, schema)


def model_scores(spark: SparkSession, steps: Mapping[Hashable, Step]) -> DataFrame:
    """Return the station count, mean distance and total model cost per model and cluster."""
    rows = [
        (
            str(model),
            cluster_id,
            member_count,
            distance_sum / member_count if member_count else None,
            step.cost,
        )
        for model, step in steps.items()
        for cluster_id, member_count, distance_sum in zip(
            step.before.ids, step.members, step.distance_sums
        )
    ]
    schema = "model string, cluster_id long, stations long, mean_distance double, model_cost double"
    return create_small_dataframe(spark, rows, schema)


def build_cluster_plot_data(
    labelled_df: DataFrame, centroids: Centroids, months: Sequence[int | None] = (1, 11)
) -> DataFrame:
    """Stations and centroids as (month, kind, label, cluster_id, temperature, humidity), ready to plot.

    For annual points pass `months=[None]`.
    """

    def to_plot_rows(points: DataFrame, kind: str, label_col: str) -> DataFrame:
        coordinates = F.array(
            *(
                F.struct(F.lit(month).cast("int").alias("month"), *plane(month))
                for month in months
            )
        )
        annotated_df = points.withColumns(
            {"kind": F.lit(kind), "label": F.col(label_col).cast("string")}
        )
        return annotated_df.select("kind", "label", "cluster_id", F.inline(coordinates))

    centroids_df = to_plot_rows(
        centroids.as_points(labelled_df.sparkSession), "centroid", "cluster_id"
    )
    plot_df = to_plot_rows(labelled_df, "station", "station").unionByName(centroids_df)
    return plot_df.select("month", "kind", "label", "cluster_id", *MEASURES)


def cluster_summary(labelled_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Summarise each non-empty cluster: size, centroid climate, distance statistics, typical and farthest station.

    The typical station is the one nearest to the centroid. Ties are broken by station name, ascending.
    """
    labels = materialise(labelled_df.select("cluster_id", "station", "distance"))
    distance_stats = labels.groupBy("cluster_id").agg(
        F.count("*").alias("stations"),
        F.min("distance").alias("min_distance"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )
    distance = F.col("distance")
    station = F.col("station")
    # Both broadcast tables are small: one row per centroid.
    summary_df = (
        labels.join(F.broadcast(distance_stats), "cluster_id")
        .groupBy(*distance_stats.columns)
        .agg(
            F.min(
                F.when(distance <= F.col("min_distance") + TIE_TOLERANCE, station)
            ).alias("typical_station"),
            F.min(
                F.when(distance >= F.col("max_distance") - TIE_TOLERANCE, station)
            ).alias("farthest_station"),
        )
    )
    centroid_profiles = to_profiles(centroids.as_points(labelled_df.sparkSession))
    return summary_df.join(F.broadcast(centroid_profiles), "cluster_id").select(
        "cluster_id",
        "stations",
        *((total(F.col(name)) / F.size(name)).alias(name) for name in MEASURES),
        (F.array_max("temperature") - F.array_min("temperature")).alias(
            "temperature_range"
        ),
        "mean_distance",
        "max_distance",
        "typical_station",
        "farthest_station",
    )
