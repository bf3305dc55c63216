"""Queries that fit centroids to the profile catalogue or assign its stations to existing centroids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoclime.functions.vectors import EUCLIDEAN
from isoclime.operators import kmeans, linear, reports, starts
from isoclime.operators.centroids import assign_clusters, assign_partial, cluster_means
from isoclime.operators.profiles import explode_slots, to_profiles, vector_points
from isoclime.plans.refits import best_of_restarts
from isoclime.queries.inputs import catalogue_points, presets
from isoclime.schemas import MEASURES, MONTHLY
from isoclime.session import create_small_dataframe
from isoclime.sources.folders import new_work_folder
from isoclime.sources.models import load_saved_models
from isoclime.sources.tables import load_table


def assign_nearest(spark: SparkSession, tables: str) -> DataFrame:
    """Return each station's nearest and second-nearest preset centroids, with their distances."""
    return assign_clusters(
        catalogue_points(spark, tables), presets(spark, tables), runner_up=True
    ).drop("features")


def update_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean profile of the stations assigned to each preset centroid."""
    centroids = presets(spark, tables)
    means = cluster_means(
        assign_clusters(catalogue_points(spark, tables), centroids), centroids.width
    )
    return explode_slots(to_profiles(means)).select(
        "cluster_id", "month", *MEASURES, "members"
    )


def sample_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """Sample four distinct stations, uniformly and reproducibly, as initial centroids."""
    sample = starts.draw(catalogue_points(spark, tables))
    rows = zip(sample.centroids.ids, sample.keys, sample.centroids.vectors)
    centroids = create_small_dataframe(
        spark, rows, "cluster_id long, station string, features array<double>"
    )
    return explode_slots(to_profiles(centroids)).select(
        "cluster_id", "month", "station", *MEASURES
    )


def kmeans_l1(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the catalogue with Manhattan assignment and mean updates, starting from the preset centroids."""
    points = catalogue_points(spark, tables)
    return kmeans.fit(points, presets(spark, tables)).label(points).drop("features")


def kmeans_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the centroids, their shifts and the convergence status for each Manhattan k-means iteration."""
    model = kmeans.fit(catalogue_points(spark, tables), presets(spark, tables))
    monthly_rows = explode_slots(to_profiles(reports.history(spark, model)))
    return monthly_rows.select(
        "round", "cluster_id", "month", *MEASURES, "members", "shift", "converged"
    )


def cluster_members(spark: SparkSession, tables: str) -> DataFrame:
    """List the stations in each Manhattan k-means cluster, comma-separated and sorted in byte order."""
    clusters = reports.cluster_members(kmeans_l1(spark, tables)).withColumn(
        "members", F.size("stations").cast("long")
    )
    return clusters.select(
        "cluster_id", "members", F.array_join("stations", ",").alias("stations")
    )


def kmeans_l2(spark: SparkSession, tables: str) -> DataFrame:
    """Run standard Euclidean k-means from the preset centroids and return the labels and inertia."""
    points = catalogue_points(spark, tables)
    model = kmeans.fit(points, presets(spark, tables), EUCLIDEAN)
    return (
        model.label(points)
        .drop("features")
        .withColumn("inertia", F.lit(model.last.inertia))
    )


def cluster_view(spark: SparkSession, tables: str) -> DataFrame:
    """Return January and November plot data for the stations and their Euclidean k-means centroids."""
    points = catalogue_points(spark, tables)
    model = kmeans.fit(points, presets(spark, tables), EUCLIDEAN)
    return reports.build_cluster_plot_data(model.label(points), model.centroids)


def kmedians(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster with median updates, which suit Manhattan distance and are robust to outliers."""
    points = catalogue_points(spark, tables)
    return (
        kmeans.fit_medians(points, presets(spark, tables))
        .label(points)
        .drop("features")
    )


def kmeans_standardized(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster standardized features so that the measure with the higher variance doesn't dominate."""
    points, initial_centroids = linear.standardize(
        catalogue_points(spark, tables), presets(spark, tables)
    )
    return kmeans.fit(points, initial_centroids).label(points).drop("features")


def kmeans_sampled(spark: SparkSession, tables: str) -> DataFrame:
    """Fit on a random sample (10% or about 1,000 stations, whichever is larger), then label all stations."""
    points = starts.mark_sample(catalogue_points(spark, tables))
    model = kmeans.fit(points.filter("sampled"), presets(spark, tables))
    return assign_clusters(points, model.centroids).drop("features")


def kmeans_best_of_restarts(spark: SparkSession, tables: str) -> DataFrame:
    """Run ten random restarts and keep the lowest-cost model, to guard against poor initialization."""
    return best_of_restarts(
        catalogue_points(spark, tables), new_work_folder(spark, "restarts").path
    )


def kmeans_l1_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Run Manhattan k-means on feature vectors of any dimension."""
    points = vector_points(load_table(spark, tables, "embeddings"), "embedding")
    sample = starts.draw(points, "vec_id")
    labels = kmeans.fit(points, sample.centroids).label(points)
    return labels.select(
        "vec_id",
        sample.start_id("vec_id"),
        "cluster_id",
        "distance",
        "rounds",
        "converged",
    )


def assign_partial_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Assign incomplete profiles, which the Manhattan fit excludes, to clusters using their available months."""
    model = kmeans.fit(catalogue_points(spark, tables), presets(spark, tables))
    return assign_partial(
        load_table(spark, tables, "station_profiles"), model.centroids
    )


def score_saved_models(spark: SparkSession, tables: str) -> DataFrame:
    """Score the catalogue against every saved monthly model in a single scan."""
    models = load_saved_models(load_table(spark, tables, "centroid_lines"), MONTHLY)
    return reports.model_scores(
        spark, kmeans.step_many(catalogue_points(spark, tables), models)
    )
