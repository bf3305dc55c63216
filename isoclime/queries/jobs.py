"""Queries that run a clustering or analysis job end to end, from text input to written reports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoclime.operators import sweep
from isoclime.operators.profiles import plane
from isoclime.plans import stages
from isoclime.plans.analysis import analyse_profiles
from isoclime.plans.clustering import RANDOM, cluster_stations, resume
from isoclime.plans.refits import cluster_saved_statistics
from isoclime.queries.inputs import presets, unpack_raw_files
from isoclime.schemas import ANNUAL, MONTHLY
from isoclime.session import run_concurrently
from isoclime.sources.folders import new_work_folder
from isoclime.sources.tables import load_table

_OUTCOME = ("cluster_id", "distance", "rounds", "converged")


def cluster_monthly(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Run the main job, which groups stations into four climate clusters by their monthly means."""
    return _cluster(
        spark, tables, presets=presets(spark, tables), strict=strict
    ).select("station", *_OUTCOME)


def cluster_monthly_median(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Cluster stations by monthly medians so that sensor spikes don't distort the clusters."""
    labels = _cluster(
        spark, tables, statistic="median", presets=presets(spark, tables), strict=strict
    )
    return labels.select("station", *_OUTCOME)


def cluster_monthly_extremes(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Cluster stations by monthly minima and by monthly maxima in two independent runs."""
    work_dir = new_work_folder(spark, "clusters")
    raw_path = unpack_raw_files(tables, work_dir)
    centroids = presets(spark, tables)

    def cluster_by(statistic: str) -> DataFrame:
        labels = cluster_stations(
            spark,
            raw_path,
            (work_dir / statistic).path,
            statistic,
            presets=centroids,
            strict=strict,
        )
        return labels.select(F.lit(statistic).alias("statistic"), "station", *_OUTCOME)

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, partial(cluster_by, "min"), partial(cluster_by, "max")),
    )


def cluster_monthly_random(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Run monthly clustering initialized from four random stations, for networks without preset centroids."""
    return _cluster(spark, tables, start=RANDOM, strict=strict).select(
        "station", "start_id", *_OUTCOME
    )


def cluster_monthly_resume(spark: SparkSession, tables: str) -> DataFrame:
    """Pause monthly clustering after its first iteration, then resume it using only its output directory."""
    work_dir = new_work_folder(spark, "clusters")
    output_path = (work_dir / "output").path
    cluster_stations(
        spark,
        unpack_raw_files(tables, work_dir),
        output_path,
        presets=presets(spark, tables),
        pause_after_round=1,
    )
    return resume(spark, output_path).select("station", *_OUTCOME)


def cluster_annual(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Group stations into four climate clusters by their long-term means, initialized from random stations."""
    labels = _cluster(spark, tables, kind=ANNUAL, start=RANDOM, strict=strict)
    return labels.select("station", *plane(), "start_id", *_OUTCOME)


def cluster_annual_preset(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Cluster stations by their long-term means, initialized from four fixed centroids on the diagonal."""
    return _cluster(spark, tables, kind=ANNUAL, strict=strict).select(
        "station", *plane(), *_OUTCOME
    )


def cluster_from_period_stats(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Cluster monthly statistics saved by earlier runs, warm-starting from each saved monthly model."""
    line_tables = load_table(spark, tables, "period_lines"), load_table(
        spark, tables, "centroid_lines"
    )
    return cluster_saved_statistics(
        *line_tables, new_work_folder(spark, "clusters").path, strict
    )


def analyse_monthly_profiles(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Fit four Euclidean clusters to monthly profile files and return labels with January and November values."""
    lines = load_table(spark, tables, "profile_lines")
    excluded = load_table(spark, tables, "excluded_stations")
    labels, _ = analyse_profiles(
        lines, new_work_folder(spark, "analysis").path, MONTHLY, excluded, strict=strict
    )
    month_columns = [*plane(1, prefix="jan_"), *plane(11, prefix="nov_")]
    return labels.select(
        "line_id", "station", *month_columns, "cluster_id", "distance", "inertia"
    )


def analyse_annual_profiles(
    spark: SparkSession, tables: str, strict: bool = False
) -> DataFrame:
    """Fit four Euclidean clusters to annual profile files and return each point with its centroid."""
    lines = load_table(spark, tables, "profile_lines")
    labels, model = analyse_profiles(
        lines, new_work_folder(spark, "analysis").path, ANNUAL, strict=strict
    )
    centroids = model.centroids.as_points(spark).select(
        "cluster_id", *plane(prefix="centre_")
    )
    labels_with_centroids = labels.join(F.broadcast(centroids), "cluster_id")
    return labels_with_centroids.select(
        "line_id", "station", *plane(), *centroids.columns, "inertia"
    )


def elbow_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute Euclidean k-means inertia for k = 1 to 14, for both monthly and annual profile files."""
    work_dir = new_work_folder(spark, "elbow")
    lines = load_table(spark, tables, "profile_lines")

    def compute_curve(kind: str, excluded: DataFrame | None = None) -> DataFrame:
        points = stages.parse_profile_points(
            lines, kind, work_dir / stages.QUARANTINE / kind, excluded
        )
        return sweep.elbow_curve(spark, sweep.sweep_cluster_counts(points)).select(
            F.lit(kind).alias("kind"), "k", "inertia"
        )

    monthly_task = partial(
        compute_curve, MONTHLY, load_table(spark, tables, "excluded_stations")
    )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, monthly_task, partial(compute_curve, ANNUAL)),
    )


def choose_cluster_count(spark: SparkSession, tables: str) -> DataFrame:
    """Select the number of clusters `k` with the elbow method and label all monthly profiles."""
    lines = load_table(spark, tables, "profile_lines")
    excluded = load_table(spark, tables, "excluded_stations")
    labels, model = analyse_profiles(
        lines, new_work_folder(spark, "analysis").path, MONTHLY, excluded, clusters=None
    )
    selected_k = F.lit(len(model.centroids)).alias("k")
    return labels.select(
        "line_id", "station", selected_k, "cluster_id", "distance", "inertia"
    )


def _cluster(spark: SparkSession, tables: str, **options) -> DataFrame:
    work_dir = new_work_folder(spark, "clusters")
    return cluster_stations(
        spark, unpack_raw_files(tables, work_dir), (work_dir / "output").path, **options
    )
