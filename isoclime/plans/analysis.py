"""Analysis jobs: Euclidean clustering with an elbow curve, outlier detection, and rules that explain a fit."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoclime.errors import TooFewPointsError
from isoclime.operators import kmeans, starts, sweep
from isoclime.operators.centroids import Centroids, assign_clusters
from isoclime.operators.kmeans import Fit
from isoclime.operators.outliers import CONTAMINATION, NEIGHBOURS, OutlierModel
from isoclime.operators.profiles import to_profiles, to_wide
from isoclime.operators.reports import build_cluster_plot_data
from isoclime.operators.rules import explain_clusters
from isoclime.plans import stages
from isoclime.schemas import MONTHLY
from isoclime.session import run_concurrently
from isoclime.sources.folders import Folder
from isoclime.sources.models import write_centroids
from isoclime.sources.tables import save_table

ELBOW = "elbow"
VIEW = "view"
SCORES = "scores"
RULES = "rules"


def analyse_profiles(
    lines: DataFrame,
    output_path: str,
    kind: str = MONTHLY,
    excluded: DataFrame | Iterable[str] | None = None,
    clusters: int | None = starts.CLUSTERS,
    seed: int = starts.SEED,
    strict: bool = False,
) -> tuple[DataFrame, Fit]:
    """Fit Euclidean clusters to numbered profile lines and return the labelled points and the fit.

    With `clusters=None`, the cluster count is chosen by the elbow method. Writes `centroids`,
    `labels`, `elbow` (the inertia for 1 to 14 clusters) and `view` (the scatter plot data)
    to the output folder.
    """
    spark = lines.sparkSession
    folder = Folder(spark, output_path)
    points = stages.parse_profile_points(
        lines, kind, folder / stages.QUARANTINE, excluded, strict
    )
    fits = sweep.sweep_cluster_counts(
        points, {*sweep.CLUSTER_COUNTS, clusters or 1}, seed
    )
    if not fits:
        raise TooFewPointsError("there is no complete profile to analyse")
    clusters = clusters or sweep.elbow({k: fit.last.inertia for k, fit in fits.items()})
    fit = fits[clusters] = sweep.finalize_fit(points, fits, clusters)

    labelled = assign_clusters(points, fit.centroids, fit.metric).withColumn(
        "inertia", F.lit(fit.last.inertia)
    )
    labels = save_table(labelled, (folder / stages.LABELS).path)
    plot_data = (
        build_cluster_plot_data(labels, fit.centroids)
        if kind == MONTHLY
        else build_cluster_plot_data(labels, fit.centroids, [None])
    )
    run_concurrently(
        spark,
        lambda: write_centroids(spark, fit.centroids, (folder / stages.CENTROIDS).path),
        lambda: sweep.elbow_curve(spark, fits)
        .coalesce(1)
        .write.parquet((folder / ELBOW).path),
        lambda: plot_data.write.parquet((folder / VIEW).path),
    )
    return labels, fit


def screen_profiles(
    lines: DataFrame,
    output_path: str,
    kind: str = MONTHLY,
    excluded: DataFrame | Iterable[str] | None = None,
    neighbours: int = NEIGHBOURS,
    contamination: float = CONTAMINATION,
    exact: bool = True,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Compute outlier scores for numbered profile lines, then write and return two tables.

    `scores` holds (line_id, station, lof, anomaly). `view` adds each line's profile values for plotting.
    """
    folder = Folder(lines.sparkSession, output_path)
    points = stages.parse_profile_points(
        lines, kind, folder / stages.QUARANTINE, excluded, strict
    )
    model = OutlierModel(
        points, ["station", "line_id"], neighbours, contamination, exact
    )
    scores = save_table(
        model.scores().select("line_id", "station", "lof", "anomaly"),
        (folder / SCORES).path,
    )
    plot_data = to_wide(to_profiles(points), kind).join(
        scores.drop("station"), "line_id"
    )
    return scores, save_table(plot_data, (folder / VIEW).path)


def explain_climates(
    points: DataFrame, initial_centroids: Centroids, output_path: str
) -> DataFrame:
    """Cluster monthly points, write the threshold `rules` that best separate the clusters, and return their `labels`."""
    folder = Folder(points.sparkSession, output_path)
    labels, rules = explain_clusters(
        assign_clusters(points, kmeans.fit(points, initial_centroids).centroids),
        initial_centroids.ids,
    )
    rules.coalesce(1).write.parquet((folder / RULES).path)
    return save_table(labels, (folder / stages.LABELS).path)
