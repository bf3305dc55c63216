"""Jobs that fit multiple models or warm-start from saved models."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoclime.functions.vectors import TIE_TOLERANCE
from isoclime.operators import kmeans, starts
from isoclime.operators.centroids import Centroids, assign_clusters
from isoclime.operators.profiles import to_points
from isoclime.plans import stages
from isoclime.schemas import MONTHLY
from isoclime.session import (
    cached,
    run_concurrently,
    materialise,
    create_small_dataframe,
)
from isoclime.sources.batch_tables import KeyedTable
from isoclime.sources.folders import Folder
from isoclime.sources.keyed_text import filter_by_kind, parse_centroid_lines
from isoclime.sources.lines import rejected_lines
from isoclime.sources.models import (
    model_folder,
    read_centroids,
    load_saved_models,
    write_centroids,
)

RESTARTS = 10

_MODEL_LABELS_SCHEMA = "model string, station string, cluster_id long, distance double, rounds int, converged boolean"
_RESTART_REPORT_SCHEMA = "run int, cluster_id long, start_station string, members long, rounds int, cost double, best boolean"


def cluster_saved_statistics(
    statistics_lines: DataFrame,
    centroid_lines: DataFrame,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Refit each saved monthly model on saved monthly statistics and return the labels of all models.

    Scans are shared across models. Each model's final centroids, labels and members are written to its own folder.
    """
    spark = statistics_lines.sparkSession
    folder = Folder(spark, output_path)

    def read_points() -> DataFrame:
        quarantine_folder = folder / stages.QUARANTINE / stages.STATISTICS
        profiles = materialise(
            stages.profiles_from_statistics(
                statistics_lines, MONTHLY, quarantine_folder, strict
            )
        )
        incomplete = stages.incomplete_stations(profiles)
        stages.quarantine_rows(
            incomplete, folder / stages.INCOMPLETE, strict, "stations that lack a month"
        )
        return to_points(profiles)

    def read_models() -> dict[str, Centroids]:
        malformed = rejected_lines(
            parse_centroid_lines(filter_by_kind(centroid_lines, MONTHLY))
        )
        stages.quarantine_rows(
            malformed, folder / stages.QUARANTINE / stages.CENTROIDS, strict
        )
        return load_saved_models(centroid_lines, MONTHLY)

    def write_model_outputs(model: str, fit: kmeans.Fit) -> str:
        target_folder = model_folder(folder, model)
        write_centroids(spark, fit.centroids, (target_folder / stages.CENTROIDS).path)
        labels_path = (target_folder / stages.LABELS).path
        fit.label(points).drop("features").withColumn(
            "model", F.lit(model)
        ).write.parquet(labels_path)
        stages.write_members_report(
            spark.read.schema(_MODEL_LABELS_SCHEMA).parquet(labels_path),
            (target_folder / stages.MEMBERS).path,
        )
        return labels_path

    points, models = run_concurrently(spark, read_points, read_models)
    fits = kmeans.fit_many(points, models)
    paths = run_concurrently(
        spark,
        *(partial(write_model_outputs, model, fit) for model, fit in fits.items()),
    )
    return (
        spark.read.schema(_MODEL_LABELS_SCHEMA).parquet(*paths)
        if paths
        else create_small_dataframe(spark, [], _MODEL_LABELS_SCHEMA)
    )


def best_of_restarts(
    points: DataFrame,
    output_path: str,
    restarts: int = RESTARTS,
    num_clusters: int = starts.CLUSTERS,
    seed: int = starts.SEED,
) -> DataFrame:
    """Run random restarts with shared scans, save the lowest-cost fit and return a report of all runs."""
    spark = points.sparkSession
    folder = Folder(spark, output_path)
    runs = range(1, restarts + 1)
    with cached(points):
        samples = dict(
            zip(
                runs,
                starts.draw_centroid_samples(
                    points, "station", [f"{seed}/{run}" for run in runs], num_clusters
                ),
            )
        )
        fits = kmeans.fit_many(
            points, {run: sample.centroids for run, sample in samples.items()}
        )
        min_cost = min(fit.last.cost for fit in fits.values())
        best_run = next(
            run for run in runs if fits[run].last.cost <= min_cost * (1 + TIE_TOLERANCE)
        )
        write_centroids(
            spark, fits[best_run].centroids, (folder / stages.CENTROIDS).path
        )
        fits[best_run].label(points).drop("features").write.parquet(
            (folder / stages.LABELS).path
        )
    report_rows = [
        (
            run,
            cluster_id,
            station,
            fit.last.members[cluster_id],
            fit.rounds,
            fit.last.cost,
            run == best_run,
        )
        for run, fit in fits.items()
        for cluster_id, station in enumerate(samples[run].keys)
    ]
    return create_small_dataframe(spark, report_rows, _RESTART_REPORT_SCHEMA)


class ClimateModelStore:
    """Folder-backed store of monthly centroids and station labels, refitted as the data changes.

    Refits warm-start from the previous centroids, which keeps cluster ids stable and needs few
    iterations. Each fit creates a numbered version that is committed once its labels are written.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.labels = KeyedTable(
            folder / stages.LABELS, "station string, cluster_id long", ["station"]
        )

    def fitted(self) -> bool:
        return bool(self.labels.changes.batches())

    def centroids(self) -> Centroids:
        versions = self.labels.changes.batches()
        if not versions:
            raise FileNotFoundError(
                f"no climates have been fitted in {self.folder.path}"
            )
        return read_centroids(
            self.folder.spark, self._version(versions[-1]).path, strict=True
        )

    def fit(
        self, points: DataFrame, initial_centroids: Centroids | None = None
    ) -> DataFrame:
        """Fit `points` from `initial_centroids` (default: the stored centroids) and upsert the changed labels.

        Returns (station, old_cluster, new_cluster, distance, changed) for every station in the old or new fit.
        """
        points = materialise(points)
        centroids = kmeans.fit(points, initial_centroids or self.centroids()).centroids
        candidate_versions = count(self.labels.changes.next_batch())
        version = next(
            candidate
            for candidate in candidate_versions
            if not self._version(candidate).exists()
        )
        write_centroids(self.folder.spark, centroids, self._version(version).path)

        old_labels = self.labels.read().withColumnRenamed("cluster_id", "old_cluster")
        new_labels = assign_clusters(points, centroids).select(
            "station", F.col("cluster_id").alias("new_cluster"), "distance"
        )
        is_changed = ~F.col("old_cluster").eqNullSafe(F.col("new_cluster"))
        comparison = materialise(
            old_labels.join(new_labels, "station", "full").withColumn(
                "changed", is_changed
            )
        )
        changes = comparison.filter("changed").withColumnRenamed(
            "new_cluster", "cluster_id"
        )
        self.labels.upsert(
            changes.withColumn("deleted", F.col("cluster_id").isNull()), version
        )
        return comparison

    def _version(self, version: int) -> Folder:
        return self.folder / stages.CENTROIDS / f"version={version}"
