"""End-to-end pipeline that clusters stations by climate from raw CSV files.

The output folder contains the job settings and one subfolder per stage:

====================  ==============================================================
``quarantine``        malformed lines with their rejection reason (Parquet)
``statistics``        one aggregate per station and period (text)
``profiles``          one line per station, sorted by station (text)
``incomplete``        stations excluded from clustering for missing months (Parquet)
``history/round=N``   the centroids after each iteration (text)
``centroids``         the final centroids (text)
``labels``            every clustered station with its cluster and distance (Parquet)
``members``           the stations in each cluster (text)
====================  ==============================================================

Each stage is computed from the saved output of earlier stages, which also makes the summation order
deterministic. An interrupted job therefore resumes from its last completed stage and produces
results numerically identical to those of an uninterrupted run.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoclime.errors import require_choice
from isoclime.functions.values import TIME_FORMATS, YEAR_FIRST
from isoclime.operators import kmeans, starts
from isoclime.operators.centroids import Centroids, assign_clusters
from isoclime.operators.kmeans import StopRule
from isoclime.operators.profiles import build_profiles, to_points
from isoclime.operators.statistics import STATISTICS
from isoclime.plans import stages
from isoclime.schemas import KINDS, MEASURES, MONTHLY, SLOTS
from isoclime.session import cached, run_concurrently
from isoclime.sources import keyed_text
from isoclime.sources.folders import Folder
from isoclime.sources.lines import read_lines, require_empty
from isoclime.sources.models import read_centroids, write_centroids

PRESET, RANDOM = STARTS = ("preset", "random")
SETTINGS_FILE = "settings.json"
HISTORY = "history"
LABEL_COLUMNS = (
    "station string, features array<double>, cluster_id long, distance double, start_id long, rounds int, "
    "converged boolean"
)


@dataclass(frozen=True)
class JobSettings:
    """All settings that determine a job's result. `presets` is a list of [cluster id, vector] pairs."""

    input_folder: str
    kind: str
    statistic: str
    start: str
    presets: list
    clusters: int
    seed: int
    tolerance: float
    max_rounds: int
    time_format: str
    strict: bool

    def __post_init__(self):
        require_choice("kind", self.kind, KINDS)
        require_choice("statistic", self.statistic, STATISTICS)
        require_choice("start", self.start, STARTS)
        require_choice("time_format", self.time_format, TIME_FORMATS)
        if self.clusters < 1 or len(self.presets) != (
            self.clusters if self.start == PRESET else 0
        ):
            raise ValueError(
                "give either presets, or start='random' and a positive number of clusters"
            )
        num_features = SLOTS[self.kind] * len(MEASURES)
        if any(len(vector) != num_features for _, vector in self.presets):
            raise ValueError(f"{self.kind} presets need {num_features} values each")


def cluster_stations(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    statistic: str = "mean",
    start: str = PRESET,
    *,
    kind: str = MONTHLY,
    presets: Centroids | None = None,
    clusters: int | None = None,
    seed: int = starts.SEED,
    tolerance: float = StopRule.tolerance,
    max_rounds: int = StopRule.max_rounds,
    time_format: str = YEAR_FIRST,
    strict: bool = False,
    pause_after_round: int | None = None,
    list_bytes: int | None = None,
) -> DataFrame | None:
    """Cluster the stations in a folder of raw CSV files and return the output of the `labels` stage.

    A monthly job uses the given `statistic` for each month of the year as features; an annual job uses
    the mean of the yearly values. Centroids are initialised from `presets` (built-in by default) or,
    with `start="random"`, from `clusters` stations sampled with `seed`. In `strict` mode, the job fails
    on a malformed line or a station with missing months.

    If `pause_after_round` is set, the job stops once that iteration is saved and returns None. Rerun it
    or call `resume` to finish. `list_bytes` splits a cluster's member list across multiple lines,
    which is required for clusters with over 2 GB of station names.
    """
    if start == PRESET:
        presets = presets or starts.default_presets(kind)
    if clusters is None:
        clusters = len(presets) if presets else starts.CLUSTERS
    settings = JobSettings(
        input_folder=Folder(spark, input_folder).address(),
        kind=kind,
        statistic=statistic,
        start=start,
        presets=[list(pair) for pair in presets.as_dict().items()] if presets else [],
        clusters=clusters,
        seed=seed,
        tolerance=tolerance,
        max_rounds=max_rounds,
        time_format=time_format,
        strict=strict,
    )
    attempt = _JobAttempt(Folder(spark, output_folder), settings)
    attempt.claim()
    return attempt.complete(pause_after_round, list_bytes)


def resume(
    spark: SparkSession, output_folder: str, list_bytes: int | None = None
) -> DataFrame:
    """Resume the job in `output_folder` with its saved settings. A completed job is left unchanged."""
    output = Folder(spark, output_folder)
    return _JobAttempt(output, _load_settings(output)).complete(list_bytes=list_bytes)


def _load_settings(output: Folder) -> JobSettings:
    if not output.holds(SETTINGS_FILE):
        raise FileNotFoundError(
            f"{output.path} is not the output folder of a clustering job"
        )
    return JobSettings(**json.loads(output.read_file(SETTINGS_FILE)))


class _JobAttempt:
    """A single attempt to run a job, skipping stages completed by earlier attempts."""

    def __init__(self, output: Folder, settings: JobSettings):
        self.spark = output.spark
        self.output = output
        self.settings = settings
        self.stop = StopRule(settings.tolerance, settings.max_rounds)
        self._caches, self._lines = ExitStack(), None

    def claim(self) -> None:
        """Validate or save the output folder's settings so that all of its stages use the same configuration."""
        if self.output.holds(SETTINGS_FILE):
            if _load_settings(self.output) != self.settings:
                raise FileExistsError(
                    f"{self.output.path} holds a job with other settings"
                )
        elif any(not name.startswith(("_", ".")) for name in self.output.names()):
            raise FileExistsError(
                f"{self.output.path} is neither empty nor the output of an earlier run"
            )
        else:
            # Fail fast on an invalid input path, before it is saved in the job settings.
            self._lines = read_lines(self.spark, self.settings.input_folder)
            self.output.write_file(SETTINGS_FILE, json.dumps(asdict(self.settings)))

    def complete(
        self, pause_after_round: int | None = None, list_bytes: int | None = None
    ) -> DataFrame | None:
        last_round = min(
            pause_after_round or self.stop.max_rounds, self.stop.max_rounds
        )
        with self._caches:
            self._prepare_profiles()
            rounds, centroids, converged = self._fit(last_round)
            if pause_after_round:
                return None
            self._stage(
                stages.CENTROIDS,
                lambda path: write_centroids(self.spark, centroids, path),
            )
            self._stage(
                stages.LABELS,
                lambda path: self._labels(centroids, rounds, converged).write.parquet(
                    path
                ),
            )
        labels = self.spark.read.schema(LABEL_COLUMNS).parquet(
            (self.output / stages.LABELS).path
        )
        self._stage(
            stages.MEMBERS,
            lambda path: stages.write_members_report(labels, path, list_bytes),
        )
        return labels

    def _stage(self, name: str, write_fn: Callable[[str], None]) -> str:
        return (self.output / name).ensure(write_fn)

    def _prepare_profiles(self) -> None:
        if not all(
            (self.output / name).finished()
            for name in (stages.QUARANTINE, stages.STATISTICS)
        ):
            self._digest_raw_lines()
        self._check(stages.QUARANTINE, "malformed lines")
        self._stage(stages.PROFILES, self._write_profiles)
        if self.settings.kind == MONTHLY:
            self._stage(
                stages.INCOMPLETE,
                lambda path: stages.incomplete_stations(self._profiles).write.parquet(
                    path
                ),
            )
            self._check(stages.INCOMPLETE, "stations that lack a month")

    def _digest_raw_lines(self) -> None:
        kind = self.settings.kind
        lines = self._lines or read_lines(self.spark, self.settings.input_folder)
        summary = stages.RawLineSummary(
            lines, [kind], self.settings.statistic, self.settings.time_format
        )
        run_concurrently(
            self.spark,
            partial(self._stage, stages.QUARANTINE, summary.malformed().write.parquet),
            partial(
                self._stage,
                stages.STATISTICS,
                partial(keyed_text.write_period_stats, summary.statistics(kind)),
            ),
        )

    def _write_profiles(self, path: str) -> None:
        kind = self.settings.kind
        statistics = keyed_text.read_period_stats(
            self.spark, (self.output / stages.STATISTICS).path, kind, strict=True
        )
        keyed_text.write_profiles(build_profiles(statistics, kind), path)

    def _check(self, stage_name: str, description: str) -> None:
        if self.settings.strict:
            path = (self.output / stage_name).path
            require_empty(self.spark.read.parquet(path), f"{description} (see {path})")

    @cached_property
    def _profiles(self) -> DataFrame:
        path = (self.output / stages.PROFILES).path
        profiles = keyed_text.read_profiles(
            self.spark, path, self.settings.kind, strict=True
        )
        return self._caches.enter_context(cached(profiles))

    @cached_property
    def _points(self) -> DataFrame:
        return to_points(self._profiles, self.settings.kind)

    @cached_property
    def _draw(self) -> starts.CentroidSample:
        return starts.draw(
            self._points, "station", self.settings.clusters, self.settings.seed
        )

    def _round_folder(self, number: int) -> Folder:
        return self.output / HISTORY / f"round={number}"

    def _centroids_after(self, number: int) -> Centroids:
        if number:
            return read_centroids(
                self.spark,
                self._round_folder(number).path,
                self.settings.kind,
                strict=True,
            )
        return (
            self._draw.centroids
            if self.settings.start == RANDOM
            else Centroids.of(dict(self.settings.presets))
        )

    def _fit(self, last_round: int) -> tuple[int, Centroids, bool]:
        """Resume k-means from the last saved iteration and return (total iterations, final centroids, converged)."""
        saved_rounds = 0
        while self._round_folder(saved_rounds + 1).finished():
            saved_rounds += 1
        latest_centroids = self._centroids_after(saved_rounds)
        if saved_rounds:
            previous_centroids = self._centroids_after(saved_rounds - 1)
            converged = self.stop.converged(previous_centroids, latest_centroids)
            if converged or saved_rounds >= last_round:
                return saved_rounds, previous_centroids, converged

        round_folders = map(self._round_folder, range(saved_rounds + 1, last_round + 1))

        def save_checkpoint(step: kmeans.Step) -> None:
            next(round_folders).ensure(
                lambda path: write_centroids(self.spark, step.after, path)
            )

        fit = kmeans.fit(
            self._points,
            latest_centroids,
            stop=replace(self.stop, max_rounds=last_round - saved_rounds),
            on_step=save_checkpoint,
        )
        return saved_rounds + fit.rounds, fit.centroids, fit.converged

    def _labels(self, centroids: Centroids, rounds: int, converged: bool) -> DataFrame:
        start_id = (
            self._draw.start_id("station")
            if self.settings.start == RANDOM
            else F.lit(None).cast("long")
        )
        metadata_columns = {
            "start_id": start_id,
            "rounds": F.lit(rounds),
            "converged": F.lit(converged),
        }
        return assign_clusters(self._points, centroids).withColumns(metadata_columns)
