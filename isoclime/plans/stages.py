"""Clustering pipeline stages as standalone jobs that read and write text files.

Each job writes to subfolders of `output_path` and never overwrites existing output. Invalid lines
are written to `output_path/quarantine` with a rejection reason; in strict mode, the job then fails.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoclime.functions.values import YEAR_FIRST
from isoclime.operators import kmeans
from isoclime.operators.centroids import Centroids, assign_clusters
from isoclime.operators.kmeans import Step
from isoclime.operators.profiles import (
    annual_profiles,
    exclude_stations,
    latest_monthly_profiles,
    to_features,
    with_absent_months,
)
from isoclime.operators.quantiles import quantiles_from_counts, count_values
from isoclime.operators.readings import period_column
from isoclime.operators.reports import cluster_members
from isoclime.operators.statistics import summarise
from isoclime.schemas import KINDS, MEASURES, MONTHLY
from isoclime.session import run_concurrently, materialise
from isoclime.sources import keyed_text
from isoclime.sources.folders import Folder
from isoclime.sources.lines import (
    accepted,
    original_file,
    rejected_lines,
    require_empty,
)
from isoclime.sources.models import model_folder, load_saved_models, write_centroids
from isoclime.sources.observations import parse_observation_lines

QUARANTINE = "quarantine"
INCOMPLETE = "incomplete"
STATISTICS = "statistics"
PROFILES = "profiles"
CENTROIDS = "centroids"
LABELS = "labels"
MEMBERS = "members"


class RawLineSummary:
    """The period statistics and the malformed lines of raw CSV lines, from one scan of the text.

    Parsing is by far the largest cost of a job. To do it once, malformed lines go through the same
    aggregation as the readings, grouped by their text instead of by station and period. For medians
    that aggregation counts each value, and the medians follow from the counts.
    """

    def __init__(
        self,
        lines: DataFrame,
        kinds: Sequence[str],
        statistic: str = "mean",
        time_format: str = YEAR_FIRST,
    ):
        parsed = parse_observation_lines(lines, time_format).filter(~F.col("missing"))
        is_valid = F.col("reason").isNull()
        periods = F.array(
            *(
                F.struct(F.lit(kind).alias("kind"), period_column(kind).alias("period"))
                for kind in kinds
            )
        )
        keyed = parsed.select(
            "reason",
            *(
                F.when(~is_valid, F.col(name)).alias(name)
                for name in ("file_name", "line")
            ),
            F.when(is_valid, F.col("station")).alias("station"),
            F.inline_outer(F.when(is_valid, periods)),
            *(F.coalesce(name, F.lit(0.0)).alias(name) for name in MEASURES),
        )
        group_keys = [name for name in keyed.columns if name not in MEASURES]
        if statistic == "median":
            value_counts = materialise(count_values(keyed, group_keys, MEASURES))
            medians = quantiles_from_counts(
                value_counts.filter(is_valid),
                ["kind", "station", "period"],
                MEASURES,
                0.5,
            )
            self._statistics = materialise(medians)
            self._lines = value_counts.filter(
                F.col("column") == MEASURES[0]
            ).withColumnRenamed("weight", "copies")
        else:
            self._statistics = materialise(summarise(keyed, group_keys, statistic))
            self._lines = self._statistics.withColumnRenamed("readings", "copies")

    def statistics(self, kind: str) -> DataFrame:
        return self._statistics.filter(F.col("kind") == kind).select(
            "station", "period", *MEASURES
        )

    def malformed(self) -> DataFrame:
        """Return malformed lines as (file_name, line, reason, copies); `copies` counts identical lines per file."""
        lines = self._lines.filter(F.col("reason").isNotNull())
        return lines.groupBy(original_file(), "line", "reason").agg(
            F.sum("copies").alias("copies")
        )


def quarantine_rows(
    rejected: DataFrame,
    folder: Folder,
    strict: bool,
    description: str = "lines that cannot be used",
) -> None:
    """Write rejected rows to `folder` for later repair. In strict mode, fail if there are any."""
    rejected.write.parquet(folder.path)
    if strict:
        require_empty(rejected, f"{description} (see {folder.path})")


def incomplete_stations(profiles: DataFrame) -> DataFrame:
    """Return (station, absent_months) for monthly profiles that are incomplete and cannot be clustered."""
    return with_absent_months(profiles).select("station", "absent_months")


def write_members_report(
    labels: DataFrame, path: str, list_bytes: int | None = None
) -> None:
    """Write one line of members per cluster. If `list_bytes` is set, start a new line when the names reach that size."""
    keyed_text.write_members(cluster_members(labels, list_bytes), path)


def parse_and_quarantine(
    lines: DataFrame,
    parse_fn: Callable[[DataFrame], DataFrame],
    quarantine_folder: Folder,
    strict: bool,
) -> DataFrame:
    """Parse lines once, quarantine the invalid ones and return the valid records."""
    parsed = parse_fn(lines)
    materialised = materialise(
        parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    )
    quarantine_rows(rejected_lines(materialised), quarantine_folder, strict)
    return accepted(materialised)


def parse_profile_points(
    lines: DataFrame,
    kind: str,
    quarantine_folder: Folder,
    excluded: DataFrame | Iterable[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse complete profile lines into (line_id, station, features), filtering out excluded stations."""
    parse_fn = partial(keyed_text.parse_profile_lines, require_complete=True)
    profiles = parse_and_quarantine(
        keyed_text.filter_by_kind(lines, kind), parse_fn, quarantine_folder, strict
    )
    points = to_features(profiles.select("line_id", "station", *MEASURES))
    return (
        points if excluded is None else materialise(exclude_stations(points, excluded))
    )


def profiles_from_statistics(
    lines: DataFrame, kind: str, quarantine_folder: Folder, strict: bool = False
) -> DataFrame:
    """Build profiles from lines of period statistics.

    Each month has one slot, so months are deduplicated by keeping the last line. Duplicate years are all included.
    """
    statistics = parse_and_quarantine(
        keyed_text.filter_by_kind(lines, kind),
        keyed_text.parse_period_lines,
        quarantine_folder,
        strict,
    )
    return (
        latest_monthly_profiles(statistics)
        if kind == MONTHLY
        else annual_profiles(statistics)
    )


def make_period_stats(
    lines: DataFrame,
    output_path: str,
    kinds: Sequence[str] = KINDS,
    statistic: str = "mean",
    time_format: str = YEAR_FIRST,
    strict: bool = False,
) -> dict[str, str]:
    """Aggregate raw CSV lines into one statistics folder per kind and return the paths by kind."""
    folder = Folder(lines.sparkSession, output_path)
    summary = RawLineSummary(lines, kinds, statistic, time_format)
    quarantine_rows(summary.malformed(), folder / QUARANTINE, strict)
    paths = {kind: (folder / kind).path for kind in kinds}
    write_tasks = [
        partial(keyed_text.write_period_stats, summary.statistics(kind), path)
        for kind, path in paths.items()
    ]
    run_concurrently(folder.spark, *write_tasks)
    return paths


def make_profiles(
    statistics_lines: DataFrame,
    output_path: str,
    kind: str = MONTHLY,
    strict: bool = False,
) -> str:
    """Build profiles from numbered lines of period statistics, write them and return their path."""
    folder = Folder(statistics_lines.sparkSession, output_path)
    path = (folder / PROFILES).path
    keyed_text.write_profiles(
        profiles_from_statistics(statistics_lines, kind, folder / QUARANTINE, strict),
        path,
    )
    return path


def update_saved_models(
    centroid_lines: DataFrame,
    profile_lines: DataFrame,
    output_path: str,
    kind: str = MONTHLY,
    strict: bool = False,
) -> Mapping[str, Step]:
    """Run one k-means iteration for every saved model of the given kind and write each to its own folder."""
    folder = Folder(profile_lines.sparkSession, output_path)
    points = parse_profile_points(
        profile_lines, kind, folder / QUARANTINE, strict=strict
    )
    steps = kmeans.step_many(points, load_saved_models(centroid_lines, kind, strict))
    for model, step in steps.items():
        write_centroids(
            folder.spark, step.after, model_folder(folder / CENTROIDS, model).path
        )
    return steps


def make_members(
    profile_lines: DataFrame,
    centroids: Centroids,
    output_path: str,
    kind: str = MONTHLY,
    strict: bool = False,
    list_bytes: int | None = None,
) -> str:
    """Assign numbered profile lines to fixed centroids, write the members report and return its path."""
    folder = Folder(profile_lines.sparkSession, output_path)
    points = parse_profile_points(
        profile_lines, kind, folder / QUARANTINE, strict=strict
    )
    path = (folder / MEMBERS).path
    write_members_report(
        materialise(assign_clusters(points, centroids).select("cluster_id", "station")),
        path,
        list_bytes,
    )
    return path
