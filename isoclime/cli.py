"""Command-line interface: one subcommand per job, each a thin wrapper over `isoclime.plans` or `isoclime.streaming`."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from isoclime import schemas
from isoclime.functions.values import TIME_FORMATS, YEAR_FIRST
from isoclime.operators import outliers, starts
from isoclime.operators.centroids import Centroids
from isoclime.operators.kmeans import StopRule
from isoclime.operators.profiles import monthly_mean_points, to_points
from isoclime.operators.statistics import STATISTICS
from isoclime.plans import analysis, archive, cleaning, clustering, refits, stages
from isoclime.queries.registry import all_queries
from isoclime.schemas import KINDS, MONTHLY
from isoclime.session import build_session
from isoclime.sources.folders import Folder
from isoclime.sources.lines import read_lines, read_numbered_lines, watch_lines
from isoclime.sources.models import read_centroids, read_model_lines
from isoclime.sources.tables import read_table_stream
from isoclime.streaming.feed import LatestReadingsJob, MonthlyWindowJob, RecordAlertJob
from isoclime.streaming.kmeans import OnlineKMeans
from isoclime.streaming.readings import (
    LineIngestJob,
    MonthlyStatisticsJob,
    StationLabelsJob,
    StationMeansJob,
)

# Streaming job name -> (job class, schema of its Parquet source). Ingestion reads text, so it has no schema.
STREAMS = {
    "ingest": (LineIngestJob, None),
    "monthly-statistics": (MonthlyStatisticsJob, schemas.READING),
    "station-means": (StationMeansJob, schemas.READING),
    "labels": (StationLabelsJob, schemas.READING),
    "current-readings": (LatestReadingsJob, schemas.MESSAGE),
    "month-windows": (MonthlyWindowJob, schemas.MESSAGE),
    "alerts": (RecordAlertJob, schemas.MESSAGE),
    "kmeans": (OnlineKMeans, schemas.PROFILE),
}

ARGUMENTS = {
    "input": dict(help="file or folder to read"),
    "output": dict(help="folder to write"),
    "statistic": dict(
        nargs="?",
        choices=STATISTICS,
        default="mean",
        help="what sums up a period (default: mean)",
    ),
    "start": dict(
        nargs="?",
        choices=clustering.STARTS,
        default=clustering.PRESET,
        help="(default: preset)",
    ),
    "archive": dict(help="Parquet table of readings"),
    "catalogue": dict(help="Parquet table of monthly profiles"),
    "feed": dict(help="Parquet table of messages"),
    "job": dict(choices=list(STREAMS)),
    "name": dict(
        choices=list(all_queries()),
        metavar="name",
        help="as listed by the command 'queries'",
    ),
    "tables": dict(help="folder of Parquet tables"),
    "--kind": dict(
        choices=KINDS,
        default=MONTHLY,
        help="profiles by month, or long-run means (default: monthly)",
    ),
    "--centroids": dict(
        metavar="PATH", help="saved centroids to use in place of the built-in presets"
    ),
    "--models": dict(
        metavar="PATH",
        nargs="+",
        required=True,
        help="a file or folder of centroids per model",
    ),
    "--clusters": dict(
        type=int, help="how many, when not starting from given centroids (default: 4)"
    ),
    "--elbow": dict(
        action="store_true", help="choose the number of clusters from the elbow curve"
    ),
    "--seed": dict(type=int, default=starts.SEED),
    "--tolerance": dict(
        type=float,
        default=StopRule.tolerance,
        help="largest move that counts as settled",
    ),
    "--max-rounds": dict(type=int, default=StopRule.max_rounds),
    "--pause-after-round": dict(
        type=int, metavar="N", help="stop once iteration N is saved"
    ),
    "--list-bytes": dict(
        type=int,
        metavar="N",
        help="continue a list of members on a new line after N bytes",
    ),
    "--time-format": dict(choices=list(TIME_FORMATS), default=YEAR_FIRST),
    "--exclude": dict(
        metavar="PATH", help="text file of stations to leave out, one per line"
    ),
    "--neighbours": dict(type=int, default=outliers.NEIGHBOURS),
    "--contamination": dict(
        type=float, default=outliers.CONTAMINATION, help="share of the stations to flag"
    ),
    "--approximate": dict(action="store_true", help="use approximate neighbours"),
    "--archive": dict(
        metavar="PATH",
        help="Parquet table of readings that sets the records for alerts",
    ),
    "--every": dict(
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or the like",
    ),
    "--output": dict(
        metavar="PATH",
        help="write the result as Parquet instead of showing its first rows",
    ),
    "--strict": dict(
        action="store_true", help="fail on input that would otherwise be set aside"
    ),
}

COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], list[str]]] = {}


def command(usage: str):
    """Register a subcommand handler. `usage` is the command name followed by its `ARGUMENTS` keys."""
    name, *arguments = usage.split()

    def register(handler):
        COMMANDS[name] = handler, arguments
        return handler

    return register


@command(
    "cluster input output statistic start --kind --centroids --clusters --seed --tolerance --max-rounds "
    "--pause-after-round --time-format --list-bytes --strict"
)
def _cluster(spark: SparkSession, args: Namespace) -> None:
    """group the stations in raw CSV files into climates"""
    labels = clustering.cluster_stations(
        spark,
        args.input,
        args.output,
        args.statistic,
        args.start,
        kind=args.kind,
        presets=(
            _centroids(spark, args.centroids, args.kind) if args.centroids else None
        ),
        clusters=args.clusters,
        seed=args.seed,
        tolerance=args.tolerance,
        max_rounds=args.max_rounds,
        time_format=args.time_format,
        strict=args.strict,
        pause_after_round=args.pause_after_round,
        list_bytes=args.list_bytes,
    )
    if labels is not None:
        _show_cluster_sizes(labels, "cluster_id", "rounds", "converged")


@command("resume output --list-bytes")
def _resume(spark: SparkSession, args: Namespace) -> None:
    """finish a clustering job that was stopped"""
    _show_cluster_sizes(
        clustering.resume(spark, args.output, args.list_bytes),
        "cluster_id",
        "rounds",
        "converged",
    )


@command("statistics input output statistic --time-format --strict")
def _statistics(spark: SparkSession, args: Namespace) -> None:
    """turn raw CSV files into monthly and yearly statistics files"""
    lines = read_lines(spark, args.input)
    stages.make_period_stats(
        lines, args.output, KINDS, args.statistic, args.time_format, args.strict
    )


@command("profiles input output --kind --strict")
def _profiles(spark: SparkSession, args: Namespace) -> None:
    """turn statistics files into a profile file"""
    stages.make_profiles(
        read_numbered_lines(spark, args.input), args.output, args.kind, args.strict
    )


@command("advance input output --models --kind --strict")
def _advance(spark: SparkSession, args: Namespace) -> None:
    """move saved centroids by one iteration over profile files"""
    lines = read_numbered_lines(spark, args.input)
    stages.update_saved_models(
        _load_model_lines(spark, args.models),
        lines,
        args.output,
        args.kind,
        args.strict,
    )


@command("members input output --centroids --kind --list-bytes --strict")
def _members(spark: SparkSession, args: Namespace) -> None:
    """label profile files with fixed centroids and list each cluster's stations"""
    lines = read_numbered_lines(spark, args.input)
    centroids = _centroids(spark, args.centroids, args.kind)
    stages.make_members(
        lines, centroids, args.output, args.kind, args.strict, args.list_bytes
    )


@command("recluster input output --models --strict")
def _recluster(spark: SparkSession, args: Namespace) -> None:
    """cluster monthly statistics files, once from each saved model"""
    lines = read_numbered_lines(spark, args.input)
    labels = refits.cluster_saved_statistics(
        lines, _load_model_lines(spark, args.models), args.output, args.strict
    )
    _show_cluster_sizes(labels, "model", "cluster_id", "rounds", "converged")


@command("analyse input output --kind --exclude --clusters --elbow --seed --strict")
def _analyse(spark: SparkSession, args: Namespace) -> None:
    """fit Euclidean clusters to profile files and write the tables behind the plots"""
    lines = read_numbered_lines(spark, args.input)
    excluded = _read_station_names(spark, args.exclude)
    n_clusters = None if args.elbow else args.clusters or starts.CLUSTERS
    labels, _ = analysis.analyse_profiles(
        lines, args.output, args.kind, excluded, n_clusters, args.seed, args.strict
    )
    _show_cluster_sizes(labels, "cluster_id", "inertia")


@command(
    "outliers input output --kind --exclude --neighbours --contamination --approximate --strict"
)
def _outliers(spark: SparkSession, args: Namespace) -> None:
    """flag the stations with unusual climates in profile files"""
    scores, _ = analysis.screen_profiles(
        read_numbered_lines(spark, args.input),
        args.output,
        args.kind,
        _read_station_names(spark, args.exclude),
        args.neighbours,
        args.contamination,
        exact=not args.approximate,
        strict=args.strict,
    )
    outliers.outlier_counts(scores).show()


@command("rules catalogue output --centroids")
def _rules(spark: SparkSession, args: Namespace) -> None:
    """fit climates to a catalogue and explain them by a few threshold rules"""
    points = to_points(spark.read.parquet(args.catalogue))
    init_centroids = _centroids(spark, args.centroids, MONTHLY)
    _show_cluster_sizes(
        analysis.explain_climates(points, init_centroids, args.output),
        "rule",
        "rule_cluster",
        "cluster_id",
    )


@command("screen archive output")
def _screen(spark: SparkSession, args: Namespace) -> None:
    """set the impossible readings and sensor spikes of an archive aside"""
    cleaning.screen_archive(spark.read.parquet(args.archive), args.output)


@command("unify archive output")
def _unify(spark: SparkSession, args: Namespace) -> None:
    """rewrite an archive with one spelling per station"""
    cleaning.unify_names(spark.read.parquet(args.archive), args.output)


@command("sites catalogue output")
def _sites(spark: SparkSession, args: Namespace) -> None:
    """merge the stations of a catalogue whose profiles are nearly equal"""
    cleaning.merge_catalogue(spark.read.parquet(args.catalogue), args.output)


@command("load input output --time-format")
def _load(spark: SparkSession, args: Namespace) -> None:
    """add the clean CSV files that it doesn't hold yet to a readings table"""
    report = archive.IncrementalFileLoader(
        Folder(spark, args.output), args.time_format
    ).load(read_lines(spark, args.input))
    report.orderBy("accepted", "file_name").show(truncate=False)


@command("merge archive feed output")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """write the archive with a feed of additions, corrections and withdrawals applied"""
    archive.merge_feed(
        spark.read.parquet(args.archive), spark.read.parquet(args.feed), args.output
    )


@command("refresh archive feed output")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """bring the stored monthly statistics of an archive up to date with a feed"""
    store = archive.MonthlyStatisticsStore(Folder(spark, args.output))
    readings = spark.read.parquet(args.archive)
    store.build(readings)
    store.refresh(readings, spark.read.parquet(args.feed))


@command("refit archive output --centroids")
def _refit(spark: SparkSession, args: Namespace) -> None:
    """refit stored climates to an archive, from their last centroids, and update the labels"""
    store = refits.ClimateModelStore(Folder(spark, args.output))
    init_centroids = (
        None
        if store.fitted() and not args.centroids
        else _centroids(spark, args.centroids, MONTHLY)
    )
    _show_cluster_sizes(
        store.fit(
            monthly_mean_points(spark.read.parquet(args.archive)), init_centroids
        ),
        "old_cluster",
        "new_cluster",
    )


@command("stream job input output --centroids --archive --every")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """keep a table current with the files that arrive in a folder"""
    job_class, schema = STREAMS[args.job]
    job_args = []
    if job_class in (StationLabelsJob, OnlineKMeans):
        job_args = [_centroids(spark, args.centroids, MONTHLY)]
    elif job_class is RecordAlertJob:
        if not args.archive:
            raise ValueError("alerts need --archive")
        job_args = [spark.read.parquet(args.archive)]
    stream = (
        read_table_stream(spark, args.input, schema)
        if schema
        else watch_lines(spark, args.input)
    )
    job_class(Folder(spark, args.output), *job_args).start(
        stream, args.every
    ).awaitTermination()


@command("query name tables --output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """run a named query over a folder of tables"""
    result = all_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _centroids(spark: SparkSession, path: str | None, kind: str) -> Centroids:
    return (
        read_centroids(spark, path, kind, strict=True)
        if path
        else starts.default_presets(kind)
    )


def _load_model_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    paths_by_name = {PurePosixPath(path).name: path for path in paths}
    if len(paths_by_name) < len(paths):
        raise ValueError(
            "models are named after their file or folder, so those names must differ"
        )
    return read_model_lines(spark, paths_by_name)


def _read_station_names(spark: SparkSession, path: str | None) -> DataFrame | None:
    return (
        read_lines(spark, path).withColumnRenamed("line", "station") if path else None
    )


def _show_cluster_sizes(labels: DataFrame, *group_cols: str) -> None:
    labels.groupBy(*group_cols).count().withColumnRenamed("count", "stations").orderBy(
        *group_cols
    ).show(100, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="isoclime", description="Group weather stations by their climates."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser("queries", help="list the named queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return 0
    handler, _ = COMMANDS[args.command]
    try:
        handler(build_session(f"isoclime {args.command}"), args)
    except (ValueError, OSError, PySparkException) as error:
        print(f"isoclime: {error}", file=sys.stderr)
        return 1
    return 0
