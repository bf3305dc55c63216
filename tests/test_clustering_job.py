"""End-to-end tests of the clustering job, from CSV files to the members report, on synthetic valid and malformed lines."""

from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from isoclime.errors import InvalidInputError, TooFewPointsError
from isoclime.operators import quantiles
from isoclime.operators.centroids import Centroids
from isoclime.operators.starts import default_presets
from isoclime.plans import clustering, stages
from isoclime.plans.clustering import cluster_stations, resume
from isoclime.queries import files, jobs, neighbours
from isoclime.queries.inputs_sql import (
    RAW_LINES,
    annual_points,
    monthly_points,
    build_statement,
)
from isoclime.session import create_small_dataframe
from isoclime.sources.folders import Folder
from isoclime.sources.lines import read_lines, unpack_lines
from tests import brute_force, samples
from tests.support import (
    as_tuples,
    assert_same_rows,
    make_lines_df,
    run_sql,
    station_names,
    read_text_lines,
)

READINGS = samples.readings(station_names(16), years=(2020, 2021))
CLEAN_LINES = list(map(samples.raw_line, READINGS))
INCOMPLETE_STATION_LINE = "Gappy,2020-03-01 00:00,1,2"


def write_files(folder: Path, lines: list[str]) -> str:
    folder.mkdir(exist_ok=True)
    for index in range(3):
        (folder / f"{index}.csv").write_text(
            "".join(f"{line}\n" for line in lines[index::3])
        )
    return str(folder)


def read_text_stages(output: str) -> dict[str, list[str]]:
    """Read each stage's text output, keyed by relative path, skipping folders whose names start with an underscore."""
    folders = {
        file.parent.relative_to(output) for file in Path(output).rglob("part-*.txt")
    }
    return {
        str(path): read_text_lines(Path(output) / path)
        for path in folders
        if not path.name.startswith("_")
    }


def get_modification_times(output: str) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in Path(output).rglob("*")}


@pytest.fixture(scope="module")
def raw(tmp_path_factory) -> str:
    lines = [
        *CLEAN_LINES,
        INCOMPLETE_STATION_LINE,
        "S00000,2020-01-01 00:00,M,0",
        *samples.MALFORMED_LINES,
        *[""] * 6,
    ]
    return write_files(tmp_path_factory.mktemp("raw"), lines)


@pytest.fixture(scope="module")
def finished(spark, raw, tmp_path_factory) -> tuple[str, list]:
    output = str(tmp_path_factory.mktemp("finished"))
    return output, sorted(cluster_stations(spark, raw, output).collect())


def test_every_stage_is_written(spark, finished):
    output, labels = finished
    monthly_measures = defaultdict(list)
    for station, ts, *measures in READINGS:
        monthly_measures[station, ts.month].append(measures)
    means = np.array(
        [np.mean(monthly_measures[key], axis=0) for key in sorted(monthly_measures)]
    )
    vectors = means.reshape(16, 12, 2).transpose(0, 2, 1).reshape(16, 24)
    fit = brute_force.kmeans(vectors, default_presets("monthly").vectors)
    assert [row.cluster_id for row in labels] == fit.labels.tolist()
    assert {(row.rounds, row.converged) for row in labels} == {(fit.rounds, True)}

    stage_lines = read_text_stages(output)
    history_paths = {f"history/round={index + 1}" for index in range(fit.rounds)}
    assert set(stage_lines) == {
        "statistics",
        "profiles",
        "centroids",
        "members",
        *history_paths,
    }
    assert (
        stage_lines["statistics"][0] == "Gappy,3\t1.0,2.0"
        and len(stage_lines["statistics"]) == 16 * 12 + 1
    )
    assert [line.split("\t")[0] for line in stage_lines["profiles"]] == [
        "Gappy",
        *station_names(16),
    ]
    assert stage_lines["centroids"] == stage_lines[f"history/round={fit.rounds - 1}"]
    names = np.array(station_names(16))
    assert stage_lines["members"] == [
        f"{label}\t{','.join(names[fit.labels == label])}"
        for label in np.unique(fit.labels)
    ]

    assert_same_rows(
        spark.read.parquet(f"{output}/incomplete"), [("Gappy", [1, 2, *range(4, 13)])]
    )
    quarantine_df = (
        spark.read.parquet(f"{output}/quarantine")
        .groupBy("line", "reason")
        .sum("copies")
    )
    assert_same_rows(
        quarantine_df,
        [
            (line, reason, 1 if line else 7)
            for line, reason in samples.MALFORMED_LINES.items()
        ],
    )


@pytest.mark.parametrize("already_converged", [False, True])
def test_paused_job_resumes_without_rereading_raw_input(
    spark, raw, finished, folder, monkeypatch, already_converged
):
    output, labels = finished
    pause_round = labels[0].rounds if already_converged else 1
    assert (
        cluster_stations(spark, raw, folder.path, pause_after_round=pause_round) is None
    )
    assert (
        len((folder / "history").names()) == pause_round
        and not (folder / "members").exists()
    )
    monkeypatch.delattr(clustering, "read_lines")
    assert_same_rows(resume(spark, folder.path), labels)
    assert read_text_stages(folder.path) == read_text_stages(output)


def test_job_interrupted_at_every_stage_matches_uninterrupted_run(
    spark, raw, finished, folder, monkeypatch
):
    output, labels = finished
    original_ensure = Folder.ensure
    failed_paths = set()

    def fail_once_per_stage(stage, write):
        if stage.path not in failed_paths:
            failed_paths.add(stage.path)
            stage.write_file("part-99999.txt", "half a li")
            raise InterruptedError
        return original_ensure(stage, write)

    monkeypatch.setattr(Folder, "ensure", fail_once_per_stage)
    result = None
    while result is None:
        try:
            result = cluster_stations(spark, raw, folder.path)
        except InterruptedError:
            continue
    assert len(failed_paths) == 7 + labels[0].rounds
    assert_same_rows(result, labels)
    assert read_text_stages(folder.path) == read_text_stages(output)


def test_rerunning_finished_job_does_not_modify_output(spark, raw, finished):
    output, labels = finished
    original_mtimes = get_modification_times(output)
    assert_same_rows(cluster_stations(spark, raw, output), labels)
    assert get_modification_times(output) == original_mtimes


def test_max_rounds_includes_iterations_before_pause(spark, raw, folder):
    cluster_stations(
        spark, raw, folder.path, kind="annual", max_rounds=1, pause_after_round=1
    )
    assert {
        (row.rounds, row.converged) for row in resume(spark, folder.path).collect()
    } == {(1, False)}
    assert read_text_lines(folder / "centroids") == [
        "0\t0.0,0.0",
        "1\t10.0,10.0",
        "2\t20.0,20.0",
        "3\t30.0,30.0",
    ]


def test_incompatible_output_folder_is_rejected(spark, raw, finished):
    with pytest.raises(FileExistsError, match="other settings"):
        cluster_stations(spark, raw, finished[0], "median")
    with pytest.raises(FileExistsError, match="neither empty"):
        cluster_stations(spark, raw, raw)
    with pytest.raises(FileNotFoundError):
        resume(spark, raw)


@pytest.mark.parametrize(
    "options",
    [
        {"statistic": "avg"},
        {"start": "best"},
        {"presets": Centroids.of([(1, 2)])},
        {"clusters": 6},
        {"max_rounds": 0},
        {"start": "random", "presets": default_presets("monthly")},
    ],
)
def test_invalid_settings_are_rejected_before_writing(spark, raw, folder, options):
    with pytest.raises(ValueError):
        cluster_stations(spark, raw, folder.path, **options)
    assert not folder.exists()


def test_missing_input_path_does_not_create_output_folder(spark, tmp_path, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        cluster_stations(spark, str(tmp_path / "absent"), folder.path)
    assert not folder.exists()


@pytest.mark.parametrize(
    ("extra_line", "complaint"),
    [("cut", "malformed lines"), (INCOMPLETE_STATION_LINE, "lack a month")],
)
def test_strict_job_fails_on_first_run_and_on_resume(
    spark, tmp_path, folder, extra_line, complaint
):
    raw = write_files(tmp_path / "raw", [*CLEAN_LINES, extra_line])
    with pytest.raises(InvalidInputError, match=complaint):
        cluster_stations(spark, raw, folder.path, strict=True)
    with pytest.raises(InvalidInputError, match=complaint):
        resume(spark, folder.path)


@pytest.mark.parametrize(
    "query",
    [
        files.write_period_stats,
        files.write_profiles,
        files.write_annual_profiles,
        files.write_members,
        jobs.cluster_from_period_stats,
        neighbours.lof_outliers,
    ],
)
def test_queries_reject_invalid_input_in_strict_mode(spark, odd_tables, query):
    with pytest.raises(InvalidInputError):
        query(spark, odd_tables, strict=True)


def test_random_initialisation_requires_enough_stations(spark, tmp_path, folder):
    with pytest.raises(TooFewPointsError):
        cluster_stations(
            spark,
            write_files(tmp_path / "raw", [INCOMPLETE_STATION_LINE]),
            folder.path,
            start="random",
            kind="annual",
        )


def test_quarantine_records_source_file_names_of_unpacked_lines(spark, folder):
    names = ["north/01 *?.csv", "Zoë~%2F+=観.lines7", "", "007"]
    rows = [
        (name, line)
        for name in [*names, "é" * 300]
        for line in ("cut", "cut", "\N{BYTE ORDER MARK}cut")
    ]
    unpack_lines(
        create_small_dataframe(spark, rows, "file_name string, line string"),
        folder.path,
    )
    malformed_df = stages.RawLineSummary(
        read_lines(spark, folder.path), ["monthly"]
    ).malformed()
    counts = [("cut", 2), ("\N{BYTE ORDER MARK}cut", 1)]
    assert_same_rows(
        malformed_df,
        [
            (name, line, "short", copies)
            for name in [*names, "é" * 36]
            for line, copies in counts
        ],
    )


def test_medians_and_quarantine_when_groups_are_too_large_to_sort(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SMALL_GROUP_ROWS", 3)
    lines = (
        [f"Busy,2020-03-01 00:00,{value},{value**2}" for value in range(10)]
        + [INCOMPLETE_STATION_LINE]
        + ["cut"] * 5
    )
    summary = stages.RawLineSummary(make_lines_df(spark, lines), ["monthly"], "median")
    assert_same_rows(
        summary.statistics("monthly"), [("Busy", 3, 4.5, 20.5), ("Gappy", 3, 1.0, 2.0)]
    )
    assert_same_rows(summary.malformed(), [("test.csv", "cut", "short", 5)])


@pytest.mark.parametrize(
    ("query", "points_sql"),
    [
        (jobs.cluster_monthly_random, monthly_points),
        (jobs.cluster_annual, annual_points),
    ],
)
def test_randomly_initialised_job_matches_brute_force_from_same_centroids(
    spark, odd_tables, query, points_sql
):
    sql = build_statement(
        RAW_LINES,
        points_sql("points", "valid"),
        "SELECT station, features FROM points ORDER BY station",
    )
    names, vectors = zip(*as_tuples(run_sql(sql, odd_tables)))
    result = query(spark, odd_tables).orderBy("station").toPandas()
    assert result.station.tolist() == list(names)
    assert result.start_id.dropna().tolist() == [0, 1, 2, 3]
    fit = brute_force.kmeans(vectors, np.array(vectors)[result.start_id.notna()])
    assert (result.cluster_id == fit.labels).all() and np.allclose(
        result.distance, fit.distances
    )
    assert set(zip(result.rounds, result.converged)) == {(fit.rounds, fit.converged)}
