"""End-to-end tests that chain CLI commands into typical user workflows, using synthetic readings."""

import pytest

from isoclime.cli import main
from isoclime.queries.registry import all_queries
from tests import samples
from tests.support import station_names, read_text_lines


def run(*args) -> None:
    assert main(list(map(str, args))) == 0


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    """Create a working directory with raw files, the main job's output and standalone runs of the first two stages."""
    work = tmp_path_factory.mktemp("commands")
    (work / "raw").mkdir()
    (work / "raw/all.csv").write_text(
        "\n".join(map(samples.raw_line, samples.readings(station_names(12), [2020])))
    )
    run(
        "cluster",
        work / "raw",
        work / "whole",
        "max",
        "random",
        "--clusters",
        3,
        "--pause-after-round",
        1,
    )
    run("resume", work / "whole")
    run("statistics", work / "raw", work / "first", "max")
    run("profiles", work / "first/monthly", work / "second", "--strict")
    return work


def test_individual_stages_match_full_job(work):
    run(
        "members",
        work / "second/profiles",
        work / "last",
        "--centroids",
        work / "whole/centroids",
    )
    assert read_text_lines(work / "second/profiles") == read_text_lines(
        work / "whole/profiles"
    )
    assert read_text_lines(work / "last/members") == read_text_lines(
        work / "whole/members"
    )


def test_saved_centroids_can_be_advanced_and_refitted(work):
    first_round_path = work / "whole/history/round=1"
    run(
        "advance",
        work / "second/profiles",
        work / "advanced",
        "--models",
        first_round_path,
    )
    assert len(read_text_lines(work / "advanced/centroids/model-round%3D1")) == 3
    run(
        "recluster",
        work / "first/monthly",
        work / "again",
        "--models",
        first_round_path,
    )
    assert read_text_lines(work / "again/model-round%3D1/members") == read_text_lines(
        work / "whole/members"
    )


def test_analyse_and_outliers_commands(spark, work):
    (work / "skip.txt").write_text("S00000\n")
    run(
        "analyse",
        work / "second/profiles",
        work / "analysis",
        "--exclude",
        work / "skip.txt",
        "--clusters",
        2,
    )
    assert len(read_text_lines(work / "analysis/centroids")) == 2
    assert spark.read.parquet(str(work / "analysis/labels")).count() == 11
    run(
        "outliers",
        work / "second/profiles",
        work / "screen",
        "--neighbours",
        3,
        "--contamination",
        0.25,
    )
    assert (
        spark.read.parquet(str(work / "screen/scores")).filter("anomaly = -1").count()
        == 3
    )


def test_batch_and_streaming_ingestion_produce_same_readings(spark, work):
    run("load", work / "raw", work / "loaded")
    run("stream", "ingest", work / "raw", work / "streamed")
    loaded_df, streamed_df = (
        spark.read.parquet(str(work / name))
        for name in ("loaded/readings", "streamed/readings")
    )
    assert sorted(loaded_df.drop("file_name").collect()) == sorted(
        streamed_df.collect()
    )


def test_table_commands_write_non_empty_output(spark, odd_tables, tmp_path):
    inputs = (
        f"{odd_tables}/observations.parquet",
        f"{odd_tables}/observation_feed.parquet",
    )
    run("merge", *inputs, tmp_path / "merge")
    run("refresh", *inputs, tmp_path / "statistics")
    run(
        "stream",
        "alerts",
        inputs[1].replace(".parquet", "*"),
        tmp_path / "live",
        "--archive",
        inputs[0],
    )
    run("query", "station_means", odd_tables, "--output", tmp_path / "means")
    for table in ("merge/merged", "statistics/changes", "live/alerts", "means"):
        assert not spark.read.parquet(str(tmp_path / table)).isEmpty()


def test_refit_on_same_archive_leaves_labels_unchanged(spark, odd_tables, tmp_path):
    for _ in range(2):
        run("refit", f"{odd_tables}/observations.parquet", tmp_path)
    assert {
        row.batch
        for row in spark.read.parquet(str(tmp_path / "labels/changes")).collect()
    } == {0}


def test_queries_command_lists_all_queries(capsys):
    run("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )


def test_failure_returns_exit_code_1_and_prints_error(work, capsys):
    assert main(["resume", str(work / "raw")]) == 1
    assert "not the output folder of a clustering job" in capsys.readouterr().err
