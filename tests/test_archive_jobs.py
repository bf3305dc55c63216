"""Idempotency and failure recovery tests for the load, merge and refresh jobs, using synthetic data."""

from datetime import datetime

import pytest

from isoclime.operators import grouping
from isoclime.operators.centroids import Centroids
from isoclime.plans.archive import (
    IncrementalFileLoader,
    MonthlyStatisticsStore,
    merge_feed,
)
from isoclime.plans.refits import ClimateModelStore, cluster_saved_statistics
from isoclime.queries import updates_sql
from isoclime.session import create_small_dataframe
from isoclime.sources.folders import Folder
from isoclime.sources.tables import load_table
from tests import samples
from tests.support import (
    assert_same_rows,
    fail_once,
    make_points_df,
    run_sql,
    read_text_lines,
)

GOOD = "A,2020-01-01 00:00,1,2"
MISSING = "A,2020-01-01 00:00,M,2"
BROKEN = "A,2020-01-01"


@pytest.fixture
def archive(spark, odd_tables):
    return load_table(spark, odd_tables, "observations")


@pytest.fixture
def feed(spark, odd_tables):
    return load_table(spark, odd_tables, "observation_feed")


def delivery(spark, **files):
    rows = [(name, line) for name, lines in files.items() for line in lines]
    return create_small_dataframe(spark, rows, "file_name string, line string")


def test_files_are_loaded_atomically_and_exactly_once(spark, folder):
    report = IncrementalFileLoader(folder).load(
        delivery(spark, a=[GOOD, GOOD, MISSING], b=[GOOD, BROKEN], c=[MISSING])
    )
    assert_same_rows(
        report,
        [
            ("a", 3, 2, 1, 0, True, 2),
            ("b", 2, 1, 0, 1, False, 0),
            ("c", 1, 0, 1, 0, True, 0),
        ],
    )
    retry_report = IncrementalFileLoader(folder).load(
        delivery(spark, a=[GOOD, GOOD, MISSING], b=[GOOD])
    )
    assert_same_rows(retry_report.select("file_name", "loaded"), [("a", 2), ("b", 1)])
    assert_same_rows(
        IncrementalFileLoader(folder).table.read(),
        [("A", datetime(2020, 1, 1), 1.0, 2.0, name) for name in "aab"],
    )


def test_load_is_retried_after_partial_write(spark, folder):
    (folder / "readings/batch=0").write_file("part-0.parquet", "cut off")
    assert (
        IncrementalFileLoader(folder).load(delivery(spark, a=[GOOD])).first().loaded
        == 1
    )


def test_load_interrupted_after_append_does_not_duplicate_rows(
    spark, folder, monkeypatch
):
    loader = IncrementalFileLoader(folder)
    original_append = loader.table.append

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError

    monkeypatch.setattr(loader.table, "append", append_then_fail)
    with pytest.raises(InterruptedError):
        loader.load(delivery(spark, a=[GOOD]))
    assert (
        IncrementalFileLoader(folder).load(delivery(spark, a=[GOOD])).first().loaded
        == loader.table.read().count()
        == 1
    )


def test_interrupted_merge_leaves_no_table_and_can_be_retried(
    archive, feed, odd_tables, folder, monkeypatch
):
    fail_once(monkeypatch, Folder, "move_to")
    with pytest.raises(InterruptedError):
        merge_feed(archive, feed, folder.path)
    assert not (folder / "merged").exists()
    assert_same_rows(
        merge_feed(archive, feed, folder.path),
        run_sql(updates_sql.MERGE_OBSERVATION_FEED, odd_tables),
    )


def test_merge_reuses_output_folder_only_for_same_inputs(
    archive, feed, odd_tables, folder, monkeypatch
):
    merged_df = merge_feed(archive, feed, folder.path)
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", 0)
    assert_same_rows(merge_feed(archive, feed, folder.path), merged_df)
    with pytest.raises(FileExistsError, match="another archive or feed"):
        merge_feed(archive, feed.replace(-70.0, 9.0), folder.path)


def test_merge_feed_is_idempotent(archive, feed, folder):
    merged_df = merge_feed(archive, feed, (folder / "once").path)
    assert_same_rows(merge_feed(merged_df, feed, (folder / "twice").path), merged_df)


@pytest.mark.parametrize("broadcast_bytes", [grouping.BROADCAST_BYTES, 0])
def test_refresh_writes_only_affected_months_and_is_idempotent(
    archive, feed, odd_tables, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", broadcast_bytes)
    store = MonthlyStatisticsStore(folder)
    for _ in range(2):
        store.build(archive)
        store.refresh(archive, feed)
        assert_same_rows(
            store.table.read(), run_sql(updates_sql.REFRESH_MONTHLY_STATS, odd_tables)
        )
    changes_df = (
        store.table.changes.read_batches([1])
        .filter("station != 'Backlog'")
        .select("station", "month", "deleted")
    )
    assert_same_rows(
        changes_df,
        [
            ("M", 1, False),
            ("M", 6, False),
            ("Edges", 3, False),
            ("Newcomer", 6, True),
            ("One Year", 5, True),
        ],
    )


def test_refit_updates_stored_labels_after_interruption(spark, folder, monkeypatch):
    warm, dry = samples.climate_vectors(2, noise=0)
    store = ClimateModelStore(folder)
    with pytest.raises(FileNotFoundError):
        store.centroids()
    store.fit(
        make_points_df(spark, [warm, warm, dry], ["stays", "moves", "leaves"]),
        Centroids.of({3: warm, 8: dry}),
    )

    updated_points_df = make_points_df(
        spark, [warm + 1, dry, dry], ["stays", "moves", "joins"]
    )
    fail_once(monkeypatch, store.labels, "upsert")
    with pytest.raises(InterruptedError):
        store.fit(updated_points_df)
    assert (store.centroids().vectors == [warm, dry]).all()
    assert_same_rows(
        store.fit(updated_points_df).drop("distance"),
        [
            ("stays", 3, 3, False),
            ("moves", 3, 8, True),
            ("leaves", 8, None, True),
            ("joins", None, 8, True),
        ],
    )
    assert_same_rows(
        ClimateModelStore(folder).labels.read(),
        [("stays", 3), ("moves", 8), ("joins", 8)],
    )
    assert (store.centroids().vectors == [warm + 1, dry]).all()


def test_each_saved_model_gets_its_own_reports(spark, odd_tables, folder):
    input_dfs = load_table(spark, odd_tables, "period_lines"), load_table(
        spark, odd_tables, "centroid_lines"
    )
    station_count = (
        cluster_saved_statistics(*input_dfs, folder.path)
        .filter("model = 'twins'")
        .count()
    )
    assert folder.names() == [
        "incomplete",
        "model-a%2Fb%20c%25",
        "model-twins",
        "quarantine",
    ]
    assert len(read_text_lines(folder / "model-twins/centroids")) == 3
    assert (
        sum(
            line.count(",") + 1
            for line in read_text_lines(folder / "model-twins/members")
        )
        == station_count
    )
    assert spark.read.parquet((folder / "incomplete").path).first().station == "Lone"
