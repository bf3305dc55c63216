"""Tests that streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from isoclime import schemas
from isoclime.operators.centroids import Centroids
from isoclime.queries import streams, streams_sql
from isoclime.queries.inputs import catalogue_points, presets
from isoclime.session import create_small_dataframe
from isoclime.sources.lines import watch_lines
from isoclime.sources.tables import TABLES, load_table, read_table_stream
from isoclime.streaming.feed import LatestReadingsJob, MonthlyWindowJob, RecordAlertJob
from isoclime.streaming.kmeans import OnlineKMeans
from isoclime.streaming.readings import (
    LineIngestJob,
    MonthlyStatisticsJob,
    StationLabelsJob,
    StationMeansJob,
)
from tests import brute_force, samples
from tests.support import assert_same_rows, fail_once, run_sql, corrupt_parquet_files


class StreamInputFolder:
    """A streaming file source directory that tests append rows to."""

    def __init__(self, spark, path: Path, schema):
        path.mkdir()
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.stream = read_table_stream(spark, self.path, schema)

    def deliver(self, rows) -> None:
        create_small_dataframe(self.spark, rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)


def crash_before_checkpoint_commit(job, stream_df, monkeypatch) -> None:
    """Fail a job after it writes a batch but before Spark commits that batch to the checkpoint."""
    original_store = job.store

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(job, "store", store_then_fail)
        job.catch_up(stream_df)


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        pytest.param(
            MonthlyStatisticsJob,
            "observations",
            streams_sql.STREAM_MONTHLY_STATS,
            id="statistics",
        ),
        pytest.param(
            StationMeansJob,
            "observations",
            streams_sql.STREAM_STATION_MEANS,
            id="means",
        ),
        pytest.param(
            StationLabelsJob,
            "observations",
            streams_sql.STREAM_ASSIGN_STATIONS,
            id="labels",
        ),
        pytest.param(
            LatestReadingsJob,
            "observation_feed",
            streams_sql.STREAM_FEED_UPSERT,
            id="readings",
        ),
        pytest.param(
            MonthlyWindowJob,
            "observation_feed",
            streams_sql.STREAM_MONTH_WINDOWS,
            id="windows",
        ),
        pytest.param(
            RecordAlertJob,
            "observation_feed",
            streams_sql.STREAM_RECORD_ALERTS,
            id="alerts",
        ),
    ],
)
def test_batch_replay_is_idempotent(
    spark, odd_tables, tmp_path, folder, monkeypatch, job_type, table, sql
):
    args = {
        StationLabelsJob: [presets(spark, odd_tables)],
        RecordAlertJob: [load_table(spark, odd_tables, "observations")],
    }
    rows = samples.edge_case_tables()[table]
    source = StreamInputFolder(spark, tmp_path / "inbox", TABLES[table])
    source.deliver(rows[1::2])
    crash_before_checkpoint_commit(
        job_type(folder, *args.get(job_type, [])), source.stream, monkeypatch
    )
    source.deliver(rows[::2])
    restarted_job = job_type(folder, *args.get(job_type, []))
    restarted_job.catch_up(source.stream)
    assert_same_rows(restarted_job.result(), run_sql(sql, odd_tables))


def test_ingestion_recovers_from_failure_between_table_writes(
    spark, tmp_path, folder, monkeypatch
):
    # The lines are synthetic; "cut" represents a malformed line.
    input_dir = tmp_path / "inbox"
    line = "A,2020-01-01 00:00,1,2\n"
    input_dir.mkdir()
    (input_dir / "first.csv").write_text(f"{line}cut\n{line}A,,M\n")
    job = LineIngestJob(folder)
    stream_df = watch_lines(spark, str(input_dir))
    fail_once(monkeypatch, job.quarantine, "append")
    with pytest.raises(StreamingQueryException):
        job.catch_up(stream_df)
    (input_dir / "second.csv").write_text(line)
    job.catch_up(stream_df)
    assert_same_rows(job.result(), [("A", datetime(2020, 1, 1), 1.0, 2.0)] * 3)
    assert_same_rows(
        job.quarantine.read(), [(f"file:{input_dir}/first.csv", "cut", "short")]
    )


def test_month_windows_close_at_midnight_on_the_eighth_and_read_only_affected_partitions(
    spark, tmp_path, folder
):
    january = datetime(2022, 1, 31, 23, 59)
    february = datetime(2022, 2, 1)
    cutoff = datetime(2022, 2, 8)
    on_time = (1, cutoff - timedelta(microseconds=1), "A", january, 1.0, 10.0, False)
    job = MonthlyWindowJob(folder)
    source = StreamInputFolder(spark, tmp_path / "inbox", schemas.MESSAGE)
    source.deliver(
        [
            on_time,
            on_time,
            (2, cutoff, "A", january, 99.0, 99.0, False),
            (3, cutoff, "B", january, 1.0, 1.0, False),
        ]
    )
    source.deliver(
        [
            (4, cutoff, "A", february, 5.0, 50.0, False),
            (5, february, "A", january, None, None, True),
        ]
    )
    job.catch_up(source.stream)
    jan_1 = date(2022, 1, 1)
    expected = [
        ("A", jan_1, 1, 1, 1.0, 10.0),
        ("B", jan_1, 0, 1, None, None),
        ("A", february.date(), 1, 0, 5.0, 50.0),
    ]
    assert_same_rows(job.result(), expected)

    assert corrupt_parquet_files(folder, "part=202202") == 2
    source.deliver([on_time, (6, february, "A", january, 4.0, 20.0, False)])
    job.catch_up(source.stream)
    assert_same_rows(
        job.table.changes.read_batches([1]).select(*job.table.schema.names),
        [("A", jan_1, 2, 1, 2.5, 15.0)],
    )
    assert not (folder / "checkpoint/state").exists()


def test_alerts_require_record_high_or_low_and_read_only_affected_partitions(
    spark, tmp_path, folder
):
    historical_readings = [
        ("A", datetime(year, month, 1), value, 50.0)
        for year, value in ((2019, 0.0), (2020, 10.0))
        for month in (1, 2)
    ]
    job = RecordAlertJob(
        folder, create_small_dataframe(spark, historical_readings, schemas.READING)
    )
    source = StreamInputFolder(spark, tmp_path / "inbox", schemas.MESSAGE)
    january, february, march = (datetime(2022, month, 9) for month in (1, 2, 3))
    two_alert_row = (1, march, "A", january, 10.5, 49.0, False)
    source.deliver(
        [
            two_alert_row,
            (2, march, "A", january, 10.0, 50.0, False),
            (3, march, "A", march, 99.0, 0.0, False),
        ]
    )
    source.deliver(
        [
            (4, march, "A", february, -1.0, 50.0, False),
            (5, march, "A", january, None, None, True),
        ]
    )
    job.catch_up(source.stream)
    assert (
        corrupt_parquet_files(folder, "part=2")
        == corrupt_parquet_files(folder, "part=202202")
        == 1
    )
    source.deliver([two_alert_row, (6, march, "A", january, 0.0, 51.0, False)])
    job.catch_up(source.stream)
    assert_same_rows(
        job.result().drop("station", "ts"),
        [
            (1, "temperature", "high", 10.5, 10.0),
            (1, "humidity", "low", 49.0, 50.0),
            (4, "temperature", "low", -1.0, 0.0),
            (6, "humidity", "high", 51.0, 50.0),
        ],
    )


def test_station_label_is_emitted_after_twelve_months_and_then_updated(
    spark, tmp_path, folder
):
    source = StreamInputFolder(spark, tmp_path / "inbox", schemas.READING)
    job = StationLabelsJob(folder, Centroids.of([[0.0] * 24, [10.0] * 24]))
    query = job.start(source.stream, every="0 seconds")
    try:
        for months, value, expected in [
            (range(1, 12), 0.0, []),
            ([12], 0.0, [("A", 12, 0, 0.0)]),
            (range(1, 13), 18.0, [("A", 24, 1, 24.0)]),
        ]:
            source.deliver(
                [("A", datetime(2020, month, 1), value, value) for month in months]
            )
            query.processAllAvailable()
            assert_same_rows(job.result(), expected)
    finally:
        query.stop()


def test_online_centroids_are_running_means_and_saved_per_batch(
    spark, tmp_path, folder, monkeypatch
):
    initial = np.vstack([samples.climate_vectors(4, noise=0), np.full(24, 999.0)])
    job = OnlineKMeans(folder, Centroids.of(initial))
    source = StreamInputFolder(spark, tmp_path / "inbox", schemas.PROFILE)
    expected = initial.copy()
    clusters = [[] for _ in initial]
    for batch in np.split(samples.climate_vectors(90, noise=3), 3):
        for vector, label in zip(batch, brute_force.assign(batch, expected)[0]):
            clusters[label].append(vector)
        expected = np.array(
            [
                np.mean(vectors, axis=0) if vectors else seed
                for vectors, seed in zip(clusters, initial)
            ]
        )
        source.deliver([*samples.profile_rows(batch), ("Broken", None, [1.0])])
        crash_before_checkpoint_commit(job, source.stream, monkeypatch)
        job.catch_up(source.stream)
        centroids, cluster_sizes = job.model()
        assert np.allclose(
            centroids.vectors, expected
        ) and cluster_sizes.tolist() == list(map(len, clusters))
    assert job.models.batches() == [0, 1, 2]


def test_stream_kmeans_processes_each_complete_profile_exactly_once(spark, odd_tables):
    model = streams.stream_kmeans(spark, odd_tables).toPandas()
    points = np.array(
        [row.features for row in catalogue_points(spark, odd_tables).collect()]
    )
    assert model.members.sum() == 12 * len(points)
    weighted_sums = (
        model[["temperature", "humidity"]]
        .mul(model.members, axis=0)
        .groupby(model.month)
        .sum()
    )
    assert np.allclose(weighted_sums.to_numpy().T.ravel(), points.sum(axis=0))
