"""Tests for partitioning and skew handling in duplicate reading detection, using synthetic rows."""

import re
from datetime import datetime, timedelta
from math import inf, nan

import pytest

from isoclime.operators import grouping, readings
from isoclime.queries.readings import repeated_readings
from isoclime.queries.readings_sql import REPEATED_READINGS
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_sql,
    station_names,
    write_tables,
)

START = datetime(2019, 12, 31, 23, 59)
SAME_TIMESTAMP_READINGS = [("S00000", START, float(i % 3), 50.0) for i in range(300)]
EDGE_CASE_ROWS = [
    (None, START, 1.0, 2.0),
    ("S00001", None, 1.0, 2.0),
    ("S00001", START, None, 2.0),
    ("S00001", START, nan, 2.0),
    ("S00001", START, 1.0, inf),
    ("S00001", START, 1.0, 2.0),
    ("s00001", START, 1.0, 2.0),
    ("", START, 0.0, 2.0),
    ("", START, -0.0, 2.0),
]


@pytest.fixture(autouse=True)
def exact_sizes(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_COUNTED", 1)


def weekly_readings(num_stations: int) -> list[tuple]:
    """Return 100 weekly readings per station, so that most calendar months occur in two years."""
    measurements = [
        (START + timedelta(weeks=week), week / 7, 100 - week / 3) for week in range(100)
    ]
    return [
        (name, *measurement)
        for name in station_names(num_stations)
        for measurement in measurements
    ]


@pytest.mark.parametrize("stations", [10, 30])
def test_shuffle_precedes_aggregation_and_partition_count_scales_with_input(
    spark, tmp_path, monkeypatch, stations
):
    monkeypatch.setattr(readings, "GROUPED_PER_TASK", 100)
    plan = get_executed_plan(
        repeated_readings(
            spark, write_tables(tmp_path, observations=weekly_readings(stations))
        )
    )
    first_stage = plan.rpartition("Exchange ")[2]
    assert re.match(
        rf"hashpartitioning\(station#\d+, calendar_month#\d+, {stations}\)", first_stage
    )
    assert "Aggregate" not in first_stage and plan.count("Exchange ") == 2


def test_skewed_timestamp_duplicates_are_partially_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch
):
    original_combine = readings._combine_copies
    row_counts_by_keys = {}

    def count_and_combine(df, keys):
        row_counts_by_keys[tuple(keys)] = df.count()
        return original_combine(df, keys)

    monkeypatch.setattr(readings, "GROUPED_PER_TASK", 100)
    monkeypatch.setattr(readings, "_combine_copies", count_and_combine)
    plan = get_executed_plan(
        repeated_readings(
            spark,
            write_tables(
                tmp_path, observations=weekly_readings(10) + SAME_TIMESTAMP_READINGS
            ),
        )
    )
    assert row_counts_by_keys == {("station", "calendar_month"): 999, ("station",): 301}
    assert re.search(
        r"Exchange hashpartitioning\(station#\d+, ts#.*\n.*partial_count", plan
    )


@pytest.mark.parametrize("per_task", [readings.GROUPED_PER_TASK, 500, 200, 100])
def test_duplicates_and_edge_cases_match_sql_regardless_of_partitioning(
    spark, tmp_path, monkeypatch, per_task
):
    monkeypatch.setattr(readings, "GROUPED_PER_TASK", per_task)
    rows = weekly_readings(10)
    tables = write_tables(
        tmp_path,
        observations=rows + rows[::7] + SAME_TIMESTAMP_READINGS + EDGE_CASE_ROWS * 2,
    )
    assert_same_rows(
        repeated_readings(spark, tables), run_sql(REPEATED_READINGS, tables)
    )


def test_empty_input_has_no_duplicates(spark, tmp_path):
    assert repeated_readings(spark, write_tables(tmp_path)).isEmpty()
