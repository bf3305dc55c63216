"""Tests for reading raw CSV lines. All lines, including malformed ones, are synthetic."""

import math
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from isoclime.functions.values import DAY_FIRST, parse_number, parse_time
from isoclime.sources.lines import (
    accepted,
    read_lines,
    read_numbered_lines,
    rejected_lines,
    write_lines,
)
from isoclime.sources.observations import parse_observation_lines, read_observations
from tests.samples import MALFORMED_LINES
from tests.support import assert_same_rows, make_lines_df, spark_setting

NOON = datetime(2020, 2, 1, 12, 30)


def test_valid_lines_preserve_station_name(spark):
    stations = ["M", " padded ", '"quoted', "Zoë", "#hash"]
    parsed_df = parse_observation_lines(
        make_lines_df(
            spark, [f"{name},2020-02-01 12:30,-3.5,70,M,x" for name in stations]
        )
    )
    readings_df = accepted(parsed_df, strict=True).select(
        "station", "ts", "temperature", "humidity", "missing"
    )
    assert_same_rows(
        readings_df, [(name, NOON, -3.5, 70.0, False) for name in stations]
    )


def test_lines_with_missing_marker_are_accepted_despite_invalid_fields(spark):
    lines = [
        "A,2020-02-01 12:30,M,70",
        "A,not a time,M,70",
        "A,2020-02-01 12:30,warm,M",
        ",,M",
    ]
    readings_df = accepted(
        parse_observation_lines(make_lines_df(spark, lines)), strict=True
    )
    assert_same_rows(
        readings_df.select("station", "ts", "temperature", "humidity"),
        [
            ("A", NOON, None, 70.0),
            ("A", None, None, 70.0),
            ("A", NOON, None, None),
            ("", None, None, None),
        ],
    )


def test_numeric_missing_marker_is_parsed_as_null(spark):
    parsed_df = parse_observation_lines(
        make_lines_df(spark, ["A,2020-02-01 12:30,-999,70"]), missing_marker="-999"
    )
    assert_same_rows(
        parsed_df.select("temperature", "humidity", "missing"), [(None, 70.0, True)]
    )


def test_malformed_lines_report_first_matching_rejection_reason(spark):
    parsed_df = parse_observation_lines(make_lines_df(spark, MALFORMED_LINES))
    assert_same_rows(
        rejected_lines(parsed_df).select("line", "reason"), MALFORMED_LINES.items()
    )
    assert accepted(parsed_df).isEmpty()


def test_strict_mode_raises_on_malformed_line(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "A,2020-02-01 12:30,1,2\r\nA,2020-02-30 12:30,1,2\n"
    )
    assert_same_rows(read_observations(spark, str(tmp_path)), [("A", NOON, 1.0, 2.0)])
    with pytest.raises(
        PySparkException, match=r"malformed line \(time\): A,2020-02-30"
    ):
        read_observations(spark, str(tmp_path), strict=True).count()


def test_parses_day_first_timestamps(spark):
    expected_times = {
        "3/4/2020 7:05": datetime(2020, 4, 3, 7, 5),
        "14/03/2021 02:30": datetime(2021, 3, 14, 2, 30),
        **dict.fromkeys(
            [
                "31/4/2020 7:05",
                "3/4/2020 24:00",
                "3/4/20 7:05",
                "3/4/2020 7:5",
                "3/4/0000 7:05",
            ]
        ),
        "2020-04-03 07:05": None,
    }
    assert_same_rows(
        make_lines_df(spark, expected_times).select(
            "line", parse_time(F.col("line"), DAY_FIRST)
        ),
        expected_times.items(),
    )


def test_unknown_time_format_is_rejected(spark):
    with pytest.raises(ValueError, match="time_format"):
        parse_time(F.col("line"), "MM/dd/yy")


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("0123456789+-.eE xd\t٣", max_size=6), min_size=150, max_size=200)
)
def test_parse_number_accepts_only_finite_plain_decimals(spark, texts):
    def parse_expected(text):
        try:
            value = float(text)
        except ValueError:
            return None
        return (
            value
            if re.fullmatch(r"[0-9+\-.eE ]*", text) and math.isfinite(value)
            else None
        )

    parsed_df = make_lines_df(spark, texts).select(
        "line_id", parse_number(F.col("line"))
    )
    assert_same_rows(parsed_df, enumerate(map(parse_expected, texts)))


def test_lines_are_numbered_in_source_order_across_files_and_splits(spark, tmp_path):
    files = {
        "a": [f"a{i}" if i % 7 else "" for i in range(300)],
        "b": ["b"],
        "c": ["c" * 50] * 100,
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with spark_setting(spark, "spark.sql.files.maxPartitionBytes", 500):
        numbered_df = read_numbered_lines(spark, str(tmp_path)).select(
            "line_id", "line"
        )
    # Restoring the setting changes the input splits, as happens when a cluster gains or loses executors.
    assert_same_rows(
        numbered_df, enumerate(line for lines in files.values() for line in lines)
    )


def test_round_trip_preserves_byte_order_mark_in_data(spark, folder):
    lines = [f"\N{BYTE ORDER MARK}{i}" for i in range(5)]
    write_lines(make_lines_df(spark, lines).repartition(1), F.col("line"), folder.path)
    assert_same_rows(read_lines(spark, folder.path).select("line"), zip(lines))
