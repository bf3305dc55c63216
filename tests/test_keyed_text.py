"""Tests for the tab-separated key-value text formats. All lines, including malformed ones, are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from isoclime import schemas
from isoclime.operators import reports
from isoclime.operators.centroids import Centroids
from isoclime.operators.reports import cluster_members
from isoclime.session import create_small_dataframe
from isoclime.sources import keyed_text
from isoclime.sources.lines import accepted
from isoclime.sources.models import model_folder, read_centroids, write_centroids
from tests.samples import EDGE_CASE_NAMES, profile_line
from tests.support import (
    as_tuples,
    assert_same_rows,
    make_lines_df,
    spark_setting,
    station_names,
    read_text_lines,
)

NAMES = st.text(
    st.characters(exclude_characters=",\t\r\n", codec="utf-8"), min_size=1, max_size=8
)
MONTHLY_VALUES = st.lists(
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
    min_size=12,
    max_size=12,
)


def test_period_lines_are_validated(spark):
    expected_reasons = {
        "Alpha,1\t4.0,71.0": None,
        "Alpha,0012\t 4 ,7e1": None,
        "Alpha,0\t4,71": "period",
        "Alpha,13\t4,71": "period",
        "Alpha,1\tNaN,71": "number",
        "Alpha,1\t4,": "number",
        **dict.fromkeys(
            [
                "",
                "Alpha,1 4,71",
                ",1\t4,71",
                "Alpha,+1\t4,71",
                "Alpha,1\t4,71,9",
                "A,B,1\t4,71",
            ],
            "shape",
        ),
    }
    parsed_df = keyed_text.parse_period_lines(
        make_lines_df(spark, expected_reasons, "monthly")
    )
    assert_same_rows(parsed_df.select("line", "reason"), expected_reasons.items())


def test_profile_lines_are_validated(spark):
    values = list(range(24))
    expected_reasons = {
        profile_line("Full", values): None,
        profile_line("Gap", [None, *values[1:]]): "incomplete",
        profile_line("Empty", [None] * 24): "incomplete",
        profile_line("Short", values[:22]): "slots",
        profile_line("Long", [*values, 1, 2]): "slots",
        profile_line("Text", values).replace("5.0", "NULL"): "number",
        profile_line("Huge", values).replace("5.0", "5e999"): "number",
        profile_line("Lost Tab", values).replace("\t", " "): "shape",
    }
    parsed_df = keyed_text.parse_profile_lines(
        make_lines_df(spark, expected_reasons, "monthly"), require_complete=True
    )
    assert_same_rows(parsed_df.select("line", "reason"), expected_reasons.items())
    with pytest.raises(PySparkException, match="malformed line"):
        accepted(parsed_df, strict=True).count()


def test_period_stats_are_sorted_by_station_and_numeric_period(spark, folder):
    rows = [("b", 2, 1e-4, 2.0), ("b", 10, 0.1 + 0.2, -0.0), ("Z", 3, 1.0, 1e21)]
    keyed_text.write_period_stats(
        create_small_dataframe(spark, rows, schemas.PERIOD_STATISTIC), folder.path
    )
    assert read_text_lines(folder) == [
        "Z,3\t1.0,1.0E21",
        "b,2\t1.0E-4,2.0",
        "b,10\t0.30000000000000004,-0.0",
    ]
    assert sorted(
        as_tuples(keyed_text.read_period_stats(spark, folder.path, strict=True))
    ) == sorted(rows)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        NAMES, st.tuples(MONTHLY_VALUES, MONTHLY_VALUES), min_size=1, max_size=6
    )
)
def test_profiles_round_trip(spark, tmp_path_factory, profiles):
    path = str(tmp_path_factory.mktemp("profiles") / "text")
    rows = [(name, *monthly_values) for name, monthly_values in profiles.items()]
    keyed_text.write_profiles(
        create_small_dataframe(spark, rows, schemas.PROFILE), path
    )
    assert sorted(
        as_tuples(keyed_text.read_profiles(spark, path, strict=True))
    ) == sorted(rows)


def test_null_profile_values_keep_their_position(spark, folder):
    rows = [(name, [1.5, None, 3.0], [None, 5.0, 6.0]) for name in EDGE_CASE_NAMES]
    keyed_text.write_profiles(
        create_small_dataframe(spark, rows, schemas.PROFILE), folder.path
    )
    assert read_text_lines(folder) == [
        f"{name}\t1.5;null;3.0,null;5.0;6.0"
        for name in sorted(EDGE_CASE_NAMES, key=str.encode)
    ]


def test_station_name_containing_delimiter_is_rejected(spark, folder):
    with pytest.raises(PySparkException, match="cannot be written"):
        keyed_text.write_profiles(
            create_small_dataframe(spark, [("A,B", [1.0], [2.0])], schemas.PROFILE),
            folder.path,
        )


def test_writers_do_not_overwrite_existing_folder(spark, tmp_path):
    (tmp_path / "precious").write_text("keep me")
    with pytest.raises(PySparkException, match="already exists"):
        keyed_text.write_profiles(
            create_small_dataframe(spark, [], schemas.PROFILE), str(tmp_path)
        )
    with pytest.raises(FileExistsError):
        write_centroids(spark, Centroids.of([[1, 2]]), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["precious"]


def test_centroids_round_trip_without_precision_loss(spark, folder):
    vectors = np.random.default_rng(0).normal(size=(3, 24)) * np.logspace(-20, 20, 24)
    write_centroids(spark, Centroids.of(dict(zip((2, 10, 400), vectors))), folder.path)
    assert [line.split("\t")[0] for line in read_text_lines(folder)] == [
        "2",
        "10",
        "400",
    ]
    loaded = read_centroids(spark, folder.path, strict=True)
    assert loaded.ids == (2, 10, 400) and (loaded.vectors == vectors).all()


def test_read_centroids_keeps_last_valid_line_per_id(spark, tmp_path):
    (tmp_path / "a").write_text("1\t1,1\n0\t5,5\n0\t6,6\n")
    (tmp_path / "b").write_text("01\t2,2\n1\tnull,3\n")
    assert read_centroids(spark, str(tmp_path), "annual").as_dict() == {
        0: [6, 6],
        1: [2, 2],
    }
    with pytest.raises(PySparkException, match="incomplete"):
        read_centroids(spark, str(tmp_path), "annual", strict=True)
    with pytest.raises(ValueError, match="no valid monthly centroid"):
        read_centroids(spark, str(tmp_path), "monthly")


def test_model_name_is_escaped_to_prevent_path_traversal(folder):
    assert (
        model_folder(folder, "../../x*").path == f"{folder.path}/model-..%2F..%2Fx%2A"
    )


def test_members_are_listed_in_byte_order_with_duplicates(spark, folder):
    labels_df = create_small_dataframe(
        spark,
        [(10, "A"), *((2, name) for name in EDGE_CASE_NAMES * 2)],
        "cluster_id long, station string",
    )
    keyed_text.write_members(cluster_members(labels_df), folder.path)
    names = ",".join(sorted(EDGE_CASE_NAMES * 2, key=str.encode))
    assert read_text_lines(folder) == [f"2\t{names}", "10\tA"]
    assert_same_rows(
        keyed_text.read_members(spark, folder.path),
        [(2, 2 * len(EDGE_CASE_NAMES), names), (10, 1, "A")],
    )


def test_cluster_spanning_range_partitions_is_written_as_one_line(
    spark, folder, monkeypatch
):
    names = sorted(station_names(3_000) + ["S00007"] * 1_500)
    labels_df = create_small_dataframe(
        spark,
        [(1, "A"), *((0, name) for name in reversed(names))],
        "cluster_id long, station string",
    )
    with spark_setting(spark, "spark.sql.shuffle.partitions", 50):
        keyed_text.write_members(cluster_members(labels_df), folder.path)
    assert read_text_lines(folder) == ["0\t" + ",".join(names), "1\tA"]
    monkeypatch.setattr(reports, "MAX_LIST_BYTES", 1_000)
    with pytest.raises(PySparkException, match="don't fit in one row"):
        cluster_members(labels_df).collect()


def test_long_member_list_is_split_across_lines_when_list_bytes_is_set(spark, folder):
    names = sorted(station_names(200) + ["S00007"] * 100)
    labels_df = create_small_dataframe(
        spark,
        [(1, "A"), *((0, name) for name in reversed(names))],
        "cluster_id long, station string",
    )
    keyed_text.write_members(cluster_members(labels_df, list_bytes=100), folder.path)
    *split_lines, last_line = read_text_lines(folder)
    assert last_line == "1\tA" and max(map(len, split_lines)) < 110
    assert ",".join(line.removeprefix("0\t") for line in split_lines) == ",".join(names)


def test_unsplit_member_lists_are_sorted_without_extra_shuffle(spark, capsys):
    labels_df = spark.range(100).selectExpr(
        "id % 7 AS cluster_id", "string(id) AS station"
    )
    sorted_df = cluster_members(labels_df).orderBy("cluster_id", "part")
    sorted_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Aggregate") < plan.index("Exchange")
    assert [row.stations for row in sorted_df.collect()] == [
        sorted(map(str, range(cluster_id, 100, 7))) for cluster_id in range(7)
    ]
