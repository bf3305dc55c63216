"""Tests for statistics and profiles, using synthetic readings."""

from datetime import datetime
from math import inf, nan

import numpy as np
import pytest

from isoclime import schemas
from isoclime.operators import profiles, statistics
from isoclime.operators.readings import drop_missing
from isoclime.queries import readings as queries
from isoclime.session import create_small_dataframe
from tests.support import assert_same_rows, get_executed_plan, write_tables

READINGS = [
    ("Alpha", datetime(2020, 1, 5), 1.0, 90.0),
    ("Alpha", datetime(2020, 1, 6), 2.0, 60.0),
    ("Alpha", datetime(2020, 1, 7), 4.0, 84.0),
    ("Alpha", datetime(2021, 1, 5), 9.0, 50.0),
    ("Alpha", datetime(2021, 1, 6), None, 10.0),
    ("Alpha", datetime(2021, 1, 7), 99.0, nan),
    ("Alpha", None, 99.0, 10.0),
    ("Beta Field", datetime(2020, 2, 1, 12, 30), -3.5, 70.0),
    ("Beta Field", datetime(2020, 2, 1, 12, 30), -inf, 70.0),
    (None, datetime(2020, 2, 1), 1.0, 1.0),
]


@pytest.fixture
def usable(spark):
    return drop_missing(create_small_dataframe(spark, READINGS, schemas.READING))


@pytest.mark.parametrize(
    ("statistic", "temperature", "humidity"),
    [
        ("mean", 4.0, 71.0),
        ("median", 3.0, 72.0),
        ("min", 1.0, 50.0),
        ("max", 9.0, 90.0),
    ],
)
def test_monthly_statistics_aggregate_all_years_regardless_of_partitioning(
    usable, statistic, temperature, humidity
):
    expected = [
        ("Alpha", 1, temperature, humidity, 4),
        ("Beta Field", 2, -3.5, 70.0, 1),
    ]
    for partitions in (1, 3):
        assert_same_rows(
            statistics.period_stats(
                usable.repartition(partitions), "monthly", statistic
            ),
            expected,
        )


def test_period_stats_rejects_unknown_options(usable):
    with pytest.raises(ValueError, match="statistic must be one of"):
        statistics.period_stats(usable, "monthly", "average")
    with pytest.raises(ValueError, match="kind must be one of"):
        statistics.period_stats(usable, "weekly")


def test_annual_profiles_weight_years_equally(usable):
    annual_df = profiles.annual_profiles(statistics.period_stats(usable, "annual"))
    assert_same_rows(
        profiles.to_wide(annual_df, "annual"),
        [("Alpha", 17 / 3, 64.0), ("Beta Field", -3.5, 70.0)],
    )


def test_monthly_profiles_fill_missing_months_with_nulls(usable):
    profiles_df = profiles.monthly_profiles(statistics.period_stats(usable)).filter(
        "station = 'Beta Field'"
    )
    assert_same_rows(
        profiles_df,
        [("Beta Field", [None, -3.5] + [None] * 10, [None, 70.0] + [None] * 10)],
    )
    assert profiles.with_absent_months(profiles_df).first().absent_months == [
        1,
        *range(3, 13),
    ]
    assert profiles.to_points(profiles_df).isEmpty()


def test_to_features_concatenates_scalar_and_array_columns_in_given_order(spark):
    df = create_small_dataframe(
        spark, [("A", 1, [2.0, 3.0])], "station string, height int, rain array<float>"
    )
    assert_same_rows(
        profiles.to_features(df, ["rain", "height"]), [("A", [2.0, 3.0, 1.0])]
    )


def test_vector_points_keeps_most_common_length_and_prefers_shorter_on_tie(spark):
    vectors = [
        [1.0, 2.0, 3.0],
        [4.0, 5.0],
        [nan, 1.0, 1.0],
        [None, 1.0, 1.0],
        [],
        [],
        None,
    ]
    df = create_small_dataframe(
        spark, enumerate(vectors), "id long, vector array<float>"
    )
    assert_same_rows(profiles.vector_points(df, "vector"), [(1, [4.0, 5.0])])


def test_exclude_stations_matches_names_exactly(spark):
    df = create_small_dataframe(
        spark, [("No March",), ("Other",), (None,)], schemas.STATION
    )
    assert_same_rows(
        profiles.exclude_stations(df, ["No March", "No March", None]),
        [("Other",), (None,)],
    )
    assert profiles.exclude_stations(df, ["no march", "Other "]).count() == 3
    assert profiles.exclude_stations(df, []).count() == 3


def test_approximate_medians_stay_within_rank_error_for_all_group_sizes(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    groups = {
        f"n={size}": rng.exponential(size=(size, 2))
        for size in [*range(1, 70), 101, 499, 500, 1_001, 30_000]
    }
    groups["ties"] = rng.integers(0, 3, (5_000, 2)).astype(float)
    rows = [
        (name, datetime(2020, 5, 1), *pair)
        for name, pairs in groups.items()
        for pair in pairs
    ]
    tables = write_tables(
        tmp_path, observations=rows + [("n=1", datetime(2020, 5, 1), nan, 0.0)]
    )
    repartitioned_df = statistics.approximate_monthly_medians(
        queries.drop_missing(spark, tables).repartition(16)
    )
    for medians in (
        queries.monthly_median_approx(spark, tables).collect(),
        repartitioned_df.collect(),
    ):
        assert len(medians) == len(groups)
        for row in medians:
            values = groups[row.station]
            median = [row.temperature, row.humidity]
            assert row.readings == len(values)
            assert (
                min(*(values <= median).mean(axis=0), *(values >= median).mean(axis=0))
                >= 0.49
            )


def test_monthly_mean_uses_predicate_pushdown_and_partial_aggregation(
    spark, odd_tables
):
    plan = get_executed_plan(queries.monthly_mean(spark, odd_tables))
    assert "PushedFilters: [IsNotNull(" in plan and "partial_avg" in plan
    assert plan.count("Exchange") == 1
