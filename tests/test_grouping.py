"""Tests for the skew-handling operators, with size thresholds lowered so that small tables trigger them."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from isoclime.operators import grouping, quantiles, sieve
from isoclime.operators.components import connected_components
from isoclime.operators.grouping import (
    BatchAggregator,
    fits_broadcast,
    latest_per_key,
    skew_aware_join,
    with_running_totals,
)
from isoclime.operators.sieve import KeyFilter
from isoclime.session import create_small_dataframe
from tests import brute_force
from tests.support import assert_same_rows, get_executed_plan, spark_setting


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows, of which a third share one hot key and a few have a null key."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 100 != 1, (F.col("id") % 500).cast("string")
    )
    return spark.range(0, 3_000, numPartitions=8).select(key.alias("key"), "id")


@pytest.fixture
def table(spark):
    return create_small_dataframe(
        spark,
        [("hot", 1), ("7", 2), ("7", 3), ("absent", 4), (None, 5)],
        "key string, value long",
    )


@pytest.fixture
def nothing_fits(spark, monkeypatch):
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(grouping, "ROWS_PER_SALT", 100)
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


def test_latest_per_key_keeps_whole_rows_including_nulls(spark):
    versions = [("a", 1, 9, 1.0), ("a", 2, 1, 2.0), ("a", 2, 3, None)]
    df = create_small_dataframe(spark, versions, "k string, i int, j int, v double")
    assert_same_rows(latest_per_key(df, ["k"], ["i", "j"]), [("a", 2, 3, None)])


def test_broadcast_check_counts_bytes_rather_than_rows(spark, monkeypatch):
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", 1_000)
    assert (
        fits_broadcast(spark.range(20))
        and fits_broadcast(spark.range(0))
        and not fits_broadcast(spark.range(21))
    )
    assert not fits_broadcast(
        spark.range(1).select(F.struct(F.lit("x" * 2_000).alias("name")).alias("group"))
    )
    assert not fits_broadcast(
        spark.range(1).select(F.array_repeat(F.lit(1.0), 200).alias("features"))
    )


def test_join_with_small_table_avoids_shuffle(skewed, table):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        skew_aware_join(skewed, table, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, table, nothing_fits, how):
    assert_same_rows(
        skew_aware_join(skewed, table, ["key"], how), skewed.join(table, ["key"], how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, table, nothing_fits
):
    with spark_setting(spark, "spark.sql.adaptive.enabled", False):
        partition_counts = (
            skew_aware_join(skewed, table, ["key"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) <= 500


def test_running_totals_match_window_function(skewed):
    df = skewed.dropna()
    expected = df.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        with_running_totals(df, ["key"], ["id"], {"total": F.col("id")}), expected
    )


def test_running_totals_accumulate_tied_rows_sequentially(skewed):
    ranks_df = with_running_totals(
        skewed.select(F.lit(1).alias("same")), [], ["same"], {"rank": F.lit(1)}
    )
    assert_same_rows(ranks_df.select("rank"), zip(range(1, 3_001)))


@pytest.mark.parametrize("direct_partitions", [64, 2])
def test_batch_sums_with_and_without_shuffle(skewed, monkeypatch, direct_partitions):
    monkeypatch.setattr(grouping, "DIRECT_SUM_PARTITIONS", direct_partitions)
    sums = BatchAggregator(skewed).sum(
        lambda batch: np.array([[len(batch)], [batch["id"].to_numpy().sum()]]), (2, 1)
    )
    assert sums.tolist() == [[3_000], [sum(range(3_000))]]


def edge_case_groups() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "single": np.array([4.0]),
        "pair": np.array([1.0, 2.0]),
        "even": rng.normal(size=2_000),
        None: rng.normal(size=1_001),
        "constant": np.full(500, 0.1),
        "two values": np.repeat([-1.0, 3.0], 250),
        "rounded": rng.normal(size=900).round(1),
        "spiky": np.r_[rng.normal(size=400) * 1e-9, 1e300, -1e300],
        "adjacent": 1 + np.arange(300) * np.finfo(float).eps,
        "no-data values": np.r_[
            rng.normal(12.5, 3, 999).round(1), [-1.797e308] * 100, [1.797e308] * 2
        ],
        "all magnitudes": 2.0 ** np.arange(-1_074, 1_023, 3),
        "subnormal": np.repeat([0, 5e-324, 1e-323], 33),
    }


def quantiles_of_a_tally(rows, keys, columns, fraction):
    return quantiles.quantiles_from_counts(
        quantiles.count_values(rows, keys, columns), keys, columns, fraction
    )


@pytest.mark.parametrize("find", [quantiles.exact_quantiles, quantiles_of_a_tally])
@pytest.mark.parametrize(
    ("small_group_rows", "fraction"),
    [(10_000, 0.5), (10_000, 0.95), (50, 0.5), (50, 0.95)],
)
def test_quantiles_are_exact_for_small_and_large_groups(
    spark, monkeypatch, small_group_rows, fraction, find
):
    monkeypatch.setattr(quantiles, "SMALL_GROUP_ROWS", small_group_rows)
    groups = edge_case_groups()
    rows = [(key, value, -value) for key, values in groups.items() for value in values]
    df = create_small_dataframe(spark, rows, "key string, a double, b double")
    actual = {
        key: stats for key, *stats in find(df, ["key"], ["a", "b"], fraction).collect()
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        expected = [
            np.quantile(values, fraction),
            np.quantile(-values, fraction),
            len(values),
        ]
        assert actual[key] == pytest.approx(expected, rel=1e-13, abs=0)


def test_large_group_quantiles_do_not_require_broadcast(
    skewed, nothing_fits, monkeypatch
):
    monkeypatch.setattr(quantiles, "SMALL_GROUP_ROWS", 10)
    df = skewed.withColumn("id", F.col("id").cast("double"))
    expected = df.groupBy("key").agg(F.median("id"), F.count("*"))
    assert_same_rows(quantiles.exact_quantiles(df, ["key"], ["id"], 0.5), expected)


def test_histogram_quantiles_reject_non_finite_values(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1.0, 1), ("a", np.inf, 1)],
        "key string, value double, weight long",
    )
    with pytest.raises(PySparkException, match="finite values"):
        quantiles.histogram_quantiles(df, ["key"], 0.5)


def test_group_aggregates_match_window_function_and_spread_hot_key(
    spark, skewed, nothing_fits
):
    df = skewed.dropna()
    window = Window.partitionBy("key")
    actual = grouping.with_group_aggregates(
        df, ["key"], "id", least=(F.min, "id"), total=(F.sum, "id")
    )
    assert_same_rows(
        actual, df.select("*", F.min("id").over(window), F.sum("id").over(window))
    )
    with spark_setting(spark, "spark.sql.adaptive.enabled", False):
        assert (
            actual.select("key", F.spark_partition_id())
            .filter("key = 'hot'")
            .distinct()
            .count()
            > 3
        )


@pytest.mark.parametrize("filter_bytes", [sieve.FILTER_BYTES, 64])
def test_key_filter_is_exact_even_with_undersized_bloom_filter(
    skewed, nothing_fits, monkeypatch, filter_bytes
):
    monkeypatch.setattr(sieve, "FILTER_BYTES", filter_bytes)
    keys_df = skewed.filter("id % 10 = 1")
    assert_same_rows(
        KeyFilter(keys_df).without(skewed),
        skewed.join(keys_df, keys_df.columns, "left_anti"),
    )


def test_key_filter_has_few_false_positives_and_avoids_shuffle(spark, nothing_fits):
    candidates_df = KeyFilter(spark.range(0, 200_000, 100)).candidates(
        spark.range(200_000)
    )
    assert (
        candidates_df.filter("id % 100 = 0").count() == 2_000
        and candidates_df.count() < 2_400
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(candidates_df)


def test_connected_components_of_chain_star_and_random_edges(spark):
    chain = [(node, node + 1) for node in range(120)]
    star = [(200, leaf) for leaf in range(201, 600)]
    edges = [
        *chain,
        *star,
        *chain[::-1],
        *np.random.default_rng(0).integers(1_000, 1_300, (150, 2)).tolist(),
    ]
    actual = dict(
        connected_components(
            create_small_dataframe(
                spark, [*edges, (-1, -1), (None, 5)], "x long, y long"
            )
        ).collect()
    )
    expected = brute_force.components(
        {node for a, b in edges if a != b for node in (a, b)},
        [edge for edge in edges if len(set(edge)) > 1],
    )
    assert brute_force.components(actual, actual.items()) == expected
    assert len(set(actual.values())) == len(set(expected.values()))
