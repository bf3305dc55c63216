"""Tests for reading screening, name normalisation, site merging and cluster explanations, using synthetic data."""

import re
from collections import Counter
from datetime import datetime
from math import inf, nan

import numpy as np
import pytest

from isoclime import schemas
from isoclime.operators import grouping, quantiles, screening, sites
from isoclime.operators.centroids import Centroids
from isoclime.plans.analysis import explain_climates
from isoclime.plans.cleaning import merge_catalogue, screen_archive, unify_names
from isoclime.queries.cleaning_sql import SCREEN_READINGS
from isoclime.session import materialise, create_small_dataframe
from isoclime.sources.tables import load_table
from tests import brute_force, samples
from tests.support import (
    as_tuples,
    assert_same_rows,
    get_executed_plan,
    make_points_df,
    run_sql,
    station_names,
    write_tables,
)

MAY = datetime(2020, 5, 1)


def written(folder, name: str):
    return folder.spark.read.parquet((folder / name).path)


@pytest.mark.parametrize("broadcast_bytes", [grouping.BROADCAST_BYTES, 0])
def test_spikes_and_out_of_range_readings_are_quarantined(
    spark, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", broadcast_bytes)
    # Spike thresholds: 10 for Calm (no spread), 20 for Wild (deviation of 2). Few is one reading below the minimum count.
    valid_readings = {
        "Calm": [(10, 50)] * 7 + [(20, 40)],
        "Wild": [(8, 50), (12, 50)] * 5 + [(30, 50)],
        "Few": [(10, 50)] * 7 + [(60, 100), (-90, 0)],
    }
    valid_readings = [
        (name, MAY, float(t), float(h))
        for name, values in valid_readings.items()
        for t, h in values
    ]
    quarantined = [
        ("Calm", MAY, 20.01, 50.0, "spike"),
        ("Calm", datetime(1999, 5, 31), 10.0, 39.0, "spike"),
        ("Wild", MAY, -10.5, 50.0, "spike"),
        ("Few", MAY, 60.5, 50.0, "impossible"),
        ("Wet", MAY, 0.0, 137.0, "impossible"),
        ("Few", MAY, nan, 50.0, "unusable"),
        (None, None, 1.0, None, "unusable"),
    ]
    report = screen_archive(
        create_small_dataframe(
            spark, valid_readings + [row[:4] for row in quarantined], schemas.READING
        ),
        folder.path,
    )
    assert_same_rows(written(folder, "readings"), valid_readings)
    assert_same_rows(written(folder, "quarantine"), quarantined)
    assert_same_rows(
        report.drop("month"),
        [
            ("Calm", 0, 2, 8, 90 / 8, 390 / 8),
            ("Wild", 0, 1, 11, 130 / 11, 50.0),
            ("Few", 1, 0, 9, 40 / 9, 50.0),
            ("Wet", 1, 0, 0, None, None),
        ],
    )


def noisy_readings(counts) -> list[tuple]:
    """Generate `counts[i]` readings for station i, with mostly distinct values, some of them spikes or out of range."""
    names = np.repeat(station_names(len(counts)), counts).tolist()
    values = np.random.default_rng(0).standard_cauchy((len(names), 2)) * 1.5 + (10, 50)
    return [(name, MAY, *measures) for name, measures in zip(names, values.tolist())]


def test_screening_materialises_no_readings_and_shuffles_once_into_bounded_partitions(
    spark, monkeypatch
):
    materialised_dfs = []

    def record_and_materialise(df):
        materialised_dfs.append(materialise(df))
        return materialised_dfs[-1]

    monkeypatch.setattr(screening, "materialise", record_and_materialise)
    readings_df = create_small_dataframe(
        spark, noisy_readings([40] * 50), schemas.READING
    )
    screened_df = screening.screen(readings_df)
    assert sum(df.count() for df in materialised_dfs) == 0
    assert get_executed_plan(screened_df).count("Exchange hashpartitioning") == 1

    monkeypatch.setattr(screening, "READINGS_PER_TASK", 2)
    assert re.search(
        r"Exchange hashpartitioning\(.*, 1000\)",
        get_executed_plan(screening.screen(readings_df)),
    )


@pytest.mark.parametrize("small_group_rows", [quantiles.SMALL_GROUP_ROWS, 50, 5])
def test_screening_matches_sql_for_small_and_large_groups(
    spark, folder, tmp_path, monkeypatch, small_group_rows
):
    monkeypatch.setattr(quantiles, "SMALL_GROUP_ROWS", small_group_rows)
    rows = noisy_readings([3, 9, 10, 11, 40, 41, 300, 301])
    rows += [
        *rows[-20:],
        (None, MAY, 1.0, 2.0),
        ("S00007", None, 1.0, 2.0),
        ("S00007", MAY, None, 200.0),
    ]
    report = screen_archive(
        create_small_dataframe(spark, rows, schemas.READING), folder.path
    )
    assert_same_rows(
        report,
        run_sql(SCREEN_READINGS, write_tables(tmp_path / "tables", observations=rows)),
    )
    assert_same_rows(
        written(folder, "readings").union(written(folder, "quarantine").drop("reason")),
        rows,
    )


def faulty_readings() -> list[tuple]:
    """Return invalid readings with rejection reasons: enough to shift S00000's medians, plus many with a null station."""
    return [
        *[("S00000", MAY, 500.0, 50.0, "impossible")] * 45,
        *[(None, MAY, 1.0, 2.0, "unusable")] * 200,
        ("S00001", None, 1.0, 2.0, "unusable"),
        ("S00001", MAY, inf, nan, "unusable"),
        (None, None, None, None, "unusable"),
    ]


@pytest.mark.parametrize(
    "small_group_rows, scans", [(quantiles.SMALL_GROUP_ROWS, 3), (150, 3), (50, 4)]
)
def test_screening_takes_three_scans_or_four_with_large_groups(
    spark, folder, monkeypatch, small_group_rows, scans
):
    monkeypatch.setattr(quantiles, "SMALL_GROUP_ROWS", small_group_rows)
    rows = noisy_readings([40, 100]) + [row[:4] for row in faulty_readings()]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    screen_archive(
        create_small_dataframe(spark, rows, schemas.READING).mapInArrow(
            count_rows, schemas.READING
        ),
        folder.path,
    )
    assert rows_read.value == scans * len(rows)


@pytest.mark.parametrize("small_group_rows", [quantiles.SMALL_GROUP_ROWS, 150, 50])
def test_invalid_readings_keep_their_reason_and_do_not_affect_other_rows(
    spark, monkeypatch, small_group_rows
):
    baseline_rows = noisy_readings([4, 20, 50]) * 2
    invalid_rows = faulty_readings()
    baseline_result = as_tuples(
        screening.screen(create_small_dataframe(spark, baseline_rows, schemas.READING))
    )
    monkeypatch.setattr(quantiles, "SMALL_GROUP_ROWS", small_group_rows)
    combined_df = screening.screen(
        create_small_dataframe(
            spark, baseline_rows + [row[:4] for row in invalid_rows], schemas.READING
        )
    )
    assert Counter(map(repr, as_tuples(combined_df))) == Counter(
        map(repr, baseline_result + invalid_rows)
    )


@pytest.mark.parametrize("faulty", [[], faulty_readings()])
def test_screening_handles_stored_archive_with_no_valid_readings(
    spark, folder, tmp_path, faulty
):
    tables = write_tables(tmp_path / "tables", observations=[row[:4] for row in faulty])
    report = screen_archive(load_table(spark, tables, "observations"), folder.path)
    assert_same_rows(report, run_sql(SCREEN_READINGS, tables))


def test_unify_names_uses_most_frequent_spelling_and_is_idempotent(spark, folder):
    composed = "Zoë"
    decomposed = " zoe\N{COMBINING DIAERESIS} "
    names = [
        composed,
        decomposed,
        decomposed,
        "ZOË",
        "Zoe",
        "Zoë\t",
        "pier",
        "Pier",
        None,
    ]
    rows = [
        (name, datetime(2020, 1 + index // 2, 1), 1.0, 2.0)
        for index, name in enumerate(names)
    ]
    report = unify_names(
        create_small_dataframe(
            spark, [*rows, ("Zoe", MAY, None, 2.0)], schemas.READING
        ),
        folder.path,
    )
    expected_variants = [
        (composed, decomposed, 1, 4, 2),
        (decomposed, decomposed, 2, 4, 2),
        ("ZOË", decomposed, 1, 4, 2),
    ]
    expected_others = [
        ("Zoe", "Zoe", 2, 2, 1),
        ("Zoë\t", "Zoë\t", 1, 1, 1),
        ("pier", "Pier", 1, 2, 1),
        ("Pier", "Pier", 1, 2, 1),
    ]
    assert_same_rows(report, expected_variants + expected_others)
    assert written(folder, "readings").where("station IS NULL").count() == 1
    assert (
        unify_names(written(folder, "readings"), (folder / "again").path)
        .where("station != canonical")
        .isEmpty()
    )


def test_sites_match_brute_force_with_dense_clusters_chains_and_split_cells(
    spark, folder, monkeypatch
):
    for name, value in {"CELL_POINTS": 100, "BLOCK_POINTS": 40, "ANCHORS": 1}.items():
        monkeypatch.setattr(sites, name, value)
    rng = np.random.default_rng(0)
    scattered = samples.climate_vectors(200)
    dense_clusters = [
        rng.normal(scattered[0] + shift, noise, (150, 24))
        for shift, noise in ((0, 0.001), (1.5, 0.22))
    ]
    chain = scattered[1] + np.cumsum([0.5] * 30 + [0.501] + [0.5] * 9)[:, None]
    vectors = np.vstack(
        [
            scattered,
            *dense_clusters,
            chain,
            scattered[:60] + rng.uniform(-0.52, 0.52, (60, 24)),
        ]
    )
    edges = np.argwhere(
        np.abs(vectors[:, None] - vectors).max(axis=2) <= 0.5 + 1e-9
    ).tolist()
    site_ids = np.array(
        list(brute_force.components(range(len(vectors)), edges).values())
    )
    names = station_names(len(vectors))
    means = np.array([vectors[site_ids == site].mean(axis=0) for site in site_ids])

    incomplete_profile = ("Gappy", [None] * 12, None)
    report = merge_catalogue(
        create_small_dataframe(
            spark, [*samples.profile_rows(vectors), incomplete_profile], schemas.PROFILE
        ),
        folder.path,
    )
    distances = np.abs(vectors - means).sum(axis=1)
    assert_same_rows(
        report,
        zip(
            names,
            (names[site] for site in site_ids),
            np.bincount(site_ids)[site_ids].tolist(),
            distances,
        ),
    )
    merged_profiles = [
        row
        for index, row in enumerate(samples.profile_rows(means))
        if site_ids[index] == index
    ]
    assert_same_rows(
        written(folder, "catalogue"), [*merged_profiles, incomplete_profile]
    )


def count_greedy_tree_correct(
    vectors: np.ndarray, labels: np.ndarray, depth: int
) -> int:
    """Count the labels predicted correctly by a greedy decision tree that evaluates every split threshold."""
    if not depth or len(set(labels)) == 1:
        return np.bincount(labels).max()

    def score_split(left_mask: np.ndarray) -> float:
        return sum(
            np.square(np.bincount(labels[mask])).sum() / mask.sum()
            for mask in (left_mask, ~left_mask)
        )

    best_split = max(
        (
            values <= threshold
            for values in vectors.T
            for threshold in np.unique(values)[:-1]
        ),
        key=score_split,
    )
    return sum(
        count_greedy_tree_correct(vectors[mask], labels[mask], depth - 1)
        for mask in (best_split, ~best_split)
    )


@pytest.mark.parametrize("size", [1, 900])
def test_each_station_matches_only_its_own_rule_and_few_are_misclassified(
    spark, folder, size
):
    vectors = samples.climate_vectors(size, noise=4)
    initial_centroids = samples.climate_vectors(4, noise=0)
    result = explain_climates(
        make_points_df(spark, vectors), Centroids.of(initial_centroids), folder.path
    )
    result = result.orderBy("station").toPandas()
    labels = brute_force.kmeans(vectors, initial_centroids).labels
    expected = []
    assert (result.cluster_id == labels).all()
    for rule in set(result.rule):
        predicates = re.findall(r"(\w+) (<=|>) (\S+)", rule)
        matches = np.ones(size, dtype=bool)
        for feature, operator, threshold in predicates:
            matches &= (
                vectors[:, schemas.FEATURE_NAMES.index(feature)] > float(threshold)
            ) == (operator == ">")
        majority_label = np.bincount(labels[matches]).argmax()
        assert len(predicates) <= 3 and (matches == (result.rule == rule)).all()
        assert set(result.rule_cluster[matches]) == {majority_label}
        expected.append(
            (
                rule,
                majority_label,
                matches.sum(),
                matches.sum() - Counter(labels[matches])[majority_label],
            )
        )
    assert_same_rows(written(folder, "rules"), expected)
    assert (result.rule_cluster == labels).sum() >= count_greedy_tree_correct(
        vectors, labels, 3
    ) - 0.01 * size


def test_empty_tables(spark, folder):
    readings_df, profiles_df = (
        create_small_dataframe(spark, [], schema)
        for schema in (schemas.READING, schemas.PROFILE)
    )
    assert screen_archive(readings_df, (folder / "screen").path).isEmpty()
    assert unify_names(readings_df, (folder / "unify").path).isEmpty()
    assert merge_catalogue(profiles_df, (folder / "sites").path).isEmpty()
    assert explain_climates(
        make_points_df(spark, []), Centroids.of([[0.0] * 24]), (folder / "rules").path
    ).isEmpty()
