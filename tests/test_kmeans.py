"""Tests for cluster assignment and k-means with preset or randomly sampled initial centroids."""

from collections import Counter
from math import nan

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from isoclime.errors import TooFewPointsError
from isoclime.operators import kmeans, starts
from isoclime.operators.centroids import (
    Centroids,
    assign_clusters,
    assign_clusters_by_model,
)
from isoclime.operators.evaluation import adjusted_rand, silhouettes
from isoclime.operators.kmeans import StopRule
from isoclime.plans.refits import best_of_restarts
from isoclime.queries import fits
from isoclime.queries.inputs import catalogue_points
from isoclime.sources.models import read_centroids
from tests import brute_force, samples
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_points_df,
    station_names,
    write_tables,
)

PAIRS = [(0, 0), (0, 2), (10, 10), (10, 12)]


def collect_labels(labelled_df) -> list[int]:
    return [row.cluster_id for row in labelled_df.orderBy("station").collect()]


@pytest.fixture(scope="module")
def catalogue(spark, odd_tables) -> dict[str, list[float]]:
    return dict(catalogue_points(spark, odd_tables).collect())


@pytest.mark.parametrize(("metric", "expected"), [("manhattan", 1), ("euclidean", 0)])
def test_assignment_depends_on_distance_metric(spark, metric, expected):
    assert collect_labels(
        assign_clusters(
            make_points_df(spark, [(0, 0)]), Centroids.of([(3, 3), (5, 0)]), metric
        )
    ) == [expected]


def test_near_ties_resolve_to_lowest_id_in_fitting_and_labelling(spark):
    points_df = make_points_df(spark, [(1, 0), (1 + 4e-10, 0), (1 + 6e-10, 0)])
    centroids = Centroids.of({9: (2, 0), 4: (0, 0)})
    assert collect_labels(assign_clusters(points_df, centroids)) == [4, 4, 9]
    assert kmeans.step(points_df, centroids).members.tolist() == [2, 1]


def test_single_centroid_has_no_runner_up(spark):
    labelled_df = assign_clusters(
        make_points_df(spark, [(1, -2)]), Centroids.of([(-1, 1e-30)]), runner_up=True
    )
    assert_same_rows(labelled_df.drop("station", "features"), [(0, 4.0, None, None)])


@pytest.mark.parametrize(("width", "clusters"), [(3, 5), (24, 14), (24, 60), (200, 3)])
@pytest.mark.parametrize("metric", ["manhattan", "euclidean"])
def test_assignment_matches_brute_force_across_model_sizes(
    spark, width, clusters, metric
):
    vectors, centroids = np.split(
        np.random.default_rng(0).normal(size=(50 + clusters, width)), [50]
    )
    labelled_df = assign_clusters(
        make_points_df(spark, vectors), Centroids.of(centroids), metric
    ).drop("features")
    expected = (
        values.tolist() for values in brute_force.assign(vectors, centroids, metric)
    )
    assert_same_rows(labelled_df, zip(station_names(50), *expected))


def test_labelling_is_a_projection_without_python_udf_or_shuffle(spark, odd_tables):
    plan = get_executed_plan(fits.kmeans_l1(spark, odd_tables))
    assert not any(
        keyword in plan
        for keyword in ("Exchange", "Python", "Arrow", "Join", "lambdafunction")
    )


@pytest.mark.parametrize("vector", [(1, 2, 3), (1, nan)])
def test_invalid_vectors_raise_in_assignment_and_fitting(spark, vector):
    points_df = make_points_df(spark, [vector])
    centroids = Centroids.of([(0, 0), (1, 1)])
    with pytest.raises(PySparkException, match="2 finite values"):
        assign_clusters(points_df, centroids).collect()
    with pytest.raises(PySparkException, match="points (have|must)"):
        kmeans.fit(points_df, centroids)


def test_empty_cluster_keeps_its_centroid(spark):
    points_df = make_points_df(spark, PAIRS)
    fit = kmeans.fit(points_df, Centroids.of([(0, 0), (10, 10), (99, 99)]))
    assert (fit.rounds, fit.converged) == (2, True)
    assert fit.centroids.as_dict() == {0: [0, 1], 1: [10, 11], 2: [99, 99]}
    assert collect_labels(fit.label(points_df)) == [0, 0, 1, 1]


def test_unconverged_fit_stops_at_max_rounds(spark):
    fit = kmeans.fit(
        make_points_df(spark, PAIRS),
        Centroids.of([(0, 0), (10, 10)]),
        stop=StopRule(max_rounds=1),
    )
    assert (fit.rounds, fit.converged) == (1, False)
    assert fit.centroids.as_dict() == {0: [0, 0], 1: [10, 10]}


def test_tolerance_is_inclusive_and_last_centroid_update_is_discarded(spark):
    points_df = make_points_df(spark, [(-6, 0), (4, 0), (6, 0)])
    fit = kmeans.fit(
        points_df, Centroids.of([(0, 0), (9, 0)]), stop=StopRule(tolerance=3)
    )
    assert (fit.rounds, fit.converged) == (1, True)
    assert collect_labels(fit.label(points_df)) == [0, 0, 1]
    assert collect_labels(assign_clusters(points_df, fit.last.after)) == [0, 1, 1]


def test_fit_many_computes_euclidean_inertia_per_model(spark):
    models = {k: Centroids.of(PAIRS[:k]) for k in (1, 2, 3, 4)}
    fitted = kmeans.fit_many(make_points_df(spark, PAIRS), models, metric="euclidean")
    assert [fit.last.inertia for fit in fitted.values()] == pytest.approx(
        [204, 4, 2, 0]
    )


def test_fit_is_unaffected_by_cache_eviction(spark):
    vectors = samples.climate_vectors(120, noise=3)
    points_df = make_points_df(spark, vectors).repartition(3)
    fit = kmeans.fit(
        points_df,
        Centroids.of(vectors[:3]),
        on_step=lambda _: spark.catalog.clearCache(),
    )
    assert np.allclose(
        fit.centroids.vectors, brute_force.kmeans(vectors, vectors[:3]).centroids
    )


def test_fit_many_fits_one_model_per_group(spark):
    vectors = samples.climate_vectors(120, noise=3)
    points_df = make_points_df(spark, vectors).withColumn(
        "half", F.when(F.col("station") < "S00050", "a").otherwise("b")
    )
    fitted = kmeans.fit_many(
        points_df, dict.fromkeys("abc", Centroids.of(vectors[:3])), by="half"
    )
    expected = [
        brute_force.kmeans(group, vectors[:3]) for group in np.split(vectors, [50])
    ]
    assert [fit.rounds for fit in fitted.values()] == [
        expected[0].rounds,
        expected[1].rounds,
        1,
    ]
    labelled_df = assign_clusters_by_model(
        points_df, "half", {name: fit.centroids for name, fit in fitted.items()}
    )
    assert collect_labels(labelled_df) == [*expected[0].labels, *expected[1].labels]


def test_medians_are_exact_with_poor_initialisation_and_extreme_values(spark):
    rng = np.random.default_rng(0)
    values_with_sentinels = np.r_[
        rng.normal(12.5, 3, 900), [-1.797e308] * 99, 1.797e308
    ]
    vectors = np.column_stack(
        [
            values_with_sentinels,
            rng.normal(size=1_000) * 1e-200,
            1 + np.arange(1_000) * np.finfo(float).eps,
        ]
    )
    fit = kmeans.fit_medians(
        make_points_df(spark, vectors),
        Centroids.of([[1e6] * 3]),
        StopRule(max_rounds=1),
    )
    assert (
        fit.last.after.vectors == np.median(vectors, axis=0)
    ).all() and fit.last.members.tolist() == [1_000]


def test_k_medians_match_brute_force(spark):
    vectors = samples.climate_vectors(90)[:, ::12]
    vectors[60:] = vectors[0]
    fit = kmeans.fit_medians(make_points_df(spark, vectors), Centroids.of(vectors[:4]))
    expected = brute_force.kmeans(vectors, vectors[:4], update=np.median)
    assert (
        fit.rounds == expected.rounds
        and (fit.centroids.vectors == expected.centroids).all()
    )


def test_centroid_sampling_depends_on_seed_but_not_partitioning(spark):
    points_df = make_points_df(spark, np.zeros((40, 2)))
    sampled_keys = starts.draw(points_df).keys
    assert len(set(sampled_keys)) == 4
    assert (
        starts.draw(points_df.orderBy(F.desc("station")).repartition(5)).keys
        == sampled_keys
    )
    assert starts.draw(points_df, seed=1).keys != sampled_keys


def test_centroid_sampling_is_approximately_uniform(spark):
    hashes_df = make_points_df(spark, np.zeros((10, 1))).select(
        *(starts.uniform_hash(seed, "station") for seed in range(200))
    )
    selection_counts = Counter(np.argsort(hashes_df.collect(), axis=0)[:4].ravel())
    assert len(selection_counts) == 10 and all(
        55 < count < 105 for count in selection_counts.values()
    )


def test_centroid_sampling_raises_on_too_few_points(spark):
    with pytest.raises(TooFewPointsError):
        starts.draw(make_points_df(spark, PAIRS[:3]))


def test_sampled_centroids_are_stations_in_byte_order(spark, odd_tables, catalogue):
    rows = fits.sample_centroids(spark, odd_tables).collect()
    sampled_stations = sorted({row.station for row in rows}, key=str.encode)
    assert len(sampled_stations) == 4
    expected = [
        (cluster_id, month + 1, name, *catalogue[name][month::12])
        for cluster_id, name in enumerate(sampled_stations)
        for month in range(12)
    ]
    assert_same_rows(rows, expected)


def test_kmeans_on_embeddings_matches_brute_force_from_same_initial_centroids(
    spark, odd_tables
):
    rows = sorted(fits.kmeans_l1_vectors(spark, odd_tables).collect())
    assert [row.vec_id - 2**62 for row in rows] == [*range(40), 45]
    assert [row.start_id for row in rows if row.start_id is not None] == [0, 1, 2, 3]
    embeddings = dict(samples.edge_case_tables()["embeddings"])
    vectors = np.array([embeddings[row.vec_id] for row in rows], dtype=np.float32)
    fit = brute_force.kmeans(
        vectors, vectors[[row.start_id is not None for row in rows]]
    )
    assignments = zip(rows, fit.labels.tolist(), fit.distances.tolist())
    assert_same_rows(
        rows,
        [
            (*row[:2], label, distance, fit.rounds, fit.converged)
            for row, label, distance in assignments
        ],
    )


def test_restarts_match_brute_force_and_lowest_cost_is_selected(
    spark, odd_tables, catalogue
):
    rows = sorted(fits.kmeans_best_of_restarts(spark, odd_tables).collect())
    runs = [rows[start : start + 4] for start in range(0, 40, 4)]
    assert len({tuple(row.start_station for row in run) for run in runs}) == 10
    costs = []
    for run in runs:
        fit = brute_force.kmeans(
            list(catalogue.values()), [catalogue[row.start_station] for row in run]
        )
        costs.append(fit.distances.sum())
        assert [row.members for row in run] == np.bincount(
            fit.labels, minlength=4
        ).tolist()
        assert all(
            (row.rounds, row.cost) == (fit.rounds, pytest.approx(costs[-1]))
            for row in run
        )
    best_run = next(
        run_number
        for run_number, cost in enumerate(costs, start=1)
        if cost <= min(costs) * (1 + 1e-9)
    )
    assert [row.run for row in rows if row.best] == [best_run] * 4


def test_best_restart_is_saved(spark, folder):
    vectors = samples.climate_vectors(40)
    best = (
        best_of_restarts(make_points_df(spark, vectors), folder.path, restarts=3)
        .filter("best")
        .first()
    )
    labels, distances = brute_force.assign(
        vectors, read_centroids(spark, (folder / "centroids").path).vectors
    )
    assert distances.sum() == pytest.approx(best.cost)
    assert (
        collect_labels(spark.read.parquet((folder / "labels").path)) == labels.tolist()
    )


@pytest.mark.parametrize(
    ("stations", "least", "most"),
    [(300, 300, 300), (4_000, 900, 1_100), (15_000, 1_380, 1_620)],
)
def test_sampled_fit_matches_brute_force_and_cost_is_close_to_full_fit(
    spark, tmp_path, stations, least, most
):
    vectors = samples.climate_vectors(stations, noise=2)
    presets = samples.climate_vectors(4, noise=0)
    profiles = [*samples.profile_rows(vectors), ("Broken", None, [nan] * 12)]
    tables = write_tables(
        tmp_path,
        station_profiles=profiles,
        preset_centroids=samples.profile_rows(presets, range(4)),
    )
    _, sample_mask, labels, distances = map(
        np.array, zip(*sorted(fits.kmeans_sampled(spark, tables).collect()))
    )
    assert least <= sample_mask.sum() <= most
    expected = brute_force.assign(
        vectors, brute_force.kmeans(vectors[sample_mask], presets).centroids
    )
    assert (labels == expected[0]).all() and np.allclose(distances, expected[1])
    assert (
        distances.sum() <= 1.05 * brute_force.kmeans(vectors, presets).distances.sum()
    )


def test_silhouette_is_zero_for_singleton_clusters_and_single_cluster_models(spark):
    points_df = make_points_df(spark, [(0, 0), (0, 2), (5, 5)])
    silhouettes_df = silhouettes(
        assign_clusters(points_df, Centroids.of([(0, 0), (5, 5)]))
    )
    assert_same_rows(
        silhouettes_df.drop("station"), [(0, 1, 0.8), (0, 1, 0.75), (1, 0, 0.0)]
    )
    assert_same_rows(
        silhouettes(assign_clusters(points_df, Centroids.of([(0, 0)]))).drop("station"),
        [(0, None, 0.0)] * 3,
    )


def test_adjusted_rand_index():
    assert adjusted_rand([(0, 1, 5), (1, 0, 10**12)]) == 1
    assert adjusted_rand([(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 1, 1)]) == -0.5
    assert adjusted_rand([(0, 0, 7)]) == adjusted_rand([]) == 1
