"""Tests for nearest-neighbour search and outlier scores against brute-force reference implementations."""

import re
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isoclime.functions.vectors import distance_matrix
from isoclime.operators import forest, grouping, neighbours, quantiles
from isoclime.operators.cells import (
    CellTree,
    Search,
    may_be_within_radius,
    build_bounding_boxes,
    group_indices_by_value,
    sketch_matrix,
)
from isoclime.operators.outliers import OutlierModel
from isoclime.queries import neighbours as queries
from isoclime.session import materialise
from tests import brute_force, samples
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_points_df,
    spark_setting,
    station_names,
    write_tables,
)

METRICS = ["manhattan", "euclidean"]


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Lower the size limits so a few hundred points need multiple cells, blocks per cell and query shards per block."""
    for name, value in {
        "CELL_POINTS": 50,
        "MAX_CELLS": 4,
        "BLOCK_POINTS": 60,
        "BLOCK_QUERIES": 150,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    monkeypatch.setattr(neighbours, "_QUERIES_AT_ONCE", 40)
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(grouping, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(quantiles, "SMALL_GROUP_ROWS", 50)


def vectors_with_ties(count: int = 600, seed: int = 0) -> np.ndarray:
    """Return vectors rounded to force distance ties, with a third of the rows identical and one outlier."""
    vectors = samples.climate_vectors(count, seed).round()
    vectors[::3] = samples.climate_vectors(1).round()
    vectors[1] += 500
    return vectors


def search_with_peak_memory(
    query_vectors: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[tuple, int]:
    """Run a Euclidean search within one block and return the matches and peak memory usage in bytes."""
    search = Search("euclidean", sketch_matrix(candidates, "euclidean"), count)
    tracemalloc.start()
    try:
        return (
            search.nearest(
                query_vectors, np.full(len(query_vectors), np.inf), candidates
            ),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    metric=st.sampled_from(METRICS),
    size=st.sampled_from([1, 5, 40, 900]),
    width=st.sampled_from([1, 2, 9, 24]),
    spread=st.sampled_from([1, 3, 1_000]),
    scale=st.sampled_from([2.0**-40, 1.0, 2.0**40]),
    offset=st.sampled_from([0, 2**30]),
    count=st.integers(1, 35),
)
def test_single_block_search_is_exact(
    metric, size, width, spread, scale, offset, count
):
    vectors = (
        np.random.default_rng(count).integers(0, spread, (size + 30, width)) + offset
    ) * scale
    candidates = vectors[:size]
    query_vectors = vectors[-50:]
    search = Search(metric, sketch_matrix(candidates, metric), count)
    _, neighbour_indices, distances = search.nearest(
        query_vectors, np.full(len(query_vectors), np.inf), candidates
    )
    pairwise_distances = brute_force.distances(query_vectors, candidates, metric)
    assert (
        neighbour_indices.tolist()
        == np.argsort(pairwise_distances, axis=1, kind="stable")[:, :count]
        .ravel()
        .tolist()
    )
    assert (
        distances.tolist()
        == np.sort(pairwise_distances, axis=1)[:, :count].ravel().tolist()
    )


@pytest.mark.parametrize("metric", METRICS)
def test_radius_prefilter_includes_pairs_on_the_boundary(metric):
    leaf_vectors, query_vectors = np.split(samples.climate_vectors(400), 2)
    distances = brute_force.distances(leaf_vectors, query_vectors, metric)
    mask = may_be_within_radius(
        leaf_vectors, query_vectors, distances.diagonal(), metric
    )
    assert (
        mask[distances <= distances.diagonal()].all()
        and not mask[distances > distances.diagonal() * 1.001].any()
    )


def test_peak_memory_does_not_scale_with_equidistant_candidates():
    corners = np.random.default_rng(0).choice([-1.0, 1.0], (3_200, 24))
    (_, baseline_bytes), (matches, peak_bytes) = (
        search_with_peak_memory(np.zeros((500, 24)), corners[:n], 30)
        for n in (800, 3_200)
    )
    assert matches[1].tolist() == list(range(30)) * 500
    assert peak_bytes < 1.5 * baseline_bytes


def test_block_self_search_peak_memory_is_proportional_to_result_size():
    vectors = samples.climate_vectors(16_000)
    matches, peak_bytes = search_with_peak_memory(vectors, vectors, 31)
    expected_indices = np.argsort(
        brute_force.distances(vectors[:20], vectors, "euclidean"), axis=1
    )[:, :31]
    assert matches[1].reshape(16_000, 31)[:20].tolist() == expected_indices.tolist()
    assert peak_bytes < 3 * sum(column.nbytes for column in matches)


def test_task_streams_matches_instead_of_buffering_them(spark, monkeypatch):
    peak_live_matches = spark.sparkContext.accumulator(0)
    distance_refs = []

    class InstrumentedSearch(Search):
        peak = 0

        def nearest(self, *args):
            matches = super().nearest(*args)
            distance_refs.append(weakref.ref(matches[2]))
            live_matches = sum(len(ref()) for ref in distance_refs if ref() is not None)
            peak_live_matches.add(max(live_matches - InstrumentedSearch.peak, 0))
            InstrumentedSearch.peak = max(live_matches, InstrumentedSearch.peak)
            return matches

    monkeypatch.setattr(neighbours, "Search", InstrumentedSearch)
    index = neighbours.NeighbourIndex(
        make_points_df(spark, [[0], [1]]), ["station"], "euclidean", 1
    )
    query_df = spark.range(120_000).selectExpr(
        "id AS point", "array(double(id)) AS features"
    )
    assert index.around(query_df).count() == 120_000
    assert 0 < peak_live_matches.value <= 30_000


def test_peak_memory_does_not_scale_with_candidate_blocks():
    search = Search("euclidean", np.eye(1), 1)
    boxes = build_bounding_boxes(1, {0: ([0.0], [0.0])})
    query_batch = pa.RecordBatch.from_pylist(
        [{"features": [0.0], "radius": 1.0, "block": 0}] * 20_000
    )
    peak_bytes = {}
    for num_blocks in (128, 512):
        tracemalloc.start()
        try:
            batches = neighbours._route_to_candidate_blocks(
                search, query_batch, boxes, np.array([0, num_blocks])
            )
            assert sum(
                len(batch["visits"].flatten()) for batch in batches
            ) == 20_000 * (num_blocks - 1)
            peak_bytes[num_blocks] = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
    assert peak_bytes[512] < 1.5 * peak_bytes[128]


def test_cells_split_when_most_points_share_the_maximum_value():
    sketches = np.column_stack(
        [np.repeat([0.0, 100.0], [100, 300]), np.linspace(0, 1, 400)]
    )
    assert np.bincount(CellTree.split(sketches, 4).locate(sketches)).tolist() == [
        50,
        50,
        150,
        150,
    ]


@pytest.mark.parametrize("metric", METRICS)
def test_search_prunes_most_cells(metric):
    vectors = samples.climate_vectors(8_000)
    search = Search(metric, sketch_matrix(vectors, metric), 10)
    sketches = vectors @ search.sketch
    tree = CellTree.split(sketches, 64)
    cells = group_indices_by_value(tree.locate(sketches))
    assert {len(indices) for indices in cells.values()} == {125}
    boxes = build_bounding_boxes(
        64,
        {
            cell: (sketches[indices].min(0), sketches[indices].max(0))
            for cell, indices in cells.items()
        },
    )
    radii = np.full(200, np.inf)
    search.nearest(vectors[:200], radii, vectors)
    assert (
        sum(
            len(indices)
            for _, indices in search.cells_in_reach(boxes, vectors[:200], radii)
        )
        < 200 * 64 / 6
    )


@pytest.mark.parametrize("metric", METRICS)
def test_similar_stations_with_ties_duplicates_and_split_blocks(
    spark, tiny_blocks, metric
):
    vectors = vectors_with_ties()
    names = station_names(600)
    neighbour_indices, distances = brute_force.neighbours(vectors, 10, metric)
    expected = [
        (names[i], rank + 1, names[j], distances[i, rank])
        for (i, rank), j in np.ndenumerate(neighbour_indices)
    ]
    assert_same_rows(
        neighbours.find_similar_stations(
            make_points_df(spark, vectors).repartition(5), 10, metric
        ),
        expected,
    )


def test_query_shards_can_share_a_task_and_span_arrow_batches(
    spark, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_TASKS", 2)
    vectors = vectors_with_ties()
    with spark_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 37):
        scores_pdf = (
            OutlierModel(make_points_df(spark, vectors))
            .scores()
            .orderBy("station")
            .toPandas()
        )
    assert np.allclose(
        scores_pdf.lof, brute_force.local_outlier_factors(vectors), rtol=1e-9
    )


def test_finds_analogue_for_station_in_empty_cell(spark, monkeypatch):
    for name, value in {"CELL_POINTS": 1, "MAX_TASKS": 1}.items():
        monkeypatch.setattr(neighbours, name, value)
    catalogue_df = make_points_df(spark, [[0], [0], [10], [10]], "abcd")
    matched_df = neighbours.find_analogues(
        make_points_df(spark, [[-1], [1], [8], [13]], "wxyz"), catalogue_df
    )
    assert_same_rows(
        matched_df, [("w", "a", 1.0), ("x", "a", 1.0), ("y", "c", 2.0), ("z", "c", 3.0)]
    )


def test_finds_all_neighbours_when_blocks_have_fewer_than_k_points(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_POINTS", 3)
    vectors = samples.climate_vectors(24)
    neighbours_df = neighbours.find_similar_stations(
        make_points_df(spark, vectors)
    ).orderBy("station", "rank")
    assert np.allclose(
        neighbours_df.toPandas().distance,
        brute_force.neighbours(vectors, 10, "manhattan")[1].ravel(),
    )


def test_search_skips_excess_duplicates_and_avoids_cross_joins(spark, monkeypatch):
    plans = []

    def record_and_materialise(df):
        plans.append(get_executed_plan(df))
        return materialise(df)

    monkeypatch.setattr(neighbours, "materialise", record_and_materialise)
    index = neighbours.NeighbourIndex(
        make_points_df(spark, vectors_with_ties()), ["station"], "manhattan", 10
    )
    edges_df = index.within()
    assert edges_df.count() == (400 + 11) * 10
    plan = "".join(plans) + get_executed_plan(index.for_all_points(edges_df))
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert "row_number(), 11, Partial" in plan


def test_self_search_shuffles_each_point_to_its_block_once(spark, monkeypatch):
    points_df = make_points_df(spark, samples.climate_vectors(600))
    original_repartition = type(points_df).repartitionById
    shuffled_row_counts = []

    def count_and_repartition(df, *args):
        shuffled_row_counts.append(df.count())
        return original_repartition(df, *args)

    monkeypatch.setattr(type(points_df), "repartitionById", count_and_repartition)
    neighbours.NeighbourIndex(points_df, ["station"], "manhattan", 10).within()
    assert shuffled_row_counts[0] == 600


def test_only_points_with_excess_duplicates_are_ranked(spark):
    vectors = [[0.0]] * 3 + [[-0.0]] * 2 + [[1.0]] * 3 + [[2.0]]
    limited_df = neighbours._limit_duplicate_points(
        neighbours.assign_point_ids(make_points_df(spark, vectors).coalesce(1)), 3
    )
    assert_same_rows(
        limited_df.drop("features"),
        [(0, 1), (1, 2), (2, 3), (5, None), (6, None), (7, None), (8, None)],
    )


def test_edges_are_shuffled_by_point_only_once(spark, monkeypatch):
    plans = []

    def record_and_materialise(df):
        plans.append(get_executed_plan(df))
        return materialise(df)

    monkeypatch.setattr(neighbours, "materialise", record_and_materialise)
    with spark_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plans.append(
            get_executed_plan(
                neighbours.find_similar_stations(
                    make_points_df(spark, samples.climate_vectors(50))
                )
            )
        )
    # Expect one shuffle for the edges and one for the station names.
    assert len(re.findall(r"Exchange hashpartitioning\(point#", "".join(plans))) == 2


@pytest.mark.parametrize("broadcast_bytes", [grouping.BROADCAST_BYTES, 0])
def test_similar_stations_with_edge_case_names_and_duplicate_counts_around_the_limit(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", broadcast_bytes)
    vectors = np.repeat(
        samples.climate_vectors(7).round(), [1, 1, 2, 3, 4, 5, 30], axis=0
    )
    names = [None, "", "A", "A", *station_names(len(vectors) - 4)]
    neighbour_indices, distances = brute_force.neighbours(vectors, 3, "manhattan")
    expected = [
        (names[i], rank + 1, names[j], distances[i, rank])
        for (i, rank), j in np.ndenumerate(neighbour_indices)
    ]
    assert_same_rows(
        neighbours.find_similar_stations(make_points_df(spark, vectors, names), 3),
        expected,
    )


def test_empty_catalogue_has_no_similar_stations(spark):
    assert neighbours.find_similar_stations(make_points_df(spark, [])).isEmpty()


def test_analogue_ties_within_tolerance_are_broken_by_name(spark):
    catalogue_df = make_points_df(
        spark, [(1, 0), (-1 - 5e-10, 0), (0, 1 + 5e-9), (9, 9)], ["c", "b", "a", "same"]
    )
    matched_df = neighbours.find_analogues(
        make_points_df(spark, [(0, 0), (9, 9)], ["origin", "same"]), catalogue_df
    )
    assert_same_rows(matched_df, [("origin", "b", 1.0), ("same", "same", 0.0)])


def test_search_prunes_near_ties_but_keeps_the_lowest_index():
    rng = np.random.default_rng(0)
    near_duplicates = 50 + rng.normal(size=(3_000, 24)) * 5e-11
    query_vectors = 50 + rng.normal(size=(20, 24))
    search = Search(
        "manhattan", sketch_matrix(near_duplicates, "manhattan"), 1, tolerance=1e-9
    )
    query_indices, neighbour_indices, _ = search.nearest(
        query_vectors, np.full(20, np.inf), near_duplicates
    )
    distances = distance_matrix(query_vectors, near_duplicates, "manhattan")
    tie_mask = distances <= distances.min(axis=1, keepdims=True) + 1e-9
    assert len(neighbour_indices) < tie_mask.sum() / 10
    assert [
        neighbour_indices[query_indices == i].min() for i in range(20)
    ] == tie_mask.argmax(axis=1).tolist()


def test_multiple_stations_can_share_one_analogue(spark, tiny_blocks):
    catalogue = vectors_with_ties()
    query_vectors = vectors_with_ties(seed=1)
    names = station_names(600)
    neighbour_indices, distances = brute_force.neighbours(
        catalogue, 1, "manhattan", query_vectors
    )
    expected = zip(
        names, (names[i] for i in neighbour_indices.ravel()), distances.ravel().tolist()
    )
    assert_same_rows(
        neighbours.find_analogues(
            make_points_df(spark, query_vectors), make_points_df(spark, catalogue)
        ),
        expected,
    )


def test_outlier_factors_match_worked_example(spark):
    model = OutlierModel(
        make_points_df(spark, [[0], [1], [3], [10]], "abcd"),
        neighbours=2,
        contamination=0.25,
    )
    assert_same_rows(
        model.scores(),
        [("a", 11 / 12, 1), ("b", 1.2, 1), ("c", 11 / 12, 1), ("d", 44 / 15, -1)],
    )


def test_outlier_factors_with_ties_duplicates_and_split_blocks(spark, tiny_blocks):
    vectors = vectors_with_ties()
    new_vectors = vectors_with_ties(300, seed=1)
    model = OutlierModel(make_points_df(spark, vectors))
    expected_lof = brute_force.local_outlier_factors(vectors)
    assert model.threshold == pytest.approx(np.quantile(expected_lof, 0.95))
    assert np.allclose(
        model.scores().orderBy("station").toPandas().lof, expected_lof, rtol=1e-9
    )
    scores_pdf = (
        model.score_new(make_points_df(spark, new_vectors))
        .orderBy("station")
        .toPandas()
    )
    assert np.allclose(
        scores_pdf.lof,
        brute_force.local_outlier_factors(vectors, queries=new_vectors),
        rtol=1e-9,
    )


@pytest.mark.parametrize("size", [2, 12, 30, 31])
def test_small_model_scores_new_points_with_training_neighbour_count(spark, size):
    vectors = samples.climate_vectors(size)
    new_vectors = samples.climate_vectors(40, seed=1)
    scores_df = (
        OutlierModel(make_points_df(spark, vectors))
        .score_new(make_points_df(spark, new_vectors))
        .orderBy("station")
    )
    assert np.allclose(
        scores_df.toPandas().lof,
        brute_force.local_outlier_factors(vectors, queries=new_vectors),
        rtol=1e-9,
    )


def test_single_point_has_no_neighbours_and_no_score(spark):
    single_point_df = make_points_df(spark, [(1, 2)])
    model = OutlierModel(single_point_df)
    assert model.scores().isEmpty() and model.score_new(single_point_df).isEmpty()
    assert all(
        neighbours.find_similar_stations(single_point_df, exact=exact).isEmpty()
        for exact in (True, False)
    )


@pytest.fixture(scope="module", params=[50, 500, 5_000])
def wide_network(request, tmp_path_factory) -> tuple[np.ndarray, str]:
    """Generate profiles where a tenth are duplicates of one profile and a third are near-duplicates of another."""
    size = request.param
    vectors = samples.climate_vectors(size, noise=2)
    vectors[: size // 10] = vectors[size // 2]
    vectors[-size // 3 :] = np.random.default_rng(0).normal(
        vectors[-1], 0.001, vectors[-size // 3 :].shape
    )
    # The last profile and the last line are intentionally malformed.
    profiles = [*samples.profile_rows(vectors), ("Broken", [1.0], None)]
    raw_lines = [
        *map(samples.profile_line, station_names(size), vectors),
        "Broken\t1;2",
    ]
    line_rows = [(line_id, "monthly", line) for line_id, line in enumerate(raw_lines)]
    return vectors, write_tables(
        tmp_path_factory.mktemp("network"),
        station_profiles=profiles,
        profile_lines=line_rows,
    )


def test_approximate_neighbours_have_exact_distances_and_high_recall(
    spark, wide_network
):
    vectors, tables = wide_network
    neighbours_pdf = (
        queries.similar_stations_approx(spark, tables)
        .orderBy("station", "rank")
        .toPandas()
    )
    station_indices, neighbour_indices = (
        neighbours_pdf[column].str[1:].astype(int)
        for column in ("station", "neighbour")
    )
    assert neighbours_pdf["rank"].tolist() == list(range(1, 11)) * len(vectors)
    assert (
        station_indices != neighbour_indices
    ).all() and not neighbours_pdf.duplicated(["station", "neighbour"]).any()
    assert neighbours_pdf.equals(
        neighbours_pdf.sort_values(["station", "distance", "neighbour"])
    )
    assert np.allclose(
        neighbours_pdf.distance,
        np.abs(vectors[station_indices] - vectors[neighbour_indices]).sum(axis=1),
    )
    kth_distances = brute_force.neighbours(vectors, 10, "manhattan")[1][:, -1]
    assert (
        neighbours_pdf.distance <= kth_distances[station_indices] + 1e-9
    ).mean() >= 0.9


def test_shared_neighbour_refinement_gives_high_recall_with_few_trees_and_bounded_groups(
    spark, monkeypatch
):
    for name, value in {
        "TREES": 2,
        "GROUP_POINTS": 96,
        "CELL_POINTS": 300,
        "MAX_CELLS": 4,
    }.items():
        monkeypatch.setattr(forest, name, value)
    near_duplicates = np.random.default_rng(0).normal(50, 0.001, (2_000, 24))
    neighbours_pdf = (
        neighbours.find_similar_stations(
            make_points_df(spark, near_duplicates), exact=False
        )
        .orderBy("station", "rank")
        .toPandas()
    )
    kth_distances = brute_force.neighbours(near_duplicates, 10, "manhattan")[1][:, -1:]
    assert (
        0.9
        <= (
            neighbours_pdf.distance.to_numpy().reshape(-1, 10) <= kth_distances + 1e-9
        ).mean()
        < 1
    )


def test_approximate_outlier_factors_are_close_to_exact_with_high_recall(
    spark, wide_network
):
    vectors, tables = wide_network
    scores_pdf = (
        queries.lof_outliers_approx(spark, tables).orderBy("line_id").toPandas()
    )
    exact_lof = brute_force.local_outlier_factors(vectors)
    assert (np.abs(scores_pdf.lof / exact_lof - 1) <= 0.05).mean() >= 0.95
    assert (
        (scores_pdf.anomaly == -1)
        == (scores_pdf.lof > np.quantile(scores_pdf.lof, 0.95) + 1e-9)
    ).all()
    assert (
        scores_pdf.anomaly[exact_lof > np.quantile(exact_lof, 0.95) + 1e-9] == -1
    ).mean() >= 0.8
