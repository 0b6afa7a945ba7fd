"""Test the random projection index against brute-force nearest-neighbour search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallywick.functions.arrays import from_numpy_rows
from tallywick.llm import neighbours
from tallywick.llm.kd_tree import (
    KdTree,
    iter_leaves_nearest_first,
    find_pairs_within_radius,
    squared_box_distances,
)
from tallywick.llm.neighbours import (
    CELL_NUMBERS,
    ProjectionIndex,
    choose_cell_size,
    chi_square_quantile,
    random_projection_matrix,
    distortion_quantile,
)
from tests.helpers import frame, get_query_plan, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(result_df, vectors, query_ids, k=10):
    """Return recall@k, and assert that every row has the correct rank and distance."""
    matches_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, distance in collect_sorted_rows(result_df):
        matches_by_query[query_id].append((distance, vec_id))
        assert rank == len(matches_by_query[query_id])
    assert sorted(matches_by_query) == sorted(query_ids)
    for query_id, matches in matches_by_query.items():
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        ids = [vec_id for _, vec_id in matches]
        assert matches == sorted(set(matches)) and len(matches) == k
        np.testing.assert_allclose(
            [distance for distance, _ in matches], distances[ids], rtol=1e-12
        )
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:k]))
    return hits / (k * len(matches_by_query))


def test_chi_square_quantile_matches_tabulated_value():
    assert chi_square_quantile(0.95, 16) == pytest.approx(26.296, rel=1e-3)


@pytest.mark.parametrize(("width", "least_share"), [(512, 0.04), (64, 0.03), (30, 0)])
def test_distortion_exceeds_quantile_at_most_at_nominal_rate(width, least_share):
    """The quantile is conservative when the projected dimension is close to the input dimension."""
    vectors = np.random.default_rng(1).normal(size=(20_000, width))
    distortions = np.square(vectors @ random_projection_matrix(width, 24, 0)).sum(
        1
    ) / np.square(vectors).sum(1)
    assert (
        least_share
        < (distortions > distortion_quantile(0.95, width, 24)).mean()
        < 0.055
    )


def test_search_prunes_most_candidates_even_on_random_vectors(monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(8_192, 64))
    original_verify = neighbours._CellIndex.verify
    candidate_counts = []
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    points = pa.record_batch(
        {"vec_id": np.arange(8_192), "vector": from_numpy_rows(vectors)}
    )
    cell = neighbours._CellIndex(
        neighbours._Layout(random_projection_matrix(64, 24, 0), None, None), points
    )
    monkeypatch.setattr(
        neighbours._CellIndex,
        "verify",
        lambda *args: candidate_counts.append(len(args[1])) or original_verify(*args),
    )
    result = cell.search(
        points[:50].append_column("bound", pa.repeat(np.inf, 50)),
        10,
        distortion_quantile(0.95, 64, 24),
    )
    exact_ids = np.argsort(-vectors[:50] @ vectors.T)[:, 1:11]
    assert (
        np.mean(
            list(map(np.isin, result["vec_id"].to_numpy().reshape(50, 10), exact_ids))
        )
        > 0.95
    )
    assert sum(candidate_counts) < 0.4 * 50 * 8_192


def search_one_cell(vectors, n_queries, n_directions, bound=np.inf):
    """Search a single cell without Spark and return the neighbour ids of the first `n_queries` vectors."""
    width = vectors.shape[1]
    points = pa.record_batch(
        {"vec_id": np.arange(len(vectors)), "vector": from_numpy_rows(vectors)}
    )
    cell = neighbours._CellIndex(
        neighbours._Layout(
            random_projection_matrix(width, n_directions, 0), None, None
        ),
        points,
    )
    queries = points[:n_queries].append_column("bound", pa.repeat(bound, n_queries))
    result = cell.search(queries, 10, distortion_quantile(0.95, width, n_directions))
    return [
        result["vec_id"].to_numpy()[result["query_id"].to_numpy() == query].tolist()
        for query in range(n_queries)
    ]


@pytest.mark.parametrize(
    ("origin", "bound"), [(0, np.inf), (1e6, np.inf), (0, 1.0), (0, 0.0)]
)
def test_full_rank_projection_finds_exact_neighbours_with_many_ties(origin, bound):
    vectors = origin + np.random.default_rng(4).integers(0, 4, (3_000, 6)).astype(float)
    expected = []
    for query in range(200):
        sq_distances = np.square(vectors - vectors[query]).sum(axis=1)
        nearest = np.argsort(sq_distances, kind="stable")[:11]
        expected.append(
            [
                point
                for point in nearest
                if point != query and sq_distances[point] <= bound
            ][:10]
        )
    assert search_one_cell(vectors, 200, 6, bound) == expected


def test_duplicate_vectors_cost_at_most_one_leaf_scan_per_query(monkeypatch):
    original_verify = neighbours._CellIndex.verify
    candidate_counts = []
    monkeypatch.setattr(
        neighbours._CellIndex,
        "verify",
        lambda *args: candidate_counts.append(len(args[1])) or original_verify(*args),
    )
    actual = search_one_cell(
        np.tile(np.random.default_rng(5).normal(size=32), (8_192, 1)), 20, 24
    )
    assert actual == [
        [point for point in range(11) if point != query][:10] for query in range(20)
    ]
    assert sum(candidate_counts) <= 20 * neighbours._LEAF_POINTS


def test_each_query_visits_every_leaf_once_nearest_first():
    leaf_distances = np.random.default_rng(6).random((30, 50))
    visited_leaves = defaultdict(list)
    for leaf, queries in iter_leaves_nearest_first(leaf_distances):
        for query in queries:
            visited_leaves[query].append(leaf)
    for query, order in enumerate(np.argsort(leaf_distances)):
        assert len(visited_leaves[query]) == 50 and all(
            set(visited_leaves[query][:n]) == set(order[:n]) for n in (1, 4, 16, 50)
        )


@pytest.mark.parametrize(
    ("origin", "spread"), [(0, 1), (1e9, 1), (0, 1e-30), (0, 1e30)]
)
def test_radius_search_keeps_boundary_pairs_despite_rounding(origin, spread):
    points = origin + spread * np.random.default_rng(7).normal(size=(128, 24))
    sq_distances = np.square(points[:40, None] - points).sum(axis=2)
    sq_radii = np.sort(sq_distances)[np.arange(40), np.arange(40) // 2]
    np.testing.assert_array_equal(
        find_pairs_within_radius(points[:40], sq_radii, points),
        np.nonzero(sq_distances <= sq_radii[:, None]),
    )


def test_each_point_is_in_exactly_one_leaf_and_inside_its_bounding_box(spark):
    points = np.random.default_rng(0).normal(size=(101, 3))
    tree = KdTree.build(points, 3)
    leaf_ids = tree.leaf_of(points)
    assert sorted(tree.leaves[tree.leaves >= 0]) == list(range(101))
    assert all(point in tree.leaves[leaf_ids[point]] for point in range(101))
    points_df = frame(spark, "vector array<double>", zip(points.tolist())).repartition(
        3
    )
    sizes, boxes = neighbours._Layout(np.eye(3), tree, np.arange(9)).measure_leaves(
        points_df
    )
    assert not squared_box_distances(points, *boxes)[
        np.arange(101), leaf_ids
    ].any() and list(sizes) == list(np.bincount(leaf_ids))
    assert boxes.tolist() == [
        [agg(points[leaf_ids == n], axis=0).tolist() for n in range(8)]
        for agg in (np.min, np.max)
    ]


def test_recall_with_many_cells_and_one_third_duplicate_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(3_000, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = ProjectionIndex.build(vectors_df, cell_points=400)
    assert (
        max(count for _, count in index.points.groupBy("cell").count().collect()) < 480
    )
    assert index.points.count() == 3_000
    assert (
        compute_recall(
            index.search(vectors_df.filter("vec_id % 50 = 0")),
            vectors,
            range(0, 3_000, 50),
        )
        >= 0.97
    )


def test_early_stopping_prunes_distant_cells(spark, monkeypatch):
    rng = np.random.default_rng(1)
    visit_counts = []
    original_visit = ProjectionIndex._visit
    vectors = (rng.normal(size=(2_000, 2)) @ rng.normal(size=(2, 24))).astype(
        np.float32
    )
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))

    def spy_visit(index, visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_visit(index, visits_df, *args)

    monkeypatch.setattr(ProjectionIndex, "_visit", spy_visit)
    index = ProjectionIndex.build(vectors_df, cell_points=250)
    assert (
        compute_recall(
            index.search(vectors_df.filter("vec_id % 50 = 0")),
            vectors,
            range(0, 2_000, 50),
        )
        >= 0.95
    )
    assert sum(visit_counts) < 0.6 * 40 * index.layout.n_cells


def test_search_passes_reuse_points_shuffle_without_affecting_results(
    spark, capsys, set_conf
):
    vectors = np.random.default_rng(3).normal(size=(1_000, 32)).astype(np.float32)
    vectors_df = frame(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = ProjectionIndex.build(vectors_df, cell_points=300)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    result_df = index.search(queries_df)
    rows = sorted(map(tuple, result_df.collect()))
    final_plan = get_query_plan(result_df, capsys).partition("Initial Plan")[0]
    # Points are scanned once and queries twice. MapInArrow runs two search passes and lists the cells to visit between them.
    assert final_plan.count("Scan parquet") == final_plan.count("MapInArrow") == 3
    assert (
        final_plan.count("ReusedExchange") == 2 and final_plan.count("- Exchange") == 5
    )
    set_conf("spark.sql.exchange.reuse", "false")
    set_conf("spark.sql.unionOutputPartitioning", "false")
    assert collect_sorted_rows(index.search(queries_df)) == rows and len(rows) == 200


def test_cell_size_scales_with_row_count_within_memory_limit():
    assert [choose_cell_size(n, 64) for n in (0, 50_000, 10**6, 10**12)] == [
        8_192,
        8_192,
        32_000,
        131_072,
    ]
    assert all(
        0 < choose_cell_size(10**12, width) * width <= CELL_NUMBERS
        for width in (1, 768, 4_096, 10**6)
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smaller_id(spark, caplog):
    valid_rows = [(5, [1, 0]), (5, [1, 0]), (-2, [1, 3]), (9, [1, -3]), (7, [1, 0])]
    invalid_rows = enumerate(
        [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf], [1, 2, 3]], 20
    )
    vectors_df = frame(
        spark, VECTOR_SCHEMA, [*valid_rows, *invalid_rows, (None, [1, 1])]
    ).selectExpr("*", "0 AS cell", "0 AS vector")
    index = ProjectionIndex.build(vectors_df)
    result_df = index.search(vectors_df.filter("vec_id = 5 OR vec_id >= 20"))
    assert collect_sorted_rows(index.left_out) == [(26, 3)]
    assert "1 vectors set aside" in caplog.text and "1 queries set aside" in caplog.text
    assert collect_sorted_rows(result_df) == [
        (5, 1, 7, 0.0),
        (5, 2, -2, 3.0),
        (5, 3, 9, 3.0),
    ]
