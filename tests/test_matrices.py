"""Tests for matrix operators, using NumPy as the reference implementation."""

import math
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywick.operators.matrix import blocked, qr, regression, similarity, tall
from tallywick.operators.matrix.blocked import multiply_blocked, multiply_matrices
from tallywick.operators.matrix.cells import Matrix, drop_zeros, row_sums, select_matrix
from tallywick.operators.matrix.exact_sums import sum_exactly
from tallywick.operators.matrix.product import multiply, multiply_masked
from tallywick.operators.matrix.sampled_product import (
    approximate_product,
    sample_inner_indexes,
)
from tallywick.operators.matrix.sketches import project_rows
from tallywick.operators.matrix.solvers import (
    NotConvergedError,
    solve_cgls,
    solve_diagonally_dominant,
)
from tallywick.operators.matrix.svd import truncated_svd
from tallywick.operators.matrix.verification import find_mismatched_rows
from tallywick.plans import matrices, matrices_sql
from tallywick.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import (
    CELL_SCHEMA,
    make_cells_df,
    frame,
    collect_sorted_rows,
    make_sparse_int_matrix,
    to_dense,
)

sides = st.integers(1, 25)


def make_vector_df(spark, values):
    return row_sums(make_cells_df(spark, np.asarray(values)[:, None]))


def test_drop_zeros_removes_only_exact_zeros(spark):
    cells_df = frame(
        spark,
        CELL_SCHEMA,
        [(0, j, v) for j, v in enumerate([0.0, -0.0, 5e-324, float("nan")])],
    )
    assert collect_sorted_rows(drop_zeros(cells_df).select("j")) == [(2,), (3,)]


@settings(max_examples=6, deadline=None, derandomize=True)
@given(sides, sides, sides, st.integers(1, 7), st.sampled_from([0.1, 0.5, 1.0]))
def test_sparse_and_blocked_products_match_numpy(
    spark, n_rows, n_inner, n_cols, tile_size, density
):
    a = make_sparse_int_matrix((n_rows, n_inner), density, 1)
    b = make_sparse_int_matrix((n_inner, n_cols), density, 2)
    left_df = make_cells_df(spark, a)
    right_df = make_cells_df(spark, b)
    expected = collect_sorted_rows(make_cells_df(spark, a @ b))
    assert collect_sorted_rows(multiply(left_df, right_df)) == expected
    assert (
        collect_sorted_rows(multiply_blocked(left_df, right_df, tile_size)) == expected
    )


@pytest.mark.parametrize("groups", [1, 7, 22])
def test_cancellation_is_independent_of_tiling_and_multiply_strategy(spark, groups):
    a = np.vstack(
        [np.tile([0.1, 0.1, 0, 0], (20, 1)), [0.1, 0.1, 0, 1e-30], [1e20, 1e20, 1, 0]]
    )
    b = np.outer([0.3, -0.3, 0.7, 1], np.ones(20))
    product = multiply_matrices(
        Matrix(make_cells_df(spark, a), 22, 4),
        Matrix(make_cells_df(spark, b), 4, 20),
        groups,
    )
    assert collect_sorted_rows(product.cells) == [
        (i, j, v) for i, v in [(20, 1e-30), (21, 0.7)] for j in range(20)
    ]


def test_sum_exactly_matches_fsum(spark):
    rng = np.random.default_rng(0)
    singletons = [
        [sign * 2.0**exponent * mantissa]
        for exponent in range(-1074, 1024, 2)
        for sign, mantissa in [(1, 1), (-1, 1 - 2**-53)]
    ]
    mixed_groups = (
        rng.normal(size=(200, 9)) * 10.0 ** rng.integers(-20, 20, (200, 9))
    ).tolist()
    groups = [
        *singletons,
        *mixed_groups,
        *([*terms, *(-v for v in terms[1:])] for terms in mixed_groups),
        [0.1, 0.2, -0.2, -0.1],
    ]
    terms_df = frame(
        spark,
        "i bigint, v double",
        [(i, v) for i, terms in enumerate(groups) for v in terms],
    )
    sums = dict(sum_exactly(terms_df).collect())
    assert sums == pytest.approx(
        {i: math.fsum(terms) for i, terms in enumerate(groups[:-1])}, rel=5e-16, abs=0
    )
    assert [[sums[i]] for i in range(len(singletons))] == singletons


@pytest.mark.parametrize("long_row_cells", [0, 4, 12])
def test_similar_columns_finds_all_pairs_with_long_rows(
    spark, monkeypatch, long_row_cells
):
    monkeypatch.setattr(similarity, "LONG_ROW_CELLS", long_row_cells)
    a = np.vstack(
        [
            make_sparse_int_matrix((25, 40), 0.12),
            make_sparse_int_matrix((3, 40), 0.8, seed=1),
        ]
    )
    gram = a.T @ a
    overlap_counts = (a.T != 0) * 1 @ (a != 0)
    is_similar = np.triu(
        (gram > 0) & (4 * gram**2 >= np.outer(gram.diagonal(), gram.diagonal())), 1
    )
    expected = [
        (x, y, gram[x, y] / np.sqrt(gram[x, x] * gram[y, y]), overlap_counts[x, y])
        for x, y in np.argwhere(is_similar)
    ]
    assert (
        collect_sorted_rows(similarity.similar_columns(make_cells_df(spark, a)))
        == expected
    )


def test_wide_matrix_covariance_matches_reference_sql(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(regression, "MAX_NARROW_COLUMNS", 2)
    result_df = matrices.column_covariance(spark, awkward_tables)
    assert_same_rows(
        result_df.toArrow(), run_sql(matrices_sql.COLUMN_COVARIANCE, awkward_tables)
    )


def test_covariance_is_null_for_single_observation(spark):
    assert collect_sorted_rows(
        regression.covariance(make_cells_df(spark, [[1, 2]]))
    ) == [(0, 0, None), (0, 1, None), (1, 1, None)]


@pytest.mark.parametrize("narrow_columns", [512, 1])
def test_least_squares_is_optimal_with_dependent_and_constant_columns(
    spark, monkeypatch, narrow_columns
):
    monkeypatch.setattr(regression, "MAX_NARROW_COLUMNS", narrow_columns)
    features = make_sparse_int_matrix((40, 2), 0.8) * [1000, 0.001]
    design = np.column_stack([features, 2 * features[:, 0], np.full(40, 7.0)])
    labels = features @ [0.002, 500] + 3 + np.random.default_rng(1).normal(size=40)
    weights = dict(
        regression.least_squares(
            make_cells_df(spark, design), make_vector_df(spark, labels)
        ).collect()
    )
    residuals = (
        design @ [weights[term] for term in "0123"] + weights["intercept"] - labels
    )
    optimal_rss = np.linalg.lstsq(np.column_stack([features, np.ones(40)]), labels)[1][
        0
    ]
    assert residuals @ residuals == pytest.approx(optimal_rss, rel=1e-8)


@pytest.mark.parametrize("n_columns", [512, 513])
def test_least_squares_is_optimal_with_a_nearly_constant_column(spark, n_columns):
    rng = np.random.default_rng(0)
    signal = rng.normal(size=600)
    design = np.column_stack([1.5e9 + signal, np.eye(600, n_columns - 1)])
    labels = 5 * signal + 100 + 0.01 * rng.normal(size=600)
    weights = dict(
        regression.least_squares(
            make_cells_df(spark, design), make_vector_df(spark, labels)
        ).collect()
    )
    residuals = (
        design @ [weights[str(j)] for j in range(n_columns)]
        + weights["intercept"]
        - labels
    )
    optimal_rss = np.linalg.lstsq(
        np.column_stack([design - design.min(axis=0), np.ones(600)]), labels
    )[1][0]
    assert residuals @ residuals <= 1.0001 * optimal_rss


def test_cgls_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        solve_cgls(
            make_cells_df(spark, [[1, 2], [1, 3], [1, 5]]),
            make_vector_df(spark, [1, 2, 7]),
            max_iterations=1,
        )


def test_triangular_factors_merge_by_tree_reduction(
    spark, as_if_huge, short_batches, monkeypatch
):
    monkeypatch.setattr(tall, "FAN_IN", 2)
    a = make_sparse_int_matrix((90, 4), 0.9)
    block_df = frame(
        spark, "i bigint, x array<double>", enumerate(a.tolist())
    ).repartition(8)
    r_factor = tall.triangular_factor(block_df, 90, 4)
    np.testing.assert_allclose(r_factor.T @ r_factor, a.T @ a, atol=1e-9)


@pytest.mark.parametrize("n_rows", [3, 300])
def test_qr_factors_are_orthonormal_and_triangular_with_dependent_columns(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(qr, "GROUP_CELLS", 1)
    x, y, z = np.random.default_rng(0).normal(size=(3, n_rows))
    a = np.column_stack([x, 2 * x, 1e9 + y, x + 1e-13 * z, np.arange(n_rows) == 1])
    factors_df = qr.qr_factors(
        make_cells_df(spark, a).selectExpr("i", "3 * j AS j", "v")
    )
    q = to_dense(factors_df.where("factor = 'Q'"))
    r = to_dense(factors_df.where("factor = 'R'").selectExpr("i", "j div 3 AS j", "v"))
    assert (
        q.shape == (n_rows, min(n_rows, 5))
        and factors_df.count() == q.size + np.triu(np.ones_like(r)).sum()
    )
    np.testing.assert_allclose(q.T @ q, np.eye(len(r)), atol=1e-12)
    assert (
        np.linalg.norm(q @ r - a, axis=0) <= 1e-12 * np.linalg.norm(a, axis=0)
    ).all() and min(r.diagonal()) >= 0


def test_solver_excludes_rows_that_are_not_diagonally_dominant(spark):
    a = np.array([[40, 1, 5, 0], [-2, -50, 0, 1], [1, 1, 2, 0], [0, 3, 0, 90.0]])
    solution = solve_diagonally_dominant(
        make_cells_df(spark, a), make_vector_df(spark, [1, 2, 3, 0])
    )
    unknowns, x = zip(*collect_sorted_rows(solution.x), strict=True)
    assert unknowns == (0, 1, 3) and collect_sorted_rows(solution.left_out) == [
        (2, 2.0, 2.0)
    ]
    assert (
        np.linalg.norm(a[np.ix_(unknowns, unknowns)] @ x - [1, 2, 0]) <= 1e-6 * 5**0.5
    )


def test_solver_converges_when_minimal_residual_step_stagnates(spark):
    # The initial residual is orthogonal to its image under the matrix, so no step along it reduces the residual norm.
    a, rhs = np.array([[1, 0], [-2, 4.0]]), [1, 1]
    solution = solve_diagonally_dominant(
        make_cells_df(spark, a), make_vector_df(spark, rhs), max_iterations=10
    )
    np.testing.assert_allclose(
        a @ [x for _, x in collect_sorted_rows(solution.x)], rhs, rtol=1e-6
    )


def test_solver_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        solve_diagonally_dominant(
            make_cells_df(spark, [[1, 0.9], [0.9, 1]]),
            make_vector_df(spark, [1, 2]),
            max_iterations=2,
        )


@pytest.mark.parametrize(
    "a",
    [
        make_sparse_int_matrix((120, 90), 0.08),
        make_sparse_int_matrix((30, 2), 1) @ make_sparse_int_matrix((2, 25), 1, seed=1),
        np.diag([1e5, 3, 3, 3, 2, 1]),
    ],
    ids=["flat spectrum", "rank two", "graded and repeated"],
)
def test_truncated_svd_finds_top_singular_vectors(spark, a):
    svd_df = truncated_svd(make_cells_df(spark, a)).selectExpr(
        "component - 1 AS i", "j", "loading AS v", "sigma"
    )
    rank = min(3, np.linalg.matrix_rank(a))
    assert svd_df.count() == rank * np.count_nonzero(a.any(axis=0))
    singular_vectors = to_dense(svd_df, (rank, a.shape[1]))
    sigmas = [
        sigma
        for _, sigma in collect_sorted_rows(svd_df.select("i", "sigma").distinct())
    ]
    np.testing.assert_allclose(sigmas, np.linalg.svd(a).S[:rank], rtol=2e-3)
    np.testing.assert_allclose(
        np.linalg.norm(a @ singular_vectors.T, axis=0), sigmas, rtol=1e-4
    )
    np.testing.assert_allclose(
        singular_vectors @ singular_vectors.T, np.eye(rank), atol=1e-9
    )


def collect_projections(spark, matrix):
    return np.array(
        [
            projected
            for _, projected in collect_sorted_rows(
                project_rows(make_cells_df(spark, matrix))
            )
        ]
    )


def test_projection_preserves_norms_and_distances(spark):
    a = make_sparse_int_matrix((60, 500), 0.05)
    projected = collect_projections(spark, np.vstack([a, 2 * a[0]]))
    np.testing.assert_allclose(projected[-1], 2 * projected[0], atol=1e-12)
    for before, after in [
        (a, projected[:-1]),
        (np.diff(a, axis=0), np.diff(projected[:-1], axis=0)),
    ]:
        np.testing.assert_allclose(
            np.linalg.norm(after, axis=1), np.linalg.norm(before, axis=1), rtol=0.25
        )


def test_projection_is_unchanged_when_long_rows_are_split(spark, request):
    a = np.vstack([make_sparse_int_matrix((20, 200), 0.1), np.ones(200)])
    expected = collect_projections(spark, a)
    request.getfixturevalue("as_if_huge")
    request.getfixturevalue("short_batches")
    np.testing.assert_allclose(collect_projections(spark, a), expected, atol=1e-12)


def test_approximate_product_samples_few_terms_without_cancellation(spark):
    rng = np.random.default_rng(0)
    a = rng.uniform(1, 2, (12, 600))
    b = rng.uniform(1, 2, (600, 10))
    left_df = make_cells_df(spark, a)
    right_df = make_cells_df(spark, b)
    assert (
        sample_inner_indexes(left_df, right_df, tolerance=0.2, seed=0).kept.n_rows < 150
    )
    assert np.linalg.norm(
        to_dense(approximate_product(left_df, right_df)) - a @ b
    ) <= 0.2 * np.linalg.norm(a @ b)


def test_approximate_product_meets_error_bound_when_terms_cancel(spark, caplog):
    a = make_sparse_int_matrix((15, 60), 1)
    b = make_sparse_int_matrix((60, 15), 1, seed=1)
    estimate = to_dense(
        approximate_product(make_cells_df(spark, a), make_cells_df(spark, b)), (15, 15)
    )
    assert np.linalg.norm(estimate - a @ b) <= 0.2 * np.linalg.norm(a @ b)
    assert "saves nothing" in caplog.text


def test_approximate_product_reduces_multiplications_including_sketch_cost(spark):
    cells_df = read_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "matrix_cells"
    )
    left_df, right_df = (select_matrix(cells_df, name) for name in "pq")
    sample = sample_inner_indexes(left_df, right_df, tolerance=0.2, seed=0)
    p = to_dense(left_df)
    q = to_dense(right_df)
    assert sample.exact_multiplications == np.count_nonzero(
        p, axis=0
    ) @ np.count_nonzero(q, axis=1)
    assert sample.multiplications < 0.8 * sample.exact_multiplications
    sampled_pdf = sample.kept.rows.toPandas()
    assert np.linalg.norm(
        p[:, sampled_pdf.k] * sampled_pdf.scale.to_numpy() @ q[sampled_pdf.k] - p @ q
    ) <= 0.2 * np.linalg.norm(p @ q)


def test_approximate_product_of_stored_matrices_meets_error_bound(spark, small_tables):
    p, q = (
        to_dense(select_matrix(read_table(spark, small_tables, "matrix_cells"), name))
        for name in "pq"
    )
    estimate = to_dense(matrices.approx_matrix_product(spark, small_tables))
    assert np.linalg.norm(estimate - p @ q) <= 0.2 * np.linalg.norm(p @ q)


def test_blocked_product_joins_each_tile_pair_once_with_high_fan_out(
    spark, monkeypatch
):
    monkeypatch.setattr(blocked, "PARTNERS_PER_LOT", 3)
    left = make_sparse_int_matrix((81, 5), 0.7)
    right = make_sparse_int_matrix((5, 9), 0.9, seed=1)
    product_df = multiply_blocked(
        make_cells_df(spark, left), make_cells_df(spark, right), tile_side=2
    )
    np.testing.assert_array_equal(to_dense(product_df, (81, 9)), left @ right)


def test_masked_product_returns_only_cells_in_mask(spark):
    left, right, mask = (
        make_sparse_int_matrix((20, 20), 0.3, seed) for seed in range(3)
    )
    left[3, :], right[:, 4] = 1, 2
    product_df = multiply_masked(
        *(make_cells_df(spark, dense) for dense in (left, right, mask))
    )
    np.testing.assert_array_equal(
        to_dense(product_df, (20, 20)), (left @ right) * (mask != 0)
    )


def test_find_mismatched_rows_detects_errors_and_tolerates_rounding(spark):
    rng = np.random.default_rng(0)
    left = rng.standard_normal((12, 30))
    right = rng.standard_normal((30, 8))
    left[9] = 0
    product = left @ right
    product[1, 2] += 1e-6
    product[3, 0] = 0
    product[5, [0, 1]] = product[5, [1, 0]]
    product[7, 7] = np.nan
    product[9, 4] = 1e-30
    mismatched_df = find_mismatched_rows(
        *(make_cells_df(spark, dense) for dense in (left, right, product))
    )
    assert collect_sorted_rows(mismatched_df) == [(1,), (3,), (5,), (7,), (9,)]
