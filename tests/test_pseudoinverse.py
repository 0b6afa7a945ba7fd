"""Test the direct and iterative pseudoinverse code paths against NumPy."""

import numpy as np
import pytest

from tallywick.operators.matrix import pseudoinverse as inversion
from tallywick.operators.matrix.cells import select_matrix
from tallywick.operators.matrix.pseudoinverse import pseudoinverse
from tallywick.operators.matrix.solvers import NotConvergedError
from tallywick.plans import matrices
from tallywick.sources.tables import read_table
from tests.helpers import CELL_SCHEMA, frame, to_dense


def make_matrix_with_singular_values(shape, singular_values, seed=0):
    rng = np.random.default_rng(seed)
    left, right = (
        np.linalg.qr(rng.normal(size=(dim, len(singular_values))))[0] for dim in shape
    )
    return left * singular_values @ right.T


def assert_inverts_blocks(spark, blocks):
    """Combine the blocks into one matrix and assert that its pseudoinverse matches NumPy's for each block.

    The blocks are interleaved using widely spaced indexes that include negatives and are shared by rows and columns.
    """

    def to_index(block_id, position):
        return (position - 2) * 10**17 + block_id

    rows = [
        (to_index(n, i), to_index(n, j), v)
        for n, block in enumerate(blocks)
        for (i, j), v in np.ndenumerate(block)
        if v
    ]
    result = {
        (i, j): v
        for i, j, v in pseudoinverse(frame(spark, CELL_SCHEMA, rows)).collect()
    }
    assert all(result.values())
    for n, block in enumerate(blocks):
        expected = np.linalg.pinv(block, rcond=1e-8)
        actual = [
            result.pop((to_index(n, i), to_index(n, j)), 0)
            for i, j in np.ndindex(expected.shape)
        ]
        np.testing.assert_allclose(
            actual, expected.ravel(), atol=1e-7 * np.abs(expected).max()
        )
    assert not result


def test_inverts_blocks_of_any_shape_rank_and_scale(spark):
    singular = make_matrix_with_singular_values((9, 12), [3, 2, 1])
    ill_conditioned = make_matrix_with_singular_values((7, 5), [1, 1e-2, 1e-6, 1e-12])
    bidiagonal = np.eye(20) + np.eye(20, k=1)
    assert_inverts_blocks(
        spark,
        [
            singular,
            ill_conditioned * 1e200,
            bidiagonal * 1e-200,
            np.ones((1, 1)),
            np.ones((4, 1)),
        ],
    )


def test_large_blocks_use_tiled_iteration(spark, monkeypatch, shared_folder):
    monkeypatch.setattr(inversion, "MAX_TASK_POSITIONS", 10)
    tall = make_matrix_with_singular_values((70, 66), [3, 3])
    wide = make_matrix_with_singular_values((2, 6), [1, 1])
    n_paths_before = len(list(shared_folder.glob("*/*")))
    assert_inverts_blocks(
        spark, [tall * 1e200, wide * 1e-3, np.array([[1.0, 2], [3, 4]])]
    )
    assert len(list(shared_folder.glob("*/*"))) < n_paths_before + 25
    monkeypatch.setattr(inversion, "MAX_STEPS", 1)
    with pytest.raises(NotConvergedError):
        assert_inverts_blocks(spark, [wide])


def test_sample_pseudoinverse_satisfies_moore_penrose_conditions(spark, small_tables):
    p = to_dense(select_matrix(read_table(spark, small_tables, "matrix_cells"), "p"))
    x = to_dense(matrices.matrix_pseudoinverse(spark, small_tables), p.T.shape)
    for actual, expected in [
        (p @ x @ p, p),
        (x @ p @ x, x),
        ((p @ x).T, p @ x),
        ((x @ p).T, x @ p),
    ]:
        assert np.linalg.norm(actual - expected) <= 1e-9 * np.linalg.norm(expected)
