"""Test the correctness and shuffle volume of non-negative factorization over row bands."""

import numpy as np
import pytest

from tallywick.operators import joins
from tallywick.operators.matrix import row_bands
from tallywick.operators.matrix.factorization import factor_non_negative
from tallywick.operators.text.index import with_idf
from tallywick.sources.scratch import snapshot
from tests.helpers import make_cells_df, collect_sorted_rows, make_sparse_int_matrix


def collect_as_array(block_df):
    return np.array([x for _, x in collect_sorted_rows(block_df)])


@pytest.mark.parametrize("unit_rows", [False, True])
def test_products_match_numpy_with_split_rows_and_local_and_shared_columns(
    spark, as_if_huge, monkeypatch, unit_rows
):
    monkeypatch.setattr(row_bands, "CHUNK", 7)
    dense = make_sparse_int_matrix((30, 200), 0.05)
    row_factors = make_sparse_int_matrix((30, 3), 0.6, seed=1)
    dense[0], dense[:, 0] = 2, 1
    scaled = (
        dense / np.linalg.norm(dense, axis=1, keepdims=True) if unit_rows else dense
    )
    column_factors = np.abs(scaled.T @ row_factors)
    block_df = spark.createDataFrame(
        list(enumerate(row_factors.tolist())), "i bigint, x array<double>"
    )
    with row_bands.RowBands(make_cells_df(spark, dense), unit_rows) as matrix:
        product, gram = matrix.there_and_back(block_df, 3, np.abs)
        np.testing.assert_allclose(
            collect_as_array(matrix.to_columns(block_df, 3, np.abs)),
            column_factors,
            atol=1e-12,
        )
        np.testing.assert_allclose(
            collect_as_array(product.rows), scaled @ column_factors, atol=1e-12
        )
        np.testing.assert_allclose(gram, column_factors.T @ column_factors)
        assert matrix.squares == pytest.approx(np.sum(scaled**2))


def test_rare_columns_are_not_shuffled_on_every_iteration(spark, shuffle_bytes):
    n_cells = 20_000
    cells = spark.range(n_cells).selectExpr(
        "id % 40 AS i", "id AS j", "2 + sin(id) AS v"
    )
    factors = factor_non_negative(cells, 12, tolerance=1)
    assert len(factors.losses) == 2 and factors.columns.count() == n_cells
    assert 0 < sum(shuffle_bytes) < 80 * n_cells


def test_common_words_are_not_shuffled_when_vocabulary_exceeds_broadcast_threshold(
    spark, monkeypatch, shuffle_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 200)
    n_files, n_words = 500, 100
    word_expr = f"string(if(id % {n_words} = 0, -id, id % {n_words})) AS word"
    counts = spark.range(n_files * n_words).selectExpr(
        f"id div {n_words} AS file_id", word_expr, "id + 1 AS n"
    )
    counts_with_idf = snapshot(with_idf(counts)).rows
    assert 0 < sum(shuffle_bytes) < 3 * n_files * n_words
    assert collect_sorted_rows(
        counts_with_idf.select(*counts.columns)
    ) == collect_sorted_rows(counts)
    idf_values = counts_with_idf.selectExpr("bigint(word) > 0", "rarity").distinct()
    assert collect_sorted_rows(idf_values) == [
        (False, pytest.approx(np.log(n_files))),
        (True, 0),
    ]
