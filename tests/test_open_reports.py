"""Test reports that have no unique correct result, using brute-force checks on the edge-case tables."""

from collections import Counter

import numpy as np
import pytest

from tallywick.plans import (
    graphs,
    graphs_sql,
    market,
    market_sql,
    matrices,
    matrices_sql,
    text,
    text_sql,
)
from tests.comparison import run_sql


@pytest.fixture
def report(spark, awkward_tables):
    return lambda plan: plan(spark, awkward_tables).toPandas()


@pytest.fixture
def query(awkward_tables):
    return lambda sql: run_sql(sql, awkward_tables).to_pandas()


@pytest.fixture
def matrix(query):
    """Return a function that loads a stored matrix as a dense pandas DataFrame of its non-empty rows and columns."""
    return (
        lambda name: query(matrices_sql.build_cells_sql(name))
        .pivot(index="i", columns="j", values="v")
        .fillna(0)
    )


def test_linear_solve_covers_diagonally_dominant_rows_with_small_residual(
    report, matrix
):
    mesh = matrix("mesh")
    unknowns = [
        i for i in mesh.index if 2 * abs(mesh.at[i, i]) > mesh.loc[i].abs().sum()
    ]
    rhs = matrix("vec").sum(axis=1).reindex(unknowns, fill_value=0)
    x = report(matrices.linear_system_solve).set_index("i").x.sort_index()
    assert list(x.index) == unknowns and len(unknowns) < len(mesh)
    assert np.linalg.norm(
        mesh.loc[unknowns, unknowns] @ x - rhs
    ) <= 1e-6 * np.linalg.norm(rhs)


def test_least_squares_fit_minimizes_squared_error(report, matrix):
    design, labels = matrix("tall").align(
        matrix("target").sum(axis=1), join="inner", axis=0
    )
    weights = report(matrices.least_squares_fit).set_index("term").weight
    errors = design.rename(columns=str).assign(intercept=1.0) @ weights - labels
    centred = design - design.mean()
    optimal_errors = (
        centred @ np.linalg.lstsq(centred, labels - labels.mean(), rcond=1e-8)[0]
        + labels.mean()
        - labels
    )
    assert errors @ errors == pytest.approx(optimal_errors @ optimal_errors, rel=1e-7)


def test_qr_factors_reconstruct_matrix(report, matrix):
    a = matrix("tall")
    factors = report(matrices.tall_matrix_qr)
    q, r = (
        cells.pivot(index="i", columns="j", values="v").fillna(0)
        for _, cells in factors.groupby("factor")
    )
    np.testing.assert_allclose(q.T @ q, np.eye(min(a.shape)), atol=1e-9)
    assert (np.linalg.norm(q @ r - a, axis=0) <= 1e-9 * np.linalg.norm(a, axis=0)).all()


def test_truncated_svd_returns_top_singular_values_and_vectors(report, matrix):
    a = matrix("a")
    result = report(matrices.truncated_svd)
    loadings = result.pivot(index="j", columns="component", values="loading")
    sigmas = result.groupby("component").sigma.first()
    np.testing.assert_allclose(sigmas, np.linalg.svd(a).S[:3], rtol=1e-3)
    np.testing.assert_allclose(np.linalg.norm(a @ loadings, axis=0), sigmas, rtol=1e-6)
    np.testing.assert_allclose(loadings.T @ loadings, np.eye(3), atol=1e-9)


def test_random_projection_preserves_row_norms(report, matrix):
    a = matrix("a")
    result = report(matrices.random_projection).sort_values("i")
    projected = np.vstack(result.projected)
    assert list(result.i) == list(a.index) and projected.shape[1] == 128
    np.testing.assert_allclose(
        np.linalg.norm(projected, axis=1), np.linalg.norm(a, axis=1), rtol=0.25
    )


def test_approx_product_is_close_to_exact_product(report, query):
    exact = query(matrices_sql.DENSE_MATRIX_PRODUCT).set_index(["i", "j"]).v
    estimate = report(matrices.approx_matrix_product).set_index(["i", "j"]).v
    assert np.linalg.norm(exact.sub(estimate, fill_value=0)) <= 0.2 * np.linalg.norm(
        exact
    )


def test_completion_predicts_every_held_out_cell(report, query):
    held_out = query(
        f"{matrices_sql.build_cells_sql('scores')} AND (i + j) % 10 = 0 ORDER BY i, j"
    )
    result = report(matrices.matrix_completion).sort_values(["i", "j"])
    np.testing.assert_array_equal(result[["i", "j", "actual"]], held_out)
    assert np.isfinite(result.predicted).all()


def test_clusters_cover_all_nodes_and_never_span_components(report, query):
    components = query(graphs_sql.MATRIX_COMPONENTS)
    result = report(graphs.markov_clusters).merge(
        components, how="outer", on="node", validate="1:1"
    )
    clusters = result.groupby("cluster", dropna=False)
    assert (clusters.component.nunique() == 1).all()
    assert (clusters.node.transform("min") == result.cluster).all()
    assert (clusters.node.transform("size") == result.cluster_size).all()


def test_frequent_word_counts_are_exact_within_sketch_capacity(report, query):
    counts = Counter(query(text_sql.LINE_TOKENS).word)
    result = report(text.approx_frequent_words)
    assert set(result.n_tokens) == {counts.total()}
    expected = {word: n for word, n in counts.items() if n >= 0.0009 * counts.total()}
    assert result.set_index("word").estimate.to_dict() == expected


def test_classifier_predicts_known_subject_for_every_non_training_file(report, query):
    train_filter = "subject IS NOT NULL AND file_id % 5 != 0"
    result = report(text.file_subject_classifier).sort_values("file_id")
    assert list(result.file_id) == sorted(
        query(f"FROM text_files WHERE NOT ({train_filter})").file_id
    )
    assert set(result.predicted) <= set(
        query(f"FROM text_files WHERE {train_filter}").subject
    )


def test_topic_weights_sum_to_one_for_every_file_with_tokens(report, query):
    weight_sums = (
        report(text.file_topics).query("kind == 'file'").groupby("file_id").weight.sum()
    )
    assert set(weight_sums.index) == set(query(text_sql.LINE_TOKENS).file_id)
    np.testing.assert_allclose(weight_sums, 1)


@pytest.mark.parametrize(
    ("plan", "column", "condition"),
    [
        (
            market.candle_range_forecast,
            "forecast",
            "high > low QUALIFY start > min(start) OVER (PARTITION BY symbol)",
        ),
        (market.candle_direction_model, "p_up", "close != open"),
    ],
)
def test_forecasts_cover_every_held_out_candle(report, query, plan, column, condition):
    eligible_sql = f"FROM ({market_sql.HOURLY_CANDLES}) WHERE {condition}"
    held_out = query(
        f"SELECT symbol, start FROM ({eligible_sql}) WHERE start >= '2019-11-05'"
    )
    result = report(plan)
    assert len(result) == len(held_out) == len(result.merge(held_out))
    assert np.isfinite(result[column]).all()
