"""Tests for random matrix generation: exact cell counts, uniform positions and values, and reproducibility."""

import itertools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywick.operators.matrix import generate
from tallywick.operators.matrix.generate import (
    random_matrices,
    random_matrix,
    refused_specs,
)
from tallywick.sources.tables import SCHEMAS, read_table
from tests.helpers import frame, collect_sorted_rows


@pytest.mark.parametrize(
    ("n_rows", "n_cols", "sparsity", "bands", "stored"),
    [
        (2, 2, 0.0, 1, {0: 4}),
        (10, 10, 0.25, 3, {0: 23, 1: 23, 2: 30}),
        (3, 3, 0.5, 1, {0: 5}),
        (10, 10, 0.75, 1, {0: 25}),
        (10, 10, 0.9, 1, {0: 9}),
        (10, 10, 1.0, 1, {}),
        (2, 5, 0.0, 4, {3: 10}),
        (5, 2, 0.75, 3, {2: 1}),
    ],
)
def test_each_band_has_exact_cell_count(spark, n_rows, n_cols, sparsity, bands, stored):
    spec_df = frame(
        spark,
        SCHEMAS["matrix_specs"],
        [(5, n_rows, n_cols, None, None, sparsity, bands)],
    )
    cells = random_matrices(spec_df).collect()
    assert Counter(cell.band for cell in cells) == stored
    assert len({(cell.i, cell.j) for cell in cells}) == len(cells)
    rows_per_band = n_rows // bands
    for cell in cells:
        assert 0 <= cell.i < n_rows and 0 <= cell.j < n_cols
        assert cell.band == (
            min(cell.i // rows_per_band, bands - 1) if rows_per_band else bands - 1
        )


@given(st.integers(1, 3_000), st.integers(-(2**63), 2**63 - 1))
def test_positions_are_a_permutation(size, key):
    positions = generate._permute(
        pa.array(range(size)), pa.array([size] * size), pa.array([key] * size)
    )
    assert sorted(positions.to_pylist()) == list(range(size))


def test_position_subsets_are_uniformly_distributed():
    size, n_samples = 6, 60_000
    keys = pa.array(
        np.random.default_rng(0).integers(-(2**63), 2**63 - 1, n_samples).repeat(3)
    )
    positions = generate._permute(
        pa.array([0, 1, 2] * n_samples), pa.array([size] * 3 * n_samples), keys
    )
    counts = Counter(map(frozenset, positions.to_numpy().reshape(-1, 3).tolist()))
    expected = n_samples / 20
    subsets = map(frozenset, itertools.combinations(range(size), 3))
    assert all(abs(counts[subset] - expected) < 4 * expected**0.5 for subset in subsets)


def test_values_rows_and_columns_are_uniform(spark):
    cells = random_matrix(
        spark, 700, 1000, -5.0, 5.0, sparsity=0.9, bands=7, seed=2
    ).cells.toArrow()
    for column, bounds in {"v": (-5, 5), "i": (0, 700), "j": (0, 1000)}.items():
        bin_counts, _ = np.histogram(cells[column], 10, bounds)
        assert bin_counts.sum() == len(cells)
        assert np.abs(bin_counts - len(cells) / 10).max() < 2 * len(cells) ** 0.5


def test_seeded_output_is_deterministic_regardless_of_partitioning(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(generate, "FAN_OUT", 4)
    single_matrix_rows = collect_sorted_rows(
        random_matrix(spark, 20, 15, sparsity=0.6, bands=3, seed=9).cells
    )
    specs_df = frame(
        spark,
        SCHEMAS["matrix_specs"],
        [(seed, 20, 15, None, None, 0.6, 3) for seed in (9, 10)],
    )
    batch_df = random_matrices(specs_df)
    assert (
        collect_sorted_rows(batch_df.filter("spec_id = 9").select("i", "j", "v"))
        == single_matrix_rows
    )
    assert (
        collect_sorted_rows(batch_df.filter("spec_id = 10").select("i", "j", "v"))
        != single_matrix_rows
    )


def test_accepts_edge_case_specs_and_rejects_invalid_specs(spark, awkward_tables):
    specs_df = read_table(spark, awkward_tables, "matrix_specs")
    assert [spec_id for spec_id, _ in collect_sorted_rows(refused_specs(specs_df))] == [
        6,
        7,
        8,
        9,
        10,
    ]
    cells = random_matrices(specs_df).collect()
    counts = Counter(cell.spec_id for cell in cells)
    assert counts == {1: 4, 2: 9, 3: 8, 4: 3 * 341}
    assert {cell.v for cell in cells if cell.spec_id == 3} == {3.0}
    assert all(np.isfinite(cell.v) and cell.v != 0 for cell in cells)
