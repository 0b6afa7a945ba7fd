"""Tests for exact matrix chains and powers (rounded only once, at the end), using rational arithmetic as the reference."""

import math
import random
from collections import Counter
from fractions import Fraction
from functools import reduce

import numpy as np
import pytest

from tallywick.jobs import matrix_power as powers
from tallywick.jobs.stored_product import NAMED_CELL_SCHEMA
from tallywick.operators.matrix.exact_sums import MAX_PARTS, TermSpan, sum_in_parts
from tallywick.operators.matrix.product import multiply_chain, multiply_exactly
from tallywick.plans import matrices
from tests.helpers import make_cells_df, frame, get_query_plan, collect_sorted_rows

AMOUNTS = [0.1, 0.2, -0.1, -0.2]
# Sums the first two of four values, which introduces rounding error, and passes the other two through.
GATHER_MATRIX = [[1.0, 0, 0], [1.0, 0, 0], [0, 1.0, 0], [0, 0, 1.0]]


def exact_product_cells(*factors):
    product = reduce(
        np.dot,
        (
            np.vectorize(Fraction, [object])(np.asarray(factor, float))
            for factor in factors
        ),
    )
    return [(i, j, float(v)) for (i, j), v in np.ndenumerate(product) if v]


def collect_chain_product(spark, *factors, exact=True):
    return collect_sorted_rows(
        multiply_chain(
            *(make_cells_df(spark, factor) for factor in factors), exact=exact
        )
    )


def tenths(shape, seed):
    return np.random.default_rng(seed).choice(
        [0, 0, 0, 0.1, -0.1, 0.2, -0.2, 1, -1], shape
    )


def write_matrix_tables(spark, data_dir, **named_matrices):
    rows = [
        (name, i, j, float(v))
        for name, dense in named_matrices.items()
        for (i, j), v in np.ndenumerate(dense)
    ]
    frame(spark, NAMED_CELL_SCHEMA, rows).write.parquet(
        f"{data_dir}/matrix_cells.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("exponents", [(-3, 3), (-1074, -1000), (-1000, 1000)], ids=str)
def test_parts_add_up_to_exact_sum(spark, exponents):
    rng = random.Random(0)
    expected = Counter()
    actual = Counter()
    rows = [
        (rng.randrange(300), math.ldexp(rng.uniform(-1, 1), rng.randint(*exponents)))
        for _ in range(3_000)
    ]
    terms_df = frame(spark, "i bigint, v double", rows).repartition(3)
    parts = collect_sorted_rows(sum_in_parts(terms_df, *TermSpan.of(terms_df)))
    for totals, source_rows in (expected, rows), (actual, parts):
        for i, v in source_rows:
            totals[i] += Fraction(v)
    assert (
        actual == expected and max(Counter(i for i, _ in parts).values()) <= MAX_PARTS
    )


def test_exact_chain_cancels_across_intermediate_cells_and_preserves_tiny_values(spark):
    factors = [AMOUNTS, [0.1, 1e-30, -0.1, 0]], GATHER_MATRIX, np.ones((3, 1))
    assert collect_chain_product(spark, *factors) == [(1, 0, 1e-30)]
    assert collect_chain_product(spark, *factors, exact=False) == [(0, 0, 2.0**-55)]


def test_salted_chain_is_correctly_rounded_across_wide_magnitude_range(
    spark, as_if_huge
):
    rng = np.random.default_rng(0)
    factors = np.ldexp(rng.normal(size=(3, 6, 6)), rng.integers(-150, 150, (3, 6, 6)))
    assert collect_chain_product(spark, *factors) == exact_product_cells(*factors)


def test_overflow_is_isolated_and_empty_factor_gives_empty_product(spark):
    factors = np.diag([1e200, 0.1]), np.diag([1e200, 0.3]), np.diag([1, 0.7])
    assert collect_chain_product(spark, *factors) == [
        (0, 0, math.inf),
        (1, 1, float(Fraction(0.1) * Fraction(0.3) * Fraction(0.7))),
    ]
    cells_df = make_cells_df(spark, factors[2])
    assert (
        collect_sorted_rows(
            multiply_chain(cells_df, cells_df.limit(0), cells_df, exact=True)
        )
        == []
    )


def test_low_precision_values_skip_digit_splitting(spark, capsys):
    eighths = np.random.default_rng(1).integers(-40, 40, (9, 9)) / 8
    squared_df = multiply_exactly(
        make_cells_df(spark, eighths), make_cells_df(spark, eighths), in_parts=True
    )
    plan = get_query_plan(squared_df, capsys)
    assert "digit" not in plan and "explode" not in plan
    assert collect_sorted_rows(squared_df) == exact_product_cells(eighths, eighths)


def test_change_of_basis_preserves_exact_symmetry(spark, tmp_path):
    basis = tenths((5, 40), 2)
    upper = np.triu(tenths((5, 5), 3))
    mesh = upper + upper.T
    actual = collect_sorted_rows(
        matrices.matrix_chain_product(
            spark, write_matrix_tables(spark, tmp_path, b=basis, mesh=mesh)
        )
    )
    assert (
        actual
        == exact_product_cells(basis.T, mesh, basis)
        == sorted((j, i, v) for i, j, v in actual)
    )


def test_exact_power_resumes_from_stored_parts_not_rounded_cells(
    spark, tmp_path, monkeypatch
):
    matrix, in_parts_flags = tenths((8, 8), 4), []
    cells_df = make_cells_df(spark, matrix)
    monkeypatch.setattr(
        powers,
        "multiply_exactly",
        lambda *args: in_parts_flags.append(args[-1]) or multiply_exactly(*args),
    )
    powers.matrix_power(cells_df, 2, str(tmp_path))
    for exponent in 4, 5:
        power_df = powers.matrix_power(cells_df, exponent, str(tmp_path), exact=True)
        assert collect_sorted_rows(power_df) == exact_product_cells(
            *[matrix] * exponent
        )
    assert in_parts_flags == [True, False, True, False]


def test_matrix_vector_product_omits_entries_that_cancel_to_zero(spark, tmp_path):
    data_dir = write_matrix_tables(
        spark, tmp_path, a=np.eye(2), vec=[[*AMOUNTS, 0], [*AMOUNTS, 1e-30]]
    )
    assert collect_sorted_rows(matrices.matrix_vector_product(spark, data_dir)) == [
        (1, 1e-30)
    ]
