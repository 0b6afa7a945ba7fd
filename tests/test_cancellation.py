"""Test sums and products against ``math.fsum``: zero sums produce no cell, and all others match bit for bit."""

import itertools
import math
import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tallywick.jobs.matrix_power import matrix_power
from tallywick.jobs.stored_product import NAMED_CELL_SCHEMA, StoredProduct
from tallywick.operators.matrix import cancellation
from tallywick.operators.matrix.blocked import multiply_blocked
from tallywick.operators.matrix.cells import add_matrices, sum_cells
from tallywick.operators.matrix.exact_sums import TermSpan, sum_exactly
from tallywick.operators.matrix.product import (
    gram,
    measure_product,
    multiply,
    multiply_chain,
    multiply_masked,
    multiply_vector,
)
from tallywick.plans import matrices, matrices_sql
from tallywick.sources.scratch import snapshot
from tests.awkward_tables import write_cancelling_tables
from tests.comparison import run_sql
from tests.helpers import make_cells_df, frame, get_query_plan, collect_sorted_rows

TERM_SCHEMA = "i bigint, v double"
AMOUNTS = [0.1, 0.2, -0.1, -0.2]


def make_terms_df(spark, groups):
    rows = [(i, v) for i, terms in enumerate(groups) for v in terms]
    return frame(spark, TERM_SCHEMA, rows)


def exact_sums(groups):
    return [(i, math.fsum(terms)) for i, terms in enumerate(groups) if math.fsum(terms)]


def exact_product(a, b):
    return np.array([[math.fsum(row * column) for column in b.T] for row in a])


def tenths(shape, seed):
    """Return a random matrix with so few distinct values that many sums cancel, some only under exact summation."""
    return np.random.default_rng(seed).choice(
        [0, 0, 0.1, -0.1, 0.2, -0.2, 1, -1], shape
    )


@pytest.mark.parametrize(
    ("terms", "expected", "needs_digits"),
    [
        ([0.375, 1.25e7, -0.375, -1.25e7], [], False),
        ([2.0**30, 2.0**-16, -(2.0**30)], [(0, 0, 2.0**-16)], False),
        ([2.0**35, 2.0**-16, -(2.0**35)], [(0, 0, 2.0**-16)], True),
        ([2.0**60, 1.0, -(2.0**60)], [(0, 0, 1.0)], True),
        ([0.1, 0.2, -0.2, -0.1], [], True),
        (AMOUNTS, [], True),
        ([0.1, 0.2, 1e-30, -0.1, -0.2], [(0, 0, 1e-30)], True),
        ([1e300, 5e-324, -1e300], [(0, 0, 5e-324)], True),
    ],
)
def test_uses_digit_summation_only_when_rounding_is_possible(
    spark, capsys, terms, expected, needs_digits
):
    product_df = multiply(
        make_cells_df(spark, [terms]), make_cells_df(spark, np.ones((len(terms), 1)))
    )
    assert ("digit" in get_query_plan(product_df, capsys)) == needs_digits
    assert collect_sorted_rows(product_df) == expected


@pytest.mark.parametrize(
    ("terms", "is_redone"),
    [([0.375, -0.375], False), ([0.1, 0.2], False), (AMOUNTS, True)],
)
def test_blocked_product_recomputes_only_sums_within_rounding_error_of_zero(
    spark, monkeypatch, terms, is_redone
):
    recompute_calls = []
    monkeypatch.setattr(
        cancellation,
        "multiply_masked",
        lambda *args: recompute_calls.append(args) or multiply_masked(*args),
    )
    product_df = multiply_blocked(
        make_cells_df(spark, [terms]), make_cells_df(spark, np.ones((len(terms), 1)))
    )
    assert (
        collect_sorted_rows(product_df.drop("j")) == exact_sums([terms])
        and bool(recompute_calls) == is_redone
    )


def test_cancellation_is_order_independent(spark):
    groups = [
        *itertools.permutations(AMOUNTS),
        *itertools.permutations([*AMOUNTS, 1e-30]),
    ]
    assert collect_sorted_rows(sum_cells(make_terms_df(spark, groups).coalesce(1))) == [
        (i, 1e-30) for i in range(24, 144)
    ]


@pytest.mark.parametrize(
    "powers", [(-3, 3), (-90, 90), (-1074, -1000), (900, 1015), (-1000, 1000)], ids=str
)
def test_sums_are_correctly_rounded(spark, powers):
    rng = random.Random(0)

    def random_float(bits=53):
        return math.ldexp(
            rng.choice([-1, 1]) * rng.getrandbits(bits), rng.randint(*powers) - bits
        )

    def make_near_tie_terms():
        """Return a value, half of its ULP, and a small, possibly zero, term that breaks the rounding tie."""
        base = random_float()
        half_ulp = rng.choice([-0.5, 0.5]) * math.ulp(base)
        return [
            base,
            half_ulp,
            rng.choice([-1, 0, 1]) * half_ulp * 2.0 ** -rng.randint(1, 70),
        ]

    random_groups = [
        [random_float(rng.choice([1, 53])) for _ in range(rng.randint(1, 9))]
        for _ in range(1_000)
    ]
    cancelling_groups = [
        [*terms, *(-v for v in terms[rng.randint(0, 2) :])] for terms in random_groups
    ]
    groups = [
        *random_groups,
        *cancelling_groups,
        *(make_near_tie_terms() for _ in range(1_000)),
        [random_float()] * 5_000,
    ]
    terms_df = make_terms_df(spark, groups).repartition(5)
    assert (
        collect_sorted_rows(sum_cells(terms_df))
        == collect_sorted_rows(sum_exactly(terms_df))
        == exact_sums(groups)
    )


def test_narrower_digits_for_trillion_terms_still_use_one_shuffle(spark, capsys):
    groups = [AMOUNTS, [1e3, 0.1, 1e-3], [-0.7] * 9]
    terms_df = make_terms_df(spark, groups)
    (span,) = TermSpan.of(terms_df)
    assert span == TermSpan(count=16, grain=-60, low=-10, high=10)
    sums_df = sum_exactly(terms_df, TermSpan(10**12, span.grain, span.low, span.high))
    plan = get_query_plan(sums_df, capsys)
    assert (
        plan.count("hashpartitioning") == 1
        and "ObjectHashAggregate" not in plan
        and "partial_sum" in plan
    )
    assert collect_sorted_rows(sums_df) == exact_sums(groups)


def test_nulls_are_ignored_and_non_finite_values_affect_only_their_group(spark):
    groups = [
        AMOUNTS,
        [None],
        [None, 0.3],
        [math.inf, 1],
        [1e308] * 2,
        [1e308, 1e308, -1e308],
        [math.inf, -math.inf],
    ]
    *non_nan_rows, (nan_key, nan_sum) = collect_sorted_rows(
        sum_cells(make_terms_df(spark, groups))
    )
    assert (
        non_nan_rows == [(2, 0.3), (3, math.inf), (4, math.inf), (5, 1e308)]
        and nan_key == 6
        and math.isnan(nan_sum)
    )
    assert (
        collect_sorted_rows(sum_cells(make_terms_df(spark, [])))
        == collect_sorted_rows(sum_cells(make_terms_df(spark, [[0.0, None]])))
        == []
    )


def test_handles_term_overflow_and_underflow(spark):
    a = make_cells_df(spark, [[1e200, 0], [0, 1e-200], [1, 1]])
    b = make_cells_df(spark, [[1e200], [1e-200]])
    assert (
        collect_sorted_rows(multiply(a, b))
        == collect_sorted_rows(multiply_blocked(a, b))
        == [(0, 0, math.inf), (2, 0, 1e200)]
    )
    assert collect_sorted_rows(multiply(a.filter("i = 1"), b.filter("i = 1"))) == []


def test_add_matrices_matches_exact_sum(spark):
    a, b = tenths((9, 9), 0), tenths((9, 9), 1)
    left = make_cells_df(spark, a)
    right = make_cells_df(spark, b)
    assert (
        collect_sorted_rows(add_matrices(left, right))
        == collect_sorted_rows(sum_cells(left, right))
        == collect_sorted_rows(make_cells_df(spark, a + b))
    )


def test_all_product_variants_match_exact_reference(spark, tmp_path):
    a, b = tenths((60, 8), 2), tenths((8, 60), 3)
    left = make_cells_df(spark, a)
    right = make_cells_df(spark, b)
    product = exact_product(a, b)
    naive_product = np.cumsum(a[:, :, None] * b, axis=1)[:, -1]
    assert ((naive_product != 0) & (product == 0)).sum() == 7

    def assert_cells_equal(actual_df, expected):
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            make_cells_df(spark, expected)
        )

    assert_cells_equal(multiply(left, right), product)
    assert collect_sorted_rows(
        multiply_blocked(left, right, 16).drop("v")
    ) == collect_sorted_rows(make_cells_df(spark, product).drop("v"))
    assert_cells_equal(gram(right), np.triu(exact_product(b.T, b)))
    assert_cells_equal(multiply_chain(left, right, left), exact_product(product, a))
    assert_cells_equal(
        multiply_masked(left, right, make_cells_df(spark, np.tri(60))), np.tril(product)
    )
    vector_df = frame(spark, "i bigint, x double", enumerate([1.0] * 8))
    assert collect_sorted_rows(multiply_vector(left, vector_df)) == exact_sums(a)
    square_matrix = tenths((12, 12), 4)
    expected_cube = exact_product(
        exact_product(square_matrix, square_matrix), square_matrix
    )
    assert_cells_equal(
        matrix_power(make_cells_df(spark, square_matrix), 3, str(tmp_path)),
        expected_cube,
    )


def test_value_and_inner_index_stats_are_collected_in_one_pass(spark):
    a = tenths((20, 6), 7)
    b = 1e9 * tenths((6, 20), 8)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    left = make_cells_df(spark, a)
    right = make_cells_df(spark, b)
    term_stats, spans = measure_product(
        *(df.mapInArrow(count_rows, df.schema) for df in (left, right))
    )
    assert (
        rows_read.value
        == term_stats.n_left + term_stats.n_right
        == np.count_nonzero(a) + np.count_nonzero(b)
    )
    assert spans == TermSpan.of(left, right)


def test_product_with_empty_operand_is_empty(spark):
    cells_df = make_cells_df(spark, tenths((4, 4), 9))
    for empty_df in cells_df.limit(0), snapshot(cells_df.filter("i < 0")).rows:
        assert (
            collect_sorted_rows(multiply(empty_df, cells_df))
            == collect_sorted_rows(multiply(cells_df, empty_df))
            == collect_sorted_rows(gram(empty_df))
            == []
        )


def test_salted_product_is_bit_exact(spark, as_if_huge):
    a, b = tenths((40, 6), 5), tenths((6, 40), 6)
    actual_df = multiply(
        make_cells_df(spark, a).repartition(7), make_cells_df(spark, b)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        make_cells_df(spark, exact_product(a, b))
    )


@pytest.mark.parametrize(
    "batches", [[[0, 1, 2, 3]], [[0, 1], [2, 3]], [[3], [1, 2], [0]]], ids=len
)
def test_cancelling_deltas_leave_stored_product_unchanged(spark, tmp_path, batches):
    stored_product = StoredProduct(spark, str(tmp_path), "a", "b")
    stored_product.initialize(
        frame(
            spark,
            NAMED_CELL_SCHEMA,
            [("a", 1, 0, 1e-30), ("a", 2, 0, 0.7), ("b", 0, 0, 1.0)],
        )
    )
    for batch_id, batch in enumerate(batches):
        rows = [
            (4 * i + amount_index, "a", i, 0, AMOUNTS[amount_index])
            for amount_index in batch
            for i in range(2)
        ]
        stored_product.refresh(
            str(batch_id),
            frame(
                spark,
                "delta_id bigint, matrix string, i bigint, j bigint, dv double",
                rows,
            ),
        )
    assert collect_sorted_rows(stored_product.read()) == [(1, 0, 1e-30), (2, 0, 0.7)]


def test_reports_on_cancelling_data_match_reference_sql_bit_for_bit(spark, tmp_path):
    tables_dir = write_cancelling_tables(tmp_path)
    reports = [
        matrices.matrix_product_refresh,
        matrices.masked_matrix_product,
        matrices.matrix_power,
        matrices.matrix_chain_product,
        matrices.sparse_matrix_product,
        matrices.matrix_vector_product,
        matrices.gram_matrix,
        matrices.net_cell_deltas,
        matrices.matrix_add,
    ]
    with ThreadPoolExecutor(4) as pool:
        for report, actual in zip(
            reports,
            pool.map(
                lambda report: collect_sorted_rows(report(spark, tables_dir)), reports
            ),
        ):
            expected = run_sql(
                getattr(matrices_sql, report.__name__.upper()), tables_dir
            )
            assert (
                actual
                == sorted(tuple(row.values()) for row in expected.to_pylist())
                != []
            ), report.__name__
