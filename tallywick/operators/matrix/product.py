"""Sparse matrix multiplication, implemented as a join on the inner index followed by a sum.

A term is the product of two cells, rounded to a double. The terms of each output cell are summed exactly, so the result
is bitwise identical under any partitioning, and a cell is omitted if and only if its terms cancel. Operands are scanned
more than once: first to collect statistics on their values and inner indexes, and then to multiply them.

Exact summation is not enough for chained products: once 0.1 + 0.2 has been rounded, -0.1 and -0.2 no longer cancel it.
An *exact* chain therefore keeps its terms and intermediate cells at full precision and rounds only the final result.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, broadcast, col, count, explode

from tallywick.operators.joins import BROADCAST_ROWS, Salting, balanced_join, lookup
from tallywick.operators.matrix.cells import transpose
from tallywick.operators.matrix.column_bands import ColumnBands
from tallywick.operators.matrix.exact_sums import (
    TermSpan,
    product_error,
    snapshot_with_span,
    sum_exactly,
    sum_in_parts,
)
from tallywick.sources.scratch import Snapshot, snapshot


def _alias_operands(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rename the operands' columns to ``(i, k, x)`` and ``(k, j, y)``, where ``k`` is the join key."""
    return left.selectExpr("i", "j AS k", "v AS x"), right.selectExpr(
        "i AS k", "j", "v AS y"
    )


def measure_terms(left: DataFrame, right: DataFrame) -> Salting:
    """Count a product's terms per inner index without computing them."""
    return Salting.between(left.selectExpr("j AS k"), right.selectExpr("i AS k"), ["k"])


def measure_product(
    left: DataFrame, right: DataFrame
) -> tuple[Salting, list[TermSpan]]:
    """Return the result of :func:`measure_terms` and each operand's :class:`TermSpan`, in a single pass over both."""
    observations = (Observation(), Observation())
    span_metric = TermSpan.measure().alias("span")
    salting = measure_terms(
        left.observe(observations[0], span_metric),
        right.observe(observations[1], span_metric),
    )
    if not salting.n_left or not salting.n_right:
        # There is nothing to sum, and Spark may have pruned an empty operand along with its observation.
        return salting, [TermSpan(count=0, grain=0, low=0, high=0)] * 2
    return salting, [
        TermSpan.from_measure(observation.get["span"]) for observation in observations
    ]


def _join_factors(left: DataFrame, right: DataFrame, salting: Salting) -> DataFrame:
    left_df, right_df = _alias_operands(left, right)
    n_small, n_large = sorted([salting.n_left, salting.n_right])
    if (
        n_small <= BROADCAST_ROWS
        and salting.work <= 2 * n_large
        and salting.hot is None
    ):
        # Broadcast a small operand, such as a batch of updates, to avoid shuffling the large matrix.
        small_df, large_df = (
            (left_df, right_df) if salting.n_left == n_small else (right_df, left_df)
        )
        return large_df.join(broadcast(small_df), "k")
    return salting.shuffle_join(left_df, right_df)


def partial_products(
    left: DataFrame, right: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Return one row ``(i, j, v)`` for each term ``left[i, k] * right[k, j]``.

    Skewed join keys (long columns of ``left`` or rows of ``right``) are salted according to their term counts.
    Pass ``salting`` to reuse an existing result of :func:`measure_terms`.
    """
    return _join_factors(left, right, salting or measure_terms(left, right)).selectExpr(
        "i", "j", "x * y AS v"
    )


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two sparse matrices. For dense matrices, see ``blocked.multiply_blocked``."""
    salting, spans = measure_product(left, right)
    return sum_exactly(partial_products(left, right, salting), TermSpan.times(*spans))


def multiply_exactly(
    left: DataFrame, right: DataFrame, in_parts: bool = False
) -> DataFrame:
    """Multiply two sparse matrices without rounding the terms.

    Each output cell is rounded once or, with ``in_parts``, returned as parts that sum to its exact value. Either
    operand may itself be in parts. Values with few significant bits, such as counts, need only one row per cell and
    per term. Precision is lost only below 2**-1074, or for factors or terms above 2**996.

    For a large, sparse result, terms are computed in the task that sums them; see :class:`ColumnBands`. Columns that
    would overload a task fall back to the join on the inner index, which aggregates map-side before the shuffle.
    """
    salting, (left_span, right_span) = measure_product(left, right)
    x, y = col("x"), col("y")
    term = (
        explode(array(x * y, product_error(x, y)))
        if left_span.rounds_times(right_span)
        else x * y
    )
    span = left_span.times_unrounded(right_span, salting.work)

    def sum_terms(pairs_df: DataFrame, *partition_cols: str) -> DataFrame:
        exact_terms = pairs_df.select(*partition_cols, "i", "j", term.alias("v"))
        return (sum_in_parts if in_parts else sum_exactly)(exact_terms, span).drop(
            *partition_cols
        )

    left_df, right_df = _alias_operands(left, right)
    bands = ColumnBands.measure(left_df, right_df, salting)
    if bands is None:
        return sum_terms(_join_factors(left, right, salting))
    skewed_pairs = _join_factors(left, right.filter(bands.is_overloaded()), bands.terms)
    return sum_terms(bands.pair(left_df, right_df), "task").unionByName(
        sum_terms(skewed_pairs)
    )


def multiply_chain(
    first: DataFrame, second: DataFrame, *rest: DataFrame, exact: bool = False
) -> DataFrame:
    """Multiply several matrices from left to right, materializing each intermediate product.

    Intermediate products are rounded unless ``exact`` is set. In exact mode every output cell is correctly rounded, so
    the result does not depend on how the factors are grouped, and ``b.T @ m @ b`` is bitwise symmetric if ``m`` is.
    With full-precision values, each factor adds one or two parts to every intermediate cell.
    """
    product, (*middle_factors, last_factor) = first, (second, *rest)
    for factor in middle_factors:
        intermediate = (
            multiply_exactly(product, factor, in_parts=True)
            if exact
            else multiply(product, factor)
        )
        product = snapshot(intermediate).rows
    return (
        multiply_exactly(product, last_factor)
        if exact
        else multiply(product, last_factor)
    )


def _expand_shorter_sides(
    left: Snapshot, right: Snapshot, wanted: DataFrame
) -> DataFrame:
    row_counts = left.rows.groupBy("i").agg(count("*").alias("row_length"))
    column_counts = right.rows.groupBy("j").agg(count("*").alias("column_length"))
    with_counts = lookup(
        lookup(wanted.select("i", "j"), row_counts, ["i"]), column_counts, ["j"]
    )
    join_plan = snapshot(
        with_counts.selectExpr("i", "j", "row_length <= column_length AS along_row")
    ).rows

    row_pairs = lookup(
        balanced_join(join_plan.filter("along_row"), left.rows, ["i"]),
        right,
        ["k", "j"],
    )
    column_pairs = lookup(
        balanced_join(join_plan.filter("NOT along_row"), right.rows, ["j"]),
        left,
        ["i", "k"],
    )
    return row_pairs.unionByName(column_pairs).selectExpr("i", "j", "x * y AS v")


def masked_products(left: DataFrame, right: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the terms of the output cells in the mask ``wanted``, whose coordinates ``(i, j)`` must be unique.

    Each cell is the dot product of a row and a column. The one with fewer entries is expanded and looked up in the
    other, so a requested cell is cheap even in a very long column, and cells outside the mask are never computed.
    """
    return _expand_shorter_sides(*map(snapshot, _alias_operands(left, right)), wanted)


def multiply_masked(left: DataFrame, right: DataFrame, wanted: DataFrame) -> DataFrame:
    """Compute only the ``wanted`` cells of a product; see :func:`masked_products`. Each operand is scanned once."""
    (left_snapshot, left_span), (right_snapshot, right_span) = map(
        snapshot_with_span, _alias_operands(left, right), ("x", "y")
    )
    return sum_exactly(
        _expand_shorter_sides(left_snapshot, right_snapshot, wanted),
        left_span.times(right_span),
    )


def multiply_vector(cells: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply a matrix by a vector ``(i, x)`` of any size and return the result as ``(i, v)``."""
    vector_snapshot, vector_span = snapshot_with_span(
        vector.selectExpr("i AS j", "x"), "x"
    )
    terms = lookup(cells, vector_snapshot, ["j"]).selectExpr("i", "v * x AS v")
    return sum_exactly(terms, vector_span.times(*TermSpan.of(cells)))


def gram(cells: DataFrame) -> DataFrame:
    """Compute the upper triangle (``i <= j``) of the Gram matrix. The lower triangle is filtered out in the join."""
    transposed = transpose(cells)
    salting, spans = measure_product(transposed, cells)
    return sum_exactly(
        partial_products(transposed, cells, salting).filter("i <= j"),
        TermSpan.times(*spans),
    )
