"""Sparse matrices as cell tables in coordinate (COO) format, and element-wise operations on them.

Operators expect unique coordinates and finite values. Use :func:`clean_cells` to prepare a raw table.
"""

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallywick.functions.numbers import is_finite
from tallywick.operators.matrix.exact_sums import (
    TermSpan,
    snapshot_with_span,
    sum_exactly,
    sum_native,
)

# Tags that identify the two operands and the result of a product in matrix files.
LEFT_TAG = "A"
RIGHT_TAG = "B"
PRODUCT_TAG = "C"


@dataclass(frozen=True)
class Matrix:
    """A cell table with an explicit shape, which cannot be inferred because trailing rows may be empty."""

    cells: DataFrame
    n_rows: int
    n_cols: int

    @property
    def shape(self) -> tuple[int, int]:
        return self.n_rows, self.n_cols


def is_within_shape() -> Column:
    """Check that ``i, j`` are within the bounds in columns ``n_rows, n_cols``. False if the shape is null."""
    return expr("nvl(0 <= i AND i < n_rows AND 0 <= j AND j < n_cols, false)")


def drop_zeros(cells: DataFrame) -> DataFrame:
    """Remove cells that are exactly 0 or -0. Non-zero values are kept, however small."""
    return cells.filter("v != 0")


def filter_valid_cells(cells: DataFrame) -> DataFrame:
    """Drop rows with null, non-finite or zero values. Does not deduplicate."""
    return drop_zeros(cells.filter(is_finite("v")))


def clean_cells(cells: DataFrame) -> DataFrame:
    """Drop null, non-finite and zero values and deduplicate. Rows that share a coordinate must be identical."""
    return filter_valid_cells(cells).distinct()


def select_matrix(cells: DataFrame, name: str) -> DataFrame:
    """Return the cleaned cells ``(i, j, v)`` of the named matrix from a table ``(matrix, i, j, v)``."""
    return clean_cells(cells.filter(col("matrix") == name).select("i", "j", "v"))


def transpose(cells: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return cells.withColumns({"i": col("j"), "j": col("i")})


def sum_cells(*tables: DataFrame, span: TermSpan | None = None) -> DataFrame:
    """Sum ``v`` across any number of tables, grouping by all other columns.

    Each sum is rounded once, so the result is independent of row order. Sums of exactly 0 are dropped; all others
    are kept, however small. The tables are read twice unless a ``span`` covering all their values is provided.
    """
    cells = functools.reduce(DataFrame.unionByName, tables)
    return sum_exactly(cells, span or TermSpan.of(cells)[0])


def add_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    """Add two matrices in one pass. Equivalent to :func:`sum_cells`, since a single addition rounds only once."""
    return sum_native(left.unionByName(right))


def row_sums(cells: DataFrame) -> DataFrame:
    """Return the sum of each non-empty row as a vector ``(i, x)``."""
    return cells.groupBy("i").agg(F.sum("v").alias("x"))


def exact_row_sums(cells: DataFrame) -> DataFrame:
    """Like :func:`row_sums`, but round each sum only once and omit rows that sum to exactly 0."""
    materialized, span = snapshot_with_span(cells.select("i", "v"))
    return sum_exactly(materialized.rows, span).withColumnRenamed("v", "x")


def is_left_operand() -> Column:
    """Check whether ``tag`` marks the left operand. Any other tag, including null, means the right operand."""
    return col("tag").eqNullSafe(LEFT_TAG)


def deduplicate_by_max_value(cells: DataFrame, *group_cols: str) -> DataFrame:
    """Keep the maximum value per coordinate, so the result is independent of input order, and drop zeros."""
    return drop_zeros(cells.groupBy(*group_cols, "i", "j").agg(F.max("v").alias("v")))


def split_operands(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split tagged cells ``(tag, i, j, v)`` into deduplicated left and right operands."""
    return deduplicate_by_max_value(
        cells.filter(is_left_operand())
    ), deduplicate_by_max_value(cells.filter(~is_left_operand()))


def filter_valid_deltas(deltas: DataFrame, *matrix_names: str) -> DataFrame:
    """Return the finite deltas for the named matrices as ``(delta_id, matrix, i, j, v)``. Does not deduplicate."""
    valid_deltas = deltas.filter(col("matrix").isin(*matrix_names) & is_finite("dv"))
    return valid_deltas.selectExpr("delta_id", "matrix", "i", "j", "dv AS v")


def deduplicate_deltas(deltas: DataFrame, *matrix_names: str) -> DataFrame:
    """Return the distinct rows of :func:`filter_valid_deltas`."""
    return filter_valid_deltas(deltas, *matrix_names).distinct()
