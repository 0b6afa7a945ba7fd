"""Helpers for building projections."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, struct


def as_column(column: Column | str) -> Column:
    """Return a ``Column`` given either a column or its name."""
    return col(column) if isinstance(column, str) else column


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns for a ``select`` so that each is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines projected expressions into every filter condition that references them.
    Spark cannot do that with generator output, so the columns are wrapped in a generator.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
