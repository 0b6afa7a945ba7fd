"""Stored matrices updated from a stream. A cell that sums to exactly 0 is omitted until it becomes nonzero again.

Sums are stored without rounding, so results do not depend on batch boundaries or batch order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallywick.operators.matrix.cells import (
    clean_cells,
    filter_valid_cells,
    filter_valid_deltas,
)
from tallywick.operators.matrix.exact_sums import (
    DIGIT_FIELDS,
    add_digits,
    from_digits,
    to_digits,
)
from tallywick.operators.matrix.product import partial_products
from tallywick.sources.running_totals import RunningTotals
from tallywick.sources.scratch import snapshot
from tallywick.sources.stored_table import pin_settings
from tallywick.streaming.repeats import deduplicate_stream
from tallywick.streaming.runner import accumulate


def cell_sum_table(spark: SparkSession, path: str) -> RunningTotals:
    """Return the ``(matrix, i, j, v)`` table maintained by :func:`stream_cell_sums`."""
    return RunningTotals(
        spark,
        path,
        f"matrix string, i bigint, j bigint, {DIGIT_FIELDS}",
        add_digits,
        from_digits,
    )


def stream_cell_sums(
    deltas_df: DataFrame,
    cells_df: DataFrame,
    matrix_names: Sequence[str],
    path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Apply each incoming delta exactly once to the named matrices, which are initialized from ``cells_df``."""
    pin_settings(
        deltas_df.sparkSession, path, job="cell sums", matrices=sorted(matrix_names)
    )
    table = cell_sum_table(deltas_df.sparkSession, path)
    table.apply(
        "initial",
        to_digits(clean_cells(cells_df.filter(col("matrix").isin(*matrix_names)))),
    )
    deduplicated_df = deduplicate_stream(
        filter_valid_deltas(deltas_df, *matrix_names), ["delta_id"]
    ).drop("delta_id")
    return accumulate(
        table,
        deduplicated_df,
        lambda batch_df: add_digits(to_digits(batch_df)),
        interval,
    )


def product_table(spark: SparkSession, path: str) -> RunningTotals:
    """Return the ``(i, j, v)`` table maintained by :func:`stream_matrix_product`."""
    return RunningTotals(
        spark, path, f"i bigint, j bigint, {DIGIT_FIELDS}", add_digits, from_digits
    )


def stream_matrix_product(
    left_df: DataFrame, right_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the product of the streaming ``(i, j, v)`` cells in ``left_df`` and the static matrix ``right_df``.

    A product is linear in its left operand, so each batch adds only the product of its own new cells.
    """
    right_snapshot_df = snapshot(right_df).rows
    return accumulate(
        product_table(left_df.sparkSession, path),
        deduplicate_stream(
            filter_valid_cells(left_df.select("i", "j", "v")), ["i", "j"]
        ),
        lambda batch_df: add_digits(
            to_digits(partial_products(snapshot(batch_df).rows, right_snapshot_df))
        ),
        interval,
    )
