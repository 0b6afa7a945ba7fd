"""Tall-skinny QR decomposition (TSQR) with an explicit Q, computed by a tree of Householder factorizations.

Groups of rows are factored independently, and their stacked R factors are factored recursively. Q is the product of
the local Q factors down that tree. Unlike ``A @ inverse(R)``, it stays orthonormal if columns are linearly dependent.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, lit, pmod, xxhash64

from tallywick.functions.arrays import from_numpy_rows, to_numpy_rows
from tallywick.sources.scratch import snapshot

# Each task must hold several R factors in memory, which limits the number of columns.
MAX_COLUMNS = 4_096
GROUP_CELLS = 2**20
_MIN_TRIANGLES_PER_GROUP = 4

_BLOCK = "i bigint, x array<double>"


def _to_sorted_arrays(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_block = block.sort_by("i")
    return sorted_block["i"].to_numpy(), to_numpy_rows(
        sorted_block["x"].combine_chunks()
    )


def _factor_group(group: pa.Table) -> pa.Table:
    """Factor one group. Rows of Q keep their original indexes; rows of R are numbered from ``group * width``."""
    indexes, rows = _to_sorted_arrays(group)
    q, r = np.linalg.qr(rows)
    signs = np.where(r.diagonal() < 0, -1.0, 1.0)
    group_id = group["group"][0].as_py()
    return pa.table(
        {
            "i": np.append(indexes, group_id * r.shape[1] + np.arange(len(r))),
            "x": pa.concat_arrays(
                [from_numpy_rows(q * signs), from_numpy_rows(r * signs[:, None])]
            ),
            "group": np.full(len(q) + len(r), group_id),
            "in_q": np.arange(len(q) + len(r)) < len(q),
        }
    )


def _multiply_group(own: pa.Table, from_above: pa.Table) -> pa.Table:
    indexes, rows = _to_sorted_arrays(own)
    return pa.table(
        {"i": indexes, "x": from_numpy_rows(rows @ _to_sorted_arrays(from_above)[1])}
    )


def _factor_block(
    block: DataFrame, n_rows: int, width: int
) -> tuple[DataFrame, DataFrame]:
    """Recursively factor a block of at most ``n_rows`` rows and return Q and R as blocks."""
    n_groups = max(
        math.ceil(n_rows / max(GROUP_CELLS // width, _MIN_TRIANGLES_PER_GROUP * width)),
        1,
    )
    grouped = block.withColumn("group", pmod(xxhash64("i"), lit(n_groups))).groupBy(
        "group"
    )
    factors = snapshot(
        grouped.applyInArrow(_factor_group, f"{_BLOCK}, group bigint, in_q boolean")
    ).rows
    local_q = factors.filter("in_q")
    stacked_r = factors.filter("NOT in_q").select("i", "x")
    if n_groups == 1:
        return local_q.select("i", "x"), stacked_r
    parent_q, r = _factor_block(stacked_r, n_groups * width, width)
    parent_q_groups = parent_q.withColumn("group", expr(f"i div {width}")).groupBy(
        "group"
    )
    return (
        local_q.groupBy("group")
        .cogroup(parent_q_groups)
        .applyInArrow(_multiply_group, _BLOCK),
        r,
    )


def qr_factors(cells: DataFrame) -> DataFrame:
    """Return every cell of ``Q`` and of the upper triangle of ``R``, including zeros, as ``(factor, i, j, v)``.

    Only rows and columns with at least one cell are part of the matrix. Q keeps the input's row indexes and R its
    column indexes; their inner index lies in ``[0, min(n_rows, n_columns))``. The diagonal of R is non-negative.
    """
    columns = np.sort(
        cells.select("j").distinct().limit(MAX_COLUMNS + 1).toArrow()["j"].to_numpy()
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"a matrix with more than {MAX_COLUMNS} columns is too wide to be factored by groups of rows"
        )

    @arrow_udf("array<double>")
    def to_dense_row(indexes: pa.Array, values: pa.Array) -> pa.Array:
        dense = np.zeros((len(indexes), len(columns)))
        dense[
            indexes.value_parent_indices(), np.searchsorted(columns, indexes.flatten())
        ] = values.flatten()
        return from_numpy_rows(dense)

    with snapshot(
        cells.groupBy("i").agg(expr("collect_list(struct(j, v)) AS cells"))
    ) as sparse:
        block = sparse.rows.select("i", to_dense_row("cells.j", "cells.v").alias("x"))
        q, r = _factor_block(block, sparse.n_rows, max(len(columns), 1))
    column_lookup = cells.sparkSession.createDataFrame(
        pa.table({"place": np.arange(len(columns)), "j": columns})
    )
    r_cells = (
        r.selectExpr("i", "posexplode(x) AS (place, v)")
        .filter("place >= i")
        .join(broadcast(column_lookup), "place")
    )
    return q.selectExpr("'Q' AS factor", "i", "posexplode(x) AS (j, v)").union(
        r_cells.selectExpr("'R'", "i", "j", "v")
    )
