"""The Moore-Penrose pseudo-inverse of a matrix of any shape and rank.

The matrix is split into the connected components of its bipartite row-column graph, which can be inverted
independently. Each small component is inverted by SVD in a single task. Large components are inverted together by the
Newton-Schulz iteration ``X <- 2 X - X P X`` (Ben-Israel and Cohen, 1966), which needs only blocked matrix products.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, least, when

from tallywick.operators.graph.components import component_leaders
from tallywick.operators.joins import lookup, estimate_task_count
from tallywick.operators.matrix.blocked import multiply_rounded, choose_tile_side
from tallywick.operators.matrix.cells import drop_zeros, transpose
from tallywick.operators.matrix.solvers import NotConvergedError
from tallywick.operators.ordering import with_row_number
from tallywick.sources.scratch import Snapshot, run_and_free_intermediates, snapshot

# Maximum dense size (rows times columns) of a component that is inverted in a single task.
MAX_TASK_POSITIONS = 2**21
# Treat a singular value as 0 below this fraction of its component's largest, or if its reciprocal nears overflow.
RANK_CUTOFF = 1e-8
_LEAST_SINGULAR_VALUE = 1e-300
# Each step doubles X along weak singular directions, so this many steps resolve values down to about ``RANK_CUTOFF``.
MAX_STEPS = 60


def _invert_component(cells: pa.Table) -> pa.Table:
    (rows, i), (columns, j) = (
        np.unique(cells[name].to_numpy(), return_inverse=True)
        for name in ("row", "column")
    )
    dense = np.zeros((len(rows), len(columns)))
    dense[i, j] = cells["v"].to_numpy()
    u, singular_values, vt = np.linalg.svd(dense, full_matrices=False)
    rank = np.count_nonzero(
        singular_values > max(RANK_CUTOFF * singular_values[0], _LEAST_SINGULAR_VALUE)
    )
    inverse = vt[:rank].T / singular_values[:rank] @ u[:, :rank].T
    i, j = np.nonzero(inverse)
    return pa.table({"i": columns[i], "j": rows[j], "v": inverse[i, j]})


def _relative_asymmetry(square: DataFrame) -> float:
    """Return ``norm(A - A.T) / norm(A)`` for a square matrix A, using the Frobenius norm."""
    pair_sums = square.groupBy(least("i", "j"), greatest("i", "j")).agg(
        expr("sum(v * signum(i - j)) AS gap"), expr("sum(v * v) AS square")
    )
    return pair_sums.selectExpr("sqrt(2 * sum(gap * gap) / sum(square))").first()[0]


def _newton_schulz_step(matrix: DataFrame, x: DataFrame, side: int) -> Snapshot:
    xpx = multiply_rounded(multiply_rounded(x, matrix, side), x, side)
    terms = x.selectExpr("i", "j", "2 * v AS v", "v AS change").union(
        xpx.selectExpr("i", "j", "-v", "-v")
    )
    next_x = terms.groupBy("i", "j").agg(
        F.sum("v").alias("v"), F.sum("change").alias("change")
    )
    return snapshot(next_x, change=expr("sqrt(sum(change * change) / sum(v * v))"))


def _iterate_newton_schulz(
    matrix: Snapshot, dense_size: float, tolerance: float
) -> DataFrame:
    """Compute the pseudo-inverse of a matrix whose components each have unit Frobenius norm.

    Each step updates X by ``X - X P X``. Once that is small, so is the residual ``P - P X P``, because X would still be
    doubling along any unconverged singular direction of P. Rounding can make ``X P`` and ``P X`` asymmetric without
    affecting either residual, so symmetry is checked at the end.
    """
    side = choose_tile_side(2 * int(dense_size))
    inverse = snapshot(transpose(matrix.rows))
    for _ in range(MAX_STEPS):
        with inverse as previous:
            inverse = run_and_free_intermediates(
                partial(
                    _newton_schulz_step,
                    matrix.rows,
                    previous.rows.select("i", "j", "v"),
                    side,
                )
            )
        if inverse.measures["change"] <= tolerance / 4:
            x = inverse.rows.select("i", "j", "v")
            products = multiply_rounded(x, matrix.rows, side), multiply_rounded(
                matrix.rows, x, side
            )
            if max(map(_relative_asymmetry, products)) <= tolerance:
                return x
            break
    raise NotConvergedError(
        f"a large part is too ill-conditioned to be inverted within {tolerance}"
    )


def _invert_large_components(
    cells: DataFrame, nodes: Snapshot, dense_size: float, tolerance: float
) -> DataFrame:
    """Invert components iteratively, scaling each to unit norm and transposing wide ones to keep ``X P`` small."""
    with_max_abs = lookup(
        cells, cells.groupBy("leader").agg(expr("max(abs(v)) AS peak")), ["leader"]
    )
    norms = with_max_abs.groupBy("leader").agg(
        expr("max(peak) * sqrt(sum(pow(v / peak, 2))) AS length")
    )
    tall_index_exprs = "if(is_wide, j, i) AS i", "if(is_wide, i, j) AS j"
    normalized = snapshot(
        lookup(cells, norms, ["leader"]).selectExpr(
            *tall_index_exprs, "v / length AS v", "length"
        )
    )
    inverse = _iterate_newton_schulz(
        normalized.select("i", "j", "v"), dense_size, tolerance
    )

    scales = normalized.rows.selectExpr("j AS i", "length").distinct()
    indexed = lookup(
        lookup(inverse, scales, ["i"]),
        nodes.select(col("node").alias("i"), "index", "is_column"),
        ["i"],
    )
    indexed = lookup(
        indexed,
        nodes.select(col("node").alias("j"), col("index").alias("other")),
        ["j"],
    )
    return indexed.selectExpr(
        "if(is_column, index, other) AS i",
        "if(is_column, other, index) AS j",
        "v / length AS v",
    )


def pseudoinverse(cells: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Return the non-zero cells of the pseudo-inverse X of a matrix P, where ``i`` is a column and ``j`` a row of P.

    ``P X P = P``, ``X P X = X`` and the symmetry of ``P X`` and ``X P`` hold to a relative error of 1e-6, or of
    ``tolerance`` for components too large for a single task. Such a component raises ``NotConvergedError`` if the ratio
    of its largest to its smallest non-zero singular value exceeds about 1e6.
    """
    input_df = snapshot(cells.selectExpr("i AS row", "j AS column", "v")).rows
    node_keys = input_df.selectExpr(
        "stack(2, false, row, true, column) AS (is_column, index)"
    ).distinct()
    nodes = snapshot(
        with_row_number(node_keys, ["is_column", "index"], "node"),
        n_first=expr("count_if(NOT is_column)"),
    )
    row_nodes = nodes.rows.filter("NOT is_column").selectExpr(
        "index AS row", "node AS i"
    )
    column_nodes = nodes.rows.filter("is_column").selectExpr(
        "index AS column", "node AS j"
    )
    edges = snapshot(
        lookup(lookup(input_df, row_nodes, ["row"]), column_nodes, ["column"])
    )

    component_ids = component_leaders(edges.select("i", "j"))
    is_row = col("i") < nodes.measures["n_first"]
    height = count_if(is_row).cast("double")
    width = count_if(~is_row)
    shapes = component_ids.rows.groupBy("leader").agg(
        (height * width).alias("positions"), (width > height).alias("is_wide")
    )
    is_large = col("positions") > MAX_TASK_POSITIONS
    small_total, large_total = (
        F.sum(when(condition, col("positions"))) for condition in (~is_large, is_large)
    )
    components = snapshot(shapes, small=small_total, large=large_total)
    component_cells = lookup(
        lookup(edges.rows, component_ids, ["i"]), components, ["leader"]
    )

    n_partitions = estimate_task_count(
        cells.sparkSession, components.measures["small"] or 0
    )
    small_cells = (
        component_cells.filter(~is_large)
        .select("leader", "row", "column", "v")
        .repartition(n_partitions, "leader")
    )
    inverse = small_cells.groupBy("leader").applyInArrow(
        _invert_component, "i bigint, j bigint, v double"
    )
    if components.measures["large"]:
        inverse = inverse.union(
            _invert_large_components(
                component_cells.filter(is_large),
                nodes,
                components.measures["large"],
                tolerance,
            )
        )
    return drop_zeros(inverse)
