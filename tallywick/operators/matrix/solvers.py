"""Iterative solvers for large sparse systems. Vectors are ``(i, x)`` DataFrames and stay distributed."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallywick.operators.joins import lookup
from tallywick.operators.matrix.cells import transpose
from tallywick.operators.matrix.linear_map import LinearMap
from tallywick.sources.scratch import snapshot

# An iteration has stalled if the ratio of the new residual norm to the previous one exceeds this value.
_STALL_RATIO = 0.999

_SEARCH_COLUMNS = ["image", "move_image", "residual"]


class NotConvergedError(RuntimeError):
    """Raised when an iterative method does not converge within its iteration limit."""


def minimize_residual(
    matvec: Callable[[DataFrame], DataFrame],
    rhs: DataFrame,
    tolerance: float,
    max_iterations: int = 1_000,
    plain_steps_converge: bool = False,
) -> DataFrame:
    """Solve a linear system given only its matrix-vector product ``matvec``, which must preserve every input index.

    Each update is the linear combination of the residual and the previous update that minimizes the residual norm.
    For a symmetric positive semi-definite matrix this is the conjugate residual method. It can stall on other
    matrices; if ``plain_steps_converge`` is set, it then falls back to Richardson iteration (``x += residual``).

    Stops once the residual norm is at most ``tolerance`` times the norm of ``rhs``.
    """
    dot_exprs = {
        f"{a}_{b}": expr(f"nvl(sum({a} * {b}), 0)")
        for a in _SEARCH_COLUMNS
        for b in _SEARCH_COLUMNS
    }

    def with_residual_image(vectors: DataFrame) -> DataFrame:
        return vectors.join(
            matvec(vectors.selectExpr("i", "residual AS x")).toDF("i", "image"), "i"
        )

    initial = rhs.selectExpr("i", "0D", "x", "0D", "0D").toDF(
        "i", "x", "residual", "move", "move_image"
    )
    state, norms, use_richardson = (
        snapshot(with_residual_image(initial), **dot_exprs),
        [],
        False,
    )
    for _ in range(max_iterations):
        gram = np.reshape([state.measures[name] for name in dot_exprs], (3, 3))
        norms.append(math.sqrt(gram[2, 2]))
        if not np.isfinite(gram).all():
            break
        if norms[-1] <= tolerance * norms[0]:
            return state.rows.select("i", "x")
        use_richardson |= (
            plain_steps_converge
            and len(norms) > 1
            and norms[-1] > _STALL_RATIO * norms[-2]
        )
        alpha, beta = (
            (1.0, 0.0)
            if use_richardson
            else np.linalg.lstsq(gram[:2, :2], gram[:2, 2])[0].tolist()
        )
        updated = state.rows.withColumns(
            {
                "move": expr(f"{alpha}D * residual + {beta}D * move"),
                "move_image": expr(f"{alpha}D * image + {beta}D * move_image"),
            }
        ).selectExpr(
            "i",
            "x + move AS x",
            "residual - move_image AS residual",
            "move",
            "move_image",
        )
        state = state.advance(with_residual_image(updated), **dot_exprs)
    raise NotConvergedError(
        f"no solution within a tolerance of {tolerance:g} after {len(norms)} iterations"
    )


def solve_cgls(
    cells: DataFrame,
    labels: DataFrame,
    tolerance: float = 1e-12,
    max_iterations: int = 1_000,
) -> DataFrame:
    """Return the least-squares coefficients ``(i, x)`` fitting ``cells`` to ``labels``, which must cover every row.

    Uses CGLS, the conjugate gradient variant that tracks the residual of the original system. It stops when the
    residual is orthogonal to the columns within ``tolerance``. The squared error then exceeds its minimum by a fraction
    of at most ``(tolerance / s)**2``, where s is the smallest non-zero singular value. It also stops on an exact fit,
    and otherwise raises :class:`NotConvergedError`.
    """
    sq_norm_exprs = {
        name: expr(f"sum({name} * {name})") for name in ("residual", "image")
    }
    gradient_sq_norm = expr("sum(slope * slope)")
    with LinearMap(cells) as matrix, LinearMap(transpose(cells)) as matrix_t:
        row_state = snapshot(
            labels.selectExpr("i", "x AS residual", "0D AS image"), **sq_norm_exprs
        )
        initial = matrix_t.times(labels).selectExpr(
            "i", "0D AS x", "x AS slope", "0D AS direction"
        )
        col_state = snapshot(initial, slope=gradient_sq_norm)
        exact_fit_tol, alpha, beta = 1e-28 * row_state.measures["residual"], 0.0, 0.0
        for _ in range(max_iterations):
            with_direction = col_state.rows.selectExpr(
                "i", "x", f"slope + {beta}D * direction AS direction"
            )
            image = matrix.times(with_direction.selectExpr("i", "direction AS x")).toDF(
                "i", "image"
            )
            residual = row_state.rows.selectExpr(
                "i", f"residual - {alpha}D * image AS residual"
            )
            row_state, gamma = (
                row_state.advance(residual.join(image, "i"), **sq_norm_exprs),
                col_state.measures["slope"],
            )
            if (
                gamma <= tolerance**2 * row_state.measures["residual"]
                or row_state.measures["residual"] <= exact_fit_tol
            ):
                return col_state.rows.select("i", "x")
            alpha = gamma / row_state.measures["image"]
            grad = matrix_t.times(
                row_state.rows.selectExpr("i", f"residual - {alpha}D * image AS x")
            ).toDF("i", "slope")
            updated = with_direction.selectExpr(
                "i", f"x + {alpha}D * direction AS x", "direction"
            )
            col_state = col_state.advance(
                updated.join(grad, "i"), slope=gradient_sq_norm
            )
            beta = col_state.measures["slope"] / gamma
    raise NotConvergedError(
        f"the squared error is not at its least after {max_iterations} iterations"
    )


class Solution(NamedTuple):
    """The solution ``(i, x)`` and the rows excluded from the system, ``(i, diagonal, off_diagonal)``."""

    x: DataFrame
    left_out: DataFrame


def solve_diagonally_dominant(
    cells: DataFrame,
    rhs: DataFrame,
    tolerance: float = 1e-6,
    max_iterations: int = 1_000,
) -> Solution:
    """Solve ``cells @ x = rhs`` over the strictly diagonally dominant rows. The matrix need not be symmetric.

    Other rows are excluded and their unknowns are treated as 0. Raises :class:`NotConvergedError` unless the
    residual norm falls to at most ``tolerance`` times the norm of ``rhs``.
    """
    row_stats = cells.groupBy("i").agg(
        expr("sum(if(i = j, v, 0)) AS diagonal"),
        expr("sum(if(i = j, 0, abs(v))) AS off_diagonal"),
    )
    is_dominant = expr("abs(diagonal) > off_diagonal")
    unknowns = snapshot(row_stats.filter(is_dominant).select("i", "diagonal"))
    system = lookup(
        lookup(cells, unknowns, ["i"], "semi"),
        unknowns.select(col("i").alias("j"), "diagonal"),
        ["j"],
    )
    system_rhs = unknowns.rows.join(rhs, "i", "left").selectExpr("i", "nvl(x, 0) AS x")

    # Dividing each column by its diagonal entry turns Richardson into Jacobi iteration, which converges under
    # diagonal dominance. Half the tolerance is reserved for rounding error.
    with LinearMap(system.selectExpr("i", "j", "v / diagonal AS v")) as scaled:
        scaled_x = minimize_residual(
            scaled.times,
            system_rhs,
            tolerance / 2,
            max_iterations,
            plain_steps_converge=True,
        )
    x = scaled_x.join(unknowns.rows, "i").selectExpr("i", "x / diagonal AS x")
    return Solution(x, row_stats.filter(~is_dominant))
