"""Low-rank matrix factorization by alternating least squares (ALS). Both factors are distributed blocks ``(i, x)``.

Each row update needs only sums over its cells, which are partially aggregated before the shuffle. Unlike in MLlib's
ALS, a popular column is therefore never collected in a single task, and indexes are not limited to 32 bits.

The *loss* is the squared error divided by the cells' sum of squares. Iteration stops once the loss has changed by at
most ``tolerance`` over the second half of the sweeps. Reaching ``max_sweeps`` first raises ``NotConvergedError``.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    expr,
    lit,
    stddev_pop,
)

from tallywick.functions.arrays import dot
from tallywick.operators.joins import lookup
from tallywick.operators.matrix.cells import transpose
from tallywick.operators.matrix.linear_map import LinearMap
from tallywick.operators.matrix.row_bands import RowBands
from tallywick.operators.matrix.solvers import NotConvergedError
from tallywick.operators.matrix.tall import map_rows, random_block
from tallywick.sources.scratch import Snapshot, snapshot

_DESCENT_SWEEPS = 20
# Rows per coordinate descent batch, sized to fit in the CPU cache.
_DESCENT_ROWS = 4096


def _has_converged(losses: list[float], tolerance: float, max_sweeps: int) -> bool:
    if len(losses) > 1 and abs(losses[len(losses) // 2 - 1] - losses[-1]) <= tolerance:
        return True
    if len(losses) >= max_sweeps:
        raise NotConvergedError(
            f"the loss has not settled within {tolerance:g} after {max_sweeps} sweeps"
        )
    return False


def _fit_ridge(
    observed: LinearMap, fixed_factors: DataFrame, rank: int, penalty: float
) -> DataFrame:
    """Fit each row by ridge regression with the columns fixed. ``x`` holds the factors, bias and squared error."""
    inputs = [*(f"x[{k}]" for k in range(rank)), "1D", f"(v - x[{rank}])"]
    triu_rows, triu_cols = np.triu_indices(len(inputs))
    products = [
        f"sum({inputs[i]} * {inputs[j]})"
        for i, j in zip(triu_rows, triu_cols, strict=True)
    ]
    sums = (
        observed.meet(fixed_factors)
        .groupBy("i")
        .agg(expr(f"array({', '.join(products)}) AS x"))
    )

    def solve(rows: np.ndarray) -> np.ndarray:
        gram = np.zeros((len(rows), len(inputs), len(inputs)))
        gram[:, triu_rows, triu_cols] = gram[:, triu_cols, triu_rows] = rows
        factors = np.linalg.solve(
            gram[:, :-1, :-1] + penalty * np.eye(rank + 1), gram[:, :-1, -1:]
        )[:, :, 0]
        residual_coeffs = np.column_stack([factors, -np.ones(len(rows))])
        return np.column_stack(
            [factors, np.einsum("ra,rab,rb->r", residual_coeffs, gram, residual_coeffs)]
        )

    return map_rows(sums, solve)


@dataclass(frozen=True)
class LowRankModel:
    """Factors of a partially observed, standardized matrix. Each ``x`` holds the factors followed by a bias."""

    rows: Snapshot
    columns: Snapshot
    rank: int
    mean: float
    scale: float
    losses: list[float]

    @classmethod
    def fit(
        cls,
        observed: DataFrame,
        rank: int = 5,
        penalty: float = 1.0,
        tolerance: float = 0.002,
        max_sweeps: int = 200,
        seed: int = 0,
    ) -> "LowRankModel":
        """Fit the model to the ``observed`` cells only. Missing cells are treated as unknown rather than 0."""
        with snapshot(observed, mean=avg("v"), scale=stddev_pop("v")) as materialized:
            mean = materialized.measures["mean"] or 0.0
            scale = materialized.measures["scale"] or 1.0
            standardized = materialized.rows.withColumn("v", (col("v") - mean) / scale)
            with LinearMap(standardized) as by_row, LinearMap(
                transpose(standardized)
            ) as by_column:
                initial_factors = random_block(transpose(standardized), rank, seed)
                columns = snapshot(
                    initial_factors.withColumn("x", array_append("x", 0.0))
                )
                losses = []
                squared_error = expr(f"nvl(sum(x[{rank + 1}]), 0)")
                while not _has_converged(losses, tolerance, max_sweeps):
                    rows = _fit_ridge(by_row, columns.rows, rank, penalty)
                    columns = columns.advance(
                        _fit_ridge(by_column, rows, rank, penalty), error=squared_error
                    )
                    losses.append(
                        columns.measures["error"] / max(materialized.n_rows, 1)
                    )
                final_rows = snapshot(_fit_ridge(by_row, columns.rows, rank, penalty))
                return cls(final_rows, columns, rank, mean, scale, losses)

    def predict(self, coordinates: DataFrame) -> DataFrame:
        """Add a ``predicted`` column for each ``i, j``. Unseen indexes count as average, with zero factors and bias."""
        with_row = lookup(
            coordinates, self.rows.select("i", col("x").alias("_row")), ["i"], "left"
        )
        columns = self.columns.select(col("i").alias("j"), col("x").alias("_column"))
        default_factors = lit([0.0] * (self.rank + 1))
        row = coalesce("_row", default_factors)
        column = coalesce("_column", default_factors)
        interaction = dot(F.slice(row, 1, self.rank), F.slice(column, 1, self.rank))
        predicted = self.mean + self.scale * (
            interaction + row[self.rank] + column[self.rank]
        )
        return lookup(with_row, columns, ["j"], "left").select(
            *coordinates.columns, predicted.alias("predicted")
        )


def _store_with_gram(block: DataFrame, rank: int) -> tuple[Snapshot, np.ndarray]:
    """Materialize a block and compute its Gram matrix in the same pass."""
    triu_rows, triu_cols = np.triu_indices(rank)
    sums = ", ".join(
        f"nvl(sum(x[{i}] * x[{j}]), 0)"
        for i, j in zip(triu_rows, triu_cols, strict=True)
    )
    materialized = snapshot(block, dots=expr(f"array({sums})"))
    gram = np.zeros((rank, rank))
    gram[triu_rows, triu_cols] = gram[triu_cols, triu_rows] = materialized.measures[
        "dots"
    ]
    return materialized, gram


def _fit_non_negative(gram: np.ndarray, moments: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares for each row by coordinate descent, given the fixed factor's Gram matrix."""
    fitted = np.maximum(moments @ np.linalg.pinv(gram, rcond=1e-10), 0)
    for start in range(0, len(fitted), _DESCENT_ROWS):
        factors = fitted[start : start + _DESCENT_ROWS]
        targets = moments[start : start + _DESCENT_ROWS]
        for _ in range(_DESCENT_SWEEPS):
            for k in np.flatnonzero(gram.diagonal()):
                step = (targets[:, k] - factors @ gram[k]) / gram[k, k]
                factors[:, k] = np.maximum(factors[:, k] + step, 0)
    return fitted


class NonNegativeFactors(NamedTuple):
    """Row and column factor blocks, with the loss after each sweep."""

    rows: DataFrame
    columns: DataFrame
    losses: list[float]


def factor_non_negative(
    cells: DataFrame,
    rank: int,
    tolerance: float = 0.001,
    max_sweeps: int = 200,
    seed: int = 0,
    unit_rows: bool = False,
) -> NonNegativeFactors:
    """Compute a non-negative matrix factorization (NMF). ``unit_rows`` first normalizes rows to unit length."""
    with RowBands(cells, unit_rows) as matrix:
        (rows, row_gram), losses = (
            _store_with_gram(random_block(matrix.indexes, rank, seed, low=0.0), rank),
            [],
        )
        while True:
            with rows as previous:
                fit_columns = partial(_fit_non_negative, row_gram)
                moments, column_gram = matrix.there_and_back(
                    previous.rows, rank, fit_columns
                )
                with moments:
                    fitted = map_rows(
                        moments.rows, partial(_fit_non_negative, column_gram)
                    )
                    rows, row_gram = _store_with_gram(fitted, rank)
                # The optimal fit is orthogonal to its residual, so the squared error is ||cells||**2 - ||fit||**2.
                losses.append(
                    1 - np.vdot(row_gram, column_gram) / (matrix.squares or 1.0)
                )
                if _has_converged(losses, tolerance, max_sweeps):
                    columns = snapshot(
                        matrix.to_columns(previous.rows, rank, fit_columns)
                    )
                    return NonNegativeFactors(rows.rows, columns.rows, losses)
