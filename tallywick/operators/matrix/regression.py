"""Covariance and least squares for matrices whose rows are observations. Missing cells are treated as 0.

A narrow matrix is reduced to its small triangular factor R in one pass. For a wide matrix that factor would be too
large, so the computation stays fully distributed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from tallywick.operators.joins import lookup
from tallywick.operators.matrix.cells import transpose
from tallywick.operators.matrix.product import partial_products
from tallywick.operators.matrix.solvers import solve_cgls
from tallywick.operators.matrix.tall import triangular_factor
from tallywick.sources.scratch import snapshot

MAX_NARROW_COLUMNS = 512

INTERCEPT = "intercept"


def _narrow_triangular_factor(
    cells: DataFrame, labels: DataFrame | None = None
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the non-empty columns' indexes and the R factor of ``[1, columns, label]``, or None for a wide matrix."""
    column_counts = sorted(cells.groupBy("j").count().take(MAX_NARROW_COLUMNS + 1))
    if len(column_counts) > MAX_NARROW_COLUMNS:
        return None
    columns = np.array([j for j, _ in column_counts], dtype=np.int64)
    rows = cells.groupBy("i").agg(expr("collect_list(struct(j, v)) AS cells"))
    labelled = (
        rows.withColumn("x", lit(0.0)) if labels is None else rows.join(labels, "i")
    )

    def to_dense(batch: pa.RecordBatch) -> np.ndarray:
        dense = np.zeros((batch.num_rows, len(columns)))
        positions = np.searchsorted(columns, batch["j"].flatten().to_numpy())
        dense[batch["j"].value_parent_indices().to_numpy(), positions] = (
            batch["v"].flatten().to_numpy()
        )
        return np.column_stack([np.ones(batch.num_rows), dense, batch["x"].to_numpy()])

    max_count = max((count for _, count in column_counts), default=0)
    return columns, triangular_factor(
        labelled.select("cells.j", "cells.v", "x"),
        max_count,
        len(columns) + 2,
        to_dense,
    )


def _wide_covariance(cells: DataFrame) -> DataFrame:
    """Compute covariance from the Gram matrix minus the scaled outer product of the column sums.

    The outer product also ensures that every pair of columns appears in the output.
    """
    n_rows = cells.select("i").distinct().count()
    # Centre fully populated columns to avoid catastrophic cancellation. The rest contain zeros, so have a wide spread.
    shifts = cells.groupBy("j").agg(
        F.count("*").alias("n"), expr(f"if(count(*) = {n_rows}, avg(v), 0) AS shift")
    )
    shifted = snapshot(
        lookup(cells, shifts, ["j"], frequency="n").selectExpr(
            "i", "j", "v - shift AS v"
        )
    ).rows
    sums = shifted.groupBy("j").agg(F.sum("v").alias("v")).withColumn("i", lit(0))
    corrections = partial_products(
        transpose(sums), sums.withColumn("v", -col("v") / n_rows)
    )
    terms = (
        partial_products(transpose(shifted), shifted)
        .union(corrections)
        .filter("i <= j")
    )
    return terms.groupBy("i", "j").agg(
        try_divide(F.sum("v"), lit(n_rows - 1)).alias("covariance")
    )


def covariance(cells: DataFrame) -> DataFrame:
    """Compute the sample ``covariance`` of every pair of columns ``i <= j`` over the non-empty rows.

    The covariance is null if there is only one such row.
    """
    factorization = _narrow_triangular_factor(cells)
    if factorization is None:
        return _wide_covariance(cells)
    columns, r_factor = factorization
    # Factoring out the leading column of ones centres the other columns; its squared norm is the row count.
    centred = r_factor[1:, 1:]
    n_rows = round(r_factor[0, 0] ** 2)
    row_idx, col_idx = np.triu_indices(len(columns))
    scatter = pa.table(
        {
            "i": columns[row_idx],
            "j": columns[col_idx],
            "v": (centred.T @ centred)[row_idx, col_idx],
        }
    )
    scatter_df = cells.sparkSession.createDataFrame(scatter)
    return scatter_df.select(
        "i", "j", try_divide("v", lit(n_rows - 1)).alias("covariance")
    )


def _wide_least_squares(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Solve least squares with CGLS after scaling each column to unit norm.

    A fully populated column may be nearly constant, and so nearly collinear with the intercept. Subtracting its minimum
    isolates the variation without rounding error. Other columns contain zeros, so they already have a wide spread.
    """
    targets = snapshot(labels.join(cells.select("i").distinct(), "i"))
    shift_expr = expr(f"if(count(*) = {targets.n_rows}, min(v), 0) AS shift")
    shifts = snapshot(cells.groupBy("j").agg(F.count("*").alias("n"), shift_expr))
    shifted = lookup(cells, shifts, ["j"], frequency="n").selectExpr(
        "i", "string(j) AS j", "v - shift AS v"
    )
    design = shifted.union(targets.rows.select("i", lit(INTERCEPT), lit(1.0)))
    norm_expr = expr("nvl(nullif(sqrt(sum(v * v)), 0), 1) AS length")
    norms = snapshot(design.groupBy("j").agg(norm_expr, F.count("*").alias("n")))
    with snapshot(
        lookup(design, norms, ["j"], frequency="n").selectExpr(
            "i", "j", "v / length AS v"
        )
    ) as normalized:
        solution = solve_cgls(normalized.rows, targets.rows)
    weights = (
        solution.toDF("j", "x")
        .join(norms.rows, "j")
        .selectExpr("j AS term", "x / length AS weight")
    )
    weights_with_shifts = weights.join(
        shifts.rows.selectExpr("string(j) AS term", "shift"), "term"
    )
    intercept_corrections = weights_with_shifts.select(
        lit(INTERCEPT), -col("weight") * col("shift")
    )
    return (
        weights.union(intercept_corrections)
        .groupBy("term")
        .agg(F.sum("weight").alias("weight"))
    )


def least_squares(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a linear model to ``labels (i, x)`` on the non-empty, labelled rows and return ``(term, weight)``.

    Each term is a column index or ``intercept``. Linearly dependent columns share their weight. Raises
    ``NotConvergedError`` if the iterative solver for wide matrices does not reach the least-squares solution.
    """
    training = snapshot(lookup(cells, labels.select("i"), ["i"], "semi"))
    if not training.n_rows:
        return training.rows.selectExpr("string(j) AS term", "v AS weight")
    factorization = _narrow_triangular_factor(training.rows, labels)
    if factorization is None:
        return _wide_least_squares(training.rows, labels)
    columns, r_factor = factorization
    design, target = r_factor[:, :-1], r_factor[:, -1]
    norms = np.linalg.norm(design, axis=0)
    weights = np.linalg.lstsq(design / norms, target, rcond=1e-12)[0] / norms
    terms = [INTERCEPT, *map(str, columns)]
    return cells.sparkSession.createDataFrame(
        pa.table({"term": terms, "weight": weights})
    )
