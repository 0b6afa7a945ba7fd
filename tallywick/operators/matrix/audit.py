"""Data quality reports for stored matrices and matrix files. Shapes have the schema ``(matrix, n_rows, n_cols)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, struct, when

from tallywick.operators.joins import lookup
from tallywick.operators.matrix.cells import is_within_shape, clean_cells
from tallywick.sources.matrix_files import parse_matrix_lines
from tallywick.sources.scratch import snapshot

# Aggregations over a matrix's per-row (`is_row`) and per-column summaries.
_PROFILE_AGGREGATES = {
    "n_cells": "nvl(sum(n) FILTER (WHERE inside AND is_row), 0)",
    "n_outside": "nvl(sum(n) FILTER (WHERE NOT inside AND is_row), 0)",
    "rows_used": "count_if(inside AND is_row)",
    "cols_used": "count_if(inside AND NOT is_row)",
    "longest_row": "nvl(max(n) FILTER (WHERE inside AND is_row), 0)",
    "longest_col": "nvl(max(n) FILTER (WHERE inside AND NOT is_row), 0)",
    "frobenius": "sqrt(nvl(sum(squares) FILTER (WHERE inside AND is_row), 0))",
    "min_v": "min(least_v) FILTER (WHERE inside)",
    "max_v": "max(greatest_v) FILTER (WHERE inside)",
}


def profile_matrices(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Profile each declared matrix: actual sparsity, value range, Frobenius norm and maximum row and column cell counts.

    ``n_outside`` counts out-of-bounds cells; the other columns describe only in-bounds cells.
    """
    flagged = lookup(clean_cells(cells), shapes, ["matrix"]).withColumn(
        "inside", is_within_shape()
    )
    unpivoted = flagged.selectExpr(
        "matrix", "inside", "v", "stack(2, true, i, false, j) AS (is_row, index)"
    )
    summaries = unpivoted.groupBy("matrix", "inside", "is_row", "index").agg(
        count("*").alias("n"),
        expr("sum(v * v) AS squares"),
        F.min("v").alias("least_v"),
        F.max("v").alias("greatest_v"),
    )
    profiles = summaries.groupBy("matrix").agg(
        *(expr(sql).alias(name) for name, sql in _PROFILE_AGGREGATES.items())
    )
    zero_fill_cols = [
        name for name in _PROFILE_AGGREGATES if name not in ("min_v", "max_v")
    ]
    all_profiles = shapes.join(profiles, "matrix", "left").fillna(0, zero_fill_cols)
    sparsity = expr(
        "if(n_rows > 0 AND n_cols > 0, 1 - n_cells / (double(n_rows) * n_cols), NULL)"
    )
    return all_profiles.select(
        "matrix", *_PROFILE_AGGREGATES, sparsity.alias("sparsity")
    )


def audit_matrix_lines(lines: DataFrame, shapes: DataFrame) -> DataFrame:
    """Report the lines of ``(file_id, line_no, matrix, line)`` that fail a quality check, with the ``reason``.

    Besides syntax and bounds errors, the reasons are ``conflict`` (different values for the same coordinate),
    ``repeat`` (a duplicate of an earlier cell) and ``stored_zero``.
    """
    report_cols = ["file_id", "line_no", "matrix", "reason"]
    typed_lines = parse_matrix_lines(lookup(lines, shapes, ["matrix"], "left"))
    parsed = snapshot(typed_lines.select(*report_cols, "i", "j", "v")).rows
    valid_cells = parsed.filter(isnull("reason"))
    cell_key = ["i", "j", "matrix"]
    position = struct("file_id", "line_no")
    cell_stats = valid_cells.groupBy(*cell_key).agg(
        count("*").alias("n"),
        expr("min(v) < max(v) AS differ"),
        F.min(position).alias("earliest"),
    )
    with_stats = lookup(
        valid_cells, cell_stats.filter("n > 1"), cell_key, "left", frequency="n"
    )
    reason = (
        when(col("differ"), "conflict")
        .when(position != col("earliest"), "repeat")
        .when(col("v") == 0, "stored_zero")
    )
    findings = parsed.select(*report_cols).union(
        with_stats.withColumn("reason", reason).select(*report_cols)
    )
    return findings.filter(isnotnull("reason"))
