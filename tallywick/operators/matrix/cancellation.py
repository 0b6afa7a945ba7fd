"""Exact zero detection, so that a tiled product has the same sparsity pattern as the join-based product.

A cell is 0 if its terms, each a product rounded to a double, cancel. Summation order and fused multiply-adds in BLAS
can leave round-off where terms cancel, or produce 0 where they do not. Each sum therefore tracks the magnitude of its
terms, and the few sums within rounding error of 0 are recomputed exactly. No value is dropped just for being small.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tallywick.operators.matrix.product import multiply_masked
from tallywick.sources.scratch import snapshot


def sum_with_cancellation_check(
    partials: DataFrame, max_terms: int, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Aggregate partial sums into the product, recomputing cells that are NaN or within rounding error of 0.

    Each row ``(i, j, v, magnitude)`` holds the sum of up to ``max_terms`` terms and the sum of their absolute values.
    """
    error_bound = (
        f"count(*) * {max_terms} * (sum(magnitude) * pow(2, -51) + pow(2, -1074))"
    )
    sums = partials.groupBy("i", "j").agg(
        F.sum("v").alias("v"), expr(f"{error_bound} AS slack")
    )
    flagged = sums.selectExpr(
        "i", "j", "v", "abs(v) <= slack OR isnan(v) AS is_doubtful"
    )
    materialized = snapshot(flagged, n_doubtful=count_if("is_doubtful"))
    nonzero_cells = materialized.rows.filter("NOT is_doubtful").drop("is_doubtful")
    if not materialized.measures["n_doubtful"]:
        return nonzero_cells
    return nonzero_cells.union(
        multiply_masked(left, right, materialized.rows.filter("is_doubtful"))
    )
