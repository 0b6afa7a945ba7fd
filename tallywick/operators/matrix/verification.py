"""Verify a stored matrix product without recomputing it (Freivalds, 1977)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallywick.functions.numbers import hashed_uniform, is_finite
from tallywick.operators.joins import lookup


def _sum_by_row(terms: DataFrame) -> DataFrame:
    return terms.groupBy("i").agg(
        F.sum("x").alias("x"), F.sum("magnitude").alias("magnitude")
    )


def find_mismatched_rows(
    left: DataFrame,
    right: DataFrame,
    product: DataFrame,
    tolerance: float = 1e-11,
    seed: int = 0,
) -> DataFrame:
    """Return the rows ``(i)`` where ``product`` differs from ``left @ right`` by a wrong, missing or extra cell.

    Compares ``product @ r`` with ``left @ (right @ r)`` for a random vector r, so the cost scales with the number
    of cells rather than multiplications. A difference of up to ``tolerance`` times the magnitude of the terms is
    treated as rounding error. Errors within a row are very unlikely to cancel that closely for a random r.
    """
    random_weight = 1 + hashed_uniform(lit(seed), "j")

    def apply_random_weights(cells: DataFrame) -> DataFrame:
        term = col("v") * random_weight
        return cells.select("i", term.alias("x"), F.abs(term).alias("magnitude"))

    right_sums = _sum_by_row(apply_random_weights(right)).withColumnRenamed("i", "j")
    expected = lookup(left, right_sums, ["j"]).selectExpr(
        "i", "-v * x AS x", "abs(v) * magnitude AS magnitude"
    )
    differences = _sum_by_row(apply_random_weights(product).unionByName(expected))
    return differences.filter(
        ~is_finite("x") | (F.abs("x") > tolerance * col("magnitude"))
    ).select("i")
