"""Resumable job that computes powers of a sparse square matrix by repeated squaring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallywick.operators.matrix.product import multiply, multiply_exactly
from tallywick.sources.filesystem import Location
from tallywick.sources.scratch import snapshot


def _exponent_chain(exponent: int) -> list[int]:
    """Return the square-and-multiply exponents after 1: even ones double the previous exponent, odd ones add 1."""
    if exponent == 1:
        return []
    return [*_exponent_chain(exponent - 1 if exponent % 2 else exponent // 2), exponent]


def matrix_power(
    cells: DataFrame, exponent: int, path: str, exact: bool = False
) -> DataFrame:
    """Raise a matrix to a positive power, checkpointing every intermediate power under ``path``.

    A later run on the same matrix resumes from the checkpoints. Directories are named after a digest of the
    matrix, so checkpoints from a different matrix are never reused.

    If ``exact``, only the final power is rounded, so a cell is absent if and only if it is 0. Intermediate powers are
    stored as unrounded parts, whose number grows with the exponent, so this suits small exponents or values with few
    significant bits.
    """
    if exponent < 1:
        raise ValueError(f"the exponent must be positive, not {exponent}")
    spark = cells.sparkSession
    base = snapshot(
        cells.select("i", "j", "v"),
        digest=expr("hex(nvl(bit_xor(xxhash64(i, j, v)), 0))"),
    )
    power = base.rows
    prefix = "exact-power" if exact else "power"
    for step_exponent in _exponent_chain(exponent):
        in_parts = exact and step_exponent < exponent
        checkpoint = Location(
            spark,
            f"{path}/{base.measures['digest']}/{'parts' if in_parts else prefix}-{step_exponent}",
        )
        if not (checkpoint / "_FINISHED").exists():
            factor = base.rows if step_exponent % 2 else power
            product = (
                multiply_exactly(power, factor, in_parts)
                if exact
                else multiply(power, factor)
            )
            product.write.parquet(checkpoint.path, mode="overwrite")
            (checkpoint / "_FINISHED").write_text("")
        power = spark.read.schema(base.rows.schema).parquet(checkpoint.path)
    return power
