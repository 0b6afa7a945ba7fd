"""Tall-and-skinny matrices stored as *blocks*: one row ``(i, x)`` per index, where ``x`` is an array."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, sequence, spark_partition_id, transform

from tallywick.functions.arrays import from_numpy_rows, to_numpy_rows
from tallywick.functions.numbers import hashed_uniform
from tallywick.operators.joins import estimate_task_count

# Number of R factors merged at once, either in a task or in the final merge on the driver.
FAN_IN = 32


def random_block(
    indices: DataFrame, width: int, seed: int, low: float = -1.0
) -> DataFrame:
    """Return a block with one row per distinct ``i`` and reproducible random values between ``low`` and 1."""
    columns = sequence(lit(1), lit(width))
    values = transform(
        columns, lambda column: low + (1 - low) * hashed_uniform(lit(seed), "i", column)
    )
    return indices.select("i").distinct().withColumn("x", values)


def map_rows(block: DataFrame, func: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Transform a block's arrays by applying ``func`` to each batch as a two-dimensional NumPy array."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = func(to_numpy_rows(batch["x"]))
            yield pa.record_batch({"i": batch["i"], "x": from_numpy_rows(rows)})

    return block.mapInArrow(
        map_batches, f"i {dict(block.dtypes)['i']}, x array<double>"
    )


def triangular_factor(
    rows: DataFrame,
    n_rows: int,
    width: int,
    to_dense: Callable[[pa.RecordBatch], np.ndarray] | None = None,
) -> np.ndarray:
    """Compute the square R factor of a tall matrix's QR decomposition, so that ``R.T @ R`` is its Gram matrix.

    Uses TSQR: each task factors its own rows, and the factors are merged in a tree reduction (Demmel et al.,
    "Communication-optimal Parallel and Sequential QR and LU Factorizations", 2012). This preserves twice as many
    significant digits as computing the Gram matrix directly. ``to_dense`` converts a batch of ``rows`` to matrix
    rows; by default the array column ``x`` is used. ``n_rows`` only determines the number of tasks.
    """

    def batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return batch["x"].flatten().to_numpy().reshape(-1, width)

    def compute_r_factor(chunks: Iterator[np.ndarray]) -> np.ndarray:
        r_factor = np.zeros((width, width))
        for chunk in chunks:
            r_factor = np.linalg.qr(np.vstack([r_factor, chunk]), mode="r")
        return r_factor

    def factor_partitions(
        df: DataFrame, to_matrix: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        def factor_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "x": from_numpy_rows(
                        compute_r_factor(map(to_matrix, batches)).reshape(1, -1)
                    )
                }
            )

        return df.mapInArrow(factor_batches, "x array<double>")

    n_tasks = estimate_task_count(rows.sparkSession, n_rows * width)
    factors = factor_partitions(
        (rows if to_dense else rows.select("x")).coalesce(n_tasks),
        to_dense or batch_to_matrix,
    )
    while n_tasks > FAN_IN:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        with_partition_id = factors.withColumn("origin", spark_partition_id())
        factors = factor_partitions(
            with_partition_id.repartition(n_tasks, "origin"), batch_to_matrix
        )
    return compute_r_factor(map(batch_to_matrix, factors.toArrow().to_batches()))
