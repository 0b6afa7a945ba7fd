"""Random projections for reducing the dimensionality of matrix rows."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    collect_list,
    lit,
    xxhash64,
    zip_with,
)

from tallywick.functions.arrays import from_numpy_rows, to_numpy_rows
from tallywick.operators.joins import Salting


def project_rows(cells: DataFrame, dimensions: int = 128, seed: int = 0) -> DataFrame:
    """Multiply by a random sign matrix with ``dimensions`` columns and return ``(i, projected)``.

    Norms and distances are preserved up to a relative standard error of ``1 / sqrt(2 * dimensions)``
    (Achlioptas, "Database-friendly Random Projections", 2001). The random matrix is never materialized or joined:
    row j is derived from the bits of a hash of j.
    """

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_row_id = np.zeros(0, np.int64)
        last_sum = np.zeros((0, dimensions))
        for batch in batches:
            bits = np.unpackbits(
                to_numpy_rows(batch["signs"]).view(np.uint8), axis=1, count=dimensions
            )
            values = batch["v"].to_numpy()[:, None] / math.sqrt(dimensions)
            row_ids, offsets = np.unique(
                np.r_[last_row_id, batch["i"].to_numpy()], return_index=True
            )
            sums = np.add.reduceat(
                np.vstack([last_sum, np.where(bits, values, -values)]), offsets
            )
            # Carry over the last matrix row, since it may continue in the next batch.
            last_row_id, last_sum = row_ids[-1:], sums[-1:]
            yield pa.record_batch(
                {"i": row_ids[:-1], "projected": from_numpy_rows(sums[:-1])}
            )
        yield pa.record_batch(
            {"i": last_row_id, "projected": from_numpy_rows(last_sum)}
        )

    salting = Salting.for_counts(cells.groupBy("i").count(), ["i"])
    hashes = (
        xxhash64(lit(seed), lit(index), "j")
        for index in range(math.ceil(dimensions / 64))
    )
    sorted_cells = salting.spread(salting.left(cells)).sortWithinPartitions("i")
    with_signs = sorted_cells.select("i", "v", array(*hashes).alias("signs"))
    partial_sums = with_signs.mapInArrow(
        project_partition, "i bigint, projected array<double>"
    )
    if salting.hot is None:
        return partial_sums
    zeros = array_repeat(lit(0.0), dimensions)
    total = aggregate(
        collect_list("projected"),
        zeros,
        lambda acc, vec: zip_with(acc, vec, lambda x, y: x + y),
    )
    return partial_sums.groupBy("i").agg(total.alias("projected"))
