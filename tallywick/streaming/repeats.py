"""Deduplication for streams that may deliver a row more than once.

A duplicate may arrive arbitrarily late, so every key seen stays in Spark's state store. This requires the
disk-backed RocksDB state store, which ``runner.start`` configures.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Keep one row per key over the lifetime of the stream. Rows that share ``key_cols`` must be exact duplicates.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a producer that keeps resending one row would
    skew a single task. Each task therefore deduplicates within every Arrow batch before the shuffle.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {
                    **{name: batch[name] for name in key_cols},
                    "_row": np.arange(batch.num_rows),
                }
            )
            first_occurrences = indexed_keys.group_by(
                key_cols, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_occurrences["_row_min"].to_numpy())

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates(key_cols)
