"""Shared helpers for streaming jobs: file sources, triggers and exactly-once updates of a stored table.

A job takes a streaming DataFrame from any source and returns its running query. Without an ``interval`` it
processes the available data and stops; with one, such as ``"1 minute"``, it keeps running on that trigger. The
checkpoint is stored next to the output, so starting the same job on the same path resumes it.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallywick.session import STATE_SETTINGS, STATE_STORE_PROVIDER_KEY
from tallywick.sources.running_totals import RunningTotals
from tallywick.sources.scratch import scratch_scope
from tallywick.sources.stored_table import Merge, StoredTable
from tallywick.sources.tables import SCHEMAS


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that scans a directory recursively and processes each file once, oldest first."""
    reader = spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", "36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_feed(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir``, using the declared schema of the named table."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(input_dir)
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured."""
    missing_configs = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    overrides = missing_configs if STATE_STORE_PROVIDER_KEY in missing_configs else {}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def start(
    stream_df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``process_batch`` must be idempotent, as the latest batch may be replayed."""

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_batch_with_cleanup).option(
        "checkpointLocation", f"{path}/checkpoint"
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return triggered_writer.start()


def _start_exactly_once_query(
    table: StoredTable | RunningTotals,
    stream_df: DataFrame,
    apply_batch: Callable[[str, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"stream-{batch_id}"
        if table.has_applied(batch_name):
            # A replayed batch must still be consumed, or the query's state store would miss its rows.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            apply_batch(batch_name, batch_df)

    return start(stream_df, table.path, process_batch, interval)


def merge_stream_into_table(
    table: StoredTable,
    stream_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    merge_fn: Merge,
    interval: str | None,
) -> StreamingQuery:
    """Aggregate each micro-batch and merge the result into ``table`` exactly once.

    For stateful streams, ``aggregate_fn`` should evaluate its batch only once, as every evaluation reloads the state.
    """
    return _start_exactly_once_query(
        table,
        stream_df,
        lambda batch_name, batch_df: table.apply(
            batch_name, aggregate_fn(batch_df), merge_fn
        ),
        interval,
    )


def accumulate(
    table: RunningTotals,
    stream_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`merge_stream_into_table`, but for a table that sums the partial aggregates of its batches."""
    return _start_exactly_once_query(
        table,
        stream_df,
        lambda batch_name, batch_df: table.apply(batch_name, aggregate_fn(batch_df)),
        interval,
    )
