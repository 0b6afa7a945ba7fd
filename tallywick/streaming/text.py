"""Streaming word statistics. The stored counts are the only state, so nothing is duplicated in a state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tallywick.operators.joins import lookup
from tallywick.operators.text.counts import (
    added_date,
    word_count,
    word_length_histogram,
)
from tallywick.sources.running_totals import RunningTotals
from tallywick.sources.scratch import snapshot
from tallywick.sources.stored_table import StoredTable, make_aggregate_merge
from tallywick.streaming.runner import accumulate, merge_stream_into_table


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.drop("n").columns).agg(F.sum("n").alias("n"))


def word_count_table(spark: SparkSession, path: str) -> RunningTotals:
    """Return the ``(word, n)`` table maintained by :func:`stream_word_count`."""
    return RunningTotals(spark, path, "word string, n bigint", _sum_counts)


def stream_word_count(
    lines_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a running count of every token in the stream."""
    return accumulate(
        word_count_table(lines_df.sparkSession, path),
        lines_df.select("line"),
        word_count,
        interval,
    )


def get_daily_length_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the ``(added_date, word_length, n)`` table maintained by :func:`stream_daily_word_lengths`."""
    year = expr("nvl(year(added_date), 0)")
    return StoredTable(
        spark, path, "added_date date, word_length int, n bigint", "year", year
    )


def stream_daily_word_lengths(
    lines_df: DataFrame, files_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a word-length histogram per ``added_date``, which is null for files missing from ``files_df``.

    ``files_df`` is read once, when the stream starts.
    """
    file_dates_snapshot = snapshot(files_df.select("file_id", added_date()))

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return word_length_histogram(
            lookup(batch_df, file_dates_snapshot, ["file_id"], "left"),
            by=["added_date"],
        )

    table = get_daily_length_table(lines_df.sparkSession, path)
    return merge_stream_into_table(
        table,
        lines_df.select("file_id", "line"),
        aggregate_batch,
        make_aggregate_merge(_sum_counts),
        interval,
    )
