"""Stored candle tables, partitioned by trade date so that a batch rewrites only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, to_date

from tallywick.functions.clock import HOUR_MS
from tallywick.jobs.daily_batches import iter_daily_batches, find_pending_dates
from tallywick.operators.joins import lookup
from tallywick.operators.market.candles import (
    CANDLE_SCHEMA,
    PARTIAL_CANDLE_SCHEMA,
    finalize_candles,
    merge_candles,
    partial_candles,
    zoom_levels,
)
from tallywick.operators.market.corrections import (
    restate_candles,
    isolate_corrected_trades,
)
from tallywick.operators.market.settings import validate_width
from tallywick.operators.market.trades import (
    bucket_trades,
    deduplicate_trades,
    select_trades,
)
from tallywick.sources.filesystem import require_safe_to_overwrite
from tallywick.sources.quarantine import write_quarantine
from tallywick.sources.scratch import snapshot
from tallywick.sources.stored_table import (
    StoredTable,
    make_aggregate_merge,
    pin_settings,
)


def candle_table(spark: SparkSession, path: str, schema: str) -> StoredTable:
    """Return a stored candle table with the given schema, partitioned by trade date."""
    return StoredTable(spark, path, schema, "trade_date", to_date("start"))


def ensure_job_and_width(
    spark: SparkSession, path: str, job: str, width_ms: int
) -> None:
    """Pin the table's job and candle width, raising if it was created by another job or with a different width."""
    validate_width(width_ms)
    pin_settings(spark, path, job=job, width_ms=width_ms)


def _incremental_candle_table(spark: SparkSession, path: str) -> StoredTable:
    extra_fields = "n_trades bigint, first_reported date, last_reported date"
    return candle_table(spark, path, f"{PARTIAL_CANDLE_SCHEMA}, {extra_fields}")


def _merge_partial_candles(partials: DataFrame) -> DataFrame:
    return merge_candles(
        partials,
        F.sum("n_trades").alias("n_trades"),
        F.min("first_reported").alias("first_reported"),
        F.max("last_reported").alias("last_reported"),
    )


def update_candle_table(
    trades: DataFrame, path: str, width_ms: int = HOUR_MS, n_batches: int = 1
) -> None:
    """Merge trades from unprocessed reporting dates into the table. Late-arriving trades update existing candles.

    Duplicates of a trade share its ``reported_at``, so they always land in the same batch. A reporting date must be
    complete when it is first processed; if its rows have changed since then, ``ValueError`` is raised.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return partial_candles(
            bucket_trades(
                deduplicate_trades(select_trades(batch_df), "reported_at"), width_ms
            ),
            count("*").alias("n_trades"),
            to_date(F.min("reported_at")).alias("first_reported"),
            to_date(F.max("reported_at")).alias("last_reported"),
        )

    ensure_job_and_width(trades.sparkSession, path, "deliveries", width_ms)
    table = _incremental_candle_table(trades.sparkSession, path)
    pending_dates = find_pending_dates(
        table.applied_items(), trades, "reported_at", "deal_id"
    )
    for batch in iter_daily_batches(trades, "reported_at", pending_dates, n_batches):
        table.apply(
            batch.name,
            aggregate_batch(batch.rows),
            make_aggregate_merge(_merge_partial_candles),
            batch.items,
        )


def read_candle_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the candles maintained by :func:`update_candle_table`, with their trade counts and reporting dates."""
    return finalize_candles(_incremental_candle_table(spark, path).read())


def _upsert_restated_candles(stored: DataFrame, restated: DataFrame) -> DataFrame:
    upserts_df = restated.filter("status != 'removed'").drop("status")
    return stored.join(restated, ["symbol", "start"], "anti").unionByName(upserts_df)


def restate_candle_table(
    trades: DataFrame, corrections: DataFrame, path: str, width_ms: int = HOUR_MS
) -> DataFrame:
    """Apply all corrections to date to the stored candles of ``trades``, initializing the table first if needed.

    Returns every candle, including removed ones, with its ``status`` relative to the uncorrected trades.
    Corrections that match none of the selected trades are quarantined in ``<path>/unmatched``.
    """
    ensure_job_and_width(trades.sparkSession, path, "restatement", width_ms)
    table = candle_table(trades.sparkSession, path, CANDLE_SCHEMA)
    bucketed_df = bucket_trades(select_trades(trades), width_ms)
    digest = expr("bit_xor(xxhash64(corrected_id, kind, new_price))")
    with snapshot(
        isolate_corrected_trades(bucketed_df, corrections), digest=digest
    ) as partials:
        table.fill(finalize_candles(merge_candles(partials.rows)))
        matched_ids = partials.rows.selectExpr("corrected_id AS deal_id").dropna()
        write_quarantine(
            lookup(corrections, matched_ids, ["deal_id"], "anti"),
            f"{path}/unmatched",
            "corrections",
        )
        restated = snapshot(restate_candles(partials.rows)).rows
    # The count in the batch name distinguishes a longer correction history from an earlier one with the same prices.
    table.apply(
        f"corrections-{corrections.count()}-{partials.measures['digest']}",
        restated,
        _upsert_restated_candles,
    )

    statuses = restated.select("symbol", "start", "status")
    return (
        table.read()
        .join(statuses, ["symbol", "start"], "full")
        .fillna({"status": "same"})
    )


def write_multi_resolution_candles(
    trades: DataFrame, path: str, widths_minutes: Sequence[int] = (1, 5, 15, 60, 480)
) -> DataFrame:
    """Overwrite ``path`` with trading-session candles at each width, partitioned by width, and read them back."""
    require_safe_to_overwrite(trades.sparkSession, path, "width_minutes=[0-9]+")
    candles_df = zoom_levels(select_trades(trades), widths_minutes)
    writer = candles_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="width_minutes")
    return (
        trades.sparkSession.read.schema(candles_df.schema)
        .parquet(path)
        .select(*candles_df.columns)
    )
