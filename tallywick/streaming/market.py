"""Streaming candles and prices. Late trades are always merged into the stored partial candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tallywick.functions.clock import DAY_MS, MINUTE_MS
from tallywick.jobs.candle_tables import candle_table, ensure_job_and_width
from tallywick.jobs.candles import aggregate_trade_lines
from tallywick.operators.market.candles import (
    PARTIAL_CANDLE_SCHEMA,
    finalize_candles,
    merge_candles,
    partial_candles,
)
from tallywick.operators.market.settings import CandleSettings
from tallywick.operators.market.trades import (
    bucket_trades,
    is_valid_trade,
    select_trades,
)
from tallywick.operators.ordering import top_per_group
from tallywick.sources.quarantine import write_quarantine
from tallywick.sources.stored_table import StoredTable, make_aggregate_merge
from tallywick.sources.trade_files import TRADE_COLUMNS, parse_trade_files
from tallywick.streaming.repeats import deduplicate_stream
from tallywick.streaming.runner import (
    merge_stream_into_table,
    start,
    create_file_stream_reader,
)

# Determines the price board's partition layout: changing it requires rebuilding the table.
PRICE_BOARD_BUCKETS = 4


def _get_live_candle_table(spark: SparkSession, path: str) -> StoredTable:
    return candle_table(spark, path, f"{PARTIAL_CANDLE_SCHEMA}, n_trades bigint")


def stream_candles(
    trades_df: DataFrame,
    path: str,
    width_ms: int = MINUTE_MS,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the trading session's candles and trade counts. The state store holds the deal IDs seen."""
    ensure_job_and_width(trades_df.sparkSession, path, "live candles", width_ms)
    deduplicated_df = deduplicate_stream(
        select_trades(trades_df).select(*TRADE_COLUMNS), ["deal_id"]
    )
    return merge_stream_into_table(
        _get_live_candle_table(trades_df.sparkSession, path),
        bucket_trades(deduplicated_df, width_ms),
        lambda batch_df: partial_candles(batch_df, count("*").alias("n_trades")),
        make_aggregate_merge(
            lambda partials_df: merge_candles(
                partials_df, F.sum("n_trades").alias("n_trades")
            )
        ),
        interval,
    )


def read_live_candles(spark: SparkSession, path: str) -> DataFrame:
    """Read the candles maintained by :func:`stream_candles`."""
    return finalize_candles(_get_live_candle_table(spark, path).read())


def watch_trade_files(
    spark: SparkSession,
    input_dir: str,
    path: str,
    width_ms: int = 15 * MINUTE_MS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the session's candles from raw trade files. Invalid lines go to ``<path>/quarantine``."""
    table = candle_table(spark, path, PARTIAL_CANDLE_SCHEMA)
    settings = CandleSettings(width_ms, date_from=None, date_to=None)
    settings.validate(spark)
    ensure_job_and_width(spark, path, "watched files", width_ms)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials_df, invalid_df = aggregate_trade_lines(batch_df, settings)
        write_quarantine(
            invalid_df, f"{path}/quarantine/batch={batch_id}", "trade lines"
        )
        table.apply(
            f"stream-{batch_id}", partials_df, make_aggregate_merge(merge_candles)
        )

    return start(
        parse_trade_files(
            create_file_stream_reader(spark, files_per_batch).text(input_dir)
        ),
        path,
        process_batch,
        interval,
    )


def read_watched_candles(spark: SparkSession, path: str) -> DataFrame:
    """Read the candles maintained by :func:`watch_trade_files`."""
    return finalize_candles(candle_table(spark, path, PARTIAL_CANDLE_SCHEMA).read())


def _get_price_board_table(spark: SparkSession, path: str) -> StoredTable:
    bucket = pmod(xxhash64("symbol"), lit(PRICE_BOARD_BUCKETS))
    return StoredTable(spark, path, PARTIAL_CANDLE_SCHEMA, "bucket", bucket)


def _get_latest_daily_candles(daily_partials: DataFrame) -> DataFrame:
    return top_per_group(merge_candles(daily_partials), ["symbol"], [desc("start")], 1)


def stream_price_board(
    trades_df: DataFrame, path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain each symbol's latest 24-hour daily candle. Duplicates do not affect it, so the query is stateless."""
    bucketed_df = bucket_trades(
        trades_df.filter(is_valid_trade()).select(*TRADE_COLUMNS),
        DAY_MS,
        time_from="0000",
    )
    return merge_stream_into_table(
        _get_price_board_table(trades_df.sparkSession, path),
        bucketed_df,
        partial_candles,
        make_aggregate_merge(_get_latest_daily_candles),
        interval,
    )


def read_price_board(spark: SparkSession, path: str) -> DataFrame:
    """Return each symbol's latest trade with the open, high and low prices for that day."""
    daily_candles_df = _get_price_board_table(spark, path).read()
    return daily_candles_df.selectExpr(
        "symbol",
        "last.ts AS last_ts",
        "last.deal_id AS last_deal_id",
        "last.price AS last_price",
        "first.price AS day_open",
        "high AS day_high",
        "low AS day_low",
    )
