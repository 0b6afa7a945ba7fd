"""Open, high, low and close (OHLC) prices per symbol and time bucket.

A *partial* candle keeps its ``first`` and ``last`` trade instead of the opening and closing price. Partial
candles can be merged in any order, so they can be rolled up, stored and updated without rereading the trades.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from tallywick.functions.clock import HOUR_MS, MINUTE_MS
from tallywick.operators.market.settings import SESSION_CLOSE_TIME, SESSION_OPEN_TIME
from tallywick.operators.market.trades import (
    Resolution,
    bucket_start,
    bucket_trades,
    deduplicate_trades,
    select_trades,
)
from tallywick.operators.ordering import sort_by_key

PRICES = ["open", "high", "low", "close"]

# Partial candles use sort-based aggregation, which is faster when the first key column is numeric.
CANDLE_KEY = ("start", "symbol")

CANDLE_SCHEMA = "symbol string, start timestamp_ntz, open double, high double, low double, close double"

_TRADE_STRUCT_TYPE = "struct<ts: timestamp_ntz, deal_id: bigint, price: double>"
PARTIAL_CANDLE_SCHEMA = f"symbol string, start timestamp_ntz, first {_TRADE_STRUCT_TYPE}, high double, low double, last {_TRADE_STRUCT_TYPE}"


def _trade_struct() -> Column:
    """Return a trade as a struct that sorts by timestamp, then deal ID, then price."""
    return struct("ts", "deal_id", "price")


def partial_candles(
    bucketed: DataFrame, *more: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Build one partial candle per symbol, start and ``by`` columns, with the extra aggregates in ``more``."""
    # A leading hash of the full key lets the sort separate candles by sort prefix alone, without reading the rows.
    partials = bucketed.groupBy(
        xxhash64(*CANDLE_KEY).alias("_hash"), *CANDLE_KEY, *by
    ).agg(
        F.min(_trade_struct()).alias("first"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(_trade_struct()).alias("last"),
        *more,
    )
    return partials.drop("_hash")


def merge_candles(
    partials: DataFrame, *more: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Merge partial candles with the same symbol, start and ``by`` columns."""
    return partials.groupBy(*CANDLE_KEY, *by).agg(
        F.min("first").alias("first"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last").alias("last"),
        *more,
    )


def finalize_candles(partials: DataFrame) -> DataFrame:
    """Convert partial candles to ``(symbol, start, open, high, low, close)``, keeping any extra columns."""
    extra_cols = partials.drop(
        "symbol", "start", "first", "high", "low", "last"
    ).columns
    with_open_close = partials.withColumns(
        {"open": col("first.price"), "close": col("last.price")}
    )
    return with_open_close.select("symbol", "start", *PRICES, *extra_cols)


def aggregate_open_close(bucketed: DataFrame) -> DataFrame:
    """Return the prices of each bucket's first and last trade: ``(symbol, start, open, close)``."""
    return finalize_candles(partial_candles(bucketed)).drop("high", "low")


def aggregate_high_low(bucketed: DataFrame) -> DataFrame:
    """Return each bucket's highest and lowest price: ``(symbol, start, high, low)``."""
    return finalize_candles(partial_candles(bucketed)).drop("open", "close")


def candles(
    trades: DataFrame,
    width_ms: int = HOUR_MS,
    securities: str | None = None,
    date_from: str | None = None,
    date_to: str | None = None,
    time_from: str = SESSION_OPEN_TIME,
    time_to: str = SESSION_CLOSE_TIME,
    resolution: Resolution = "minute",
) -> DataFrame:
    """Return one ``(symbol, start, open, high, low, close)`` row per symbol and bucket with valid trades.

    Each task pre-aggregates its trades into partial candles before the single shuffle, so heavily traded
    symbols and duplicated trades do not skew it.
    """
    selected = select_trades(trades, securities, date_from, date_to, time_from, time_to)
    return finalize_candles(
        partial_candles(bucket_trades(selected, width_ms, time_from, resolution))
    )


def sort_candles(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Sort candles globally by symbol and start."""
    return sort_by_key(df, ["symbol", "start"], num_partitions)


def candles_with_volume(
    trades: DataFrame, width_ms: int, time_from: str = SESSION_OPEN_TIME
) -> DataFrame:
    """Build candles from selected trades, with ``n_trades``, ``volume``, ``buy_volume`` and ``vwap``.

    A null or negative volume counts as 0. ``vwap``, the volume-weighted average price, is null without volume.
    """
    volume = greatest("volume", lit(0))
    partials = partial_candles(
        bucket_trades(
            deduplicate_trades(trades, "volume", "side"), width_ms, time_from
        ),
        count("*").alias("n_trades"),
        F.sum(volume).alias("volume"),
        F.sum(when(col("side") == "B", volume).otherwise(0)).alias("buy_volume"),
        try_divide(F.sum(col("price") * volume), F.sum(volume)).alias("vwap"),
    )
    return finalize_candles(partials)


def zoom_levels(
    trades: DataFrame, widths_minutes: Sequence[int], time_from: str = SESSION_OPEN_TIME
) -> DataFrame:
    """Build candles with ``n_trades`` from selected trades at several widths, identified by ``width_minutes``.

    The trades are read once; every width is rolled up from their one-minute candles.
    """
    bucketed = bucket_trades(deduplicate_trades(trades), MINUTE_MS, time_from)
    minute_candles = partial_candles(bucketed, count("*").alias("n_trades"))
    buckets = [
        (lit(width), bucket_start("start", width * MINUTE_MS, time_from))
        for width in widths_minutes
    ]
    levels = inline(array(*(struct(*bucket) for bucket in buckets))).alias(
        "width_minutes", "start"
    )
    exploded = minute_candles.select(levels, *minute_candles.drop("start").columns)
    merged = merge_candles(
        exploded, F.sum("n_trades").alias("n_trades"), by=["width_minutes"]
    )
    return finalize_candles(merged).select(
        "width_minutes", "symbol", "start", *PRICES, "n_trades"
    )


def price_quantiles(trades: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute outlier-resistant daily price quantiles of selected trades: ``p05``, ``p50`` and ``p95``.

    Each is a traded price whose rank error is at most ``1 / accuracy`` of the day's ``n_trades``. Only
    mergeable sketches are shuffled by symbol and day.
    """
    by_symbol_day = deduplicate_trades(trades).groupBy(
        "symbol", to_date("ts").alias("trade_date")
    )
    quantiles = percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    return by_symbol_day.agg(
        count("*").alias("n_trades"),
        *(quantiles[i].alias(name) for i, name in enumerate(["p05", "p50", "p95"])),
    )
