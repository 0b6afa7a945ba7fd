"""Reports on the trade feed. Unless stated otherwise, each uses valid, deduplicated trades from 10:00 to 18:00."""

from pyspark.sql import DataFrame, SparkSession

from tallywick.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from tallywick.jobs import candle_tables
from tallywick.operators.market import (
    audit,
    candles,
    forecasts,
    indicators,
    returns,
    saved_runs,
    trades,
)
from tallywick.operators.market import range_candles as by_range
from tallywick.operators.market import volume_candles as by_volume
from tallywick.operators.market import volume_profile as by_price
from tallywick.operators.market.backtest import breakout_positions
from tallywick.operators.market.correlation import return_correlations
from tallywick.operators.market.futures import continuous_candles
from tallywick.operators.market.gaps import gap_filled_candles
from tallywick.operators.market.market_index import index_candles
from tallywick.operators.market.shapes import cluster_shapes
from tallywick.operators.market.time_weighted import time_weighted_prices
from tallywick.operators.ordering import with_row_number
from tallywick.sources.candle_files import format_candles
from tallywick.sources.quarantine import write_quarantine
from tallywick.sources.scratch import create_scratch_path
from tallywick.sources.tables import read_parquet, read_table

# Symbol, date and time-of-day filters for the trade extracts.
WATCHED_SYMBOLS = "QORV|K[HM]0$"
WATCHED_DATES = "20191021", "20191105"
WATCHED_HOURS = "1030", "1615"

# Train/test split: models are trained on candles before this date and score those on or after it.
FIRST_FORECAST_DATE = "20191105"


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trades")


def _read_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_trades(spark, data_dir).filter(trades.is_valid_trade())


def _read_session_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.select_trades(_read_trades(spark, data_dir))


def _build_candles(spark: SparkSession, data_dir: str, width_ms: int) -> DataFrame:
    return candles.candles(_read_trades(spark, data_dir), width_ms)


def watched_symbol_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades in the watched symbols, with no date or session filter."""
    return trades.deduplicate_trades(
        trades.filter_securities(_read_valid_trades(spark, data_dir), WATCHED_SYMBOLS)
    )


def watched_date_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades in the watched date range, with no session filter."""
    return trades.deduplicate_trades(
        trades.filter_dates(_read_valid_trades(spark, data_dir), *WATCHED_DATES)
    )


def session_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular-session trades that candles are built from."""
    return trades.deduplicate_trades(
        trades.filter_session(_read_valid_trades(spark, data_dir))
    )


def bucketed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the start of its 90-second bucket, computed at minute resolution."""
    return trades.bucket_trades(session_trades(spark, data_dir), 90 * SECOND_MS)


def trade_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades for the watched symbols, dates and hours, each with the start of its 7-minute candle."""
    filtered_df = trades.select_trades(
        _read_trades(spark, data_dir), WATCHED_SYMBOLS, *WATCHED_DATES, *WATCHED_HOURS
    )
    return trades.bucket_trades(
        trades.deduplicate_trades(filtered_df), 7 * MINUTE_MS, WATCHED_HOURS[0]
    )


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC candles per symbol and clock hour."""
    return _build_candles(spark, data_dir, HOUR_MS)


def minute_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open and close per symbol and minute, breaking ties within a millisecond by ``deal_id``."""
    return candles.aggregate_open_close(
        trades.bucket_trades(_read_session_trades(spark, data_dir), MINUTE_MS)
    )


def session_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high and low per symbol and session."""
    return candles.aggregate_high_low(
        trades.bucket_trades(_read_session_trades(spark, data_dir), DAY_MS)
    )


def numbered_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly candles with a 1-based row number, ``place``, ordered by symbol and start."""
    return with_row_number(
        hourly_candles(spark, data_dir), ["symbol", "start"], "place", first=1
    )


def candle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format hourly candles as report lines."""
    return format_candles(hourly_candles(spark, data_dir))


def candle_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 10-, 20- and 55-period breakouts on 5-minute candles and return each position with its profit."""
    return breakout_positions(
        _build_candles(spark, data_dir, 5 * MINUTE_MS), lookbacks=(10, 20, 55)
    )


def market_index_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute candles for an equal-weighted index of all symbols, with a base value of 1000."""
    return index_candles(_read_session_trades(spark, data_dir))


def second_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-second candles."""
    return candles.candles(
        _read_trades(spark, data_dir), SECOND_MS, resolution="millisecond"
    )


def candles_by_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles for every saved parameter set. Invalid sets are logged with their rejection reasons."""
    settings_df = read_table(spark, data_dir, "candle_settings")
    return saved_runs.candles_by_settings(_read_trades(spark, data_dir), settings_df)


def candles_with_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 5-minute candles with trade count, volume, buy volume and VWAP."""
    return candles.candles_with_volume(
        _read_session_trades(spark, data_dir), 5 * MINUTE_MS
    )


def time_weighted_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average price (TWAP) of each 5-minute candle."""
    return time_weighted_prices(_read_session_trades(spark, data_dir), 5 * MINUTE_MS)


def candles_multi_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles at every chart resolution, from one minute to the full session."""
    return candle_tables.write_multi_resolution_candles(
        _read_trades(spark, data_dir), create_scratch_path(spark, "zoom-levels")
    )


def candles_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 15-minute candles per symbol, forward-filling the close into intervals with no trades."""
    return gap_filled_candles(_read_trades(spark, data_dir), 15 * MINUTE_MS)


def heikin_ashi_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 5-minute Heikin-Ashi candles."""
    return indicators.heikin_ashi(_build_candles(spark, data_dir, 5 * MINUTE_MS))


def volume_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build volume candles of 100 lots each."""
    return by_volume.volume_candles(_read_session_trades(spark, data_dir), lots=100)


def range_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build candles that close once their high-low range exceeds 0.2% of their opening price."""
    return by_range.range_candles(_read_session_trades(spark, data_dir), distance=0.002)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily candles from the approximate 5th, 50th and 95th price percentiles."""
    return candles.price_quantiles(_read_session_trades(spark, data_dir))


def candle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect doji, hammer and engulfing patterns in hourly candles."""
    return indicators.patterns(hourly_candles(spark, data_dir))


def candle_moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-period Bollinger Bands on 5-minute closes, at two standard deviations."""
    return indicators.bollinger_bands(_build_candles(spark, data_dir, 5 * MINUTE_MS))


def candle_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD (12, 26, 9) on 5-minute closes."""
    return indicators.macd(_build_candles(spark, data_dir, 5 * MINUTE_MS))


def candle_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) and average true range (ATR) on 5-minute candles."""
    return indicators.rsi_atr(_build_candles(spark, data_dir, 5 * MINUTE_MS))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily return and overnight gap."""
    return returns.daily_returns(_build_candles(spark, data_dir, DAY_MS))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return returns.top_movers(_build_candles(spark, data_dir, DAY_MS), limit=10)


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from its 5-minute closes."""
    return returns.realized_volatility(_build_candles(spark, data_dir, 5 * MINUTE_MS))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown from its one-minute closes."""
    return returns.max_drawdown(_build_candles(spark, data_dir, MINUTE_MS))


def return_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly returns for every symbol pair with at least ten overlapping hours."""
    correlations_df = return_correlations(
        hourly_candles(spark, data_dir), min_shared=10
    )
    return correlations_df.withColumnRenamed("n_shared", "n_hours")


def candle_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual log range of each hourly candle."""
    return forecasts.forecast_ranges(
        hourly_candles(spark, data_dir), FIRST_FORECAST_DATE
    )


def candle_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each hourly candle rises, with the actual outcome."""
    return forecasts.forecast_directions(
        hourly_candles(spark, data_dir), FIRST_FORECAST_DATE
    )


def candle_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group 5-minute candles into eight clusters by shape."""
    return cluster_shapes(_build_candles(spark, data_dir, 5 * MINUTE_MS), n_clusters=8)


def price_spike_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades that deviate more than 5% from the close of the last completed one-minute candle."""
    return audit.find_price_spikes(
        _read_session_trades(spark, data_dir), tolerance=0.05
    )


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily volume by price, flagging the point of control and the 70% value area."""
    return by_price.volume_profile(_read_session_trades(spark, data_dir))


def continuous_futures_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly candles that track each future's highest-volume contract, back-adjusted at every roll."""
    return continuous_candles(_read_session_trades(spark, data_dir))


def trade_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all feed rows by category: duplicate, invalid, off-session, used and late."""
    return audit.audit_feed(_read_trades(spark, data_dir))


def candle_settling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 5-minute candles still missing a trade that sets an OHLC price, for grace periods from zero to one day."""
    return audit.audit_candle_finality(
        _read_session_trades(spark, data_dir),
        5 * MINUTE_MS,
        graces_minutes=(0, 1, 10, 60, 1440),
    )


def trade_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw trade lines that the candle job would drop and return the quarantine table."""
    dropped_df = audit.audit_trade_lines(read_table(spark, data_dir, "trade_lines"))
    path = create_scratch_path(spark, "lost-trade-lines")
    write_quarantine(dropped_df, path, "trade lines")
    return read_parquet(spark, dropped_df.schema, path)


def candle_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into an hourly candle table in three batches and return the resulting table."""
    path = create_scratch_path(spark, "hourly-candles")
    candle_tables.update_candle_table(_read_trades(spark, data_dir), path, n_batches=3)
    return candle_tables.read_candle_table(spark, path)


def candle_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the exchange's corrections to stored hourly candles and return each candle with its change status."""
    corrections_df = read_table(spark, data_dir, "trade_corrections")
    path = create_scratch_path(spark, "restated-candles")
    return candle_tables.restate_candle_table(
        _read_trades(spark, data_dir), corrections_df, path
    )
