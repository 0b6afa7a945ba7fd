"""Filter trades and assign them to time buckets. Trades have the columns ``symbol, ts, deal_id, price``."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, pmod, window

from tallywick.functions.clock import DAY_MS, MINUTE_MS, from_millis, to_millis
from tallywick.functions.numbers import is_finite
from tallywick.operators.market.settings import (
    SESSION_CLOSE_TIME,
    SESSION_OPEN_TIME,
    CandleSettings,
    parse_date,
    parse_time_of_day,
    validate_width,
)

type Resolution = Literal["minute", "millisecond"]

_TICK_MS = {"minute": MINUTE_MS, "millisecond": 1}


def _tick_ms(resolution: Resolution) -> int:
    if resolution not in _TICK_MS:
        raise ValueError(
            f"the resolution must be one of {sorted(_TICK_MS)}, not {resolution!r}"
        )
    return _TICK_MS[resolution]


def _matches_securities(securities: str | None) -> Column:
    return lit(True) if securities in (None, ".*") else col("symbol").rlike(securities)


def _floor_to_period(period_ms: int, time_of_day_ms: int) -> Column:
    """Floor ``ts`` to a tumbling window aligned to ``time_of_day_ms``. ``period_ms`` must divide a day evenly.

    Spark's ``window`` uses integer arithmetic with no calendar lookups, but can appear only once per projection.
    """
    return window(
        "ts",
        f"{period_ms} milliseconds",
        startTime=f"{time_of_day_ms % period_ms} milliseconds",
    )["start"]


def is_valid_trade() -> Column:
    """Check that a row has a symbol, a timestamp and a finite price. Zero and negative prices are valid."""
    return (
        isnotnull("symbol") & isnotnull("ts") & isnotnull("price") & is_finite("price")
    )


def in_date_range(ts_col: str, date_from: str | None, date_to: str | None) -> Column:
    """Check that ``ts_col`` is in ``[date_from, date_to)``. A bound of None leaves that side unbounded."""

    def start_of_day(date_str: str) -> Column:
        return lit(parse_date(date_str).isoformat()).cast("timestamp_ntz")

    meets_lower_bound = (
        lit(True) if date_from is None else col(ts_col) >= start_of_day(date_from)
    )
    meets_upper_bound = (
        lit(True) if date_to is None else col(ts_col) < start_of_day(date_to)
    )
    return meets_lower_bound & meets_upper_bound


def in_session(
    ts_col: str = "ts",
    time_from: str = SESSION_OPEN_TIME,
    time_to: str = SESSION_CLOSE_TIME,
) -> Column:
    """Check that the time of day is in ``[time_from, time_to)``. Sessions never wrap past midnight."""
    open_ms = parse_time_of_day(time_from)
    close_ms = parse_time_of_day(time_to)
    return pmod(to_millis(ts_col) - open_ms, lit(DAY_MS)) < close_ms - open_ms


def matches_settings(ts_col: str, settings: CandleSettings) -> Column:
    """Check that a row's symbol and its timestamp ``ts_col`` match the settings."""
    in_range = in_date_range(ts_col, settings.date_from, settings.date_to) & in_session(
        ts_col, settings.time_from, settings.time_to
    )
    return in_range & _matches_securities(settings.securities)


def bucket_start(
    ts_col: str,
    width_ms: int,
    time_from: str = SESSION_OPEN_TIME,
    resolution: Resolution = "minute",
) -> Column:
    """Return the start of the bucket containing ``ts_col``, whose time of day must not precede ``time_from``.

    Buckets restart every day at ``time_from``, unlike those of Spark's ``window``, which drift when the
    width does not divide a day evenly. At ``minute`` resolution both the trade timestamp and the bucket start
    are truncated to the minute, so no bucket is narrower than a minute.
    """
    validate_width(width_ms)
    tick = _tick_ms(resolution)
    millis = to_millis(ts_col)
    elapsed = millis % DAY_MS - parse_time_of_day(time_from)
    if width_ms % tick == 0:
        return from_millis(millis - elapsed % width_ms)
    start = millis - elapsed % tick - (elapsed - elapsed % tick) % width_ms
    return from_millis(start - start % tick)


def filter_securities(trades: DataFrame, securities: str | None) -> DataFrame:
    """Keep trades whose symbol contains a match for a case-sensitive regular expression."""
    return trades.filter(_matches_securities(securities))


def filter_dates(
    trades: DataFrame, date_from: str | None = None, date_to: str | None = None
) -> DataFrame:
    """Keep trades in ``[date_from, date_to)``, given as ``yyyyMMdd``. The filter is pushed down to Parquet scans."""
    return trades.filter(in_date_range("ts", date_from, date_to))


def filter_session(
    trades: DataFrame,
    time_from: str = SESSION_OPEN_TIME,
    time_to: str = SESSION_CLOSE_TIME,
) -> DataFrame:
    """Keep trades whose time of day is in ``[time_from, time_to)``, given as ``HHmm``."""
    open_ms = parse_time_of_day(time_from)
    close_ms = parse_time_of_day(time_to)
    if not 0 < close_ms - open_ms < DAY_MS:
        return trades.filter(in_session("ts", time_from, time_to))
    # Equivalent to in_session and cheaper per row, but requires two projections.
    with_last_open = trades.withColumn("_opened", _floor_to_period(DAY_MS, open_ms))
    with_last_close = with_last_open.withColumn(
        "_closed", _floor_to_period(DAY_MS, close_ms)
    )
    return with_last_close.filter("_opened > _closed").drop("_opened", "_closed")


def select_trades(
    trades: DataFrame,
    securities: str | None = None,
    date_from: str | None = None,
    date_to: str | None = None,
    time_from: str = SESSION_OPEN_TIME,
    time_to: str = SESSION_CLOSE_TIME,
) -> DataFrame:
    """Return the valid trades for the given symbols, dates and session hours. Does not deduplicate."""
    date_filtered = filter_dates(trades.filter(is_valid_trade()), date_from, date_to)
    return filter_securities(
        filter_session(date_filtered, time_from, time_to), securities
    )


def deduplicate_trades(trades: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate trades, keeping the trade columns and ``extra_cols``. Rows sharing a ``deal_id`` must be identical.

    Only counts and sums need this. Duplicates do not affect open, high, low or close prices.
    """
    return trades.select("deal_id", "symbol", "ts", "price", *extra_cols).distinct()


def bucket_trades(
    trades: DataFrame,
    width_ms: int,
    time_from: str = SESSION_OPEN_TIME,
    resolution: Resolution = "minute",
) -> DataFrame:
    """Add the candle ``start`` to each trade in a session; see :func:`bucket_start`."""
    if width_ms % _tick_ms(resolution) == 0 and width_ms > 0 and DAY_MS % width_ms == 0:
        # The width divides a day evenly, so tumbling windows already realign every day.
        start = _floor_to_period(width_ms, parse_time_of_day(time_from))
    else:
        start = bucket_start("ts", width_ms, time_from, resolution)
    return trades.withColumn("start", start)
