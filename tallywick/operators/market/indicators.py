"""Technical indicators over each symbol's candle series, across days and without gap filling.

A symbol has at most one candle per time bucket, so the length of its series depends on the calendar and not
on how heavily it trades. Unlike trades, candles can therefore be partitioned by symbol without risking skew.
"""

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    least,
    stddev_pop,
    when,
)


def symbol_history_window() -> WindowSpec:
    """Return a window over each symbol's candles in time order."""
    return Window.partitionBy("symbol").orderBy("start")


def _apply_ema(df: DataFrame, alphas: Mapping[str, float]) -> DataFrame:
    """Replace each column in ``alphas`` with its exponential moving average (EMA) per symbol.

    The EMA is seeded with the first value and uses the column's ``alpha`` as its smoothing factor.
    Window functions cannot be recursive, so this streams through pandas, carrying the last row of each batch
    into the next. ``df`` must be partitioned by symbol.
    """

    def smooth_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carryover = []
        for batch in batches:
            pdf = pd.concat([*carryover, batch], ignore_index=True)
            by_symbol = pdf.groupby("symbol", sort=False)
            for name, alpha in alphas.items():
                pdf[name] = (
                    by_symbol[name].ewm(alpha=alpha, adjust=False).mean().droplevel(0)
                )
            yield pdf.iloc[len(carryover) :]
            carryover = [pdf.tail(1)]

    return df.sortWithinPartitions("symbol", "start").mapInPandas(
        smooth_batches, df.schema
    )


def heikin_ashi(candles: DataFrame) -> DataFrame:
    """Compute ``ha_open, ha_high, ha_low, ha_close``. Each candle opens at the midpoint of the previous one's body."""
    with_ha_close = candles.withColumn(
        "ha_close", expr("(open + high + low + close) / 4")
    )
    # The ha_open recurrence is equivalent to an EMA of the previous ha_close values with alpha = 0.5.
    ema_input = coalesce(
        lag("ha_close").over(symbol_history_window()), expr("(open + close) / 2")
    )
    unsmoothed = with_ha_close.select(
        "symbol", "start", "high", "low", "ha_close", ema_input.alias("ha_open")
    )
    return _apply_ema(unsmoothed, {"ha_open": 0.5}).select(
        "symbol",
        "start",
        "ha_open",
        greatest("high", "ha_open", "ha_close").alias("ha_high"),
        least("low", "ha_open", "ha_close").alias("ha_low"),
        "ha_close",
    )


def macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, their difference (MACD) and its EMA (the signal line)."""
    closes = candles.selectExpr(
        "symbol", "start", "close AS ema_fast", "close AS ema_slow"
    )
    emas = _apply_ema(
        closes.repartition("symbol"),
        {"ema_fast": 2 / (fast + 1), "ema_slow": 2 / (slow + 1)},
    )
    macd_line = col("ema_fast") - col("ema_slow")
    with_macd = emas.withColumns({"macd": macd_line, "macd_signal": macd_line})
    return _apply_ema(with_macd, {"macd_signal": 2 / (signal + 1)})


def rsi_atr(candles: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) and average true range (ATR).

    Output starts once ``period`` price changes are available. The RSI is 50 if the close has never changed.
    """
    with_previous = candles.withColumn(
        "previous", lag("close").over(symbol_history_window())
    ).where(isnotnull("previous"))
    metrics = {
        "gain": expr("greatest(close - previous, 0)"),
        "loss": expr("greatest(previous - close, 0)"),
        "atr": expr("greatest(high - low, abs(high - previous), abs(low - previous))"),
    }
    row_number = F.row_number().over(symbol_history_window())
    expanding_window = symbol_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def seed_with_sma(metric: Column) -> Column:
        return when(row_number == period, avg(metric).over(expanding_window)).when(
            row_number > period, metric
        )

    seeded = with_previous.select(
        "symbol",
        "start",
        *(seed_with_sma(metric).alias(name) for name, metric in metrics.items())
    )
    smoothed = _apply_ema(
        seeded.where(isnotnull("atr")), dict.fromkeys(metrics, 1 / period)
    )
    rsi = expr("coalesce(try_divide(100 * gain, gain + loss), 50)")
    return smoothed.select("symbol", "start", rsi.alias("rsi"), "atr")


def bollinger_bands(
    candles: DataFrame, period: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute the moving average of ``period`` closes with upper and lower bands; null until the window is full."""
    rolling_window = symbol_history_window().rowsBetween(1 - period, Window.currentRow)
    rolling_stats = candles.select(
        "symbol",
        "start",
        "close",
        when(
            F.row_number().over(symbol_history_window()) >= period,
            avg("close").over(rolling_window),
        ).alias("middle"),
        (deviations * stddev_pop("close").over(rolling_window)).alias("reach"),
    )
    bands = {"upper_band": expr("middle + reach"), "lower_band": expr("middle - reach")}
    return rolling_stats.withColumns(bands).drop("reach")


_PATTERNS = {
    "doji": "high > low AND 10 * body <= high - low",
    "hammer": "body > 0 AND lower_wick >= 2 * body AND upper_wick <= body",
    "bullish_engulfing": "open < previous_close AND previous_close < previous_open AND previous_open < close",
    "bearish_engulfing": "open > previous_close AND previous_close > previous_open AND previous_open > close",
}


def patterns(candles: DataFrame) -> DataFrame:
    """Return one ``(symbol, start, pattern)`` row for each doji, hammer or engulfing pattern that a candle matches."""
    with_features = candles.withColumns(
        {
            "body": expr("abs(close - open)"),
            "upper_wick": expr("high - greatest(open, close)"),
            "lower_wick": expr("least(open, close) - low"),
            "previous_open": lag("open").over(symbol_history_window()),
            "previous_close": lag("close").over(symbol_history_window()),
        }
    )
    matches = array(
        *(when(expr(condition), name) for name, condition in _PATTERNS.items())
    )
    return with_features.select(
        "symbol", "start", explode(matches).alias("pattern")
    ).where(isnotnull("pattern"))
