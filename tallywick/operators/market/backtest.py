"""Backtests of trading strategies over each symbol's full candle history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tallywick.operators.market.indicators import symbol_history_window


def _breakout_signal(lookback: int) -> Column:
    """Return 1 for a close above all ``lookback`` previous highs, -1 for one below all their lows, else null."""
    lookback_window = symbol_history_window().rowsBetween(-lookback, -1)
    close = col("close")
    side = when(close > F.max("high").over(lookback_window), 1).when(
        close < F.min("low").over(lookback_window), -1
    )
    return when(row_number().over(symbol_history_window()) > lookback, side)


def breakout_positions(
    candles: DataFrame, lookbacks: Sequence[int] = (10, 20, 55)
) -> DataFrame:
    """Return the positions of a long/short breakout strategy for each of the ``lookbacks``.

    The strategy buys upward breakouts and sells downward ones. A signal is executed at the next candle's open,
    and only if it is the first or reverses the current ``side``.
    The last position has no ``exit_start`` and is valued at the symbol's last close. ``profit`` is per unit.
    All lookbacks share one shuffle of the candles.
    """
    if not lookbacks or min(lookbacks) < 1:
        raise ValueError(
            f"there must be lookbacks, each of one candle or more, not {lookbacks}"
        )
    full_window = symbol_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    signal_structs = (
        struct(lit(n).alias("lookback"), _breakout_signal(n).alias("side"))
        for n in set(lookbacks)
    )
    with_signals = candles.select(
        "symbol",
        array(*signal_structs).alias("rules"),
        lead("start").over(symbol_history_window()).alias("entry_start"),
        lead("open").over(symbol_history_window()).alias("entry_price"),
        last("close").over(full_window).alias("last_close"),
    )
    signals = with_signals.select("*", inline("rules")).filter(
        "side IS NOT NULL AND entry_start IS NOT NULL"
    )

    strategy_window = Window.partitionBy("symbol", "lookback").orderBy("entry_start")
    entries = signals.withColumn(
        "held", lag("side", default=0).over(strategy_window)
    ).filter("side != held")
    positions = entries.select(
        "symbol",
        "lookback",
        "entry_start",
        "side",
        "entry_price",
        lead("entry_start").over(strategy_window).alias("exit_start"),
        coalesce(lead("entry_price").over(strategy_window), "last_close").alias(
            "exit_price"
        ),
    )
    return positions.withColumn("profit", expr("side * (exit_price - entry_price)"))
