"""Returns, volatility and drawdowns of candles. Ratios are only computed against a positive price."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lag, log, to_date, when

from tallywick.operators.market.indicators import symbol_history_window
from tallywick.operators.ordering import top_per_group


def daily_returns(daily_candles: DataFrame) -> DataFrame:
    """Compute each day's overnight gap and return against the symbol's previous close, regardless of its age."""
    with_prev_close = daily_candles.select(
        "symbol",
        to_date("start").alias("trade_date"),
        "open",
        "close",
        to_date(lag("start").over(symbol_history_window())).alias("prev_date"),
        lag("close").over(symbol_history_window()).alias("prev_close"),
    )
    base_price = when(col("prev_close") > 0, col("prev_close"))
    return with_prev_close.withColumns(
        {
            "overnight_gap": col("open") / base_price - 1,
            "day_return": col("close") / base_price - 1,
        }
    )


def candle_returns(candles: DataFrame) -> DataFrame:
    """Compute the open-to-close return (``move``) of each candle with a positive open."""
    return candles.filter("open > 0").selectExpr(
        "symbol", "start", "close / open - 1 AS move"
    )


def top_movers(daily_candles: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top gainers (``up``) and losers (``down``). Ties are broken by ascending symbol."""
    returns = candle_returns(daily_candles).filter("move != 0")
    with_direction = returns.withColumns(
        {
            "trade_date": to_date("start"),
            "direction": expr("if(move > 0, 'up', 'down')"),
        }
    )
    ranked = top_per_group(
        with_direction,
        ["trade_date", "direction"],
        [F.abs("move").desc(), "symbol"],
        limit,
    )
    return ranked.select("trade_date", "direction", "place", "symbol", "move")


def realized_volatility(candles: DataFrame) -> DataFrame:
    """Compute the square root of the sum of squared log returns between positive closes, per symbol and day."""
    closes = candles.filter("close > 0").withColumn("trade_date", to_date("start"))
    prev_close = lag("close").over(
        Window.partitionBy("symbol", "trade_date").orderBy("start")
    )
    log_returns = closes.withColumn("step", log(col("close") / prev_close)).filter(
        isnotnull("step")
    )
    return log_returns.groupBy("symbol", "trade_date").agg(
        count("*").alias("n_returns"),
        expr("sqrt(sum(step * step))").alias("volatility"),
    )


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Compute each symbol's maximum relative drawdown over positive closes, with the peak and trough times.

    Ties between peaks or between drawdowns resolve to the earliest.
    """
    running_window = symbol_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peak = expr("min(struct(-close AS rank, start, close))").over(running_window)
    with_peak = candles.filter("close > 0").withColumn("peak", peak)
    drawdowns = with_peak.selectExpr(
        "symbol", "start", "1 - close / peak.close AS fall", "peak.start AS peak_start"
    )
    worst = drawdowns.groupBy("symbol").agg(
        expr("min(struct(-fall AS rank, start, fall, peak_start)) AS worst")
    )
    return worst.selectExpr(
        "symbol",
        "worst.fall AS drawdown",
        "worst.peak_start",
        "worst.start AS trough_start",
    )
