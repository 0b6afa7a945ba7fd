"""Time-weighted average prices (TWAP), which unlike per-trade means are not biased by bursts of small trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, struct

from tallywick.functions.clock import to_millis
from tallywick.operators.market.settings import SESSION_OPEN_TIME
from tallywick.operators.market.trades import bucket_trades


def time_weighted_prices(
    trades: DataFrame, width_ms: int, time_from: str = SESSION_OPEN_TIME
) -> DataFrame:
    """Compute the TWAP of each candle of the selected trades, as ``(symbol, start, twap, priced_ms)``.

    A price applies from its trade's millisecond until the next trade or ``width_ms`` after the candle start.
    ``priced_ms`` is the duration covered by a price, measured from the candle's first trade.

    Only the last trade in each millisecond has a nonzero duration, and partial aggregation selects it before the
    shuffle. At most ``width_ms`` rows per candle are therefore sorted, regardless of the trade count.
    """
    bucketed = bucket_trades(trades, width_ms, time_from, "millisecond")
    last_price = F.max(struct("ts", "deal_id", "price"))["price"]
    ticks = bucketed.groupBy(to_millis("ts").alias("instant"), "symbol", "start").agg(
        last_price.alias("price")
    )

    next_tick_ms = lead("instant").over(
        Window.partitionBy("start", "symbol").orderBy("instant")
    )
    durations = ticks.withColumn(
        "held_ms",
        coalesce(next_tick_ms, to_millis("start") + width_ms) - col("instant"),
    )
    return durations.groupBy("symbol", "start").agg(
        expr("sum(price * held_ms) / sum(held_ms) AS twap"),
        F.sum("held_ms").alias("priced_ms"),
    )
