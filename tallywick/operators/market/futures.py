"""Back-adjusted continuous series for each futures root, built from its individual contracts.

Everything after the first aggregation runs over candles or days. A root has at most 120 contracts, so those row
counts depend only on the calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    max_by,
    nvl,
    regexp_extract,
    to_date,
)

from tallywick.functions.clock import HOUR_MS
from tallywick.operators.joins import lookup
from tallywick.operators.market.candles import PRICES, finalize_candles, partial_candles
from tallywick.operators.market.trades import bucket_trades, deduplicate_trades
from tallywick.sources.scratch import snapshot

# The root symbol, the expiry month code and the last digit of the expiry year.
FUTURES_SYMBOL_PATTERN = r"\A([A-Za-z]+)[FGHJKMNQUVXZ][0-9]\z"


def build_roll_schedule(candles: DataFrame) -> DataFrame:
    """Return ``(root, trade_date, symbol, gap, adjustment)`` from futures candles with a ``volume`` column.

    On each trading day of a root except the first, the active ``symbol`` is the previous day's highest-volume
    contract, with ties broken alphabetically. On a roll, ``gap`` is the new contract's last prior close minus the
    old contract's; otherwise it is null. ``adjustment`` is the sum of all later gaps.
    """
    root = regexp_extract("symbol", FUTURES_SYMBOL_PATTERN, 1).alias("root")
    date = to_date("start").alias("trade_date")
    daily_contracts = candles.groupBy(root, date, "symbol").agg(
        F.sum("volume").alias("volume"), max_by("close", "start").alias("close")
    )
    daily_roots = daily_contracts.groupBy("root", "trade_date").agg(
        expr("min(struct(-volume, symbol)).symbol AS leader"),
        expr("map_from_entries(collect_list(struct(symbol, close))) AS closes"),
    )
    root_window = Window.partitionBy("root").orderBy("trade_date")
    lag_cols = {
        f"{name}_{lag}": F.lag(name, lag).over(root_window)
        for name in ("leader", "closes")
        for lag in (1, 2)
    }
    # The old contract had the highest volume two trading days ago, so its last close is no older than that.
    gap = expr(
        "if(leader_1 != leader_2, closes_1[leader_1] - nvl(closes_1[leader_2], closes_2[leader_2]), NULL)"
    )
    later_gaps = F.sum("gap").over(
        root_window.orderBy(desc("trade_date")).rowsBetween(
            Window.unboundedPreceding, -1
        )
    )
    schedule = (
        daily_roots.withColumns(lag_cols)
        .withColumn("gap", gap)
        .withColumn("adjustment", nvl(later_gaps, lit(0.0)))
    )
    return schedule.selectExpr(
        "root", "trade_date", "leader_1 AS symbol", "gap", "adjustment"
    ).dropna(subset="symbol")


def continuous_candles(trades: DataFrame, width_ms: int = HOUR_MS) -> DataFrame:
    """Return ``(root, start, symbol, open, high, low, close, adjustment)`` from selected futures trades.

    These are the candles of each day's active contract, back-adjusted so that the series has no jump at a roll and
    ends at unadjusted prices; see :func:`build_roll_schedule`. Null and negative volumes count as 0.
    """
    futures_trades = deduplicate_trades(
        trades.filter(col("symbol").rlike(FUTURES_SYMBOL_PATTERN)), "volume"
    )
    volume = expr("sum(cast(greatest(volume, 0) AS decimal(20, 0))) AS volume")
    candles = snapshot(
        finalize_candles(
            partial_candles(bucket_trades(futures_trades, width_ms), volume)
        )
    ).rows
    with_date = candles.withColumn("trade_date", to_date("start"))
    active_candles = lookup(
        with_date, build_roll_schedule(candles), ["symbol", "trade_date"]
    )
    adjusted_prices = (f"{price} + adjustment AS {price}" for price in PRICES)
    return active_candles.selectExpr(
        "root", "start", "symbol", *adjusted_prices, "adjustment"
    )
