"""Daily volume profiles: volume by price, with the peak (point of control) and the value area around it.

The value area expands greedily from the peak, adding the adjacent level above or below with the higher volume. This is
equivalent to sorting levels by their *bottleneck*, the minimum volume on the path from the peak, because a level is
added as soon as its bottleneck level has been. Two running aggregates therefore handle any number of levels.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, to_date

from tallywick.operators.joins import lookup
from tallywick.operators.market.runs import DAY_KEY
from tallywick.operators.market.trades import deduplicate_trades
from tallywick.operators.ordering import with_running_aggregate
from tallywick.sources.scratch import snapshot


def volume_by_price(trades: DataFrame) -> DataFrame:
    """Aggregate selected trades with a positive volume to ``(symbol, trade_date, price, volume)``. Treats -0 as 0."""
    deduplicated = deduplicate_trades(trades.filter("volume > 0"), "volume").withColumn(
        "trade_date", to_date("ts")
    )
    return deduplicated.groupBy(*DAY_KEY, "price").agg(F.sum("volume").alias("volume"))


def volume_profile(trades: DataFrame, percent: int = 70) -> DataFrame:
    """Return :func:`volume_by_price` with ``is_peak`` and ``in_value_area`` flags.

    A day's peak is its highest-volume level, with ties resolved to the lowest price. The value area expands,
    upwards on ties, until it contains ``percent`` of the day's volume.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"the percentage must be from 1 to 100, not {percent}")
    levels = snapshot(volume_by_price(trades)).rows.withColumn(
        "lots", col("volume").cast("decimal(20, 0)")
    )
    daily_stats = levels.groupBy(*DAY_KEY).agg(
        expr("min(struct(-volume, price)).price AS peak"),
        F.sum("lots").alias("total"),
        count("*").alias("levels"),
    )
    with_side = lookup(levels, daily_stats, DAY_KEY, frequency="levels").selectExpr(
        "*", "price < peak AS is_below", "if(price < peak, -price, price) AS outwards"
    )
    with_bottleneck = with_running_aggregate(
        with_side, [*DAY_KEY, "is_below"], ["outwards"], F.min, "volume", "bottleneck"
    )
    expansion_order = [desc("bottleneck"), "is_below", "outwards"]
    cumulative = with_running_aggregate(
        snapshot(with_bottleneck).rows, DAY_KEY, expansion_order, F.sum, "lots", "taken"
    )
    in_value_area = f"100 * (taken - lots) < {percent} * total AS in_value_area"
    return cumulative.selectExpr(
        *DAY_KEY, "price", "volume", "price = peak AS is_peak", in_value_area
    )
