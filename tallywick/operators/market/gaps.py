"""Gap filling for candle series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lead,
    sequence,
    when,
)

from tallywick.functions.clock import DAY_MS, from_millis, to_millis
from tallywick.functions.numbers import int_div
from tallywick.operators.market.candles import PRICES, finalize_candles, partial_candles
from tallywick.operators.market.settings import (
    SESSION_CLOSE_TIME,
    SESSION_OPEN_TIME,
    parse_time_of_day,
)
from tallywick.operators.market.trades import (
    bucket_trades,
    deduplicate_trades,
    select_trades,
)
from tallywick.sources.scratch import snapshot


def gap_filled_candles(
    trades: DataFrame,
    width_ms: int,
    time_from: str = SESSION_OPEN_TIME,
    time_to: str = SESSION_CLOSE_TIME,
) -> DataFrame:
    """Return a candle for every time slot of every trading day, from each symbol's first trade to its last.

    A trading day is one on which any symbol traded. A slot without trades has ``n_trades`` 0, and all four
    prices are forward-filled from the previous close.
    """
    deduplicated = deduplicate_trades(
        select_trades(trades, time_from=time_from, time_to=time_to)
    )
    bucketed = bucket_trades(deduplicated, width_ms, time_from, "millisecond")
    candles = finalize_candles(partial_candles(bucketed, count("*").alias("n_trades")))
    materialized = snapshot(
        candles.withColumn("day", int_div(to_millis("start"), DAY_MS)),
        days=collect_set("day"),
    )

    # The calendar has one row per date, so it stays small enough to broadcast regardless of the trade count.
    day_literals = ",".join(f"{day}L" for day in sorted(materialized.measures["days"]))
    calendar = broadcast(
        trades.sparkSession.sql(
            f"SELECT posexplode(array({day_literals})) AS (day_no, day)"
        )
    )

    session_open_ms = parse_time_of_day(time_from)
    slots_per_day = len(range(session_open_ms, parse_time_of_day(time_to), width_ms))
    slot_of_day = int_div(to_millis("start") % DAY_MS - session_open_ms, width_ms)
    indexed = materialized.rows.join(calendar, "day").withColumn(
        "own_slot", col("day_no").cast("bigint") * slots_per_day + slot_of_day
    )
    next_slot = lead("own_slot").over(Window.partitionBy("symbol").orderBy("own_slot"))
    slot_ranges = indexed.withColumn(
        "last_slot", coalesce(next_slot - 1, "own_slot")
    ).drop("day")
    slots = slot_ranges.withColumn("slot", explode(sequence("own_slot", "last_slot")))
    with_day = slots.withColumn("day_no", int_div("slot", slots_per_day)).join(
        calendar, "day_no"
    )

    is_gap = col("slot") != col("own_slot")
    start = from_millis(
        col("day") * DAY_MS + session_open_ms + col("slot") % slots_per_day * width_ms
    )
    return with_day.select(
        "symbol",
        start.alias("start"),
        *(
            when(is_gap, col("close")).otherwise(col(price)).alias(price)
            for price in PRICES
        ),
        when(is_gap, 0).otherwise(col("n_trades")).alias("n_trades"),
    )
