"""An equal-weighted index of all symbols, updated on every trade.

The index value depends on all earlier trades, in one global order across symbols. The sorted trades are therefore
split into *blocks* whose size is bounded regardless of symbol or timestamp skew. A block only needs each symbol's
last price, the constituent count and the index level, all of which come from aggregates of the preceding blocks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
)

from tallywick.functions.clock import MINUTE_MS
from tallywick.operators.joins import lookup
from tallywick.operators.market.trades import bucket_trades, deduplicate_trades
from tallywick.operators.ordering import sort_by_key
from tallywick.sources.scratch import snapshot

BLOCK_DEALS = 2**20


def _block_prefix_sums(rows: DataFrame, value_expr: str, name: str) -> DataFrame:
    """Return exclusive prefix sums as ``(block, <name>)``. The unpartitioned window reads only one row per block."""
    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals = rows.groupBy("block").agg(expr(f"sum({value_expr}) AS total"))
    return block_totals.select(
        "block", coalesce(F.sum("total").over(preceding_window), lit(0)).alias(name)
    )


def _compute_index_log_returns(deals: DataFrame) -> DataFrame:
    """Add ``n_members``, the index log return (``move``) and its running sum per block (``level``) to numbered trades."""
    block_closes = deals.groupBy("block", "symbol").agg(
        max_by("price", "serial").alias("price")
    )
    prev_close = lag("price").over(Window.partitionBy("symbol").orderBy("block"))
    prev_closes = snapshot(
        block_closes.select("block", "symbol", prev_close.alias("carried"))
    )
    member_counts = _block_prefix_sums(
        prev_closes.rows, "int(carried IS NULL)", "earlier_members"
    )
    blocks = lookup(
        lookup(deals, prev_closes, ["block", "symbol"]), member_counts, ["block"]
    ).repartition("block")

    prev_price = coalesce(
        lag("price").over(Window.partitionBy("block", "symbol").orderBy("serial")),
        "carried",
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.withColumn("previous", prev_price)
        .withColumn(
            "n_members",
            col("earlier_members") + count_if(isnull("previous")).over(running_window),
        )
        .withColumn("move", expr("nvl((ln(price) - ln(previous)) / n_members, 0)"))
        .withColumn("level", F.sum("move").over(running_window))
    )


def index_candles(
    trades: DataFrame, width_ms: int = MINUTE_MS, base: float = 1_000.0
) -> DataFrame:
    """Return index candles ``(start, open, high, low, close, n_trades, n_members)`` for the selected trades.

    Trades are deduplicated and must have a positive price. The index starts at ``base``. A symbol's first trade adds
    it as a constituent; each later trade multiplies the index by ``(price / previous price) ** (1 / n_members)``.
    """
    bucketed = bucket_trades(deduplicate_trades(trades.filter("price > 0")), width_ms)
    numbered = sort_by_key(bucketed, ["ts", "deal_id"]).withColumn(
        "serial", monotonically_increasing_id()
    )
    deals = snapshot(
        numbered.selectExpr(
            f"serial div {BLOCK_DEALS} AS block", "serial", "symbol", "start", "price"
        )
    )
    block_candles = deals.advance(
        _compute_index_log_returns(deals.rows)
        .groupBy("block", "start")
        .agg(
            min_by("level", "serial").alias("open"),
            F.max("level").alias("high"),
            F.min("level").alias("low"),
            max_by("level", "serial").alias("close"),
            count("*").alias("n_trades"),
            F.max("n_members").alias("n_members"),
            F.sum("move").alias("move"),
        )
    ).rows
    with_offsets = lookup(
        block_candles, _block_prefix_sums(block_candles, "move", "lift"), ["block"]
    )
    agg_templates = {
        "open": "min_by({}, block)",
        "high": "max({})",
        "low": "min({})",
        "close": "max_by({}, block)",
    }
    prices = (
        (base * exp(expr(sql.format(f"lift + {name}")))).alias(name)
        for name, sql in agg_templates.items()
    )
    return with_offsets.groupBy("start").agg(
        *prices, expr("sum(n_trades) n_trades"), expr("max(n_members) n_members")
    )
