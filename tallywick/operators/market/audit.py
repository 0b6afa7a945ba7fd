"""Data quality reports for trade feeds and raw trade files."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    make_dt_interval,
    struct,
    to_date,
    when,
)

from tallywick.functions.clock import MINUTE_MS, to_millis
from tallywick.operators.joins import lookup
from tallywick.operators.market.candles import (
    CANDLE_KEY,
    finalize_candles,
    partial_candles,
)
from tallywick.operators.market.trades import (
    bucket_trades,
    deduplicate_trades,
    in_session,
    is_valid_trade,
)
from tallywick.sources.trade_files import parse_trade_lines


def audit_feed(trades: DataFrame, late_minutes: int = 10) -> DataFrame:
    """Count a feed's duplicate, invalid, off-session and used rows by symbol and report date.

    ``n_rows = n_repeats + n_unusable + n_off_session + n_used``. ``n_late`` counts the used trades that were
    reported more than ``late_minutes`` after execution.
    """
    delay = col("reported_at") - col("ts")
    status = (
        when(~is_valid_trade(), "unusable")
        .when(~in_session(), "off_session")
        .when(delay > make_dt_interval(mins=lit(late_minutes)), "late")
        .otherwise("on_time")
    )
    report_date = to_date("reported_at").alias("report_date")
    trade_counts = trades.groupBy(
        "deal_id", "symbol", report_date, status.alias("fate")
    ).count()
    return trade_counts.groupBy("symbol", "report_date").agg(
        F.sum("count").alias("n_rows"),
        expr("sum(count - 1) AS n_repeats"),
        expr("count_if(fate = 'unusable') AS n_unusable"),
        expr("count_if(fate = 'off_session') AS n_off_session"),
        expr("count_if(fate IN ('on_time', 'late')) AS n_used"),
        expr("count_if(fate = 'late') AS n_late"),
    )


def audit_candle_finality(
    trades: DataFrame, width_ms: int, graces_minutes: Sequence[int]
) -> DataFrame:
    """Evaluate grace periods for publishing candles: ``(trade_date, grace_minutes, n_candles, n_unsettled)``.

    A candle of the selected trades is final once its first trade, its last trade, a trade at its high and one
    at its low have all been reported. ``n_unsettled`` counts the candles that became final ``grace_minutes``
    or more after their end, and so could be published with incorrect prices under that grace period.
    """

    def get_report_time(
        agg_func: Callable[[Column], Column], *order_by: Column | str
    ) -> Column:
        return agg_func(struct(*order_by, "reported_at"))["reported_at"]

    finalized_at = greatest(
        get_report_time(F.min, "ts", "deal_id"),
        get_report_time(F.max, "ts", "deal_id"),
        get_report_time(F.min, -col("price")),
        get_report_time(F.min, "price"),
    )
    candles = (
        bucket_trades(trades, width_ms)
        .groupBy(*CANDLE_KEY)
        .agg(finalized_at.alias("settled"))
    )
    delays = candles.select(
        to_date("start").alias("trade_date"),
        (to_millis("settled") - to_millis("start") - width_ms).alias("wait_ms"),
        explode(lit(sorted(set(graces_minutes)))).alias("grace_minutes"),
    )
    is_unsettled = col("wait_ms") >= col("grace_minutes").cast("bigint") * MINUTE_MS
    return delays.groupBy("trade_date", "grace_minutes").agg(
        count("*").alias("n_candles"), count_if(is_unsettled).alias("n_unsettled")
    )


def audit_trade_lines(lines: DataFrame) -> DataFrame:
    """Return the ``(file_id, line_no, line)`` rows that would be dropped on load, with the ``reason``.

    A file's first line is skipped as its header, so it is reported only if it is a trade (``skipped_trade``).
    """
    headers = lines.groupBy("file_id").agg(
        F.min("line_no").alias("line_no"), lit(1).alias("n_headers")
    )
    parsed = parse_trade_lines(
        lookup(lines, headers, ["file_id", "line_no"], "left", frequency="n_headers")
    )
    reason = when(isnull("n_headers"), col("reason")).when(
        isnull("reason"), "skipped_trade"
    )
    return parsed.select("file_id", "line_no", reason.alias("reason"), "line").filter(
        isnotnull("reason")
    )


def find_price_spikes(trades: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return the selected trades whose price deviates from a reference close by more than the relative ``tolerance``.

    The reference is the latest completed one-minute candle of the same day, added as ``ref_start`` and
    ``ref_close``. A minute contains a spike if and only if its high or low is one, so only those few minutes
    are joined back to the trades.
    """

    def exceeds_tolerance(price_col: str) -> Column:
        return F.abs(col(price_col) - col("ref_close")) > tolerance * F.abs("ref_close")

    bucketed = bucket_trades(
        trades.select("deal_id", "symbol", "ts", "price"), MINUTE_MS, time_from="0000"
    )
    minute_candles = finalize_candles(partial_candles(bucketed))
    day_window = Window.partitionBy("symbol", to_date("start")).orderBy("start")
    with_reference = minute_candles.withColumns(
        {
            "ref_start": lag("start").over(day_window),
            "ref_close": lag("close").over(day_window),
        }
    )
    spike_minutes = with_reference.filter(
        exceeds_tolerance("high") | exceeds_tolerance("low")
    ).select("symbol", "start", "ref_start", "ref_close")
    matched = lookup(bucketed, spike_minutes, ["symbol", "start"])
    return deduplicate_trades(
        matched.filter(exceeds_tolerance("price")), "ref_start", "ref_close"
    )
