"""Tests for technical indicators and returns, using candle series with hand-computed results."""

import math

import pytest

from tallywick.operators.market import indicators, returns
from tallywick.operators.market.candles import CANDLE_SCHEMA
from tests.helpers import at, frame, collect_sorted_rows


def day(day_of_month):
    return at("10:00", f"2019-10-{day_of_month:02}")


def series(spark, *open_close_pairs):
    """Build a DataFrame of daily candles without wicks from (open, close) pairs."""
    rows = [
        ("AAA", day(n), *map(float, (a, max(a, b), min(a, b), b)))
        for n, (a, b) in enumerate(open_close_pairs, 1)
    ]
    return frame(spark, CANDLE_SCHEMA, rows)


def test_returns_are_not_computed_for_non_positive_base_price(spark):
    candles_df = series(spark, (0, 0), (-1, -2), (4, 2), (3, 6))
    returns_df = (
        returns.daily_returns(candles_df)
        .orderBy("trade_date")
        .select("overnight_gap", "day_return")
    )
    assert [tuple(row) for row in returns_df.collect()] == [(None, None)] * 3 + [
        (0.5, 2.0)
    ]
    assert collect_sorted_rows(
        returns.top_movers(candles_df).select("direction", "move")
    ) == [("down", -0.5), ("up", 1.0)]


def test_realized_volatility_excludes_overnight_returns(spark):
    closes = [
        (at("10:00"), 1.0),
        (at("10:05"), 0.0),
        (at("12:00"), 2.0),
        (day(22), 9.0),
    ]
    candles_df = frame(
        spark,
        "symbol string, start timestamp_ntz, close double",
        [("AAA", *row) for row in closes],
    )
    assert collect_sorted_rows(returns.realized_volatility(candles_df)) == [
        ("AAA", day(21).date(), 1, pytest.approx(math.log(2)))
    ]


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark):
    candles_df = series(spark, *((close, close) for close in (4, 8, 8, 2, -1, 16, 4)))
    assert collect_sorted_rows(returns.max_drawdown(candles_df)) == [
        ("AAA", 0.75, day(2), day(4))
    ]
    assert collect_sorted_rows(returns.max_drawdown(series(spark, (1, 1), (2, 2)))) == [
        ("AAA", 0.0, day(1), day(1))
    ]


def test_heikin_ashi_opens_at_midpoint_of_previous_body(spark):
    smoothed_df = indicators.heikin_ashi(series(spark, (0, 4), (4, 8), (8, 8)))
    assert collect_sorted_rows(smoothed_df.drop("symbol", "start")) == [
        (2, 4, 0, 2),
        (2, 8, 2, 6),
        (4, 8, 4, 8),
    ]


def test_rsi_is_neutral_until_close_changes(spark):
    result_df = indicators.rsi_atr(
        series(spark, (5, 5), (5, 5), (5, 5), (9, 9), (3, 3)), period=2
    )
    assert collect_sorted_rows(result_df.drop("symbol")) == [
        (day(3), 50, 0),
        (day(4), 100, 2),
        (day(5), 25, 4),
    ]


def test_candle_can_match_zero_or_multiple_patterns(spark):
    prices = [(9.5, 9.5, 9.25, 9.25), (9.0, 10.0, 0.0, 10.0), (5.0, 5.0, 5.0, 5.0)]
    candles_df = frame(
        spark, CANDLE_SCHEMA, [("AAA", day(n), *row) for n, row in enumerate(prices, 1)]
    )
    expected_patterns = ["bullish_engulfing", "doji", "hammer"]
    assert collect_sorted_rows(indicators.patterns(candles_df)) == [
        ("AAA", day(2), pattern) for pattern in expected_patterns
    ]
