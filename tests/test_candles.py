"""Test trade filters, time bucketing and candles against hand-computed examples."""

import random

import pytest

from tallywick.functions.clock import format_timestamp
from tallywick.operators.market import saved_runs
from tallywick.operators.market.audit import audit_candle_finality
from tallywick.operators.market.candles import candles, sort_candles
from tallywick.operators.market.correlation import return_correlations
from tallywick.operators.market.range_candles import range_candles
from tallywick.operators.market.settings import CandleSettings
from tallywick.operators.market.time_weighted import time_weighted_prices
from tallywick.operators.market.trades import (
    bucket_trades,
    filter_dates,
    filter_securities,
    filter_session,
)
from tallywick.operators.market.volume_candles import volume_candles
from tallywick.plans import market, market_sql
from tallywick.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import at, frame, collect_sorted_rows, trade, make_trades_df


def ids(trades_df):
    return sorted(row.deal_id for row in trades_df.collect())


def test_symbol_pattern_is_unanchored_and_case_sensitive(spark):
    rows = [
        trade(n, at("11:00"), 1.0, symbol)
        for n, symbol in enumerate(["AAA", "XAAAX", "aaa", None])
    ]
    assert ids(filter_securities(make_trades_df(spark, rows), "AAA")) == [0, 1]


def test_date_range_includes_start_and_excludes_end(spark):
    timestamps = [
        at("23:59:59.999", "2019-10-20"),
        at("00:00"),
        at("23:59:59.999"),
        at("00:00", "2019-10-22"),
    ]
    trades_df = make_trades_df(
        spark, [trade(n, ts, 1.0) for n, ts in enumerate(timestamps)]
    )
    assert ids(filter_dates(trades_df, "20191021", "20191022")) == [1, 2]
    assert ids(filter_dates(trades_df, date_from="20191021")) == [1, 2, 3]


@pytest.mark.parametrize(
    ("hours", "kept"),
    [
        (("1000", "1800"), [1, 2]),
        (("1800", "2400"), [3, 4]),
        (("1800", "1000"), []),
        (("1000", "1000"), []),
    ],
)
def test_session_is_half_open_and_never_wraps(spark, hours, kept):
    times = ["09:59:59.999", "10:00", "17:59:59.999", "18:00", "23:59:59.999"]
    trades_df = make_trades_df(
        spark, [trade(n, at(time), 1.0) for n, time in enumerate(times)]
    )
    assert ids(filter_session(trades_df, *hours)) == kept


@pytest.mark.parametrize(
    ("width_ms", "resolution", "seconds"),
    [
        (90_000, "minute", [0, 0, 60, 180, 180, 240]),
        (1_000, "minute", [0, 60, 120, 180, 240, 300]),
        (90_000, "millisecond", [0, 90, 90, 180, 270, 270]),
    ],
)
def test_resolution_controls_truncation_of_seconds(
    spark, width_ms, resolution, seconds
):
    trades_df = make_trades_df(
        spark, [trade(minute, at(f"10:0{minute}:45"), 1.0) for minute in range(6)]
    )
    bucketed = (
        bucket_trades(trades_df, width_ms, resolution=resolution)
        .orderBy("deal_id")
        .collect()
    )
    assert [(row.start - at("10:00")).total_seconds() for row in bucketed] == seconds


def test_buckets_restart_every_day(spark):
    days = ["2019-10-21", "2019-10-22", "1950-01-01"]
    trades_df = make_trades_df(spark, [trade(1, at("10:38", day), 1.0) for day in days])
    starts = {row.start for row in bucket_trades(trades_df, 420_000, "1030").collect()}
    assert starts == {at("10:37", day) for day in days}


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    trades_df = make_trades_df(spark, [trade(1, at("02:30:15.250", "2019-03-10"), 1.0)])
    result_df = candles(trades_df, 250, time_from="0000", resolution="millisecond")
    assert collect_sorted_rows(result_df.select(format_timestamp("start"))) == [
        ("20190310023015250",)
    ]


def test_deal_id_breaks_timestamp_ties(spark):
    rows = [
        trade(3, at("10:00"), -1.0),
        trade(2, at("10:00"), -2.0),
        trade(1, at("10:59"), -4.0),
    ]
    rows += [trade(0, at("10:59"), -9.0), trade(9, at("10:30"), float("nan"))]
    assert collect_sorted_rows(candles(make_trades_df(spark, rows))) == [
        ("AAA", at("10:00"), -2.0, -1.0, -9.0, -4.0)
    ]


def test_sorted_candles_are_ordered_across_partitions(spark, tiny_tables):
    keys = [
        row[:2]
        for row in sort_candles(market.hourly_candles(spark, tiny_tables), 5).collect()
    ]
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    "fault",
    [
        {"width_ms": 0},
        {"securities": "("},
        {"securities": "(?P<a>b)"},
        {"date_from": "2019-10-21"},
    ]
    + [
        {"date_to": "20190230"},
        {"time_from": "1075"},
        {"time_to": "2401"},
        {"time_to": "900"},
    ],
)
def test_rejects_invalid_settings(spark, fault):
    with pytest.raises(ValueError):
        CandleSettings(**fault).validate(spark)


def test_invalid_saved_settings_are_reported_and_valid_ones_still_run(
    spark, monkeypatch
):
    monkeypatch.setattr(saved_runs, "SETTINGS_PER_PASS", 2)
    widths = [60_000, -1, 120_000, None]
    settings_df = frame(
        spark,
        SCHEMAS["candle_settings"],
        [(n, w, *[None] * 5) for n, w in enumerate(widths)],
    )
    errors_by_id = {}
    result_df = saved_runs.candles_by_settings(
        make_trades_df(spark, [trade(1, at("10:03"), 1.0)]),
        settings_df,
        errors_by_id.setdefault,
    )
    assert collect_sorted_rows(result_df.select("setting_id", "start")) == [
        (0, at("10:03")),
        (2, at("10:02")),
        (3, at("10:00")),
    ]
    assert list(errors_by_id) == [1] and "width" in errors_by_id[1]


def test_correlations_are_independent_of_block_size(spark, awkward_tables):
    correlations_df = return_correlations(
        market.hourly_candles(spark, awkward_tables), block_size=3
    )
    expected = run_sql(market_sql.RETURN_CORRELATION_MATRIX, awkward_tables)
    assert_same_rows(
        correlations_df.withColumnRenamed("n_shared", "n_hours").toArrow(), expected
    )


PRICE_PATHS = {
    "walk": lambda rng, n, prev_price: prev_price + rng.choice([-0.03, 0, 0.03]),
    "drift": lambda rng, n, prev_price: 100 + n / 97,
    "flat": lambda rng, n, prev_price: 100.0,
    "spiky": lambda rng, n, prev_price: rng.choice([100.0] * 20 + [100.15, 1000.0]),
    "around zero": lambda rng, n, prev_price: rng.choice(
        [prev_price] * 9 + [0.0, -0.1, 0.1]
    ),
}


def make_same_timestamp_trades():
    """Return price paths and trades that share one timestamp, so only ``deal_id`` can split a symbol across tasks."""
    rng = random.Random(3)
    paths = {symbol: [100.0] for symbol in PRICE_PATHS}
    for symbol, next_price in PRICE_PATHS.items():
        for n in range(400):
            paths[symbol].append(next_price(rng, n, paths[symbol][-1]))
    rows = [
        trade(n, at("11:00"), price, symbol, volume=3)
        for symbol in paths
        for n, price in enumerate(paths[symbol])
    ]
    return paths, rows


def test_range_candles_match_sequential_reference(spark, short_batches, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    paths, rows = make_same_timestamp_trades()
    expected = []
    for symbol, prices in paths.items():
        groups = [[]]
        for price in prices:
            groups[-1].append(price)
            if max(groups[-1]) - min(groups[-1]) > 0.002 * abs(groups[-1][0]):
                groups.append([])
        expected += [
            (
                symbol,
                candle_number,
                group[0],
                max(group),
                min(group),
                group[-1],
                len(group),
                candle_number < len(groups),
            )
            for candle_number, group in enumerate(groups, 1)
            if group
        ]
    result_df = range_candles(make_trades_df(spark, rows + rows[::5]))
    assert collect_sorted_rows(
        result_df.drop("trade_date", "first_ts", "last_ts")
    ) == sorted(expected)


def test_volume_candles_carry_running_total_across_partitions(
    spark, short_batches, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    paths, rows = make_same_timestamp_trades()
    groups = {}
    for symbol, prices in paths.items():
        for n, price in enumerate(prices):
            groups.setdefault((symbol, 3 * n // 100), []).append(price)
    expected = [
        (*key, group[0], max(group), min(group), group[-1], 3 * len(group))
        for key, group in groups.items()
    ]
    result_df = volume_candles(make_trades_df(spark, rows + rows[::5]))
    assert collect_sorted_rows(
        result_df.drop("trade_date", "first_ts", "last_ts")
    ) == sorted(expected)


@pytest.mark.parametrize(
    ("time_from", "time_to"), [("0230", "1800"), ("0000", "0230"), ("1800", "2400")]
)
def test_session_filter_handles_pre_epoch_dates_and_dst_gap(spark, time_from, time_to):
    times = [
        "00:00",
        "02:29:59.999999",
        "02:30",
        "17:59:59.999999",
        "18:00",
        "23:59:59.999999",
    ]
    timestamps = [
        at(time, day)
        for day in ("1899-12-31", "1969-12-31", "2019-03-10")
        for time in times
    ]
    trades_df = make_trades_df(
        spark, [trade(n, ts, 1.0) for n, ts in enumerate(timestamps)]
    )
    expected = [
        n for n, ts in enumerate(timestamps) if time_from <= f"{ts:%H%M}" < time_to
    ]
    assert ids(filter_session(trades_df, time_from, time_to)) == expected


def test_prices_are_weighted_by_duration(spark):
    zero_duration_trade = trade(2, at("10:00:45"), 99.0)
    last_trade = trade(3, at("10:00:45"), 4.0)
    trades_df = make_trades_df(
        spark,
        [last_trade, last_trade, zero_duration_trade, trade(1, at("10:00:15"), 1.0)],
    )
    assert collect_sorted_rows(time_weighted_prices(trades_df, 60_000)) == [
        ("AAA", at("10:00"), 2.0, 45_000)
    ]


def test_finality_audit_flags_only_candles_whose_ohlc_is_changed_by_late_trades(spark):
    def make_candle_trades(symbol, first_id, late_price):
        late_trade = trade(
            first_id + 2, at("10:00:30"), late_price, symbol, reported_at=at("10:11")
        )
        return [
            trade(first_id, at("10:00"), 1.0, symbol),
            trade(first_id + 1, at("10:00:59"), 3.0, symbol),
            late_trade,
        ]

    trades_df = make_trades_df(
        spark,
        make_candle_trades("INSIDE", 0, 2.0)
        + make_candle_trades("TIED", 10, 3.0)
        + make_candle_trades("HIGHER", 20, 4.0),
    )
    report_df = audit_candle_finality(trades_df, 60_000, graces_minutes=(0, 10, 11))
    assert collect_sorted_rows(report_df.drop("trade_date")) == [
        (0, 3, 1),
        (10, 3, 1),
        (11, 3, 0),
    ]
