"""Test value areas against an iterative reference implementation and continuous futures against hand-computed results."""

import random

from tallywick.operators.market.futures import continuous_candles
from tallywick.operators.market.volume_profile import volume_profile
from tests.helpers import at, collect_sorted_rows, trade, make_trades_df


def reference_value_area(volumes, percent):
    peak = low = high = volumes.index(max(volumes))
    while 100 * sum(volumes[low : high + 1]) < percent * sum(volumes):
        volume_above = sum(volumes[high + 1 : high + 2])
        volume_below = volumes[low - 1] if low else 0
        low, high = (low, high + 1) if volume_above >= volume_below else (low - 1, high)
    return [(level == peak, low <= level <= high) for level in range(len(volumes))]


def test_value_areas_match_reference_across_range_partitions(
    spark, set_conf, as_if_huge
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(0)
    volumes_by_day = [
        rng.choices([1, 2, 3, 9], k=rng.randint(1, 12)) for _ in range(60)
    ]
    volumes_by_day += [
        [2**62, 2**62, 1, 2**62],
        [3, 7],
        [rng.randint(1, 30) + 600 - abs(n - 400) for n in range(900)],
    ]
    levels = [
        (f"S{day:02d}", (n - 3) / 4, volume)
        for day, volumes in enumerate(volumes_by_day)
        for n, volume in enumerate(volumes)
    ]
    trades = [
        trade(deal_id, at("12:00"), price or -0.0, symbol, volume=volume)
        for deal_id, (symbol, price, volume) in enumerate(levels)
    ]
    actual = collect_sorted_rows(
        volume_profile(make_trades_df(spark, trades + trades[::3])).drop("trade_date")
    )
    expected_flags = [
        flags
        for volumes in volumes_by_day
        for flags in reference_value_area(volumes, 70)
    ]
    assert actual == [
        level + flags for level, flags in zip(levels, expected_flags, strict=True)
    ] and "-0.0," not in str(actual)


def test_rolls_use_last_known_prices_and_back_adjust_all_earlier_days(spark):
    trade_specs = [
        (1, "ABH0", 10.0, 5),
        (1, "ABM0", 20.0, 5),
        (2, "ABH0", 11.0, -9),
        (2, "ABM0", 22.0, 1),
        # The active contract has no trades on this day, so the roll uses its price from the previous trading day.
        (5, "ABU0", 30.0, None),
        (6, "ABU0", 31.0, 1),
        (6, "abU0", 99.0, 1),
        *(
            (day, symbol, 1.0, 99)
            for day in (1, 2)
            for symbol in ("ABH0\n", "H0", "ABA0", "A1H0", "ABH10")
        ),
    ]
    rows = [
        trade(deal_id, at("10:30", f"2019-11-0{day}"), price, symbol, volume=volume)
        for deal_id, (day, symbol, price, volume) in enumerate(trade_specs)
    ]
    assert collect_sorted_rows(
        continuous_candles(make_trades_df(spark, [*rows, rows[1]]))
    ) == [
        ("AB", at("10:00", "2019-11-02"), "ABH0", *[30.0] * 4, 19.0),
        ("AB", at("10:00", "2019-11-06"), "ABU0", *[31.0] * 4, 0.0),
    ]
