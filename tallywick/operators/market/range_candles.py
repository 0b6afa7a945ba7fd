"""Range candles, which close once the price range exceeds a threshold.

A candle carried over from earlier runs can only close at a trade that sets a new high or low within the run.
Each run's summary therefore lists, for those few trades, the run's final state if the candle closes there.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, isnotnull, struct

from tallywick.operators.market.runs import DAY_KEY, split_runs_into_candles, store_runs
from tallywick.operators.market.trades import deduplicate_trades

_CANDLE_STATE_FIELDS = "n_closed bigint, open double, high double, low double"
_SUMMARY_TYPE = (
    f"array<struct<high_so_far double, low_so_far double, {_CANDLE_STATE_FIELDS}>>"
)


class _CandleState(NamedTuple):
    """The number of candles closed so far in a day, and the prices of the incomplete candle (NaN if none)."""

    n_closed: int = 0
    open: float = np.nan
    high: float = np.nan
    low: float = np.nan

    def end_among(self, highs: np.ndarray, lows: np.ndarray, distance: float) -> int:
        """Return the index in the running highs and lows at which the candle closes, or their length if it stays open."""
        price_ranges = np.maximum(highs, self.high) - np.minimum(lows, self.low)
        return int(
            np.searchsorted(price_ranges, distance * abs(self.open), side="right")
        )


def _find_candle_ends(prices: np.ndarray, distance: float) -> np.ndarray:
    """Return the closing index of a candle opened at each index, or ``len(prices)`` if it stays open.

    Uses a vectorized binary search over a sparse table of highs and lows for windows of 1, 2, 4, ... trades.
    """
    count = len(prices)
    ends = np.arange(count)
    sparse_table = [(1, prices, prices)]
    while 2 * sparse_table[-1][0] <= count:
        size, highs, lows = sparse_table[-1]
        next_idx = np.minimum(ends + size, count - 1)
        sparse_table.append(
            (
                2 * size,
                np.maximum(highs, highs[next_idx]),
                np.minimum(lows, lows[next_idx]),
            )
        )
    high = prices
    low = prices
    max_range = distance * np.abs(prices)
    for size, highs, lows in reversed(sparse_table):
        idx = np.minimum(ends, count - 1)
        new_high = np.maximum(high, highs[idx])
        new_low = np.minimum(low, lows[idx])
        in_range = new_high - new_low <= max_range
        ends = ends + size * in_range
        high = np.where(in_range, new_high, high)
        low = np.where(in_range, new_low, low)
    return np.minimum(ends, count)


def _compute_state_transitions(prices: np.ndarray, distance: float) -> pa.StructArray:
    """Return a run's final states: first with no carried-over candle, then for each trade that could close one."""
    count = len(prices)
    highs = np.maximum.accumulate(prices)
    lows = np.minimum.accumulate(prices)
    extreme_idx = np.flatnonzero(
        np.r_[True, (highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1])]
    )
    # A candle still open after the first trade opened near that price, so it must close once this range is exceeded.
    range_bound = 2 * distance * abs(prices[0]) / (1 - distance)
    extreme_idx = extreme_idx[
        : np.searchsorted((highs - lows)[extreme_idx], range_bound, side="right") + 1
    ]

    # Use pointer jumping to follow consecutive candles from every index to the start of the incomplete one.
    ends = np.r_[_find_candle_ends(prices, distance), count]
    n_closed = (ends < count).astype(np.int64)
    incomplete_start = np.where(n_closed, ends + 1, np.arange(count + 1))
    for _ in range(count.bit_length()):
        n_closed, incomplete_start = (
            n_closed + n_closed[incomplete_start],
            incomplete_start[incomplete_start],
        )

    starts = np.r_[0, extreme_idx + 1]
    suffix_highs, suffix_lows = (
        ufunc.accumulate(prices[::-1])[::-1] for ufunc in (np.maximum, np.minimum)
    )
    state_prices = (
        np.r_[values, np.nan][incomplete_start[starts]]
        for values in (prices, suffix_highs, suffix_lows)
    )
    columns = [
        np.r_[np.nan, highs[extreme_idx]],
        np.r_[np.nan, lows[extreme_idx]],
        n_closed[starts],
        *state_prices,
    ]
    return pa.StructArray.from_arrays(
        columns, ["high_so_far", "low_so_far", *_CandleState._fields]
    )


def _summarize_runs(
    deals: pa.RecordBatch, offsets: np.ndarray, distance: float
) -> pa.Array:
    """Compute transitions for a batch's last run, the only one that can continue. Interior runs (whole days) get null."""
    transitions = _compute_state_transitions(
        deals["price"].to_numpy()[offsets[-2] :], distance
    )
    is_interior = (offsets[:-1] > 0) & (offsets[1:] < deals.num_rows)
    list_offsets = np.where(offsets < deals.num_rows, 0, len(transitions))
    return pa.ListArray.from_arrays(
        list_offsets, transitions, mask=pa.array(is_interior)
    )


def _advance(
    state: _CandleState, transitions: pa.StructArray, distance: float
) -> _CandleState:
    """Return the state after a run, given its initial state and its transitions."""
    transition_idx, n_closed = 0, state.n_closed
    if not np.isnan(state.open):
        highs, lows = (
            transitions.field(name).to_numpy()[1:]
            for name in ("high_so_far", "low_so_far")
        )
        end = state.end_among(highs, lows, distance)
        if end == len(highs):
            return state._replace(
                high=max(state.high, highs[-1]), low=min(state.low, lows[-1])
            )
        transition_idx, n_closed = end + 1, n_closed + 1
    next_state = _CandleState(
        *(
            transitions.field(name)[transition_idx].as_py()
            for name in _CandleState._fields
        )
    )
    return next_state._replace(n_closed=n_closed + next_state.n_closed)


def _propagate_state(
    batches: Iterator[pa.RecordBatch], distance: float
) -> Iterator[pa.RecordBatch]:
    """Scan sorted run summaries and yield the initial state of each run that continues a day."""
    day_key, state = None, _CandleState()
    for batch in batches:
        initial_states = []
        for run, summary in zip(
            batch.drop_columns(["summary"]).to_pylist(), batch["summary"], strict=True
        ):
            if day_key == (run["symbol"], run["trade_date"]):
                initial_states.append({"run": run["run"], **state._asdict()})
            else:
                day_key = (run["symbol"], run["trade_date"])
                state = _CandleState()
            if len(summary):
                state = _advance(state, summary.values, distance)
        if initial_states:
            yield pa.RecordBatch.from_pylist(initial_states)


def _split_run(
    prices: np.ndarray, state: _CandleState, distance: float
) -> tuple[np.ndarray, ...]:
    """Split a run into segments and return their lengths, candle numbers and whether each closes its candle."""
    ends = _find_candle_ends(prices, distance).tolist()
    if np.isnan(state.open):
        segment_ends = [ends[0]]
    else:
        segment_ends = [
            state.end_among(
                np.maximum.accumulate(prices), np.minimum.accumulate(prices), distance
            )
        ]
    while segment_ends[-1] + 1 < len(prices):
        segment_ends.append(ends[segment_ends[-1] + 1])
    lengths = np.diff(np.minimum(segment_ends, len(prices) - 1), prepend=-1)
    return (
        lengths,
        state.n_closed + 1 + np.arange(len(segment_ends)),
        np.less(segment_ends, len(prices)),
    )


def _split_runs(
    runs: pa.RecordBatch, distance: float
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    segments = [
        _split_run(prices.values.to_numpy(), _CandleState(**state or {}), distance)
        for prices, state in zip(
            runs["price"], runs["progress"].to_pylist(), strict=True
        )
    ]
    lengths, candle_numbers, complete = map(np.concatenate, zip(*segments, strict=True))
    return np.cumsum(lengths) - lengths, {
        "candle_no": candle_numbers,
        "complete": complete,
    }


def range_candles(trades: DataFrame, distance: float = 0.002) -> DataFrame:
    """Build range candles from the selected trades, numbered from 1 per symbol and day.

    A candle closes on the first trade after which ``high - low > distance * |open|``, and is then marked
    ``complete``. Only a day's last candle can be incomplete.
    """
    if not 0 <= distance < 1:
        raise ValueError(
            f"the distance is a share of the opening price, from 0 to below 1, not {distance}"
        )
    runs = store_runs(
        deduplicate_trades(trades),
        partial(_summarize_runs, distance=distance),
        _SUMMARY_TYPE,
    )
    summaries = runs.filter(isnotnull("summary")).select(*DAY_KEY, "run", "summary")
    ordered = summaries.repartition(*DAY_KEY).sortWithinPartitions("run")
    states = ordered.mapInArrow(
        partial(_propagate_state, distance=distance),
        f"run bigint, {_CANDLE_STATE_FIELDS}",
    )
    initial_states = states.select(
        "run", struct(*_CandleState._fields).alias("progress")
    )
    complete = bool_or("complete").alias("complete")
    return split_runs_into_candles(
        runs,
        initial_states,
        partial(_split_runs, distance=distance),
        "complete boolean",
        complete,
    )
