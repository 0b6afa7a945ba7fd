"""Split a symbol's daily trades into candles without processing the whole day in one task.

Volume and range candles depend on all earlier trades of the day, and the data can be heavily skewed towards
one symbol and day. Trades are therefore range-partitioned and stored as *runs*: short sequences of consecutive
trades for one symbol and day. The first pass summarizes each run independently. This small set of summaries
determines each run's initial state. The second pass then splits all runs in parallel.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, monotonically_increasing_id, to_date

from tallywick.operators.joins import lookup
from tallywick.operators.ordering import sort_by_key
from tallywick.sources.scratch import snapshot

DAY_KEY = ["symbol", "trade_date"]

# Takes a batch of sorted trades and the offsets that delimit its runs; returns one summary per run.
type Summarize = Callable[[pa.RecordBatch, np.ndarray], pa.Array]
# Takes a batch of runs; returns segment start offsets into the flattened trades, and per-segment columns.
type Cut = Callable[[pa.RecordBatch], tuple[np.ndarray, dict[str, np.ndarray]]]


def store_runs(trades: DataFrame, summarize: Summarize, summary_type: str) -> DataFrame:
    """Materialize deduplicated trades as ``(symbol, trade_date, run, <one array per other column>, summary)``.

    ``run`` is unique and increases with time. A run never spans more than one Arrow batch.
    """
    ordered = sort_by_key(trades, ["symbol", "ts", "deal_id"]).drop("deal_id")
    value_dtypes = ordered.drop("symbol").dtypes
    keyed = ordered.withColumns(
        {"trade_date": to_date("ts"), "run": monotonically_increasing_id()}
    )

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_changed = pc.or_(
                *(pc.not_equal(batch[name][1:], batch[name][:-1]) for name in DAY_KEY)
            )
            offsets = np.flatnonzero(
                np.r_[True, key_changed.to_numpy(zero_copy_only=False), True]
            )
            keys = {name: batch[name].take(offsets[:-1]) for name in [*DAY_KEY, "run"]}
            arrays = {
                name: pa.ListArray.from_arrays(offsets, batch[name])
                for name, _ in value_dtypes
            }
            yield pa.record_batch(
                {**keys, **arrays, "summary": summarize(batch, offsets)}
            )

    array_fields = ", ".join(f"{name} array<{dtype}>" for name, dtype in value_dtypes)
    schema = f"symbol string, trade_date date, run bigint, {array_fields}, summary {summary_type}"
    return snapshot(keyed.mapInArrow(pack_runs, schema)).rows


def split_runs_into_candles(
    runs: DataFrame,
    initial_states: DataFrame,
    split: Cut,
    field_ddl: str,
    field_agg: Column,
) -> DataFrame:
    """Split stored runs into segments and aggregate the segments of each candle.

    ``initial_states`` is joined on ``run`` and adds columns to the runs that continue a day. ``split`` must return
    ``candle_no`` and the column declared by ``field_ddl``, which is aggregated with ``field_agg``.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, extra_columns = split(batch)
            timestamps = batch["ts"].flatten()
            prices = batch["price"].flatten().to_numpy()
            stops = np.r_[starts[1:], len(prices)]
            run_indices = batch["price"].value_parent_indices().take(starts)
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(run_indices)
                        for name in [*DAY_KEY, "run"]
                    },
                    "first_ts": timestamps.take(starts),
                    "last_ts": timestamps.take(stops - 1),
                    "open": prices[starts],
                    "high": np.maximum.reduceat(prices, starts),
                    "low": np.minimum.reduceat(prices, starts),
                    "close": prices[stops - 1],
                    "n_trades": stops - starts,
                    **extra_columns,
                }
            )

    schema = (
        "symbol string, trade_date date, run bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, "
        f"open double, high double, low double, close double, n_trades bigint, candle_no bigint, {field_ddl}"
    )
    segments = lookup(runs.drop("summary"), initial_states, ["run"], "left").mapInArrow(
        build_segments, schema
    )
    return segments.groupBy(*DAY_KEY, "candle_no").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        min_by("open", "run").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "run").alias("close"),
        F.sum("n_trades").alias("n_trades"),
        field_agg,
    )
