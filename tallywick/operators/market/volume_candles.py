"""Volume candles, which each span a fixed traded volume."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallywick.operators.market.runs import DAY_KEY, split_runs_into_candles, store_runs
from tallywick.operators.market.trades import deduplicate_trades


def _sum_run_volumes(deals: pa.RecordBatch, offsets: np.ndarray) -> pa.Array:
    return pa.array(np.add.reduceat(deals["volume"].to_numpy(), offsets[:-1]))


def volume_candles(trades: DataFrame, lots: int = 100) -> DataFrame:
    """Build volume candles from the selected trades with a positive volume, numbered from 0 per symbol and day.

    A trade's ``candle_no`` is the day's cumulative volume before it, floor-divided by ``lots``. Trades are never
    split, so a large trade leaves gaps in the numbering.
    """
    if lots < 1:
        raise ValueError(f"a candle must span at least one lot, not {lots}")

    def split_runs(runs: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        volumes = runs["volume"].flatten().to_numpy()
        run_indices = runs["volume"].value_parent_indices().to_numpy()
        is_run_start = np.diff(run_indices, prepend=-1) != 0
        prior_volume = np.cumsum(volumes) - volumes
        prior_volume += (
            runs["earlier"].fill_null(0).to_numpy() - prior_volume[is_run_start]
        )[run_indices]
        candle_numbers = prior_volume // lots
        starts = np.flatnonzero(
            is_run_start | (np.diff(candle_numbers, prepend=-1) != 0)
        )
        return starts, {
            "candle_no": candle_numbers[starts],
            "volume": np.add.reduceat(volumes, starts),
        }

    runs = store_runs(
        deduplicate_trades(trades.filter("volume > 0"), "volume"),
        _sum_run_volumes,
        "bigint",
    )
    running_total = F.sum("summary").over(Window.partitionBy(*DAY_KEY).orderBy("run"))
    volume_offsets = runs.select(
        "run", (running_total - col("summary")).alias("earlier")
    ).filter("earlier > 0")
    return split_runs_into_candles(
        runs,
        volume_offsets,
        split_runs,
        "volume bigint",
        F.sum("volume").alias("volume"),
    ).drop("n_trades")
