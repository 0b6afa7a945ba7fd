"""The correlation matrix of symbol returns, computed by block matrix multiplication."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, size, xxhash64

from tallywick.operators.market.returns import candle_returns
from tallywick.sources.scratch import snapshot

# A variance below this fraction of its sum of squares has lost too much precision to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def _pearson(x: np.ndarray, y: np.ndarray) -> float:
    """Return the two-pass correlation over positions where neither series is NaN, or NaN if either is constant."""
    both_valid = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[both_valid], y[both_valid]
    if np.ptp(x) == 0 or np.ptp(y) == 0:
        return np.nan
    return np.corrcoef(x - x[0], y - y[0])[0, 1]


def _correlate_pairs(
    returns: np.ndarray, pair_mask: np.ndarray, min_shared: int
) -> tuple[np.ndarray, ...]:
    """Correlate the row pairs in ``pair_mask`` using pairwise-complete observations. NaN marks a missing value."""
    valid_mask = (~np.isnan(returns)).astype(float)
    centred = np.nan_to_num(returns - np.nanmedian(returns, axis=1, keepdims=True))
    counts = valid_mask @ valid_mask.T
    sums = centred @ valid_mask.T
    sum_squares = centred**2 @ valid_mask.T
    a, b = np.nonzero(pair_mask & (counts >= min_shared))
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev = sum_squares - sums**2 / counts
        correlations = (
            (centred @ centred.T - sums * sums.T / counts)
            / np.sqrt(sum_sq_dev * sum_sq_dev.T)
        )[a, b]
    is_stable = sum_sq_dev >= _CANCELLATION_THRESHOLD * sum_squares
    for pair in np.flatnonzero(~(is_stable & is_stable.T)[a, b]):
        correlations[pair] = _pearson(returns[a[pair]], returns[b[pair]])
    return a, b, counts[a, b].astype(np.int64), np.clip(correlations, -1, 1)


def return_correlations(
    candles: DataFrame, min_shared: int = 10, block_size: int = 256
) -> DataFrame:
    """Compute Pearson correlations of candle returns: ``(symbol_a, symbol_b, n_shared, correlation)``.

    Each pair is compared over the buckets in which both symbols have a return, and needs at least ``min_shared``
    of them. The correlation is null if either symbol's returns are constant over those buckets.

    Symbols are hashed into blocks of about ``block_size``, and a task computes one tile of the matrix from
    two blocks. This avoids materializing a row per pair and bucket.
    """
    series = (
        candle_returns(candles)
        .groupBy("symbol")
        .agg(expr("collect_list(struct(start, move)) AS series"))
    )
    symbols = snapshot(series.where(size("series") >= min_shared))
    n_blocks = max(1, math.ceil(symbols.n_rows / block_size))
    replicated = symbols.rows.select(
        "symbol",
        "series.start",
        "series.move",
        pmod(xxhash64("symbol"), lit(n_blocks)).alias("block"),
        explode(sequence(lit(0), lit(n_blocks - 1))).alias("partner"),
    )

    def correlate_tile(tile: pa.Table) -> pa.Table:
        starts = tile["start"].combine_chunks()
        values = tile["move"].combine_chunks()
        buckets, bucket_indices = np.unique(
            starts.flatten().to_numpy(), return_inverse=True
        )
        returns = np.full((tile.num_rows, len(buckets)), np.nan)
        returns[starts.value_parent_indices().to_numpy(), bucket_indices] = (
            values.flatten().to_numpy()
        )
        block = tile["block"].to_numpy()
        partner = tile["partner"].to_numpy()
        a, b, counts, correlations = _correlate_pairs(
            returns, np.triu(partner[:, None] == block, 1), min_shared
        )
        symbol_names = tile["symbol"]
        columns = [
            symbol_names.take(a),
            symbol_names.take(b),
            counts,
            pa.array(correlations, from_pandas=True),
        ]
        return pa.table(columns, names=["x", "y", "n_shared", "correlation"])

    tiles = replicated.withColumn(
        "tile", expr(f"least(block, partner) * {n_blocks} + greatest(block, partner)")
    )
    pairs = tiles.groupBy("tile").applyInArrow(
        correlate_tile, "x string, y string, n_shared bigint, correlation double"
    )
    return pairs.selectExpr(
        "least(x, y) AS symbol_a",
        "greatest(x, y) AS symbol_b",
        "n_shared",
        "correlation",
    )
