"""Approximate matrix multiplication by sampling the inner index (Drineas, Kannan and Mahoney, 2006).

A product is the sum over k of the outer product of column k and row k. These terms are sampled in proportion to their
norm and rescaled to keep the estimate unbiased. The sample size needed depends on how much they cancel, so candidate
sizes are first evaluated on a small CountSketch of the product, which hashes rows and columns into signed buckets.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    xxhash64,
)

from tallywick.functions.arrays import from_numpy_rows
from tallywick.functions.numbers import hashed_uniform
from tallywick.operators.joins import lookup
from tallywick.operators.matrix.blocked import multiply_blocked
from tallywick.operators.matrix.cells import transpose
from tallywick.sources.scratch import Snapshot, snapshot

logger = logging.getLogger(__name__)

SKETCH_SIZE = 32
# The sketch only approximates the error, so the sketched error must stay within this fraction of the tolerance.
_TOLERANCE_SAFETY_FACTOR = 0.7
# Ratio of each candidate sample size to the next larger one.
_SAMPLE_SIZE_RATIO = 0.88


def _sketch_rows(cells: DataFrame, output_col: str, seed: int) -> DataFrame:
    """Return ``(k, <output_col>)`` with each row's cell count, L2 norm and signed sums per hash bucket."""
    hashed = cells.withColumn("hash", xxhash64("j", lit(seed)))
    buckets = hashed.groupBy(
        col("i").alias("k"), expr(f"pmod(hash, {SKETCH_SIZE})").alias("bucket")
    ).agg(
        count("*").alias("n"),
        expr("sum(v * v) AS squares"),
        expr("sum(if(hash < 0, -v, v)) AS x"),
    )
    fields = "sum(n) AS n, sqrt(sum(squares)) AS length, map_from_entries(collect_list(struct(bucket, x))) AS sums"
    return buckets.groupBy("k").agg(expr(f"struct({fields})").alias(output_col))


def _normalize_sketches(sketches: pa.StructArray) -> np.ndarray:
    """Convert sketches to dense unit-norm rows. The true norms are known, so hashing distorts only the angles."""
    sums = sketches.field("sums")
    dense = np.zeros((len(sketches), SKETCH_SIZE))
    dense[
        np.repeat(np.arange(len(sums)), np.diff(sums.offsets)), sums.keys.to_numpy()
    ] = sums.items.to_numpy()
    dense[~dense.any(axis=1), 0] = 1
    return dense / np.linalg.norm(dense, axis=1, keepdims=True)


def _compute_error_sketches(
    sizes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sketch of the estimation error for each of the ascending sample ``sizes``, then one of the exact product.

    Samples are nested: a term is first included at one size and reaches inclusion probability 1 at a later one. Its
    outer product is therefore computed at most three times, regardless of the number of candidate sizes.
    """
    certain_deltas, sampled_deltas = np.zeros(
        (2, len(sizes) + 1, SKETCH_SIZE, SKETCH_SIZE)
    )
    for batch in batches:
        left, right, weight = (
            _normalize_sketches(batch["left"]),
            _normalize_sketches(batch["right"]),
            batch["share"].to_numpy(),
        )
        entry_step, certain_step = (
            np.searchsorted(sizes, draw / weight, "right")
            for draw in (batch["luck"].to_numpy(), 1)
        )
        for step in range(len(sizes) + 1):
            newly_certain = certain_step == step
            newly_sampled = (entry_step == step) & (certain_step > step)
            sampled_to_certain = (
                newly_certain & (entry_step < step) & (step < len(sizes))
            )
            certain_deltas[step] += (
                left[newly_certain].T * weight[newly_certain] @ right[newly_certain]
            )
            sampled_deltas[step] += (
                left[newly_sampled].T @ right[newly_sampled]
                - left[sampled_to_certain].T @ right[sampled_to_certain]
            )
    sketches = (
        certain_deltas.cumsum(axis=0)
        + sampled_deltas.cumsum(axis=0) / np.append(sizes, math.inf)[:, None, None]
    )
    sketches[:-1] -= sketches[-1]
    yield pa.record_batch(
        {
            "trial": np.arange(len(sketches)),
            "x": from_numpy_rows(sketches.reshape(len(sketches), -1)),
        }
    )


def _find_min_sample_size(
    terms: DataFrame, sizes: np.ndarray, tolerance: float
) -> float:
    """Return the smallest expected sample size whose sketched error is within ``tolerance``, or infinity if none is."""
    sketches = terms.mapInArrow(
        partial(_compute_error_sketches, sizes), "trial bigint, x array<double>"
    )
    summed = (
        sketches.select("trial", posexplode("x"))
        .groupBy("trial", "pos")
        .agg(F.sum("col").alias("v"))
    )
    norms = dict(summed.groupBy("trial").agg(expr("sqrt(sum(v * v))")).collect())
    valid_sizes = (
        size
        for trial, size in enumerate(sizes.tolist())
        if norms[trial] <= tolerance * norms[len(sizes)]
    )
    return next(valid_sizes, math.inf)


@dataclass(frozen=True)
class InnerSample:
    """A sample of the inner index and its cost.

    ``kept`` holds the sampled indexes ``k``, each with its term's ``scale`` and a compacted replacement index ``slot``.
    ``multiplications`` is an upper bound on the combined cost of selecting the sample and computing the estimate.
    """

    kept: Snapshot
    multiplications: float
    exact_multiplications: float


def sample_inner_indexes(
    left: DataFrame, right: DataFrame, tolerance: float, seed: int
) -> InnerSample:
    """Sample the inner indexes used by :func:`approximate_product`."""
    sketches = _sketch_rows(transpose(left), "left", seed).join(
        _sketch_rows(right, "right", seed + 1), "k"
    )
    weighted = sketches.selectExpr(
        "*", "left.length * right.length AS weight", "double(left.n) * right.n AS work"
    )
    total_exprs = {
        "weight": "sum(weight)",
        "work": "sum(work)",
        "n_cells": "sum(left.n + right.n)",
    }
    candidates = snapshot(
        weighted.filter("weight > 0"),
        **{name: expr(f"nvl({sql}, 0)") for name, sql in total_exprs.items()},
    )
    terms = candidates.rows.withColumns(
        {
            "share": col("weight") / (candidates.measures["weight"] or 1.0),
            "luck": hashed_uniform(lit(seed), "k"),
        }
    )
    n_sizes = math.floor(math.log(max(candidates.n_rows, 1), 1 / _SAMPLE_SIZE_RATIO))
    sample_size = _find_min_sample_size(
        terms,
        candidates.n_rows * _SAMPLE_SIZE_RATIO ** np.arange(n_sizes, 0, -1),
        _TOLERANCE_SAFETY_FACTOR * tolerance,
    )
    inclusion_prob = least(sample_size * col("share"), lit(1.0))
    sampled_df = (
        terms.filter(col("luck") < inclusion_prob)
        .select("k", (1 / inclusion_prob).alias("scale"), "work")
        .orderBy("k")
    )
    # Renumber the sampled indexes to close the gaps between them, which keeps the tiles dense.
    sample = snapshot(
        sampled_df.withColumn("slot", monotonically_increasing_id()),
        work=expr("nvl(sum(work), 0)"),
    )
    sampling_cost = candidates.measures["n_cells"] + (
        3 * candidates.n_rows + 2 * n_sizes
    ) * SKETCH_SIZE * (SKETCH_SIZE + 2)
    return InnerSample(
        sample, sample.measures["work"] + sampling_cost, candidates.measures["work"]
    )


def approximate_product(
    left: DataFrame, right: DataFrame, tolerance: float = 0.2, seed: int = 0
) -> DataFrame:
    """Estimate a dense product to a relative error of ``tolerance`` in the Frobenius norm.

    If the terms cancel so much that no sample meets the tolerance, all are used and the result is exact. A warning is
    logged whenever sampling saves no work, which also happens when the product is barely larger than its sketch.
    """
    sample = sample_inner_indexes(left, right, tolerance, seed)
    if sample.multiplications >= sample.exact_multiplications > 0:
        costs = sample.multiplications, sample.exact_multiplications
        logger.warning(
            "sampling saves nothing here: up to %d multiplications, against %d without it",
            *costs,
        )
    sampled_left = lookup(left.withColumnRenamed("j", "k"), sample.kept, ["k"])
    sampled_right = lookup(right.withColumnRenamed("i", "k"), sample.kept, ["k"])
    return multiply_blocked(
        sampled_left.selectExpr("i", "slot AS j", "v * scale AS v"),
        sampled_right.selectExpr("slot AS i", "j", "v"),
    )
