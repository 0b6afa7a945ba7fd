"""Reproducible random matrices with an exact number of cells in each band of rows.

A band's cells are the first values of a keyed permutation of its positions. They are therefore unique without
deduplication, any task can compute any cell, and the cost depends only on the number of stored cells: no ranking
or shuffling is needed, and empty positions are never visited.
"""

import secrets

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from tallywick.functions.numbers import hashed_uniform, is_finite
from tallywick.operators.joins import estimate_task_count
from tallywick.operators.matrix.cells import Matrix
from tallywick.sources.scratch import snapshot

SPEC_DEFAULTS = {
    "n_rows": 2,
    "n_cols": 2,
    "min_v": 0.0,
    "max_v": 1.0,
    "sparsity": 0.0,
    "bands": 1,
}

# Maximum number of rows that one row is exploded into before the next repartition.
FAN_OUT = 8192

_FEISTEL_STEPS = 10


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit words with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _permute(index: pa.Array, size: pa.Array, key: pa.Array) -> pa.Array:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    A Feistel network permutes a square domain that covers the range. Out-of-range values are permuted again, known
    as cycle walking (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """
    values, sizes, keys = (
        column.to_numpy().astype(np.uint64) for column in (index, size, key)
    )
    sides = np.sqrt(sizes).astype(np.uint64) + 3
    pending = np.arange(len(values))
    while len(pending):
        side, round_key = sides[pending], keys[pending]
        x, y = np.divmod(values[pending], side)
        for _ in range(_FEISTEL_STEPS):
            round_key += 0x9E3779B97F4A7C15
            x, y = y, (x + (_splitmix64_finalize(y ^ round_key) >> 1)) % side
        values[pending] = x * side + y
        pending = pending[values[pending] >= sizes[pending]]
    return pa.array(values.astype(np.int64))


def _validate_specs(specs: DataFrame) -> DataFrame:
    """Fill in defaults and add a ``reason`` column with the validation error, or null if the spec is valid."""
    reason = (
        when(
            expr("least(n_rows, n_cols, bands) < 1"),
            "rows, columns and bands must be at least 1",
        )
        .when(
            expr("try_multiply(n_rows, n_cols) IS NULL"),
            "the number of positions exceeds 64 bits",
        )
        .when(
            ~(is_finite("min_v") & is_finite("max_v") & is_finite("sparsity")),
            "a number is not finite",
        )
        .when(expr("sparsity NOT BETWEEN 0 AND 1"), "the sparsity is not from 0 to 1")
        .when(expr("min_v > max_v"), "the value range is reversed")
        .when(expr("min_v = 0 AND max_v = 0"), "the value range holds only 0")
    )
    with_defaults = specs.withColumns(
        {name: coalesce(name, lit(value)) for name, value in SPEC_DEFAULTS.items()}
    )
    return with_defaults.withColumn("reason", reason)


def _band_quota(size: str) -> Column:
    """Return a band's stored cell count. The smaller of the stored and empty counts is floored, in double precision."""
    return expr(
        f"if(sparsity <= 0.5, {size} - floor({size} * sparsity), floor({size} * (1 - sparsity)))"
    )


def _with_quotas(validated_specs: DataFrame) -> DataFrame:
    """Keep the valid specs and add the regular and last band sizes, the per-band quota and the total cell count."""
    return (
        validated_specs.filter(isnull("reason"))
        .drop("reason")
        .withColumn("band_size", expr("(n_rows div bands) * n_cols"))
        .withColumn("last_size", expr("n_rows * n_cols - (bands - 1) * band_size"))
        .withColumn("quota", _band_quota("band_size"))
        .withColumn("n_cells", expr("(bands - 1) * quota") + _band_quota("last_size"))
    )


def _random_value() -> Column:
    """Sample uniformly from ``[min_v, max_v)``. Rare samples that are 0 or round out of range get a fallback value."""
    fraction = hashed_uniform("spec_id", "position", lit("value"))
    sample = col("min_v") * (1 - fraction) + col("max_v") * fraction
    is_valid = (sample != 0) & (sample >= col("min_v")) & (sample < col("max_v"))
    return when(is_valid, sample).otherwise(expr("if(min_v != 0, min_v, max_v / 2)"))


def _generate_cells(ordinals: DataFrame, scatter: bool = True) -> DataFrame:
    """Map each ``ordinal`` below its spec's ``n_cells`` to a cell. Fully dense bands do not need ``scatter``."""
    with_band = ordinals.withColumn(
        "band", expr("least(ordinal div nullif(quota, 0), bands - 1)")
    )
    offset = expr("ordinal - band * quota")
    if scatter:
        size = expr("if(band = bands - 1, last_size, band_size)")
        offset = arrow_udf(_permute, LongType())(
            offset, size, xxhash64("spec_id", "band")
        )
    with_position = with_band.withColumn("position", expr("band * band_size") + offset)
    return with_position.select(
        "spec_id",
        "band",
        expr("position div n_cols AS i"),
        expr("position % n_cols AS j"),
        _random_value().alias("v"),
    )


def random_matrix(
    spark: SparkSession,
    n_rows: int = 2,
    n_cols: int = 2,
    low: float = 0.0,
    high: float = 1.0,
    sparsity: float = 0.0,
    bands: int = 1,
    seed: int | None = None,
) -> Matrix:
    """Generate a matrix of non-zero values uniform on ``[low, high)``, leaving a fraction ``sparsity`` empty.

    The fraction is exact within each of ``bands`` bands of ``n_rows div bands`` rows; the last band also takes
    the remaining rows. The same seed produces the same cells regardless of partitioning. If no seed is given, a
    random one is used.
    """
    seed = secrets.randbits(63) if seed is None else seed
    values = [seed, n_rows, n_cols, float(low), float(high), float(sparsity), bands]
    spec = pa.table([[value] for value in values], names=["spec_id", *SPEC_DEFAULTS])
    validated_spec = _validate_specs(spark.createDataFrame(spec))
    if reason := validated_spec.first()["reason"]:
        raise ValueError(reason)
    layout = _with_quotas(validated_spec).first()
    ordinals = spark.range(
        layout["n_cells"], numPartitions=estimate_task_count(spark, layout["n_cells"])
    )
    constants = {
        name: lit(value).cast("bigint" if isinstance(value, int) else "double")
        for name, value in layout.asDict().items()
    }
    cells = _generate_cells(
        ordinals.toDF("ordinal").withColumns(constants), scatter=sparsity > 0
    )
    return Matrix(cells.select("i", "j", "v"), n_rows, n_cols)


def refused_specs(specs: DataFrame) -> DataFrame:
    """Return ``(spec_id, reason)`` for the invalid specs that :func:`random_matrices` skips."""
    return (
        _validate_specs(specs).filter(isnotnull("reason")).select("spec_id", "reason")
    )


def random_matrices(specs: DataFrame) -> DataFrame:
    """Generate the cells ``(spec_id, band, i, j, v)`` of one :func:`random_matrix` per spec, seeded by ``spec_id``.

    Specs have the columns of ``SPEC_DEFAULTS``, where null selects the default. Large matrices are split into
    chunks of cells, which are distributed across tasks in the same way as small matrices.
    """
    valid_specs = snapshot(
        _with_quotas(_validate_specs(specs)),
        total=F.sum("n_cells"),
        largest=F.max("n_cells"),
    )
    n_tasks = estimate_task_count(
        specs.sparkSession, valid_specs.measures["total"] or 0
    )
    chunk_size = FAN_OUT
    while chunk_size < (valid_specs.measures["largest"] or 0):
        chunk_size *= FAN_OUT
    chunks = valid_specs.rows.filter("n_cells > 0").withColumn("ordinal", lit(0))
    while chunk_size > 1:
        starts = expr(
            f"sequence(ordinal, bigint(least(ordinal + {chunk_size}, n_cells)) - 1, {chunk_size // FAN_OUT})"
        )
        chunks = chunks.repartition(n_tasks, "spec_id", "ordinal").withColumn(
            "ordinal", explode(starts)
        )
        chunk_size //= FAN_OUT
    return _generate_cells(chunks)
