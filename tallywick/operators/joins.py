"""Skew-aware joins that stay balanced when one key holds a large share of the rows."""

import math
import re
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallywick.functions.sizes import fixed_size_bytes, estimate_value_bytes
from tallywick.sources.scratch import Snapshot, snapshot

# A table is broadcast only if its measured row count, on-disk size and in-memory size are within these limits.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 16 * 2**20
BROADCAST_MEMORY_BYTES = 64 * 2**20

# Rows per task: below the minimum a task is not worth its overhead, and above the maximum it runs too long.
MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 5_000_000
MAX_TASKS = 100_000


def estimate_task_count(spark: SparkSession, work: float) -> int:
    """Estimate the task count for ``work`` rows: one per core if worthwhile, and more to keep tasks short."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(work / MIN_TASK_ROWS)
    )
    return max(2, usable_cores, min(MAX_TASKS, math.ceil(work / MAX_TASK_ROWS)))


def coalesce_for_work(rows: DataFrame, work: float) -> DataFrame:
    """Coalesce ``rows`` to the task count estimated for ``work`` rows, so that a small step writes few files."""
    return rows.coalesce(estimate_task_count(rows.sparkSession, work))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Salting:
    """Splits the hot keys of a join or aggregation into salt buckets of roughly equal work.

    A hot key's rows on its larger side are distributed across the buckets, and those on its other side are
    replicated to every bucket. Other keys are not split, and no salt is added if no key is hot.

    ``n_left`` and ``n_right`` are the row counts of the two sides, ``work`` approximates the join's output row
    count, and ``tasks`` is the number of tasks that will process it.
    """

    on: list[str]
    n_left: int
    n_right: int
    work: float
    tasks: int
    hot: DataFrame | None = None

    @classmethod
    def measure(cls, sizes: DataFrame, on: list[str], min_tasks: int = 1) -> "Salting":
        """Detect hot keys from ``sizes``, which holds the row counts ``n_left`` and ``n_right`` for each key.

        The total work is divided into four shares per core or shuffle partition, and a key is hot if it exceeds
        one share. There cannot be more hot keys than shares, which bounds what is collected and broadcast.
        """
        spark = sizes.sparkSession
        max_hot_keys = 4 * max(
            spark.sparkContext.defaultParallelism, _shuffle_partitions(spark)
        )
        # Unmatched rows produce no output, but they still have to be shuffled and sorted.
        work_expr = "greatest(double(n_left) * n_right, n_left, n_right) AS work"
        work_per_key = sizes.selectExpr(*on, "n_left", "n_right", work_expr)
        observation = Observation()
        metric_cols = ["n_left", "n_right", "work"]
        observed = work_per_key.observe(
            observation, *(F.sum(name).alias(name) for name in metric_cols)
        )
        # Filter out small keys first, or every task would send its top keys to the task that ranks them.
        # Keep each partition's first key, because Spark may discard observed metrics when the result is empty.
        is_candidate = (col("work") > MIN_TASK_ROWS) | (
            monotonically_increasing_id() % 2**33 == 0
        )
        top_keys = (
            observed.filter(is_candidate)
            .orderBy(desc("work"))
            .limit(max_hot_keys)
            .toArrow()
        )
        totals = observation.get if top_keys.num_rows else dict.fromkeys(metric_cols, 0)
        unsalted = cls(
            on,
            **totals,
            tasks=max(estimate_task_count(spark, totals["work"]), min_tasks),
        )

        hot_threshold = max(unsalted.work / max_hot_keys, MIN_TASK_ROWS)
        hot_keys = top_keys.filter(pc.field("work") > hot_threshold)
        if not hot_keys.num_rows:
            return unsalted
        n_buckets = least(
            ceil(col("work") / min(hot_threshold, unsalted.work / unsalted.tasks)),
            lit(unsalted.tasks),
        )
        # Struct comparison is null-safe, so keys that contain nulls can be matched as hot too.
        splits = spark.createDataFrame(hot_keys).select(
            struct(*on), expr("n_left >= n_right"), n_buckets
        )
        return replace(unsalted, hot=splits.toDF("_key", "_split_left", "_pieces"))

    @classmethod
    def for_counts(
        cls, counts: DataFrame, on: list[str], count: str = "count", min_tasks: int = 1
    ) -> "Salting":
        """Build the salting for a many-to-one join from the left side's row counts per key."""
        return cls.measure(
            counts.selectExpr(*on, f"{count} AS n_left", "1 AS n_right"), on, min_tasks
        )

    @classmethod
    def between(cls, left: DataFrame, right: DataFrame, on: list[str]) -> "Salting":
        """Build the salting for a many-to-many join by counting the keys on both sides."""
        tagged_keys = left.selectExpr(*on, "true AS is_left").union(
            right.selectExpr(*on, "false")
        )
        counts = expr("count_if(is_left) AS n_left"), expr(
            "count_if(NOT is_left) AS n_right"
        )
        return cls.measure(tagged_keys.groupBy(*on).agg(*counts), on)

    @property
    def keys(self) -> list[str]:
        """The columns to join or partition salted rows by."""
        return self.on if self.hot is None else [*self.on, "_salt"]

    def left(self, rows: DataFrame) -> DataFrame:
        """Salt the left side."""
        return self._salted(rows, is_left=True)

    def right(self, rows: DataFrame) -> DataFrame:
        """Salt the right side."""
        return self._salted(rows, is_left=False)

    def spread(self, salted: DataFrame) -> DataFrame:
        """Repartition salted rows by estimated work rather than by input size."""
        if self.hot is None:
            return salted.repartition(self.tasks, *self.on)
        return salted.repartitionById(self.tasks, "_salt")

    def join(
        self, salted_left: DataFrame, salted_right: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join two sides that are already salted."""
        return salted_left.join(salted_right, self.keys, how).drop("_salt")

    def join_in_place(self, partitioned_left: DataFrame, right: DataFrame) -> DataFrame:
        """Join to a left side that is already salted and repartitioned, shuffling only ``right``.

        Without an explicit repartition, Spark may reshuffle both sides. That is harmless only if the left is small.
        """
        salted = self.right(right)
        return self.join(
            partitioned_left,
            salted if self.n_left <= BROADCAST_ROWS else self.spread(salted),
        )

    def shuffle_join(
        self, left: DataFrame, right: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Salt, repartition and sort-merge join both sides. Key types must match. Neither side is broadcast."""
        return self.join(
            self.spread(self.left(left)),
            self.spread(self.right(right)).hint("merge"),
            how,
        )

    def _salted(self, rows: DataFrame, is_left: bool) -> DataFrame:
        """Add a partition ID as the salt. A key's buckets get consecutive IDs, so no two of them share a task."""
        if self.hot is None:
            return rows
        n_buckets = coalesce("_pieces", lit(1))
        # Floating-point sums can change when a task is retried, but a row's bucket must be deterministic.
        hash_cols = [
            name
            for name, dtype in rows.dtypes
            if not re.search("double|float|map", dtype)
        ]
        # Hash the source partition ID too, so that even duplicate rows are spread across buckets.
        row_bucket = array(pmod(xxhash64("_origin", *hash_cols), n_buckets))
        buckets = when(col("_split_left") == is_left, row_bucket).otherwise(
            sequence(lit(0), n_buckets - 1)
        )
        with_partition_id = rows.withColumn("_origin", spark_partition_id())
        with_hot_keys = with_partition_id.join(
            broadcast(self.hot), struct(*self.on) == col("_key"), "left"
        )
        exploded = with_hot_keys.withColumn("_piece", explode(buckets))
        salt = pmod(F.hash(*self.on) + col("_piece"), lit(self.tasks))
        return exploded.select(*rows.columns, salt.cast("int").alias("_salt"))


def balanced_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Run a many-to-many inner join whose *output* is distributed evenly across tasks.

    Adaptive query execution only sees the size of a join's input, but a key with a few thousand rows on each side
    produces millions. The keys are therefore counted first, which evaluates both inputs one extra time.
    """
    return Salting.between(left, right, on).shuffle_join(left, right)


def _estimate_memory_bytes(table: Snapshot) -> int:
    schema = table.rows.schema
    if row_bytes := fixed_size_bytes(schema):
        return table.n_rows * row_bytes
    return (
        table.rows.select(F.sum(estimate_value_bytes(struct("*"), schema))).first()[0]
        or 0
    )


def fits_broadcast(table: Snapshot) -> bool:
    """Return whether a materialized table is small enough to broadcast.

    Strings and arrays can compress a thousandfold, so a table that has them and is small on disk is scanned to
    estimate its in-memory size.
    """
    is_small_on_disk = (
        table.n_rows <= BROADCAST_ROWS
        and table.folder.size_in_bytes() <= BROADCAST_BYTES
    )
    return is_small_on_disk and _estimate_memory_bytes(table) <= BROADCAST_MEMORY_BYTES


def lookup(
    rows: DataFrame,
    table: DataFrame | Snapshot,
    on: list[str],
    how: str = "inner",
    frequency: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key: ``inner``, ``left``, ``semi`` or ``anti``.

    The table is materialized and measured first. A small table is broadcast; otherwise a shuffle join is used,
    with hot keys salted. ``frequency`` may name a column of the table that holds each key's row count in
    ``rows``, which avoids counting them.
    """
    materialized = table if isinstance(table, Snapshot) else snapshot(table)
    if fits_broadcast(materialized):
        return rows.join(broadcast(materialized.rows), on, how)
    counts = materialized.rows if frequency else rows.groupBy(*on).count()
    # The counts omit keys found only on the other side, so use at least the configured number of shuffle partitions.
    salting = Salting.for_counts(
        counts, on, frequency or "count", _shuffle_partitions(rows.sparkSession)
    )
    return salting.shuffle_join(rows, materialized.rows, how)


def lookup_by_frequency(
    rows: DataFrame, table: DataFrame, on: list[str], frequency: str
) -> DataFrame:
    """Run an inner :func:`lookup` for materialized ``rows`` dominated by a few keys, such as the words of a text.

    If the table is too large to broadcast, its most frequent keys are broadcast and only the other rows are shuffled.
    """
    thresholds = [2**power for power in range(1, 40)]
    count_exprs = ", ".join(
        f"count_if({frequency} >= {threshold})" for threshold in thresholds
    )
    materialized = snapshot(table, n_reaching=expr(f"array({count_exprs})"))
    viable_thresholds = [
        threshold
        for threshold, n in zip(
            thresholds, materialized.measures["n_reaching"], strict=True
        )
        if 0 < n <= BROADCAST_ROWS
    ]
    if materialized.n_rows > BROADCAST_ROWS and viable_thresholds:
        is_common = col(frequency) >= viable_thresholds[0]
        common = snapshot(materialized.rows.filter(is_common))
        rare = materialized.rows.filter(~is_common)
        if fits_broadcast(common):
            salting = Salting.for_counts(
                rare, on, frequency, _shuffle_partitions(rows.sparkSession)
            )
            unmatched = rows.join(broadcast(common.rows), on, "anti")
            return rows.join(broadcast(common.rows), on).unionByName(
                salting.shuffle_join(unmatched, rare)
            )
    return lookup(rows, materialized, on, frequency=frequency)
