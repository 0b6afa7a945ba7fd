"""Global sort, row numbering, running aggregates and top-k without moving all rows to a single partition."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallywick.sources.scratch import snapshot

type Keys = Sequence[Column | str]


def range_partition(
    df: DataFrame, keys: Keys, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``keys``. By default Spark chooses the number of partitions from the data size."""
    if num_partitions is None:
        return df.repartitionByRange(*keys)
    if num_partitions < 1:
        raise ValueError(
            f"the number of partitions must be positive, not {num_partitions}"
        )
    return df.repartitionByRange(num_partitions, *keys)


def sort_by_key(
    df: DataFrame, keys: Keys, num_partitions: int | None = None
) -> DataFrame:
    """Sort rows within and across partitions: strings by UTF-8 bytes, numbers by value."""
    return range_partition(df, keys, num_partitions).sortWithinPartitions(*keys)


def with_row_number(
    df: DataFrame, order_by: Keys, output_col: str, first: int = 0
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, ordered by ``order_by`` and starting at ``first``.

    Each task numbers its own range partition. Only one count per partition is collected to the driver, to
    compute the partition offsets.
    """
    id_cols = {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    partitioned = snapshot(sort_by_key(df, order_by).withColumns(id_cols)).rows
    partition_stats = partitioned.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("serial")
    )
    stats_table = partition_stats.toArrow().sort_by("_range")
    sizes = stats_table["size"].to_numpy()
    offsets = first + np.cumsum(sizes) - sizes - stats_table["serial"].to_numpy()
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_range": stats_table["_range"], "_shift": offsets})
    )
    row_number = col("_serial") + col("_shift")
    return partitioned.join(broadcast(offsets_df), "_range").select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Keys,
    agg: Callable[[str], Column],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add the running sum, min or max of ``value_col`` per group, including the current row, as column ``name``.

    Groups of any size are range-partitioned by ``order_by``, which must define a total order. Each range is prefixed
    with a carry-in row holding the aggregate of all preceding ranges. The input is read twice.
    """
    ranged = snapshot(
        range_partition(df, [*group_by, *order_by]).withColumn(
            "_range", spark_partition_id()
        )
    ).rows
    subtotals = ranged.groupBy(*group_by, "_range").agg(agg(value_col).alias(name))
    prior_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in = subtotals.withColumns(
        {name: agg(name).over(prior_window), "_leads": lit(True)}
    ).dropna(subset=name)
    with_carry_in = ranged.withColumn(name, col(value_col)).unionByName(
        carry_in, allowMissingColumns=True
    )
    range_window = Window.partitionBy(*group_by, "_range").orderBy(
        desc("_leads"), *order_by
    )
    running = with_carry_in.withColumn(
        name, agg(name).over(range_window.rowsBetween(Window.unboundedPreceding, 0))
    )
    return running.filter("_leads IS NULL").select(*df.columns, name)


def top_per_group(
    df: DataFrame, group_by: Keys, order_by: Keys, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank as ``place``.

    Spark applies the limit in each task before the shuffle, so a large group is never sent to one task in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
