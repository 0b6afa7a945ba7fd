"""Pair the factors ``(i, k, x)`` and ``(k, j, y)`` of a sparse product in the tasks that aggregate their terms.

A join on ``k`` scatters a cell's terms across tasks, so for a sparse result nearly every term is shuffled as a separate
row. Here each task aggregates whole output columns and receives the left columns it needs as arrays. Output columns
are partitioned into contiguous *bands*, because adjacent columns often need the same array and the copies compress well.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, coalesce, expr, lit, pmod

from tallywick.functions.numbers import int_div
from tallywick.operators import joins

BAND_COLUMNS = 128
# Shorter arrays take more bytes than the equivalent rows. Longer arrays become large values that cannot spill to disk.
MIN_LIST_CELLS = 4
MAX_LIST_CELLS = 100_000


def _task_for_column(tasks: int) -> Column:
    """Return the task ID for column ``j``. Bands are assigned round-robin."""
    band = coalesce(int_div("j", BAND_COLUMNS), lit(0))
    return pmod(band, lit(tasks)).cast("int").alias("task")


@dataclass(frozen=True)
class ColumnBands:
    """A partitioning of a product's columns across ``tasks``, with the IDs of the tasks that would be ``overloaded``.

    ``terms`` partitions the factors by inner index. Other joins that use it reuse the shuffle of the left operand.
    """

    terms: joins.Salting
    tasks: int
    overloaded: list[int]

    @classmethod
    def measure(
        cls, left: DataFrame, right: DataFrame, terms: joins.Salting
    ) -> "ColumnBands | None":
        """Count the terms per task without materializing them. Return None if banding does not suit the product.

        Banding is unsuitable if the product is small or barely larger than its operands, if the left columns are too
        short or too long for arrays, or if the right columns are so long that a join benefits from map-side aggregation.
        """
        min_work = max(joins.MIN_TASK_ROWS, 2 * terms.n_left)
        if terms.work <= max(min_work, MIN_LIST_CELLS * terms.n_right):
            return None
        terms = replace(
            terms,
            tasks=max(
                terms.tasks,
                int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            ),
        )
        # A task holds both partial and final sums, so target a third of a join task's terms and allow at most half.
        tasks = 3 * terms.tasks
        max_load = max(terms.work / terms.tasks / 2, joins.MIN_TASK_ROWS)

        left_stats = Observation()
        right_stats = Observation()
        left_counts = (
            left.groupBy("k")
            .count()
            .observe(left_stats, F.max("count").alias("longest"))
        )
        right_coords = right.select("k", "j").observe(
            right_stats, approx_count_distinct("j").alias("n_columns")
        )
        loads = (
            terms.shuffle_join(left_counts, right_coords)
            .groupBy(_task_for_column(tasks))
            .sum("count")
            .collect()
        )
        # Check this first: if the join has no matches, Spark may prune it along with the observations.
        if sum(load for _, load in loads if load <= max_load) <= min_work:
            return None
        if (
            left_stats.get["longest"] > MAX_LIST_CELLS
            or terms.n_right / max(right_stats.get["n_columns"], 1) > terms.tasks
        ):
            return None
        return cls(terms, tasks, [task for task, load in loads if load > max_load])

    def is_overloaded(self) -> Column:
        """Check whether column ``j`` is assigned to an overloaded task."""
        return _task_for_column(self.tasks).isin(self.overloaded)

    def pair(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return one row ``(task, i, j, x, y)`` per term, partitioned by task and excluding overloaded tasks."""
        terms = self.terms
        unskewed_right = right.filter(~self.is_overloaded())
        collected = (
            terms.spread(terms.left(left))
            .groupBy(*terms.keys)
            .agg(expr("collect_list(struct(i, x)) AS cells"))
        )
        left_columns = collected.selectExpr(
            *terms.keys, "cells.i AS rows", "cells.x AS values"
        )
        joined = terms.join(
            left_columns, terms.spread(terms.right(unskewed_right)).hint("merge")
        )
        partitioned = joined.select(
            _task_for_column(self.tasks), "j", "y", "rows", "values"
        ).repartitionById(self.tasks, "task")
        pairs = partitioned.selectExpr(
            "task", "j", "y", "values", "posexplode(rows) AS (place, i)"
        )
        return pairs.selectExpr("task", "i", "j", "values[place] AS x", "y")
