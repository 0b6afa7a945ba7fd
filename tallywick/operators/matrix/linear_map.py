"""A cached matrix for repeated multiplication by distributed vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallywick.operators.joins import Salting


class LinearMap:
    """Caches a matrix, partitioned and sorted by column, so that only the vectors are shuffled.

    A vector is a table ``(i, x)``; in a *block* of vectors, ``x`` is an array. Skewed columns are salted, and
    skewed rows are partially aggregated before the shuffle. Indexes may be of any type usable as a join key.

    Use it as a context manager and materialize results before exiting. Cached partitions lost to executor
    failure are recomputed from ``cells``.
    """

    def __init__(self, cells: DataFrame):
        self._salting = Salting.for_counts(cells.groupBy("j").count(), ["j"])
        partitioned = self._salting.spread(self._salting.left(cells))
        self._cells = partitioned.sortWithinPartitions(*self._salting.keys).persist()

    def __enter__(self) -> "LinearMap":
        return self

    def __exit__(self, *_: object) -> None:
        self._cells.unpersist()

    def meet(self, vector: DataFrame) -> DataFrame:
        """Join each cell to the row of ``vector`` whose index matches the cell's column."""
        return self._salting.join_in_place(
            self._cells, vector.withColumnRenamed("i", "j")
        )

    def times(self, vector: DataFrame) -> DataFrame:
        """Multiply the matrix by a vector. Unlike in a cell table, zero sums are kept."""
        return self.meet(vector).groupBy("i").agg(expr("sum(v * x) AS x"))

    def times_block(self, block: DataFrame, width: int) -> DataFrame:
        """Multiply the matrix by a block of ``width`` vectors."""
        sums = ", ".join(f"sum(v * x[{column}])" for column in range(width))
        return self.meet(block).groupBy("i").agg(expr(f"array({sums}) AS x"))
