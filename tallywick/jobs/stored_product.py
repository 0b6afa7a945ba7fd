"""Stored matrices, and a materialized product that is updated incrementally as its operands change."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallywick.operators.joins import lookup
from tallywick.operators.matrix.cells import deduplicate_deltas, drop_zeros
from tallywick.operators.matrix.exact_sums import add_digits, collect_digits, to_digits
from tallywick.operators.matrix.product import multiply
from tallywick.sources.filesystem import Location
from tallywick.sources.scratch import scratch_scope, snapshot
from tallywick.sources.stored_table import StoredTable, pin_settings
from tallywick.sources.tables import read_parquet

CELL_SCHEMA = "i bigint, j bigint, v double"
NAMED_CELL_SCHEMA = f"matrix string, {CELL_SCHEMA}"
# An updated cell retains the digits of its unrounded sum, so that later deltas can still cancel it exactly.
_OPERAND_SCHEMA = f"{NAMED_CELL_SCHEMA}, digits map<int, bigint>"

# Part of the storage layout: stripes of consecutive rows are assigned round-robin to a fixed set of partitions.
STRIPE_ROWS = 65_536
STRIPES = 1_024


def cell_table(
    spark: SparkSession, path: str, schema: str = CELL_SCHEMA
) -> StoredTable:
    """Return a cell table partitioned by row stripe, so that updates to nearby rows touch few partitions."""
    return StoredTable(
        spark, path, schema, "stripe", expr(f"pmod(i div {STRIPE_ROWS}, {STRIPES})")
    )


def _apply_deltas(stored: DataFrame, amounts: DataFrame) -> DataFrame:
    """Add the deltas to the stored operand cells in exact arithmetic. Cells without a delta are not re-aggregated."""
    join_keys = ["matrix", "i", "j"]
    changed_keys = snapshot(amounts.select(*join_keys).distinct())
    affected_cells = lookup(stored, changed_keys, join_keys, "semi")
    values = affected_cells.filter("digits IS NULL").drop("digits").unionByName(amounts)
    digits = to_digits(values).unionByName(
        affected_cells.selectExpr(*join_keys, "explode(digits) AS (place, digit)")
    )
    return lookup(stored, changed_keys, join_keys, "anti").unionByName(
        collect_digits(add_digits(digits))
    )


class StoredProduct:
    """The materialized product of the matrices named ``left`` and ``right``, stored under ``path`` with both operands.

    An update recomputes the affected rows and columns of the product. Adding differences would be
    cheaper, but would leave rounding residue in cells that should have become exactly 0.
    """

    def __init__(self, spark: SparkSession, path: str, left: str, right: str):
        self._spark = spark
        self._path = path
        self._names = left, right
        self._operands = cell_table(spark, f"{path}/operands", _OPERAND_SCHEMA)
        self._product = cell_table(spark, f"{path}/product")
        self._log = Location(spark, f"{path}/deltas")

    def read(self) -> DataFrame:
        """Return the current cells of the product."""
        return self._product.read()

    def initialize(self, cells: DataFrame) -> None:
        """Store the operands, given as sparse cells ``(matrix, i, j, v)``, and their product, unless already stored."""
        self._pin_settings()
        operands = cells.filter(col("matrix").isin(*self._names))
        self._operands.fill(
            operands.withColumn("digits", lit(None).cast("map<int, bigint>"))
        )
        if not self._product.exists():
            self._product.fill(multiply(*self._split(self._operands.read())))

    def refresh(self, batch_id: str, deltas: DataFrame) -> None:
        """Apply the deltas ``(delta_id, matrix, i, j, dv)`` to the operands and update the product.

        Each delta is applied exactly once, even if it arrives in several batches, and the result is bit-identical
        however the deltas are batched. New deltas go to a write-ahead log, so an interrupted batch is completed by the
        next call.
        """
        if not re.fullmatch(r"[0-9A-Za-z][-.\w]*", batch_id):
            raise ValueError(
                f"{batch_id!r} cannot name a batch, as it has to name a folder"
            )
        if not self._product.exists():
            raise ValueError("the product has to be initialized before it is refreshed")
        self._pin_settings()
        logged_batches = [
            name
            for name in self._log.names()
            if (self._log / name / "_FINISHED").exists()
        ]
        if batch_id not in logged_batches:
            new_deltas = deduplicate_deltas(deltas, *self._names).join(
                self._logged(*logged_batches), "delta_id", "anti"
            )
            new_deltas.write.parquet((self._log / batch_id).path, mode="overwrite")
            (self._log / batch_id / "_FINISHED").write_text("")
            logged_batches.append(batch_id)
        for name in logged_batches:
            if not self._product.has_applied(f"deltas-{name}"):
                self._apply(f"deltas-{name}", self._logged(name).drop("delta_id"))

    @scratch_scope()
    def _apply(self, batch_id: str, amounts: DataFrame) -> None:
        self._operands.apply(batch_id, amounts, _apply_deltas)
        left, right = self._split(self._operands.read())
        left_deltas, right_deltas = self._split(amounts)
        rows = snapshot(left_deltas.select("i").distinct())
        columns = snapshot(right_deltas.select("j").distinct())
        new_rows = multiply(lookup(left, rows, ["i"], "semi"), right)
        new_columns = multiply(
            lookup(left, rows, ["i"], "anti"), lookup(right, columns, ["j"], "semi")
        )

        # Zero-valued placeholders force a rewrite of stripes whose only changes are deletions.
        stale_rows = (
            lookup(self.read(), columns, ["j"], "semi")
            .select("i")
            .union(rows.rows)
            .distinct()
        )
        changes = new_rows.union(new_columns).union(
            stale_rows.selectExpr("i", "0L", "0D")
        )

        def replace_affected_cells(
            stored: DataFrame, recomputed: DataFrame
        ) -> DataFrame:
            unaffected = lookup(
                lookup(stored, rows, ["i"], "anti"), columns, ["j"], "anti"
            )
            return unaffected.unionByName(drop_zeros(recomputed))

        self._product.apply(batch_id, changes, replace_affected_cells)

    def _pin_settings(self) -> None:
        pin_settings(self._spark, self._path, job="product", operands=list(self._names))

    def _split(self, cells: DataFrame) -> list[DataFrame]:
        return [
            cells.filter(col("matrix") == name).select("i", "j", "v")
            for name in self._names
        ]

    def _logged(self, *batch_ids: str) -> DataFrame:
        batch_paths = (f"{self._log.path}/{name}" for name in batch_ids)
        return read_parquet(
            self._spark, f"delta_id bigint, {NAMED_CELL_SCHEMA}", *batch_paths
        )
