"""A partitioned Parquet table that is updated incrementally, one batch at a time."""

import json
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, spark_partition_id
from pyspark.sql.types import StructType

from tallywick.sources.batch_log import BatchLog
from tallywick.sources.filesystem import Location
from tallywick.sources.scratch import snapshot
from tallywick.sources.tables import read_parquet

# Takes the existing rows of the affected partitions and a batch's changes; returns those partitions' new contents.
type Merge = Callable[[DataFrame, DataFrame], DataFrame]

# Up to this many partitions, every task writes its own file to each partition, which avoids a shuffle.
_FILES_PER_TASK = 12
# Otherwise rows are rebalanced by partition, with this many salt values to keep parallelism high for few partitions.
_WRITE_PARALLELISM = 8
_COMMIT_THREADS = 8


class StoredTable:
    """A plain Parquet table under ``<path>/data``, updated by overwriting only the partitions a batch affects.

    Spark's dynamic partition overwrite is not atomic, so a batch's merged partitions are staged first and their
    files are then moved into place. If a run is interrupted, the next one completes the commit. Every committed
    batch is recorded under ``<path>/batches``, and a recorded batch is not applied again.

    Only one writer may use a table at a time. A reader that runs during a commit may see a partial batch.

    ``partition`` derives the value of the partition column ``partition_name`` from a row's key. It must
    evaluate to a non-null date or integer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_name: str,
        partition: Column,
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._partition_name = partition_name
        self._partition = partition
        self._data = Location(spark, f"{path}/data")
        self._log = BatchLog(Location(spark, f"{path}/batches"))
        self._staged = Location(spark, f"{path}/staged/rows")

    def exists(self) -> bool:
        """Return whether any batch has been applied."""
        return self._log.folder.exists()

    def read(self) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame before the first batch."""
        return self._scan([self._data.path] if self.exists() else [])

    def fill(self, df: DataFrame) -> None:
        """Initialize a new table with ``df``. Does nothing if the table already exists."""
        if not self.exists():
            self.apply("initial", df, lambda _, initial_df: initial_df)

    def has_applied(self, batch_name: str) -> bool:
        """Return whether the named batch has been applied. Writer only, as it completes any pending commit."""
        self._publish_staged()
        return self._log.record_of(batch_name).exists()

    def applied_items(self) -> dict[str, Any]:
        """Return the ``items`` of all applied batches. Writer only, as it completes any pending commit."""
        self._publish_staged()
        return self._log.items()

    def apply(
        self,
        batch_name: str,
        changes_df: DataFrame,
        merge_fn: Merge,
        items: Mapping[str, Any] | None = None,
    ) -> None:
        """Merge ``changes_df`` into the table, unless the named batch has already been applied.

        ``items`` identifies the inputs the batch covers, such as dates or files, for jobs that must not
        reprocess them as part of another batch.
        """
        if self.has_applied(batch_name):
            return
        commit_record = {"batch": batch_name, "items": dict(items or {})}
        if self.exists():
            self._stage(changes_df, merge_fn, commit_record)
            self._publish_staged()
        else:
            # There is no existing data to lose, so the first batch is written directly to the data directory.
            self._write(merge_fn(self._scan([]), changes_df), self._data)
            staged_log = BatchLog(
                Location(
                    self.spark, f"{self.path}/staged/first-{quote(batch_name, safe='')}"
                )
            )
            staged_log.record_of(batch_name).write_text(json.dumps(commit_record))
            staged_log.folder.move_to(self._log.folder)

    def _stage(
        self, changes_df: DataFrame, merge_fn: Merge, commit_record: dict
    ) -> None:
        with snapshot(
            changes_df, partitions=collect_set(self._partition).cast("array<string>")
        ) as changes_snapshot:
            affected_partitions = {
                f"{self._partition_name}={value}"
                for value in changes_snapshot.measures["partitions"]
            }
            replaced_partitions = sorted(
                affected_partitions.intersection(self._data.names())
            )
            existing_df = self._scan(
                [f"{self._data.path}/{name}" for name in replaced_partitions]
            )
            self._write(
                merge_fn(existing_df, changes_snapshot.rows),
                self._staged,
                regroup=len(affected_partitions) > _FILES_PER_TASK,
            )
        (self._staged / "_batch.json").write_atomically(
            json.dumps({**commit_record, "replaced": replaced_partitions})
        )

    def _publish_staged(self) -> None:
        """Truncate the replaced partitions, then move the staged files in. Safe to retry after a failure at any point."""
        staged_record_file = self._staged / "_batch.json"
        truncated_marker = self._staged / "_emptied"
        if not staged_record_file.exists():
            return
        commit_record = json.loads(staged_record_file.read_text())
        partitions = [
            name
            for name in self._staged.names()
            if name.startswith(f"{self._partition_name}=")
        ]
        with ThreadPoolExecutor(_COMMIT_THREADS) as pool:
            if not truncated_marker.exists():
                list(pool.map(self._empty_partition, commit_record["replaced"]))
                truncated_marker.write_text("")
            list(pool.map(self._move_in, partitions))
        staged_record_file.move_to(self._log.record_of(commit_record["batch"]))

    def _empty_partition(self, partition: str) -> None:
        self._scan([]).write.parquet(f"{self._data.path}/{partition}", mode="overwrite")

    def _move_in(self, partition: str) -> None:
        for file_name in (self._staged / partition).names():
            (self._staged / f"{partition}/{file_name}").move_to(
                self._data / f"{partition}/{file_name}"
            )

    def _write(self, df: DataFrame, output_dir: Location, regroup: bool = True) -> None:
        partition_col = self._partition_name
        output_df = df.select(*self._schema.names, self._partition.alias(partition_col))
        if regroup:
            # Rebalancing keeps the file count low for small partitions and splits skewed ones across tasks as needed.
            salted_df = output_df.withColumn(
                "_lane", spark_partition_id() % _WRITE_PARALLELISM
            )
            output_df = salted_df.hint("rebalance", partition_col, "_lane").drop(
                "_lane"
            )
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(output_dir.path, mode="overwrite", partitionBy=partition_col)

    def _scan(self, paths: list[str]) -> DataFrame:
        return read_parquet(self.spark, self._schema, *paths).select(
            *self._schema.names
        )


def make_aggregate_merge(aggregate_fn: Callable[[DataFrame], DataFrame]) -> Merge:
    """Return a merge function that unions and re-aggregates existing and new rows, for tables of partial aggregates."""
    return lambda existing_df, changes_df: aggregate_fn(
        existing_df.unionByName(changes_df)
    )


def pin_settings(
    spark: SparkSession, path: str, **settings: int | str | list[str]
) -> None:
    """Persist the settings used to build the data under ``path``, and raise if a later run uses different ones.

    Otherwise candles of two different widths, for example, would silently merge into meaningless rows.
    """
    settings_file = Location(spark, f"{path}/settings.json")
    if not settings_file.exists():
        settings_file.write_atomically(json.dumps(settings))
    elif (pinned_settings := json.loads(settings_file.read_text())) != settings:
        raise ValueError(
            f"{path} was built with {pinned_settings} and cannot go on with {settings}"
        )
