"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, makes it resilient to executor loss and gives accurate size statistics.
Each application writes its tables to one new subdirectory, which is deleted when the application exits.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallywick.sources.filesystem import ManagedFolder

# Some intermediate rows contain large arrays. Small row groups with frequent size checks bound memory usage
# when writing and reading them.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scratch_scope: ContextVar[list[ManagedFolder]] = ContextVar("scratch_scope")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may do without one. It uses the folder that the environment variable ``TALLYWICK_SCRATCH_DIR``
    names, or else its warehouse.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get("TALLYWICK_SCRATCH_DIR") or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def _get_application_folder(spark: SparkSession) -> str:
    root = get_checkpoint_root(spark)
    key = spark.sparkContext.applicationId, root
    if key not in _application_folders:
        folder = ManagedFolder(spark, f"{root}/tallywick-{uuid.uuid4().hex}")
        folder.remove_on_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch data created inside a ``with`` block or decorated function on exit.

    Intended for jobs that write their results elsewhere: DataFrames built in the scope cannot be used afterwards.
    """
    folders: list[ManagedFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for blocks in which every step materializes its result.

    Otherwise shuffle files stay on the executors' disks until JVM garbage collection triggers their cleanup.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(
        spark, f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )
    _scratch_scope.get([]).append(folder)
    return folder


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path, valid until the enclosing scope (or the application, if there is none) exits."""
    return _create_scratch_folder(spark, label).path


def write_measured(
    rows: DataFrame, path: str, mode: str, **measures: Column
) -> dict[str, Any]:
    """Write ``rows`` to Parquet and return the named aggregate metrics, observed in the same pass."""
    observation = Observation()
    observed_rows = rows.observe(
        observation, *(metric.alias(name) for name, metric in measures.items())
    )
    observed_rows.write.options(**_PARQUET_OPTIONS).parquet(path, mode=mode)
    return observation.get


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame materialized in scratch storage, with the metrics observed during the write."""

    rows: DataFrame
    n_rows: int
    measures: dict[str, Any]
    folder: ManagedFolder

    def select(self, *columns: Column | str) -> "Snapshot":
        """Return a projection of this snapshot, backed by the same files."""
        return replace(self, rows=self.rows.select(*columns))

    def discard(self) -> None:
        """Delete the snapshot's files early. ``rows`` must not be read afterwards."""
        self.folder.remove()

    def advance(self, rows: DataFrame, **measures: Column) -> "Snapshot":
        """Materialize the next iteration's state, then discard this snapshot."""
        next_snapshot = snapshot(rows, **measures)
        self.discard()
        return next_snapshot

    def __enter__(self) -> "Snapshot":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()


def snapshot(rows: DataFrame, **measures: Column) -> Snapshot:
    """Materialize ``rows`` in scratch storage. ``measures`` are aggregate metrics computed over all rows."""
    spark = rows.sparkSession
    folder = _create_scratch_folder(spark, "snapshot")
    metrics = write_measured(
        rows, folder.path, "errorifexists", n_rows=count("*"), **measures
    )
    materialized_rows = spark.read.schema(rows.schema).parquet(folder.path)
    return Snapshot(materialized_rows, metrics["n_rows"], metrics, folder)


def run_and_free_intermediates(step: Callable[[], Snapshot]) -> Snapshot:
    """Run ``step`` and delete every scratch table it creates except the new snapshot it returns."""
    with scratch_scope():
        result = step()
        _scratch_scope.get().remove(result.folder)
    _scratch_scope.get([]).append(result.folder)
    return result
