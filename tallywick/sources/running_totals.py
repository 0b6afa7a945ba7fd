"""A merge-on-read aggregate table for scattered keys, where a partition overwrite would rewrite the whole table."""

import itertools
import json
from bisect import bisect_left
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallywick.sources.batch_log import BatchLog
from tallywick.sources.filesystem import Location
from tallywick.sources.scratch import write_measured
from tallywick.sources.tables import read_parquet

# Compaction threshold: at this many segments, an incoming batch is merged with the newest ones.
MAX_SEGMENTS = 8


class RunningTotals:
    """An aggregate table that stores each batch's partial aggregates as a Parquet *segment* and merges them on read.

    ``combine`` merges partial aggregates of ``schema`` by key, and ``finish`` converts the result to the table's
    output rows. An old segment is compacted only once the newer ones total half its size, so the amortized cost of
    a batch is roughly its size times the logarithm of the table's size.

    A batch is committed by writing a numbered manifest under ``<path>/versions`` that lists the live segments, so
    a crash at any point leaves the table consistent. Later batches reuse the directories of compacted segments, so
    readers must finish before then. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.path = path
        self._root = Location(spark, path)
        self._log = BatchLog(self._root / "batches")
        self._schema = schema
        self._combine = combine
        self._finish = finish

    def exists(self) -> bool:
        """Return whether any batch has been applied."""
        return self._version(1).exists()

    def read(self) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if no batch has been applied."""
        return self._finish(self._combine(self._scan(self._latest()["segments"])))

    def has_applied(self, batch: str) -> bool:
        """Return whether the named batch has been applied. Only the writer may call this."""
        self._record(self._latest())
        return self._log.record_of(batch).exists()

    def applied_items(self) -> dict[str, Any]:
        """Return the ``items`` of all applied batches. Only the writer may call this."""
        self._record(self._latest())
        return self._log.items()

    def apply(
        self,
        batch: str,
        partial_aggregates: DataFrame,
        items: Mapping[str, Any] | None = None,
    ) -> None:
        """Add partial aggregates to the table. Does nothing if the named batch has already been applied."""
        if self.has_applied(batch):
            return
        latest = self._latest()
        to_retain, to_compact = _split_segments_for_compaction(latest["segments"])
        rows = self._scan(to_compact).unionByName(partial_aggregates)
        live_dirs = {segment["folder"] for segment in latest["segments"]}
        segment_dir = next(
            name
            for number in itertools.count()
            if (name := f"segments/{number}") not in live_dirs
        )
        metrics = write_measured(
            self._combine(rows) if to_compact else rows,
            f"{self.path}/{segment_dir}",
            "overwrite",
            n_rows=count("*"),
        )
        segments = [*to_retain, {"folder": segment_dir, **metrics}]
        version = {
            "number": latest["number"] + 1,
            "batch": batch,
            "items": dict(items or {}),
            "segments": segments,
        }
        self._version(version["number"]).write_atomically(
            json.dumps({**version, "schema": self._schema})
        )

    def _version(self, number: int) -> Location:
        return self._root / f"versions/{number}.json"

    def _latest(self) -> dict[str, Any]:
        """Find the latest version by binary search, because streaming creates too many to list on every batch."""
        upper_bound = next(
            2**exponent
            for exponent in itertools.count()
            if not self._version(2**exponent).exists()
        )
        number = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self._version(number).exists(),
        )
        if not number:
            return {"number": 0, "segments": []}
        version = json.loads(self._version(number).read_text())
        if version["schema"] != self._schema:
            raise ValueError(
                f"{self.path} holds totals of ({version['schema']}), not of ({self._schema})"
            )
        return version

    def _record(self, version: dict[str, Any]) -> None:
        """Add a version's batch to the batch log if missing. Each version is logged before the next is written."""
        if (
            version["number"]
            and not (record := self._log.record_of(version["batch"])).exists()
        ):
            record.write_atomically(json.dumps(version))

    def _scan(self, segments: list[dict]) -> DataFrame:
        segment_paths = (f"{self.path}/{segment['folder']}" for segment in segments)
        return read_parquet(self._root.spark, self._schema, *segment_paths)


def _split_segments_for_compaction(
    segments: list[dict],
) -> tuple[list[dict], list[dict]]:
    """Split segments into those to retain and those to compact with the next batch."""
    if len(segments) < MAX_SEGMENTS:
        return segments, []
    sizes = [segment["n_rows"] for segment in segments]
    split_index = len(segments) - 1
    while split_index and sizes[split_index - 1] <= 2 * sum(sizes[split_index:]):
        split_index -= 1
    # Compacting only the newest segment would not reduce the count, so it may exceed MAX_SEGMENTS if sizes fall steeply.
    return (
        (segments, [])
        if split_index == len(segments) - 1
        else (segments[:split_index], segments[split_index:])
    )
