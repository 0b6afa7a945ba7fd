"""Store web pages as WARC records in seekable Zstandard bundles, with payload deduplication.

Records are grouped into independently compressed frames. They share a compression context, yet fetching one record
only requires reading the seek table and a single frame. An archive is a directory containing:

``bundle-*.warc.zst``
    A frame with a ``warcinfo`` record, frames of complete page records, and the seek table.
``index``
    Parquet table with schema ``INDEX``, mapping each record id to its bundle, frame, and in-frame offset and length.
``manifest.json``
    The capture date, frame size and counts. Written last.

Each task attempt writes uniquely named bundles, and the index only references those of attempts that Spark commits.
Orphaned files from a lost executor are therefore never read.
"""

import itertools
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallywick.llm.corpus import join_by_id, deduplicate_by_key
from tallywick.llm.seekable import SeekableReader, SeekableWriter
from tallywick.llm.task_files import TaskFolder, create_task_folder
from tallywick.llm.warc_records import RECORD_SCHEMA, Capture, read_page
from tallywick.operators.joins import lookup, estimate_task_count
from tallywick.sources.filesystem import Location
from tallywick.sources.scratch import snapshot, write_measured
from tallywick.sources.tables import read_parquet

INDEX = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
# Up to this many adjacent frames of a bundle go to the same task, to amortize reading the seek table.
FRAMES_PER_READ = 32
# Reading this many bytes of records costs about as much as processing one row.
_BYTES_PER_ROW = 100


@dataclass(frozen=True)
class BundleLimits:
    """Rollover thresholds: ``frame_bytes`` of uncompressed records per frame, ``bundle_bytes`` per bundle file."""

    frame_bytes: int = 256 * 2**10
    bundle_bytes: int = 2**30
    level: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.frame_bytes <= 2**30 or self.bundle_bytes < 1:
            raise ValueError(
                f"sizes must be positive, and a frame's at most 1 GiB: {self}"
            )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over rows as dictionaries, converting them in small chunks."""
    chunks = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    return itertools.chain.from_iterable(chunk.to_pylist() for chunk in chunks)


def _build_frames(
    capture: Capture, frame_bytes: int, pages: Iterable[dict]
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Yield the content of each frame and the index entries for its records. Records never span frames."""
    content, entries = bytearray(), []
    for page in pages:
        record = capture.page(**page)
        ids = {
            "record_id": capture.record_id(page["page_id"]),
            "page_id": page["page_id"],
        }
        entries.append(
            {
                **ids,
                "refers_to": page["refers_to"],
                "offset": len(content),
                "length": len(record),
            }
        )
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    folder: TaskFolder,
    capture: Capture,
    bundling: BundleLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's pages into bundles, rolling over at the size limit, and yield their index rows."""
    frames = _build_frames(capture, bundling.frame_bytes, _iter_rows(batches))
    for first_frame in frames:
        name = f"bundle-{uuid.uuid4().hex}.warc.zst"
        with folder.writer(name) as stream:
            bundle = SeekableWriter(stream, bundling.level)
            bundle.add(capture.info(name))
            for content, entries in itertools.chain([first_frame], frames):
                frame_location = {"bundle": name, "frame": bundle.add(content)}
                yield pa.RecordBatch.from_pylist(
                    [entry | frame_location for entry in entries], INDEX
                )
                if stream.tell() >= bundling.bundle_bytes:
                    break
            bundle.finish()


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(page_id, refers_to, refers_to_url)`` for each page that duplicates the payload of a lower-id page.

    Digests are shuffled instead of payloads. They use SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    key = unhex(sha2("payload", 256)).alias("key")
    digests = snapshot(
        pages.where(length("payload") >= min_bytes).select(key, "page_id", "url")
    ).rows
    groups = digests.groupBy("key").agg(
        F.min("page_id").alias("page_id"), count("*").alias("copies")
    )
    originals = join_by_id(
        digests.drop("key"), groups.where("copies > 1"), "inner", "page_id"
    )
    references = originals.withColumnsRenamed(
        {"page_id": "refers_to", "url": "refers_to_url"}
    )
    duplicates = lookup(digests.drop("url"), references, ["key"], frequency="copies")
    return duplicates.where("page_id != refers_to").select(
        "page_id", "refers_to", "refers_to_url"
    )


def write_web_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    bundling: BundleLimits = BundleLimits(),
    captured_at: datetime | None = None,
    filesystem: FileSystem | None = None,
) -> "WebArchive":
    """Write ``pages`` (``page_id, url, html``) to a new archive, one record per page. ``captured_at`` defaults to now.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest id is stored as a response record
    and the rest as revisit records. Pages are written by the task that reads them; they are shuffled by id only if
    the revisit table is too large to broadcast.

    The payload is the bytes of ``html``, with no size limit, or empty if ``html`` is null. Invalid URI characters are
    percent-encoded, and a null or empty ``url`` becomes ``about:blank``. Rows with a null id are dropped, and duplicate
    ids resolve to the greatest ``html``, then ``url``. Other columns are not read. Empty input yields an empty archive.
    """
    location = Location(pages.sparkSession, path)
    folder = create_task_folder(location, filesystem)
    capture = Capture(
        f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        uuid.uuid4(),
    )
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    normalized = pages.select(
        col("page_id").cast("bigint"), col("url").cast("binary"), payload
    )
    deduplicated = deduplicate_by_key(normalized, "page_id", "payload")

    with_revisits = join_by_id(
        deduplicated, _find_revisits(deduplicated, min_revisit_bytes), "left", "page_id"
    )
    index = with_revisits.mapInArrow(
        partial(_write_bundles, folder, capture, bundling), from_arrow_schema(INDEX)
    )
    counts = write_measured(
        index,
        f"{path}/index",
        "errorifexists",
        n_records=count("*"),
        n_revisits=count("refers_to"),
        record_bytes=expr("nvl(sum(length), 0)"),
    )
    manifest = {"date": capture.date, "frame_bytes": bundling.frame_bytes, **counts}
    (location / "manifest.json").write_atomically(json.dumps(manifest))
    return WebArchive.open(pages.sparkSession, path, filesystem)


def _iter_pages(content: bytes) -> Iterator[dict]:
    offset = 0
    while offset < len(content):
        page, offset = read_page(content, offset)
        yield page


def _read_frames(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode the records at the ``offsets`` of each requested frame, or all of its records if none are given."""
    for name, requests in itertools.groupby(_iter_rows(batches), itemgetter("bundle")):
        with folder.reader(name) as file:
            bundle = SeekableReader(file)
            for request in requests:
                content, offsets = bundle.frame(request["frame"]), request.get(
                    "offsets"
                )
                pages = (
                    [read_page(content, offset)[0] for offset in offsets]
                    if offsets
                    else list(_iter_pages(content))
                )
                yield pa.RecordBatch.from_pylist(pages, RECORD_SCHEMA)


@dataclass(frozen=True)
class WebArchive:
    """Reader for a fully written archive.

    Records follow ``warc_records.RECORD_SCHEMA``. ``payload_bytes`` and ``payload_digest`` describe the full page, even
    for revisit records, whose ``payload`` is null. A corrupt bundle fails the task that reads it.
    """

    index: DataFrame
    folder: TaskFolder
    manifest: dict

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, filesystem: FileSystem | None = None
    ) -> "WebArchive":
        """Open the archive at ``path``. Raises ``FileNotFoundError`` if it is incomplete."""
        location = Location(spark, path)
        manifest = json.loads((location / "manifest.json").read_text())
        index = read_parquet(spark, from_arrow_schema(INDEX), f"{path}/index")
        return cls(index, TaskFolder.at(location.uri(), filesystem), manifest)

    def read(self) -> DataFrame:
        """Read all records from the bundles. Large bundles are split across tasks at frame boundaries."""
        return self._decoded(
            self.index.where("offset = 0").select("bundle", "frame"),
            self.manifest["record_bytes"],
        )

    def fetch(self, wanted: DataFrame, key: str = "record_id") -> DataFrame:
        """Return each record whose ``record_id`` (or ``page_id``) is in ``wanted`` once, reading only its frame."""
        entries = join_by_id(self.index, wanted.select(key).distinct(), "semi", key)
        frames = snapshot(
            entries.groupBy("bundle", "frame").agg(
                collect_list("offset").alias("offsets")
            )
        )
        return self._decoded(frames.rows, frames.n_rows * self.manifest["frame_bytes"])

    def pages(self, wanted: DataFrame) -> DataFrame:
        """Return ``(page_id, url, html)`` for each ``wanted.page_id`` in the archive, resolving revisit records."""
        records = snapshot(self.fetch(wanted, "page_id")).rows
        revisits = records.where("refers_to IS NOT NULL").selectExpr(
            "page_id", "url", "refers_to_record AS record_id"
        )
        resolved = lookup(
            revisits, self.fetch(revisits).select("record_id", "payload"), ["record_id"]
        )
        combined = resolved.unionByName(
            records.where("refers_to IS NULL").select(*resolved.columns)
        )
        return combined.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )

    def _decoded(self, requests: DataFrame, n_bytes: int) -> DataFrame:
        n_tasks = estimate_task_count(requests.sparkSession, n_bytes / _BYTES_PER_ROW)
        partitioned = requests.repartition(
            n_tasks, "bundle", expr(f"frame div {FRAMES_PER_READ}")
        )
        read = partial(_read_frames, self.folder)
        return partitioned.sortWithinPartitions("bundle", "frame").mapInArrow(
            read, from_arrow_schema(RECORD_SCHEMA)
        )
