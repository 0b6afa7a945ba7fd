"""Folders where tasks write and seek in binary files directly, which Spark's writers do not support.

Tasks use ``pyarrow.fs``, so Spark paths are translated first. PyArrow reads credentials from the executor environment,
not from the Spark configuration. If that is not enough, pass a configured file system.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem

from tallywick.sources.filesystem import Location

# Maps Spark URI schemes to their PyArrow equivalents.
SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
# For these object stores, PyArrow paths start with the bucket or container name.
_BUCKET_SCHEMES = ("s3", "gs", "abfs", "abfss")
_MARKER_FILE = "_STARTED"


@dataclass(frozen=True)
class TaskFolder:
    """A folder accessed from tasks, identified by its PyArrow ``uri`` and its ``path`` within that file system."""

    uri: str
    path: str
    filesystem: FileSystem | None = None

    @classmethod
    def at(cls, uri: str, filesystem: FileSystem | None = None) -> "TaskFolder":
        """Translate an absolute Spark URI without connecting. Schemes not in ``SCHEMES`` require a ``filesystem``."""
        parts = urlsplit(uri)
        scheme = SCHEMES.get(parts.scheme)
        if scheme is None and filesystem is None:
            raise ValueError(
                f"tasks cannot open {uri}: pass a file system, or use one of {', '.join(SCHEMES)}"
            )
        bucket = (
            parts.netloc.partition("@")[0] if scheme in (*_BUCKET_SCHEMES, None) else ""
        )
        return cls(
            parts._replace(scheme=scheme or parts.scheme).geturl(),
            bucket + unquote(parts.path),
            filesystem,
        )

    def reader(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._files.open_input_file(f"{self.path}/{name}")

    def writer(self, name: str) -> pa.NativeFile:
        """Open a file for writing, with compression disabled regardless of its extension."""
        return self._files.open_output_stream(f"{self.path}/{name}", compression=None)

    @cached_property
    def _files(self) -> FileSystem:
        return self.filesystem or FileSystem.from_uri(self.uri)[0]


def create_task_folder(
    folder: Location, filesystem: FileSystem | None = None
) -> TaskFolder:
    """Create a new folder and verify up front that a task can read a marker file written through Spark."""
    task_folder = TaskFolder.at(folder.uri(), filesystem)
    token = uuid.uuid4().hex.encode()
    if folder.exists():
        raise FileExistsError(f"the output {folder.path} exists already")
    (folder / _MARKER_FILE).write_bytes(token)

    def check_access(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            with task_folder.reader(_MARKER_FILE) as marker:
                error_message = (
                    "" if marker.read() == token else "they see another folder"
                )
        except (OSError, pa.ArrowException) as error:
            error_message = str(error)
        yield pa.record_batch({"problem": [error_message]})

    if (
        error_message := folder.spark.range(1, numPartitions=1)
        .mapInArrow(check_access, "problem string")
        .first()[0]
    ):
        raise OSError(f"tasks cannot reach {folder.path}: {error_message}")
    return task_folder
