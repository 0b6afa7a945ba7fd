"""Utilities for small files and directories on any Hadoop-compatible file system.

DataFrame writers only produce directories of part files. Size files, config files and batch records are single
small files, so they use the Hadoop FileSystem API in Spark's JVM instead, with the same configuration and credentials.
"""

import functools
import re

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

# Metadata files that Spark writes next to its output, and temporary directories left by interrupted writes.
_SPARK_METADATA_PATTERN = r"_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"


@functools.lru_cache(maxsize=1)
def _get_hadoop_path_class_and_conf(
    context: SparkContext,
) -> tuple[JavaObject, JavaObject]:
    """Return Spark's path parser and the Hadoop configuration that it broadcasts to tasks."""
    spark_path_class = getattr(context._jvm, "org.apache.spark.paths.SparkPath")
    broadcast_conf = getattr(
        context._jvm, "org.apache.spark.util.SerializableConfiguration"
    ).broadcast(context._jsc.sc())
    return spark_path_class.fromPathString, broadcast_conf.value().value()


class Location:
    """A path on a local disk, HDFS or an object store. ``location / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        parse_path, hadoop_conf = _get_hadoop_path_class_and_conf(spark.sparkContext)
        self._path = parse_path(self.path).toPath()
        self._files = self._path.getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for use by other libraries and hosts."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size_in_bytes(self) -> int:
        """Return the size of a file, or the total size of a directory's contents."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this path or one of its descendants."""
        return f"{other._absolute()}/".startswith(f"{self._absolute()}/")

    def read_bytes(self) -> bytes:
        if not self.exists():
            raise FileNotFoundError(self.path)
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a file, creating any missing parent directories."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_atomically(self, text: str) -> None:
        """Create a new file by renaming a temporary one, so a crash never leaves it partially written."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        temp_file.write_text(text)
        temp_file.move_to(self)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist."""
        target._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _absolute(self) -> str:
        return self._files.makeQualified(self._path).toString().rstrip("/")


class ManagedFolder(Location):
    """A library-owned directory that must not already exist. This is the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.make_folder()
        self._files.deleteOnExit(self._path)


def require_output_absent(spark: SparkSession, output_path: str) -> None:
    """Fail fast if the output path exists. Spark's writers would only detect this after computing the result."""
    if Location(spark, output_path).exists():
        raise FileExistsError(f"the output {output_path} exists already")


def require_safe_to_overwrite(
    spark: SparkSession, output_path: str, allowed_pattern: str
) -> None:
    """Raise if the directory contains anything except Spark metadata and prior output matching ``allowed_pattern``.

    Spark's overwrite mode clears the whole directory, so a mistyped path would otherwise delete unrelated data.
    """
    for name in Location(spark, output_path).names():
        if not re.fullmatch(f"{allowed_pattern}|{_SPARK_METADATA_PATTERN}", name):
            raise FileExistsError(
                f"{output_path} is not replaced, as it holds {name!r}, which this job did not write"
            )


def require_no_input_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise if overwriting the output path would delete one of the inputs."""
    for path in input_paths:
        if Location(spark, output_path).contains(Location(spark, path)):
            raise ValueError(f"the output {output_path} would replace the input {path}")
