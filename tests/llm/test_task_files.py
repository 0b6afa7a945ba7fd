"""Test how Spark paths map to the file systems used by tasks. All hosts and buckets are fictitious."""

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from tallywick.llm.task_files import TaskFolder
from tallywick.llm.token_store import write_token_store
from tallywick.sources.filesystem import Location
from tests.llm.test_tokens import VOCABULARY


@pytest.mark.parametrize(
    ("uri", "translated", "path"),
    [
        ("s3a://bucket/a%20store", "s3://bucket/a%20store", "bucket/a store"),
        ("gs://bucket/x", "gs://bucket/x", "bucket/x"),
        (
            "abfss://box@account.example.com/x",
            "abfss://box@account.example.com/x",
            "box/x",
        ),
        ("hdfs://example.com:8020/x", "hdfs://example.com:8020/x", "/x"),
        ("file:/data/x", "file:///data/x", "/data/x"),
    ],
)
def test_translates_spark_uri_schemes(uri, translated, path):
    assert TaskFolder.at(uri) == TaskFolder(translated, path)


@pytest.mark.parametrize("scheme", ["s3a", "other"])
def test_uses_custom_filesystem_for_reads_and_writes(tmp_path, scheme):
    (tmp_path / "bucket/store").mkdir(parents=True)
    folder = TaskFolder.at(
        f"{scheme}://bucket/store", SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    )
    with folder.writer("part.zst") as stream:
        stream.write(b"as it is")
    with folder.reader("part.zst") as file:
        assert (
            file.read()
            == (tmp_path / "bucket/store/part.zst").read_bytes()
            == b"as it is"
        )


def test_rejects_inaccessible_output_path_before_reading_input(
    spark, tmp_path, monkeypatch
):
    unreadable_df = spark.range(1).selectExpr(
        "bigint(raise_error('read')) AS doc_id", "'x' AS text"
    )
    mismatched_fs = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    with pytest.raises(OSError, match="tasks cannot reach"):
        write_token_store(
            unreadable_df, str(tmp_path / "store"), VOCABULARY, filesystem=mismatched_fs
        )
    monkeypatch.setattr(Location, "uri", lambda _: "ftp://example.com/store")
    with pytest.raises(ValueError, match="tasks cannot open"):
        write_token_store(unreadable_df, str(tmp_path / "other"), VOCABULARY)
    assert not (tmp_path / "other").exists()
