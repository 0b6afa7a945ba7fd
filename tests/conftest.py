"""Shared fixtures. TEST_DATA_DIR must point to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from contextlib import suppress
from pathlib import Path

import pytest

from tallywick.operators import joins
from tallywick.operators.market import market_index
from tallywick.session import build_session
from tallywick.sources import scratch
from tests.awkward_tables import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def shared_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("shared")


@pytest.fixture(scope="session")
def spark(shared_folder):
    spark_conf = {
        "spark.checkpoint.dir": str(shared_folder),
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tallywick-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def short_batches(set_conf):
    """Limit Arrow batches to a few rows so that small inputs cross many batch boundaries."""
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


@pytest.fixture
def as_if_huge(set_conf, monkeypatch):
    """Force the large-data code paths: disable broadcast joins and lower the hot-key and block-size thresholds."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "MIN_TASK_ROWS", 2)
    monkeypatch.setattr(market_index, "BLOCK_DEALS", 7)


@pytest.fixture
def shuffle_bytes(spark, monkeypatch):
    """Record the size of every shuffle file produced while materializing tables to scratch storage."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    original_write = scratch.write_measured
    existing_files = list_shuffle_files()
    file_sizes = {}

    def write_and_record_sizes(*args, **kwargs):
        result = original_write(*args, **kwargs)
        for file in list_shuffle_files() - existing_files - file_sizes.keys():
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return result

    monkeypatch.setattr(scratch, "write_measured", write_and_record_sizes)
    return file_sizes.values()
