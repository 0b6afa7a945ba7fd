"""Incremental ingestion of raw trade files into a typed, deduplicated table."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    to_date,
    url_decode,
)

from tallywick.operators.joins import lookup
from tallywick.sources.filesystem import Location
from tallywick.sources.quarantine import write_quarantine
from tallywick.sources.scratch import snapshot
from tallywick.sources.stored_table import StoredTable, make_aggregate_merge
from tallywick.sources.text_files import read_lines
from tallywick.sources.trade_files import (
    TRADE_COLUMNS,
    filter_invalid_lines,
    scan_trade_files,
    filter_valid_trades,
)

# Matches the first number in a file name, which may contain separators, as in trades-2019-12-19.csv.
FILE_ID_PATTERN = r"([0-9]+(?:[-_.][0-9]+)*)[^/]*$"
_GROUP_SEPARATOR = r"(?<=[0-9])[^0-9]+"

_SCHEMA = "symbol string, ts timestamp_ntz, deal_id bigint, price double, copies bigint, first_file_id bigint"


def _trade_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, _SCHEMA, "trade_date", to_date("ts"))


def _deduplicate_trades(trades: DataFrame) -> DataFrame:
    return trades.groupBy(*TRADE_COLUMNS).agg(
        F.sum("copies").alias("copies"), F.min("first_file_id").alias("first_file_id")
    )


def _find_new_files(
    spark: SparkSession, source: str, id_pattern: str, loaded_files: dict[str, dict]
) -> dict[str, dict]:
    """Return the ``path``, ``name`` and ``bytes`` of each file under ``source`` not yet loaded, keyed by file id."""
    files = {}
    for path in map(unquote, read_lines(spark, source).inputFiles()):
        match = re.search(id_pattern, path)
        file_id = match and str(int(re.sub(_GROUP_SEPARATOR, "", match[1])))
        if not file_id or file_id in files:
            raise ValueError(
                f"{path} has no file id of its own under the pattern {id_pattern}"
            )
        metadata = {
            "path": path,
            "name": path.rpartition("/")[2],
            "bytes": Location(spark, path).size_in_bytes(),
        }
        expected, files[file_id] = loaded_files.get(file_id, metadata), metadata
        if (metadata["name"], metadata["bytes"]) != (
            expected["name"],
            expected["bytes"],
        ):
            raise ValueError(
                f"{path} has the id {file_id} but is not the file that was loaded under it: {expected}"
            )
    return {
        file_id: metadata
        for file_id, metadata in files.items()
        if file_id not in loaded_files
    }


def load_trade_files(
    spark: SparkSession, source: str, path: str, id_pattern: str = FILE_ID_PATTERN
) -> None:
    """Merge new files from ``source`` into the trade table at ``path``.

    A file is identified by the number that the first group of ``id_pattern`` captures from its path, so a
    redelivered file is skipped, even in another directory. If a loaded id reappears with a different name or size,
    nothing is loaded and ``ValueError`` is raised. Invalid lines go to ``<path>/quarantine``.
    """
    table = _trade_table(spark, path)
    loaded_files = table.applied_items()
    new_files = _find_new_files(spark, source, id_pattern, loaded_files)
    if not new_files:
        return
    # A retry gets the same batch id as the interrupted run, so it overwrites that run's quarantine output.
    batch_id = f"after-{len(loaded_files)}-files"
    decoded_path = url_decode(replace("file", lit("+"), lit("%2B")))
    file_id = regexp_replace(
        regexp_extract(decoded_path, id_pattern, 1), _GROUP_SEPARATOR, ""
    ).cast("bigint")
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", metadata["path"])
        for metadata in new_files.values()
    ]
    with snapshot(scan_trade_files(spark, escaped_paths)) as parsed:
        write_quarantine(
            filter_invalid_lines(parsed.rows),
            f"{path}/quarantine/batch={batch_id}",
            "trade lines",
        )
        file_ids = (
            parsed.rows.select("file").distinct().withColumn("first_file_id", file_id)
        )
        trades = lookup(
            filter_valid_trades(parsed.rows), file_ids, ["file"]
        ).withColumn("copies", lit(1))
        table.apply(
            batch_id,
            trades.drop("file"),
            make_aggregate_merge(_deduplicate_trades),
            items=new_files,
        )


def read_trade_table(spark: SparkSession, path: str) -> DataFrame:
    """Return each distinct trade with its ``trade_date``, its number of ``copies`` and its ``first_file_id``."""
    trades = _trade_table(spark, path).read()
    return trades.select(
        *TRADE_COLUMNS, to_date("ts").alias("trade_date"), "copies", "first_file_id"
    )
