"""Parse raw trade files: a header line, then ``symbol,system,timestamp,deal id,price`` and any extra fields.

Fields are neither quoted nor trimmed. The files are read as text, because the CSV reader silently drops blank
lines and treats the first non-blank line as the header.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    get,
    isnotnull,
    isnull,
    size,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType

from tallywick.functions.clock import parse_timestamp
from tallywick.functions.columns import evaluate_once
from tallywick.functions.numbers import parse_decimal, parse_integer

TRADE_COLUMNS = ["symbol", "ts", "deal_id", "price"]
QUARANTINE_COLUMNS = ["file", "reason", "line"]


def parse_trade_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line`` into typed trade columns and add ``reason``: the first validation error, or null if valid."""
    split_df = lines_df.withColumn("_fields", split("line", ",", 6))
    parsed_fields = evaluate_once(
        _n_fields=size("_fields"),
        symbol=get("_fields", 0),
        ts=parse_timestamp(get("_fields", 2)),
        deal_id=parse_integer(get("_fields", 3)),
        price=parse_decimal(get("_fields", 4)),
    )
    reason = (
        when(col("_n_fields") < 5, "few_fields")
        .when(col("symbol") == "", "no_symbol")
        .when(isnull("ts"), "bad_moment")
        .when(isnull("deal_id"), "bad_deal_id")
        .when(isnull("price"), "bad_price")
    )
    return (
        split_df.select(*lines_df.columns, parsed_fields)
        .withColumn("reason", reason)
        .drop("_n_fields")
    )


def _differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag each value that is the first in its task or differs from the previous value."""
    previous = None
    for batch in batches:
        values = batch.to_numpy()
        yield pa.array(
            np.concatenate([[values[0] != previous], values[1:] != values[:-1]])
        )
        previous = values[-1]


def parse_trade_files(raw_df: DataFrame) -> DataFrame:
    """Parse a batch or streaming text scan of trade files into ``(file, reason, line, <trade columns>)``.

    Each file's first line is dropped, regardless of its content. A task reads its file splits sequentially,
    so the header is the first row of a split that starts at offset 0. This keeps large files splittable and
    avoids a shuffle. ``line`` is populated only for invalid rows, where ``reason`` is not null.
    """
    file_path = col("_metadata.file_path")
    offset = col("_metadata.file_block_start")
    is_split_start = arrow_udf(
        _differs_from_previous, BooleanType()
    ).asNondeterministic()
    is_header = is_split_start(xxhash64(file_path, offset)) & (offset == 0)
    lines_df = raw_df.select(
        file_path.alias("file"),
        col("value").alias("line"),
        is_header.alias("is_header"),
    )
    parsed_df = parse_trade_lines(lines_df.filter(~col("is_header")))
    invalid_line = when(isnotnull("reason"), col("line"))
    return parsed_df.select(
        "file", "reason", invalid_line.alias("line"), *TRADE_COLUMNS
    )


def scan_trade_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Recursively read and parse the trade files under ``paths``; see :func:`parse_trade_files`."""
    return parse_trade_files(spark.read.text(paths, recursiveFileLookup=True))


def filter_valid_trades(parsed_df: DataFrame) -> DataFrame:
    """Return the valid parsed lines as ``(file, symbol, ts, deal_id, price)``."""
    return parsed_df.filter(isnull("reason")).select("file", *TRADE_COLUMNS)


def filter_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct invalid lines with their occurrence counts as ``(file, reason, line, copies)``."""
    return (
        parsed_df.filter(isnotnull("reason"))
        .groupBy(*QUARANTINE_COLUMNS)
        .agg(count("*").alias("copies"))
    )


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid trades from a file or directory as ``(symbol, ts, deal_id, price)``."""
    return filter_valid_trades(scan_trade_files(spark, path)).drop("file")
