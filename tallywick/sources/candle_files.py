"""Read and write candle reports: ``symbol,moment,open,high,low,close`` lines, partitioned by symbol."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, get, sha2, split, when

from tallywick.functions.clock import format_timestamp
from tallywick.operators.market.candles import PRICES
from tallywick.operators.ordering import range_partition
from tallywick.sources.filesystem import require_safe_to_overwrite
from tallywick.sources.text_files import read_lines

# Prices are rounded to one decimal place, half away from zero, based on their shortest decimal representation.
CANDLE_LINE_FORMAT = "%s,%s,%.1f,%.1f,%.1f,%.1f"

# The report's Parquet table of rejected lines, and a pattern matching every entry in a report directory.
QUARANTINE_DIR = "_quarantine"
REPORT_NAME_PATTERN = f"symbol=.*|{QUARANTINE_DIR}"

# Matches symbols that, after Spark's escaping, are valid directory names on any file system.
_PATH_SAFE_SYMBOL_PATTERN = r"\A[ -~]{1,80}\z"


def format_candles(candles: DataFrame) -> DataFrame:
    """Format candles as ``(symbol, start, line)``."""
    line = format_string(
        CANDLE_LINE_FORMAT, "symbol", format_timestamp("start"), *PRICES
    )
    return candles.select("symbol", "start", line.alias("line"))


def write_candles(
    candles: DataFrame,
    path: str,
    num_partitions: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write each symbol's candles, sorted by time, under ``<path>/symbol=<symbol>``.

    Part file numbers correspond to at most ``num_partitions`` non-overlapping ranges of (symbol, start), so a
    long history is split across tasks. Very long or non-ASCII symbols use their SHA-256 digest as the partition
    value; the lines always contain the original symbol.
    """
    if mode == "overwrite":
        require_safe_to_overwrite(candles.sparkSession, path, REPORT_NAME_PATTERN)
    lines = format_candles(
        range_partition(candles, ["symbol", "start"], num_partitions)
    )
    symbol = col("symbol")
    partition_value = when(symbol.rlike(_PATH_SAFE_SYMBOL_PATTERN), symbol).otherwise(
        sha2(symbol, 256)
    )
    sorted_lines = lines.withColumn("symbol", partition_value).sortWithinPartitions(
        "symbol", "start"
    )
    writer = sorted_lines.select("symbol", "line").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.mode(mode).partitionBy("symbol").text(path)


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    """Read a candle report as ``(symbol, moment, open, high, low, close, line)``."""
    split_lines = read_lines(spark, path).withColumn("fields", split("line", ","))
    price_cols = (
        get("fields", index).cast("double").alias(name)
        for index, name in enumerate(PRICES, 2)
    )
    return split_lines.select(
        get("fields", 0).alias("symbol"),
        get("fields", 1).alias("moment"),
        *price_cols,
        "line",
    )
