"""Batch job that aggregates raw trade files into one text candle report per symbol."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, when

from tallywick.operators.market.candles import finalize_candles, partial_candles
from tallywick.operators.market.settings import CandleSettings
from tallywick.operators.market.trades import bucket_start, matches_settings
from tallywick.sources.candle_files import (
    QUARANTINE_DIR,
    REPORT_NAME_PATTERN,
    write_candles,
)
from tallywick.sources.filesystem import (
    require_no_input_overlap,
    require_safe_to_overwrite,
)
from tallywick.sources.properties import PropertyNames, properties_to_kwargs
from tallywick.sources.quarantine import write_quarantine
from tallywick.sources.scratch import scratch_scope, snapshot
from tallywick.sources.trade_files import QUARANTINE_COLUMNS, scan_trade_files

# Maps config keys to the job's parameter names and types.
CANDLE_PROPERTIES: PropertyNames = {
    "candle.width": ("width_ms", int),
    "candle.securities": ("securities", str),
    "candle.date.from": ("date_from", str),
    "candle.date.to": ("date_to", str),
    "candle.time.from": ("time_from", str),
    "candle.time.to": ("time_to", str),
    "candle.num.reducers": ("num_partitions", int),
}


def aggregate_trade_lines(
    parsed_df: DataFrame, settings: CandleSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the partial candles of the parsed lines, and the invalid lines as ``(file, reason, line, copies)``.

    Both come from a single aggregation in which each distinct invalid line is its own group. The input is therefore
    parsed only once, and the full trade data is never materialized or shuffled.
    """
    is_invalid = isnotnull("reason")
    group_keys = {
        "start": when(
            ~is_invalid, bucket_start("ts", settings.width_ms, settings.time_from)
        ),
        "file": when(is_invalid, col("file")),
    }
    filtered_df = parsed_df.filter(
        is_invalid | matches_settings("ts", settings)
    ).withColumns(group_keys)
    aggregated_df = snapshot(
        partial_candles(filtered_df, count("*").alias("copies"), by=QUARANTINE_COLUMNS)
    ).rows
    invalid_df = aggregated_df.filter(is_invalid).select(*QUARANTINE_COLUMNS, "copies")
    return aggregated_df.filter(~is_invalid).drop(*invalid_df.columns), invalid_df


@scratch_scope()
def build_candle_report(
    spark: SparkSession,
    source: str,
    output: str,
    settings: CandleSettings | None = None,
    num_partitions: int | None = None,
) -> None:
    """Overwrite ``output`` with candles built from the trade files in ``source``.

    Invalid lines are written to the Parquet table ``<output>/_quarantine``. Settings are validated
    before anything is written.
    """
    settings = settings or CandleSettings()
    settings.validate(spark)
    require_no_input_overlap(spark, output, source)
    require_safe_to_overwrite(spark, output, REPORT_NAME_PATTERN)
    partials_df, invalid_df = aggregate_trade_lines(
        scan_trade_files(spark, source), settings
    )
    write_candles(
        finalize_candles(partials_df), output, num_partitions, mode="overwrite"
    )
    write_quarantine(invalid_df, f"{output}/{QUARANTINE_DIR}", "trade lines")


def build_candle_report_from_properties(
    spark: SparkSession, source: str, output: str, properties: Mapping[str, str]
) -> None:
    """Run :func:`build_candle_report` with config properties, using defaults for any that are missing."""
    kwargs = properties_to_kwargs(properties, CANDLE_PROPERTIES)
    num_partitions = kwargs.pop("num_partitions", None)
    build_candle_report(spark, source, output, CandleSettings(**kwargs), num_partitions)
