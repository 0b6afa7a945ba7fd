"""Schemas and readers for the built-in reports' input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SCHEMAS = {
    "trades": (
        "deal_id bigint, symbol string, trading_system string, side string, "
        "ts timestamp_ntz, reported_at timestamp_ntz, price double, volume bigint"
    ),
    "trade_corrections": (
        "correction_id bigint, deal_id bigint, kind string, new_price double, issued_at timestamp_ntz"
    ),
    "trade_lines": "file_id bigint, line_no bigint, line string",
    "candle_settings": (
        "setting_id bigint, width_ms bigint, securities string, "
        "date_from string, date_to string, time_from string, time_to string"
    ),
    "text_files": "file_id bigint, file_name string, folder string, added_at timestamp_ntz, subject string",
    "text_lines": "file_id bigint, line_no bigint, line string",
    "matrix_shapes": "matrix string, n_rows bigint, n_cols bigint",
    "matrix_cells": "matrix string, i bigint, j bigint, v double",
    "cell_deltas": "delta_id bigint, matrix string, i bigint, j bigint, dv double, sent_at timestamp_ntz",
    "matrix_lines": "file_id bigint, line_no bigint, matrix string, line string",
    "matrix_specs": (
        "spec_id bigint, n_rows bigint, n_cols bigint, "
        "min_v double, max_v double, sparsity double, bands bigint"
    ),
}


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any union or join."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
    )


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job. The result is empty if no paths are given."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables declared in ``SCHEMAS``."""
    return read_parquet(spark, SCHEMAS[table_name], f"{data_dir}/{table_name}.parquet")
