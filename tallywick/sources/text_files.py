"""Read plain text files, and read and write tab-separated counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, get, split

from tallywick.operators.ordering import sort_by_key
from tallywick.sources.filesystem import require_output_absent


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or a directory recursively, as one ``(line)`` row per line."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def write_counts(
    counts_df: DataFrame,
    path: str,
    num_partitions: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write a two-column DataFrame as ``key<TAB>count`` lines sorted by key.

    Keys may contain quotes and backslashes, which the CSV writer would escape, so lines are written as raw text.
    """
    if mode == "errorifexists":
        require_output_absent(counts_df.sparkSession, path)
    key_col, count_col = counts_df.columns
    sorted_df = sort_by_key(counts_df, [key_col], num_partitions)
    sorted_df.select(concat_ws("\t", key_col, count_col)).write.mode(mode).text(path)


def read_counts(
    spark: SparkSession, path: str, key_col: str = "word", key_type: str = "string"
) -> DataFrame:
    """Read the output of :func:`write_counts` as ``(<key_col>, n)``."""
    fields_df = read_lines(spark, path).select(split("line", "\t").alias("fields"))
    return fields_df.select(
        get("fields", 0).cast(key_type).alias(key_col),
        get("fields", 1).cast("bigint").alias("n"),
    )
