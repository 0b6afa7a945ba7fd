"""Corpus table schemas and document-level helpers shared by the operators."""

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    crc32,
    desc,
    floor,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from tallywick.llm.bloom import might_contain
from tallywick.operators.joins import MAX_TASKS, fits_broadcast
from tallywick.sources.scratch import Snapshot, snapshot
from tallywick.sources.tables import read_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLE_HASH_BUCKETS = 2**52
_NESTED_TYPES = ArrayType | MapType | StructType | VariantType


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``, stored as ``<name>.parquet``."""
    return read_parquet(spark, SCHEMAS[name], f"{data_dir}/{name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB for the rest of the session, unless a size is already configured.

    Operators process less than that at a time. A larger batch only gets copied off-heap several times, by the JVM
    and by the Python worker, and that memory stays allocated through all later steps.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold`` out of ``n_folds``, based on the CRC-32 of its id as a string."""
    return crc32(F.col("doc_id").cast("string")) % n_folds == fold


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key``, and keep the row with the greatest ``order_col`` for each key.

    Ties are broken by the greatest value of each other column in turn; nested columns are compared as strings and
    nulls rank lowest. Keys are checked first, so the full rows are only shuffled if there are duplicates.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").count() == 0:
        return keyed_df
    columns = {
        field: F.col("`" + field.name.replace("`", "``") + "`")
        for field in keyed_df.schema
    }
    tiebreakers = [
        col.cast("string") if isinstance(field.dataType, _NESTED_TYPES) else col
        for field, col in columns.items()
    ]
    rank_col = temp_column_name()
    window = Window.partitionBy(key).orderBy(*map(desc, [order_col, *tiebreakers]))
    return (
        keyed_df.withColumn(rank_col, row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 sequences and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with one row per document and no nulls."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    )


def join_by_id(
    docs: DataFrame, lookup_table: DataFrame | Snapshot, how: str, key: str = "doc_id"
) -> DataFrame:
    """Join to a table with one row per id, broadcasting it if its measured size allows, to avoid shuffling ``docs``.

    Otherwise, inner and semi joins use a Bloom filter to drop nearly all unmatched documents before the shuffle.
    """
    materialized = (
        lookup_table if isinstance(lookup_table, Snapshot) else snapshot(lookup_table)
    )
    if fits_broadcast(materialized):
        return docs.join(broadcast(materialized.rows), key, how)
    if (
        how in ("inner", "semi")
        and docs.schema[key].dataType == materialized.rows.schema[key].dataType
    ):
        docs = docs.filter(might_contain(materialized, key))
    return docs.join(materialized.rows.hint("merge"), key, how)


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``excluded_docs``."""
    return join_by_id(docs, excluded_docs.select("doc_id"), "anti").to(docs.schema)


def repartition_by_group(
    df: DataFrame, n_groups: int, group_col: str, *order_cols: str
) -> DataFrame:
    """Repartition and sort by the zero-based ``group_col``, with one partition per group up to ``MAX_TASKS``."""
    return df.repartitionById(min(n_groups, MAX_TASKS), group_col).sortWithinPartitions(
        group_col, *order_cols
    )


def lot(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return pmod(xxhash64(*keys), lit(_SAMPLE_HASH_BUCKETS)) / _SAMPLE_HASH_BUCKETS


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows by hashing their unique ``key``, so the result is independent of partitioning.

    A pre-filter keeps only slightly more rows than needed, so the input to the final limit does not grow with the table.
    """
    fraction = (1.1 * size + 50) / max(df.count(), 1)
    return df.filter(lot(key) < fraction).orderBy(lot(key), key).limit(size)


def collect_most_frequent(table: Snapshot, count_col: str, limit: int) -> pa.Table:
    """Collect the rows whose ``count_col`` meets the lowest threshold that selects at most ``limit`` rows.

    Thresholds are log-spaced, four per doubling. An omitted row has at most about 1/limit of the total count.
    """
    if table.n_rows <= limit:
        return table.rows.toArrow()
    level = floor(4 * log2(count_col))
    cumulative_rows, min_level = 0, None
    for row in sorted(
        table.rows.groupBy(level.alias("level")).count().collect(), reverse=True
    ):
        cumulative_rows += row["count"]
        if cumulative_rows <= limit:
            min_level = row["level"]
    return table.rows.filter(level >= lit(min_level)).toArrow()
