"""Text jobs: file-based word counts, term matrix export and incremental vocabulary updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.jobs.daily_batches import (
    iter_daily_batches,
    is_on_dates,
    find_pending_dates,
)
from tallywick.operators.joins import lookup
from tallywick.operators.matrix.cells import LEFT_TAG
from tallywick.operators.text.counts import (
    added_date,
    with_file_attribute,
    word_count,
    word_length_histogram,
)
from tallywick.operators.text.index import term_matrix
from tallywick.sources.matrix_files import read_tagged_cells, write_matrix
from tallywick.sources.running_totals import RunningTotals
from tallywick.sources.scratch import create_scratch_path, scratch_scope
from tallywick.sources.text_files import read_lines, write_counts


def count_words(
    spark: SparkSession, source: str, output: str, num_partitions: int | None = None
) -> None:
    """Write ``word<TAB>count`` for every token in the text files, sorted by word. ``output`` must not exist."""
    write_counts(word_count(read_lines(spark, source)), output, num_partitions)


def count_word_lengths(
    spark: SparkSession, source: str, output: str, num_partitions: int | None = None
) -> None:
    """Write ``length<TAB>count`` for the plain words in the text files. ``output`` must not exist."""
    write_counts(
        word_length_histogram(read_lines(spark, source)), output, num_partitions
    )


@scratch_scope()
def export_term_matrix(lines: DataFrame, output: str) -> None:
    """Write the file-by-word counts as the left operand ``matrix``, with the lookup tables ``files`` and ``words``."""
    terms = term_matrix(lines)
    terms.files.write.parquet(f"{output}/files", mode="overwrite")
    terms.words.write.parquet(f"{output}/words", mode="overwrite")
    write_matrix(
        terms.matrix, f"{output}/matrix", LEFT_TAG, ordered=False, overwrite=True
    )


def read_term_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported term matrix as ``(i, j, v, file_id, word)``."""
    cells = read_tagged_cells(spark, f"{path}/matrix")
    with_files = lookup(
        cells,
        spark.read.schema("i bigint, file_id bigint").parquet(f"{path}/files"),
        ["i"],
    )
    with_words = lookup(
        with_files,
        spark.read.schema("j bigint, word string").parquet(f"{path}/words"),
        ["j"],
    )
    return with_words.select("i", "j", "v", "file_id", "word")


def vocabulary_table(spark: SparkSession, path: str) -> RunningTotals:
    """Return the table maintained by :func:`update_vocabulary`."""
    schema = "word string, n bigint, n_files bigint, first_added date, last_added date"
    return RunningTotals(spark, path, schema, _merge_vocabulary_entries)


def _merge_vocabulary_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("word").agg(
        F.sum("n").alias("n"),
        F.sum("n_files").alias("n_files"),
        F.min("first_added").alias("first_added"),
        F.max("last_added").alias("last_added"),
    )


def _build_vocabulary_entries(lines: DataFrame) -> DataFrame:
    file_counts = word_count(lines, by=["file_id", "added_date"])
    return _merge_vocabulary_entries(
        file_counts.selectExpr(
            "word",
            "n",
            "1L AS n_files",
            "added_date AS first_added",
            "added_date AS last_added",
        )
    )


@scratch_scope()
def update_vocabulary(
    lines: DataFrame, files: DataFrame, path: str, n_batches: int = 1
) -> None:
    """Merge the words of catalogued files from unprocessed dates into the stored vocabulary.

    New lines are first staged and partitioned by date, so each batch scans only its own text. A date must be complete
    when it is first processed; it is rejected if its files in the catalogue have changed since then.
    """
    spark = lines.sparkSession
    table = vocabulary_table(spark, path)
    pending_dates = find_pending_dates(
        table.applied_items(), files, "added_at", "file_id"
    )
    if not pending_dates:
        return
    new_lines = with_file_attribute(
        lines.select("file_id", "line"),
        files.filter(is_on_dates(files, "added_at", list(pending_dates))),
        added_date(),
        "inner",
    )
    staging_path = create_scratch_path(spark, "new-lines")
    new_lines.write.parquet(staging_path, partitionBy="added_date")
    staged_lines = spark.read.schema(new_lines.schema).parquet(staging_path)
    for batch in iter_daily_batches(
        staged_lines, "added_date", pending_dates, n_batches
    ):
        table.apply(batch.name, _build_vocabulary_entries(batch.rows), batch.items)
