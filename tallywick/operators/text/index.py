"""Inverted index, TF-IDF and document-term matrix. Input lines have columns ``file_id, line_no, line``."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    expr,
    isnull,
    log,
    sort_array,
)

from tallywick.functions.numbers import int_div
from tallywick.operators.joins import (
    MIN_TASK_ROWS,
    lookup,
    lookup_by_frequency,
    estimate_task_count,
)
from tallywick.operators.matrix.cells import Matrix
from tallywick.operators.ordering import top_per_group, with_row_number
from tallywick.operators.text.counts import tokenize, word_count
from tallywick.sources.scratch import snapshot

# Approximate bytes of text per token. Used only to size tasks.
_TOKEN_BYTES = 6


def _build_index_entries(lines: DataFrame, page_lines: int | None) -> DataFrame:
    page_cols = (
        [] if page_lines is None else [int_div("line_no", page_lines).alias("page")]
    )
    words = tokenize(lines, keep=["file_id", "line_no"])
    entries = words.groupBy("file_id", "word", *page_cols).agg(
        count("*").alias("n"), sort_array(collect_set("line_no")).alias("line_nos")
    )
    return entries.select("word", *entries.drop("word").columns)


def _plan_index_tasks(lines: DataFrame) -> tuple[int, list[int]]:
    """Return the task count for indexing whole files, and the IDs of the few files too large for one task."""
    spark = lines.sparkSession
    n_bytes = expr("sum(1 + nvl(octet_length(line), 0)) AS n_bytes")
    with snapshot(
        lines.groupBy("file_id").agg(n_bytes), total=F.sum("n_bytes")
    ) as file_sizes:
        total_bytes = file_sizes.measures["total"] or 1
        # A task holds both its tokens and its index entries, so cap its input at a third of a shuffle partition.
        max_tasks = max(
            estimate_task_count(spark, total_bytes / _TOKEN_BYTES),
            3 * int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        large_files = (
            file_sizes.rows.filter(col("n_bytes") > total_bytes / max_tasks)
            .dropna()
            .collect()
        )
    return min(max_tasks, math.ceil(total_bytes / _TOKEN_BYTES / MIN_TASK_ROWS)), [
        row.file_id for row in large_files
    ]


def build_inverted_index(lines: DataFrame, page_lines: int | None = None) -> DataFrame:
    """Build an inverted index ``(word, file_id, n, line_nos)`` with sorted, distinct line numbers.

    Index entries are several times larger than their text, so lines are repartitioned by file and indexed locally.
    File sizes are computed first. The few files too large for one task are partially aggregated, then shuffled.

    Each ``line_nos`` array must fit in a single row. For files too long for that, set ``page_lines`` to get one row
    per ``page`` of that many lines instead.
    """
    n_tasks, large_file_ids = _plan_index_tasks(lines)
    needs_split = col("file_id").isin(large_file_ids) | isnull("file_id")
    colocated = lines.filter(~needs_split).repartition(n_tasks, "file_id")
    return _build_index_entries(colocated, page_lines).union(
        _build_index_entries(lines.filter(needs_split), page_lines)
    )


def file_word_counts(lines: DataFrame) -> DataFrame:
    """Return ``(file_id, word, n)``, materialized so that repeated reads do not tokenize the text again."""
    return snapshot(word_count(lines, by=["file_id"])).rows


def with_idf(counts: DataFrame) -> DataFrame:
    """Add the inverse document frequency to file-word counts as ``rarity``: ``ln(files / files with the word)``."""
    n_files = counts.select("file_id").distinct().count()
    doc_freqs = counts.groupBy("word").agg(count("*").alias("n_holding"))
    joined = lookup_by_frequency(counts, doc_freqs, ["word"], "n_holding")
    return joined.withColumn("rarity", log(n_files / col("n_holding"))).drop(
        "n_holding"
    )


def extract_keywords(lines: DataFrame, limit: int = 5) -> DataFrame:
    """Return each file's top words by TF-IDF ``score``. Ties are broken by word order."""
    scored = with_idf(file_word_counts(lines)).withColumn("score", expr("n * rarity"))
    ranked = top_per_group(scored, ["file_id"], [desc("score"), "word"], limit)
    return ranked.select("file_id", "place", "word", "n", "score")


class TermMatrix(NamedTuple):
    """A document-term count matrix with lookup tables for its rows ``(i, file_id)`` and columns ``(j, word)``."""

    matrix: Matrix
    files: DataFrame
    words: DataFrame


def term_matrix(lines: DataFrame) -> TermMatrix:
    """Build a document-term matrix with rows ordered by ``file_id`` and columns by descending word frequency."""
    counts = file_word_counts(lines)
    by_file = counts.groupBy("file_id").agg(count("*").alias("n_words"))
    by_word = counts.groupBy("word").agg(
        F.sum("n").alias("total"), count("*").alias("n_files")
    )
    files = snapshot(with_row_number(by_file, ["file_id"], "i"))
    words = snapshot(with_row_number(by_word, [desc("total"), "word"], "j"))
    with_word_index = lookup(counts, words, ["word"], frequency="n_files")
    cells = lookup(with_word_index, files, ["file_id"], frequency="n_words").selectExpr(
        "i", "j", "double(n) AS v"
    )
    matrix = Matrix(cells, files.n_rows, words.n_rows)
    return TermMatrix(
        matrix, files.rows.select("i", "file_id"), words.rows.select("j", "word")
    )
