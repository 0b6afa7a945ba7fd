"""Word counts. Partial aggregation before the shuffle keeps frequent words from becoming hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    posexplode,
    size,
    to_date,
)

from tallywick.functions.words import extract_plain_words, tokens
from tallywick.operators.joins import lookup
from tallywick.operators.ordering import top_per_group


def tokenize(
    lines: DataFrame, column: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row ``(<keep>, word)`` per token. Null lines produce no rows."""
    return lines.select(*keep, explode(tokens(column)).alias("word"))


def extract_words(
    lines: DataFrame, column: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row ``(<keep>, word, word_length)`` per run of ASCII letters, digits and underscores."""
    words = lines.select(*keep, explode(extract_plain_words(column)).alias("word"))
    return words.withColumn("word_length", length("word"))


def word_count(
    lines: DataFrame, column: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each token, returning ``(<by>, word, n)``."""
    return tokenize(lines, column, by).groupBy(*by, "word").agg(count("*").alias("n"))


def word_length_histogram(
    lines: DataFrame, column: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Count the words from :func:`extract_words` by length, returning ``(<by>, word_length, n)``."""
    return (
        extract_words(lines, column, by)
        .groupBy(*by, "word_length")
        .agg(count("*").alias("n"))
    )


def with_file_attribute(
    lines: DataFrame, files: DataFrame, attribute: Column | str, how: str = "left"
) -> DataFrame:
    """Join a file attribute onto each line by ``file_id``. By default it is null for files not in the catalogue."""
    return lookup(lines, files.select("file_id", attribute), ["file_id"], how)


def added_date() -> Column:
    """Return the date on which a file was added to the catalogue."""
    return to_date("added_at").alias("added_date")


def top_words_per_group(
    lines: DataFrame, group_col: str, limit: int = 100
) -> DataFrame:
    """Return each group's most frequent tokens and their ``share`` of its tokens. Ties are broken by word order."""
    counts = word_count(lines, by=[group_col])
    totals = counts.groupBy(col(group_col).alias("_group")).agg(
        F.sum("n").alias("total")
    )
    top_words = top_per_group(counts, [group_col], [desc("n"), "word"], limit)
    joined = top_words.join(totals, col(group_col).eqNullSafe(col("_group")))
    return joined.select(group_col, "place", "word", "n", expr("n / total AS share"))


def word_length_distribution(lines: DataFrame, group_col: str) -> DataFrame:
    """Return each group's word length histogram, with each length's ``share`` and ``cumulative_share``."""
    group_window = Window.partitionBy(group_col)
    total = F.sum("n").over(group_window)
    running_total = F.sum("n").over(group_window.orderBy("word_length"))
    histogram = word_length_histogram(lines, by=[group_col])
    return histogram.withColumns(
        {"share": col("n") / total, "cumulative_share": running_total / total}
    )


def count_cooccurrences(lines: DataFrame, reach: int = 2) -> DataFrame:
    """Count how often each unordered pair of words occurs at most ``reach`` tokens apart in a line.

    Returns ``(word_a, word_b, n, n_adjacent)``. Each token array is zipped with shifted copies of itself, so the
    cost is linear in the line length and no join is needed.
    """
    offsets = range(1, reach + 1)
    shifted = (
        F.slice("tokens", offset + 1, size("tokens")).alias(f"after_{offset}")
        for offset in offsets
    )
    zipped = lines.select(tokens("line").alias("tokens")).select(
        inline(arrays_zip(col("tokens").alias("word"), *shifted))
    )
    context_words = posexplode(array(*(f"after_{offset}" for offset in offsets))).alias(
        "skipped", "follower"
    )
    pairs = zipped.select("word", context_words).filter(isnotnull("follower"))
    return pairs.groupBy(
        least("word", "follower").alias("word_a"),
        greatest("word", "follower").alias("word_b"),
    ).agg(count("*").alias("n"), expr("count_if(skipped = 0) AS n_adjacent"))
