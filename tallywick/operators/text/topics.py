"""Topic modelling by non-negative matrix factorization (NMF) of the document-term matrix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    get,
    lit,
    posexplode,
    try_divide,
    zip_with,
)

from tallywick.functions.arrays import array_sum
from tallywick.operators.matrix.factorization import factor_non_negative
from tallywick.operators.ordering import top_per_group
from tallywick.operators.text.index import file_word_counts, with_idf

# Added to every IDF so that a word that appears in all files keeps a small non-zero weight.
_MIN_IDF = 0.01


def _tfidf_cells(lines: DataFrame) -> DataFrame:
    """Return TF-IDF matrix cells with ``file_id`` as i and ``word`` as j."""
    counts = with_idf(file_word_counts(lines)).filter("file_id IS NOT NULL")
    return counts.selectExpr(
        "file_id AS i", "word AS j", f"(1 + ln(n)) * (rarity + {_MIN_IDF}) AS v"
    )


def extract_topics(
    lines: DataFrame, n_topics: int = 12, n_words: int = 15, seed: int = 0
) -> DataFrame:
    """Fit a topic model and return ``(topic, kind, word, file_id, weight)``.

    Rows of kind ``word`` hold each topic's top ``n_words`` words, weighted by their share of the topic.
    Rows of kind ``file`` hold the topic distribution of each file that has tokens; a file's weights sum to 1.
    A file with zero weight on every topic gets a uniform distribution.
    """
    # Normalize rows to unit length so that long files do not dominate.
    file_factors, word_factors, _ = factor_non_negative(
        _tfidf_cells(lines), n_topics, seed=seed, unit_rows=True
    )
    totals_row = word_factors.select(
        *(expr(f"nvl(sum(x[{topic}]), 0)") for topic in range(n_topics))
    ).first()
    totals = lit(list(totals_row))

    loadings = word_factors.select(
        col("i").alias("word"), posexplode("x").alias("topic", "x")
    ).filter("x > 0")
    top_words = top_per_group(loadings, ["topic"], [desc("x"), "word"], n_words).select(
        "topic",
        lit("word").alias("kind"),
        "word",
        (col("x") / get(totals, "topic")).alias("weight"),
    )

    scaled = file_factors.select(
        col("i").alias("file_id"), zip_with("x", totals, lambda x, y: x * y).alias("x")
    )
    exploded = scaled.withColumn("total", array_sum("x")).select(
        "*", posexplode("x").alias("topic", "amount")
    )
    weight = coalesce(try_divide("amount", "total"), lit(1 / n_topics))
    file_topics = exploded.select(
        "topic", lit("file").alias("kind"), "file_id", weight.alias("weight")
    )
    return top_words.unionByName(
        file_topics.filter("weight > 0"), allowMissingColumns=True
    )
