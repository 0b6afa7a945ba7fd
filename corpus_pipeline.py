"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve their input columns. Rows with a null ``doc_id`` are
dropped. Rows are deduplicated by ``doc_id``, keeping the maximum text and breaking ties on the remaining columns.
Texts are never truncated, and empty input produces empty output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallywick.llm.corpus import (
    deduplicate_by_key,
    read_corpus_table,
    use_small_batches,
)
from tallywick.llm.decontamination import drop_contaminated
from tallywick.llm.jaccard_join import drop_near_duplicates
from tallywick.llm.language_id import fit_language_model, has_letter, filter_by_language
from tallywick.llm.line_dedup import recover_original_texts, drop_copied_lines
from tallywick.llm.reports import pack_for_training, explode_pieces
from tallywick.sources.filesystem import Location
from tallywick.sources.scratch import snapshot

logger = logging.getLogger(__name__)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages labeled in ``lang``. Drop texts with no letters.

    If none of the texts containing letters is labeled, no model can be trained, so keep them all and log a warning.
    """
    use_small_batches(spark)
    deduplicated_df = deduplicate_by_key(docs)
    model = fit_language_model(docs)
    if model.languages:
        return filter_by_language(deduplicated_df, model)
    logger.warning(
        "no language could be learned from the column lang, so every text with a letter is kept"
    )
    return deduplicated_df.filter(has_letter())


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document, drop documents left empty, and recompute ``n_chars``."""
    use_small_batches(spark)
    return drop_copied_lines(docs).withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates. Texts with no words are never duplicates.

    Line deduplication reduces a near duplicate to only the lines that differ. The remaining documents are therefore
    compared on both their current text and, if they came from the input table, their original text.
    """
    use_small_batches(spark)
    has_input = Location(spark, f"{sf_dir}/documents.parquet").exists()
    originals = (
        recover_original_texts(docs, read_corpus_table(spark, sf_dir, "documents"))
        if has_input
        else None
    )
    return drop_near_duplicates(docs, originals=originals)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per packed sequence segment. A null text yields only the end-of-text token."""
    use_small_batches(spark)
    return explode_pieces(pack_for_training(docs))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_copied_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, logging the input and output row counts of each.

    Each stage's output is materialized as Parquet in the shared scratch directory and read back.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = None
    for name, stage in STAGES:
        input_count = checkpoint.n_rows if checkpoint else docs.count()
        result_df = stage(spark, docs, sf_dir)
        checkpoint = (
            checkpoint.advance(result_df) if checkpoint else snapshot(result_df)
        )
        logger.info("%s took %d rows and gave %d", name, input_count, checkpoint.n_rows)
        docs = checkpoint.rows
    return docs
