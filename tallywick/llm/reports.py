"""Reports that run each operator with production settings on full tables: ``(spark, data_dir) -> DataFrame``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    crc32,
    expr,
    inline,
    lit,
    sha2,
    sort_array,
    substring_index,
    to_json,
    when,
)

from tallywick.llm.corpus import in_fold, read_corpus_table, select_document_texts
from tallywick.llm.decontamination import find_contamination
from tallywick.llm.jaccard_join import near_duplicate_components
from tallywick.llm.language_id import fit_language_model
from tallywick.llm.language_model import ppm_and_unigram_scores
from tallywick.llm.licenses import scan_licenses
from tallywick.llm.line_dedup import dedup_lines
from tallywick.llm.neighbours import ProjectionIndex
from tallywick.llm.packing import pack_documents
from tallywick.llm.sentence_pieces import PieceModel
from tallywick.llm.token_alignment import align_tokenizers
from tallywick.llm.token_store import write_token_store
from tallywick.llm.tokens import Vocabulary
from tallywick.llm.toxicity import fit_toxicity_model
from tallywick.llm.web_archive import write_web_archive
from tallywick.sources.scratch import create_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _array_size_or_zero(array_col: Column | str) -> Column:
    return coalesce(array_size(array_col), lit(0)).cast("bigint")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through a token store and return each document's offset, length and checksum."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE, end_id=2)
    store = write_token_store(
        _read_documents(spark, data_dir),
        create_scratch_path(spark, "tokens"),
        vocabulary,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"), "stored_bytes"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping word count, spans and matched items."""
    overlap_df = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size_or_zero("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        to_json("spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its cluster of exact and near duplicates."""
    return near_duplicate_components(_read_documents(spark, data_dir))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 1024-token sequences, using id 0 as the end-of-document token."""
    return pack_documents(docs, Vocabulary.load(TOKENIZER_FILE, end_id=0))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the piece's token ``ids`` and their checksum."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    sliced_df = pieces.withColumn(
        "ids", expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    )
    checksum = crc32("ids").alias("ids_crc32")
    return sliced_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece after packing."""
    return explode_pieces(pack_for_training(_read_documents(spark, data_dir))).drop(
        "ids"
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under PPM and word unigram models, holding out one of seven folds."""
    held_out = in_fold(7, 2)
    scores = ppm_and_unigram_scores(_read_documents(spark, data_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, both by exact phrase match and by license notice."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size_or_zero("phrases").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        array_join(sort_array(array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        to_json("matches").alias("matches"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and return each text with its removed line count."""
    return dedup_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        _array_size_or_zero("removed.lines").alias("n_lines_removed"),
        _array_size_or_zero("removed.source_ids").alias("n_sources"),
        array_min("removed.source_ids").alias("first_source_id"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and count its language spans, holding out one of four folds."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = select_document_texts(docs).select(
        "doc_id", fit_language_model(docs.filter(~held_out)).label().alias("found")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        _array_size_or_zero("found.spans").alias("n_spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings for each ``vec_id`` divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    neighbours = ProjectionIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0")
    )
    return neighbours.withColumnRenamed("distance", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one of four folds."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    model = fit_toxicity_model(
        docs.filter(~held_out),
        read_corpus_table(spark, data_dir, "labels").filter(~held_out),
    )
    scored = select_document_texts(docs).select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a web archive and return each page's size, digest and revisit target."""
    archive = write_web_archive(
        read_corpus_table(spark, data_dir, "pages"),
        create_scratch_path(spark, "archive"),
    )
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    return archive.read().select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to", "url"
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score how common its alignment links are."""
    tokenizers = Vocabulary.load(TOKENIZER_FILE), PieceModel.load(PIECE_MODEL_FILE)
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    return align_tokenizers(
        _read_documents(spark, data_dir), *tokenizers, keep=[digest]
    ).documents()
