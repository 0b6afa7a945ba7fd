"""Reports on the text corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallywick.jobs import text as jobs
from tallywick.operators.ordering import with_row_number
from tallywick.operators.text import counts, index, sketches
from tallywick.operators.text.classifier import SubjectModel
from tallywick.operators.text.topics import extract_topics
from tallywick.sources.scratch import create_scratch_path
from tallywick.sources.tables import read_table


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files")


def _read_lines_with_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.with_file_attribute(
        _read_lines(spark, data_dir), _files(spark, data_dir), "folder"
    )


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token occurrence, with its file ID and line number."""
    return counts.tokenize(_read_lines(spark, data_dir), keep=["file_id", "line_no"])


def line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word (``[A-Za-z0-9_]+``), with its length, file ID and line number."""
    return counts.extract_words(
        _read_lines(spark, data_dir), keep=["file_id", "line_no"]
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each token."""
    return counts.word_count(_read_lines(spark, data_dir))


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences by word length."""
    return counts.word_length_histogram(_read_lines(spark, data_dir))


def numbered_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts with a 1-based row number, ``place``, in UTF-8 byte order."""
    return with_row_number(word_count(spark, data_dir), ["word"], "place", first=1)


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each token to the files and lines that contain it."""
    return index.build_inverted_index(_read_lines(spark, data_dir))


def top_words_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent tokens per folder, with their relative frequency in that folder."""
    return counts.top_words_per_group(
        _read_lines_with_folder(spark, data_dir), "folder", limit=100
    )


def word_lengths_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of word lengths per folder."""
    return counts.word_length_distribution(
        _read_lines_with_folder(spark, data_dir), "folder"
    )


def word_cooccurrence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of token pairs that are one or two positions apart."""
    return counts.count_cooccurrences(_read_lines(spark, data_dir), reach=2)


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tokens per file by TF-IDF score."""
    return index.extract_keywords(_read_lines(spark, data_dir), limit=5)


def term_file_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the document-term matrix to a matrix directory and read it back with its labels."""
    matrix_dir = create_scratch_path(spark, "term-matrix")
    jobs.export_term_matrix(_read_lines(spark, data_dir), matrix_dir)
    return jobs.read_term_matrix(spark, matrix_dir)


def word_count_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files listed in ``text_files`` into a vocabulary table in three batches and return the table."""
    path = create_scratch_path(spark, "vocabulary")
    jobs.update_vocabulary(
        read_table(spark, data_dir, "text_lines"),
        _files(spark, data_dir),
        path,
        n_batches=3,
    )
    return jobs.vocabulary_table(spark, path).read()


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct tokens, by the date each file was added."""
    lines_with_date = counts.with_file_attribute(
        _read_lines(spark, data_dir),
        _files(spark, data_dir),
        counts.added_date(),
        "inner",
    )
    return sketches.estimate_vocabulary_growth(lines_with_date, "added_date")


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens that account for at least 0.1% of all occurrences, with approximate counts."""
    return sketches.find_frequent_words(
        _read_lines(spark, data_dir), support=0.001, error=0.0001
    )


def file_subject_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict subjects for the unlabelled files and for a holdout set of every fifth file."""
    files = _files(spark, data_dir).select("file_id", "subject")
    is_training = expr("subject IS NOT NULL AND file_id % 5 != 0")
    word_counts = index.file_word_counts(_read_lines(spark, data_dir))
    return SubjectModel.train(word_counts, files.filter(is_training)).predict(
        word_counts, files.filter(~is_training)
    )


def file_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words of each topic in the corpus and the topic distribution of each file."""
    return extract_topics(_read_lines(spark, data_dir))
