"""Tests for text operators against hand-computed results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from tallywick.operators.text.counts import count_cooccurrences, extract_words, tokenize
from tallywick.operators.text.index import build_inverted_index
from tallywick.sources.scratch import snapshot
from tallywick.sources.tables import SCHEMAS
from tests.helpers import frame, collect_sorted_rows


def lines(spark, *texts):
    return frame(
        spark,
        SCHEMAS["text_lines"],
        [(7, line_no, line) for line_no, line in enumerate(texts, 1)],
    )


def test_tokenize_splits_only_on_listed_delimiters(spark):
    rows = tokenize(
        lines(spark, 'a.b,c:d;e!f?g*(h){i}[j]\t"k-l/m\\n\fo\xa0p"', None, " .. ")
    ).collect()
    assert [row.word for row in rows] == [*"abcdefghij", '"k-l/m\\n\fo\xa0p"']


def test_extract_words_matches_ascii_only(spark):
    rows = extract_words(lines(spark, "naïve привет 3.14 a_b")).collect()
    assert [tuple(row) for row in rows] == [
        ("na", 2),
        ("ve", 2),
        ("3", 1),
        ("14", 2),
        ("a_b", 3),
    ]


def test_cooccurrences_are_counted_within_each_line(spark):
    pairs_df = count_cooccurrences(lines(spark, "b a, b c", "d", ""))
    assert collect_sorted_rows(pairs_df) == [
        ("a", "b", 2, 2),
        ("a", "c", 1, 0),
        ("b", "b", 1, 0),
        ("b", "c", 1, 1),
    ]


def test_index_entries_can_be_split_into_pages(spark):
    lines_df = lines(spark, "a a", "a", "b", "a")
    assert collect_sorted_rows(build_inverted_index(lines_df)) == [
        ("a", 7, 4, [1, 2, 4]),
        ("b", 7, 1, [3]),
    ]
    assert collect_sorted_rows(build_inverted_index(lines_df, page_lines=3)) == [
        ("a", 7, 0, 3, [1, 2]),
        ("a", 7, 1, 1, [4]),
        ("b", 7, 1, 1, [3]),
    ]


def make_synthetic_lines(spark, file_id_expr):
    """Return a DataFrame of 4,000 lines with ten synthetic words each."""
    line_expr = "array_join(transform(sequence(1, 10), place -> hex(pmod(hash(id, place), 1000000))), ' ')"
    return spark.range(4_000).selectExpr(
        f"{file_id_expr} AS file_id", "id AS line_no", f"{line_expr} AS line"
    )


def test_index_shuffles_less_than_twice_the_input_size(spark, shuffle_bytes):
    lines_df = make_synthetic_lines(spark, "id % 200")
    assert (
        snapshot(build_inverted_index(lines_df), n=F.sum("n")).measures["n"] == 40_000
    )
    assert (
        0
        < sum(shuffle_bytes)
        < 2 * lines_df.select(F.sum(octet_length("line"))).first()[0]
    )


@pytest.mark.parametrize("large_id", ["-1", "NULL"])
def test_large_file_is_indexed_across_multiple_partitions(spark, set_conf, large_id):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    index_df = build_inverted_index(
        make_synthetic_lines(spark, f"if(id % 2 = 0, {large_id}, id % 200)")
    )
    entries = index_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in entries if row.file_id in (-1, None)}) == 8
    assert sum(row.n for row in entries) == 40_000 and len(
        {row[:2] for row in entries}
    ) == len(entries)


@pytest.mark.parametrize("n_blanks", [0, 10_000], ids=["large-files", "small-files"])
def test_index_handles_nulls_duplicate_lines_and_empty_text(spark, n_blanks):
    rows = [
        (1, 2, "a b a"),
        (1, 2, "a b a"),
        (1, -1, "a"),
        (1, None, "c a"),
        (2, 1, "a"),
        (3, 1, None),
        (3, 2, ""),
    ]
    rows += [(None, 5, "a, a, a, a"), (None, 4, "a"), (4, 1, " " * n_blanks)]
    lines_df = frame(spark, SCHEMAS["text_lines"], rows).repartition(3)
    expected_a_entries = [
        ("a", 1, 6, [-1, 2]),
        ("a", 2, 1, [1]),
        ("a", None, 5, [4, 5]),
    ]
    assert collect_sorted_rows(build_inverted_index(lines_df)) == [
        *expected_a_entries,
        ("b", 1, 2, [2]),
        ("c", 1, 1, []),
    ]
    assert (
        collect_sorted_rows(build_inverted_index(lines_df.filter("file_id = 3")))
        == collect_sorted_rows(build_inverted_index(lines_df.limit(0)))
        == []
    )
