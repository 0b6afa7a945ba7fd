"""Tests for the document-level utilities shared by the operators."""

import pytest

from tallywick.llm.bloom import might_contain
from tallywick.llm.corpus import join_by_id, deduplicate_by_key
from tallywick.operators import joins
from tallywick.sources.scratch import snapshot
from tests.helpers import frame, get_query_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("memory_limit", "is_broadcast"), [(2**20, True), (2**10, False)]
)
def test_join_by_id_broadcasts_only_within_memory_limit(
    spark, capsys, monkeypatch, memory_limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_MEMORY_BYTES", memory_limit)
    lookup_df = spark.range(50).selectExpr("id AS doc_id", "sequence(1, 100) AS lines")
    joined_df = join_by_id(spark.range(100).toDF("doc_id"), lookup_df, "left")
    assert ("BroadcastExchange" in get_query_plan(joined_df, capsys)) == is_broadcast
    assert (joined_df.count(), joined_df.filter("lines IS NOT NULL").count()) == (
        100,
        50,
    )


@pytest.mark.parametrize("step", [1, -1])
def test_deduplicate_by_key_breaks_ties_deterministically(spark, step):
    rows = [
        (1, "same", "aa", {1: 9}),
        (1, "same", "bb", {1: 1}),
        (1, "same", "bb", {1: 2}),
        (1, "same", None, None),
    ]
    docs_df = frame(
        spark,
        "doc_id bigint, text string, `a.b` string, tags map<int, int>",
        rows[::step],
    )
    assert collect_sorted_rows(deduplicate_by_key(docs_df)) == [rows[2]]


@pytest.mark.parametrize("n_keys", [0, 70_000])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, n_keys):
    filtered_df = spark.range(200_000).filter(
        might_contain(snapshot(spark.range(n_keys)), "id")
    )
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        f"count_if(id < {n_keys})", f"count_if(id >= {n_keys})"
    ).first()
    assert n_true_positives == n_keys and n_false_positives <= n_keys / 300
