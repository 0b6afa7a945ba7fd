"""Test PPM and unigram scores against sequential reference implementations."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tallywick.llm import tallies
from tallywick.llm.language_model import (
    ppm_and_unigram_scores,
    ppm_scores,
    unigram_scores,
)
from tests.helpers import frame
from tests.llm.samples import (
    TEXT_SCHEMA,
    collect_by_id,
    make_corpus,
    generate_text,
    split_on_whitespace,
    make_dirty_df,
)

CORPUS = make_corpus(
    *(
        generate_text(seed, 3 * seed, "aa" if seed % 5 else "cc")
        for seed in range(1, 40)
    ),
    "abracadabra " * 9
)
TRAINING_TEXTS = [text for doc_id, text in CORPUS.items() if doc_id % 3]


def get_byte_contexts(text, order):
    """Return a (byte, contexts) pair for each byte of the normalized text, with the longest context first."""
    data = b"\n" * order + " ".join(split_on_whitespace(text)).encode() + b"\n"
    return [
        (data[end], [data[start:end] for start in range(end - order, end + 1)])
        for end in range(order, len(data))
    ]


def reference_probability(trie, byte, contexts):
    escape_prob, excluded = 1.0, set()
    for context in contexts:
        counts = {
            symbol: count
            for symbol, count in trie[context].items()
            if symbol not in excluded
        }
        total = sum(counts.values()) + len(counts)
        if byte in counts:
            return escape_prob * counts[byte] / total
        escape_prob *= len(counts) / total if counts else 1
        excluded.update(counts)
    return escape_prob / (256 - len(excluded))


@pytest.fixture
def small_memory(monkeypatch):
    monkeypatch.setattr(tallies, "COPIED_KEYS", 100)
    monkeypatch.setattr(tallies, "HELD_KEYS", 500)


def test_ppm_scores_match_sequential_reference(spark, small_memory):
    trie = defaultdict(Counter)
    for byte, contexts in (
        pair for text in TRAINING_TEXTS for pair in get_byte_contexts(text, 5)
    ):
        for context in contexts:
            trie[context][byte] += 1
    for _, contexts in get_byte_contexts("kato shi ?", 5):
        assert sum(
            reference_probability(trie, byte, contexts) for byte in range(256)
        ) == pytest.approx(1)

    actual = collect_by_id(
        ppm_scores(make_dirty_df(spark, CORPUS), col("doc_id") % 3 != 0)
    )
    assert actual.keys() == CORPUS.keys()
    for doc_id, row in actual.items():
        log_probs = [
            math.log10(reference_probability(trie, *pair))
            for pair in get_byte_contexts(CORPUS[doc_id], 5)
        ]
        assert (row["n_bytes"], row["score"]) == (
            len(log_probs),
            pytest.approx(sum(log_probs), rel=1e-9),
        )


def test_untrained_ppm_scores_eight_bits_per_byte(spark):
    actual = collect_by_id(
        ppm_scores(
            frame(spark, TEXT_SCHEMA, [(1, "ab"), (2, None)]), lit(False), order=1
        )
    )
    assert [actual[doc_id]["n_bytes"] for doc_id in (1, 2)] == [3, 1]
    assert [row["bits_per_byte"] for row in actual.values()] == pytest.approx([8, 8])


def test_unigram_scores_match_reference_counts(spark, small_memory):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*split_on_whitespace(text), None]
    )
    actual = collect_by_id(
        unigram_scores(make_dirty_df(spark, CORPUS), col("doc_id") % 3 != 0)
    )
    assert actual.keys() == CORPUS.keys()
    for doc_id, row in actual.items():
        token_counts = [
            counts[token] for token in [*split_on_whitespace(CORPUS[doc_id]), None]
        ]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        assert tuple(row.values())[1:] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            pytest.approx(score),
        )


def test_combined_scoring_uses_two_passes_and_matches_individual_models(
    spark, monkeypatch
):
    docs_df = frame(spark, TEXT_SCHEMA, CORPUS.items())
    is_training = col("doc_id") % 3 != 0
    map_calls = []
    unigram_rows = collect_by_id(unigram_scores(docs_df, is_training))
    ppm_rows = collect_by_id(ppm_scores(docs_df, is_training, order=1))
    original_map_in_arrow = type(docs_df).mapInArrow
    monkeypatch.setattr(
        type(docs_df),
        "mapInArrow",
        lambda *args: map_calls.append(args) or original_map_in_arrow(*args),
    )
    actual = collect_by_id(ppm_and_unigram_scores(docs_df, is_training, order=1))
    assert len(map_calls) == 2 and actual.keys() == CORPUS.keys()
    for doc_id, row in actual.items():
        assert row == pytest.approx(
            {
                **unigram_rows[doc_id],
                "base_score": unigram_rows[doc_id]["score"],
                **ppm_rows[doc_id],
            }
        )
