"""Test forward-backward against brute-force enumeration of label sequences, and the trained CRF on held-out text."""

import itertools
import re

import numpy as np
import pytest

from tallywick.llm import language_id
from tallywick.llm.arrays import hash_spans, mix64
from tallywick.llm.chain import Posterior, iter_chunked_marginals
from tallywick.llm.language_id import fit_language_model, filter_by_language
from tests.helpers import frame, get_query_plan
from tests.llm.samples import EDGE_CASE_TEXTS, SYLLABLES, TEXT_SCHEMA, generate_text

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, lang string"


def test_marginals_and_transition_counts_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = [1, 7, 6, 5, 1, 7, 7, 2]
    scores = rng.normal(size=(sum(lengths), 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    counts = np.zeros((3, 3))
    starts = np.cumsum(lengths) - lengths
    for start, length in zip(starts, lengths, strict=True):
        paths = np.array(list(itertools.product(range(3), repeat=length)))
        positions = start + np.arange(length)
        weights = np.exp(
            scores[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        np.add.at(marginals, (positions, paths), (weights / weights.sum())[:, None])
        np.add.at(
            counts, (paths[:, :-1], paths[:, 1:]), (weights / weights.sum())[:, None]
        )
    posterior = Posterior.of(
        scores, np.isin(np.arange(len(scores)), starts), transitions
    )
    np.testing.assert_allclose(posterior.marginals(), marginals)
    np.testing.assert_allclose(posterior.transition_counts(), counts)


def test_evidence_propagates_across_chain_with_strong_self_transitions():
    scores = np.zeros((500, 2))
    scores[-1, 1] = 3
    first_marginal = Posterior.of(
        scores, np.arange(500) == 0, 30 * np.eye(2)
    ).marginals()[0]
    assert first_marginal[1] == pytest.approx(1 / (1 + np.exp(-3)))


@pytest.mark.parametrize("size", [1, 7, 20, 100])
def test_chunked_marginals_match_unchunked(size):
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(9, 3))
    transitions = 3 * rng.normal(size=(3, 3))
    codes = rng.integers(9, size=60)
    is_first = np.isin(np.arange(60), [0, 20, 21, 50])
    chunks = [
        marginals
        for _, marginals in iter_chunked_marginals(
            scores, codes, is_first, transitions, size
        )
    ]
    np.testing.assert_allclose(
        np.vstack(chunks),
        Posterior.of(scores[codes], is_first, transitions).marginals(),
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 120, lang), lang)
        for seed, lang in zip(range(600), itertools.cycle(SYLLABLES))
    ]
    edge_case_rows = [
        rows[0],
        (None, "ka", "aa"),
        (700, None, "aa"),
        (701, "ka", None),
        (702, "123", "digits"),
    ]
    return fit_language_model(
        frame(spark, LABELLED_SCHEMA, rows + edge_case_rows).selectExpr(
            "*", "0 AS count", "0 AS place"
        )
    )


def labels(spark, model, texts):
    rows = (
        frame(spark, TEXT_SCHEMA, enumerate(texts))
        .select("doc_id", model.label())
        .collect()
    )
    return [prediction for _, prediction in sorted(rows)]


def test_predicts_language_of_held_out_texts(spark, model):
    expected = [
        (lang, n_words) for lang in SYLLABLES for n_words in [3] * 20 + [40_000]
    ]
    texts = [
        generate_text(1_000 + seed, n_words, lang).title()
        for seed, (lang, n_words) in enumerate(expected)
    ]
    predictions = labels(spark, model, texts)
    assert (
        model.languages == list(SYLLABLES)
        and [(row.lang, row.n_words) for row in predictions] == expected
    )
    assert all(0.6 < row.score <= 1 for row in predictions)
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_detects_language_span_boundaries(spark, model):
    segments = [
        generate_text(2_000, 20, "bb"),
        generate_text(2_001, 50, "aa"),
        generate_text(2_002, 10, "cc"),
    ]
    text = ", ".join(segments)
    (prediction,) = labels(spark, model, [text])
    assert [
        text.encode()[span.start : span.end].decode() for span in prediction.spans
    ] == segments
    assert [span.lang for span in prediction.spans] == ["bb", "aa", "cc"]
    assert (prediction.lang, prediction.score) == (
        "aa",
        pytest.approx(50 / 80, abs=0.03),
    )


def test_language_is_undetermined_for_non_alphabetic_text_or_untrained_model(
    spark, model
):
    untrained_model = fit_language_model(
        frame(spark, LABELLED_SCHEMA, [(1, "ka", None)])
    )
    predictions = labels(spark, model, [None, "", " 12, 3 ", "€ 😀 —"]) + labels(
        spark, untrained_model, ["ka to"]
    )
    assert [tuple(row) for row in predictions] == [("und", 0.0, 0, [])] * 5
    with pytest.raises(ValueError, match="no language"):
        filter_by_language(frame(spark, TEXT_SCHEMA, [(1, "ka")]), untrained_model)


def reference_features(model, word):
    data = word.encode()
    ngram_groups = [[data[:size]] * (len(data) >= size) for size in range(1, 6)]
    ngram_groups += [[data[-size:]] * (len(data) >= size) for size in range(1, 6)]
    ngram_groups += [
        [data[start : start + size] for start in range(len(data) - size + 1)]
        for size in (2, 3, 4)
    ]
    keys = [
        int.from_bytes(ngram, "little") << 8 | feature_type
        for feature_type, ngrams in enumerate(ngram_groups)
        for ngram in ngrams
    ]
    word_hash = hash_spans(
        np.frombuffer(data, np.uint8), np.array([0]), np.array([len(data)])
    )
    lexicon_features = [
        2**17 + index
        for index, lexicon in enumerate(model.lexicons)
        if word in lexicon.to_pylist()
    ]
    return (
        mix64(np.append(word_hash, np.array(keys, np.uint64))) % 2**17
    ).tolist() + lexicon_features


def test_language_scores_match_brute_force(spark, model):
    texts = ["Kato, berung ДАНЕ ka 7 to-ra", "x", "qqq € zzz ka", EDGE_CASE_TEXTS[7]]
    for text, prediction in zip(texts, labels(spark, model, texts), strict=True):
        tokens = re.findall("[A-Za-z\x80-\U0010ffff]+", text)
        doc_words = [word.lower() for word in tokens if any(map(str.isalpha, word))]
        scores = np.array(
            [
                model.weights[:, reference_features(model, word)].sum(axis=1)
                for word in doc_words
            ]
        )
        paths = np.array(list(itertools.product(range(3), repeat=len(doc_words))))
        path_scores = scores[np.arange(len(doc_words)), paths].sum(
            axis=1
        ) + model.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        mean_marginals = [
            np.average((paths == label).mean(axis=1), weights=np.exp(path_scores))
            for label in range(3)
        ]
        assert prediction[:3] == (
            model.languages[np.argmax(mean_marginals)],
            pytest.approx(max(mean_marginals)),
            len(doc_words),
        )


def test_sharded_training_learns_language_from_ends_of_long_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SHARD_WORDS", 20_000)
    rows = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed, lang in zip(range(300), itertools.cycle(["aa", "bb"]))
    ]
    rows += [
        (seed, "1234 " * 4_000 + generate_text(seed, 60, "cc"), "cc")
        for seed in range(300, 320)
    ]
    model = fit_language_model(
        frame(spark, LABELLED_SCHEMA, [*rows, (*rows[0][:2], "a smaller label")])
    )
    predictions = labels(
        spark, model, [generate_text(999, 30, lang) for lang in SYLLABLES]
    )
    assert (
        model.languages == [row.lang for row in predictions] == list(SYLLABLES)
        and min(row.score for row in predictions) > 0.8
    )


def test_filter_drops_mixed_non_alphabetic_and_other_language_texts_in_one_pass(
    spark, model, capsys
):
    mixed_text = " ".join(generate_text(3, 30, lang) for lang in SYLLABLES)
    texts = [generate_text(1, 30), generate_text(2, 30, "bb"), mixed_text, "42", None]
    docs_df = frame(spark, TEXT_SCHEMA, enumerate(texts)).selectExpr("*", "0 AS score")
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 1]
    assert [
        row.doc_id
        for row in filter_by_language(docs_df, model, languages=["bb"]).collect()
    ] == [1]
    plan = get_query_plan(filtered_df, capsys)
    assert plan.count("label_words(") == 1 and "Exchange" not in plan
