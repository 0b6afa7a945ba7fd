"""Test the label model with labelling functions of known accuracy, and the classifier with held-out texts."""

import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tallywick.llm import terms, toxicity
from tallywick.llm.label_model import LabelModel
from tallywick.llm.terms import BagOfWords, mine_terms, collect_term_counts
from tallywick.llm.toxicity import fit_toxicity_model
from tallywick.operators.matrix.solvers import NotConvergedError
from tests.helpers import frame, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, TEXT_SCHEMA, make_dirty_df, words

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic abusive terms: English words, plus a stem with several suffixes that is not in any built-in lexicon.
INSULTS = {
    "aa": ["idiot", "pathetic", "Scum!", "bullshit"],
    "bb": [f"grozz{suffix}" for suffix in ("e", "ling", "ü", "er")],
}


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    votes = rng.random((len(true_labels), 5)) < np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.7, 0.5], [0.02] * 4 + [0.1]
    )
    patterns, counts = np.unique(
        np.column_stack([votes, votes[:, 4]]).astype(int), axis=0, return_counts=True
    )
    model = LabelModel.fit(patterns, np.zeros((len(patterns), 2)), counts)
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert (model.priors[1], model.likelihoods[1, 0, 1, 0]) == pytest.approx(
        (0.2, 0.8), abs=0.02
    )
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9
    with pytest.raises(NotConvergedError):
        LabelModel.fit(patterns, np.zeros((len(patterns), 2)), counts, rounds=2)


def test_terms_match_whole_words_or_stems():
    counts = BagOfWords(pa.array(["Pig, pigment PIG", "", "Éclair " * 300])).counts(
        ["pig ", "pig", "écla"]
    )
    assert counts.tolist() == [[2, 3, 0], [0, 0, 0], [0, 0, 300]]


def make_sample_df(spark, texts, targets):
    rows = zip(itertools.count(), texts, map(float, targets))
    return frame(spark, "key bigint, text string, target double", rows)


def test_training_term_counts_match_scoring(spark):
    _, n_words, counts = collect_term_counts(
        make_sample_df(spark, ["", "pig " * 70_000 + "pigment"], [0, 1]),
        ["x", "pig ", "pig"],
    )
    assert (n_words.tolist(), counts.tolist()) == (
        [0, 70_001],
        [[0, 0, 0], [0, 70_000, 70_001]],
    )


def test_texts_are_deduplicated_before_shuffle(spark, monkeypatch):
    texts_df = spark.range(900).selectExpr(
        "id AS doc_id", "if(id < 600, 'copy', string(id)) AS text"
    )
    shuffled_counts = []
    original_repartition = type(texts_df).repartition
    monkeypatch.setattr(
        type(texts_df),
        "repartition",
        lambda *args: shuffled_counts.append(args[0].count())
        or original_repartition(*args),
    )
    sample_df = toxicity._sample_labelled_texts(
        texts_df, texts_df.selectExpr("doc_id", "double(doc_id % 2) AS target"), 1_000
    )
    assert shuffled_counts == [301] and collect_sorted_rows(
        sample_df.filter("text = 'copy'").drop("key")
    ) == [("copy", 0.5)]


@pytest.mark.parametrize("is_known", [False, True], ids=["new", "known"])
def test_large_vocabulary_does_not_displace_minority_language_terms(spark, is_known):
    # The abusive terms are synthetic test data.
    large_vocab = [
        "".join(letters) + " " for letters in itertools.product("bcdfghjklmn", repeat=3)
    ]
    sample_df = make_sample_df(
        spark,
        ["".join(large_vocab)] * 20 + ["grozz"] * 6 + ["kind"] * 200,
        [1] * 26 + [0] * 200,
    )
    assert mine_terms(sample_df, large_vocab if is_known else ()) == (
        ["grozz "] if is_known else ["bbb ", "grozz "]
    )


def test_mined_terms_are_independent_of_batch_size(spark, monkeypatch):
    rng = random.Random(0)
    # The abusive terms are synthetic test data.
    texts = [
        " ".join(f"z{letter}" for letter in rng.sample("abcdefghijkl", 2))
        for _ in range(100)
    ]
    sample_df = make_sample_df(spark, texts + ["kind"] * 900, [1] * 100 + [0] * 900)
    single_batch_terms = mine_terms(sample_df)
    monkeypatch.setattr(terms, "BATCH_TERMS", 3)
    assert len(single_batch_terms) > 3 and mine_terms(sample_df) == single_batch_terms


def make_synthetic_corpus(seed, size, languages):
    """Return texts keyed by document ID, where every fifth text is toxic."""
    rng, texts = random.Random(seed), {}
    for doc_id in range(size):
        lang = rng.choice(languages)
        tokens = words(rng, rng.choice([20, 80, 400]), lang) + rng.choices(
            INSULTS[lang], k=4 * (doc_id % 5 == 0)
        )
        texts[doc_id] = " ".join(rng.sample(tokens, len(tokens)))
    return texts


def scores(spark, model, texts):
    rows = (
        frame(spark, TEXT_SCHEMA, enumerate(texts))
        .select("doc_id", model.score())
        .collect()
    )
    return np.array([score for _, score in sorted(rows)])


def test_learns_unknown_language_from_few_labels(spark):
    texts = make_synthetic_corpus(0, 600, ["aa", "bb"]) | dict(
        enumerate(EDGE_CASE_TEXTS, 1_000)
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(120)] + [
        (0, 1),
        (200, None),
        (None, 1),
        (-5, 1),
    ]
    model = fit_toxicity_model(
        make_dirty_df(spark, texts), frame(spark, LABEL_SCHEMA, labels)
    )
    actual = scores(
        spark,
        model,
        [*make_synthetic_corpus(1, 300, ["aa", "bb"]).values(), *EDGE_CASE_TEXTS],
    )
    assert (
        (actual >= 0.3)
        == [doc_id % 5 == 0 and doc_id < 300 for doc_id in range(len(actual))]
    ).mean() >= 0.99
    assert ((0 <= actual) & (actual <= 1)).all() and (actual[300:] < 0.3).all()


UNLABELLED_CORPUS = make_synthetic_corpus(2, 400, ["aa"])


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(
        frame(spark, TEXT_SCHEMA, UNLABELLED_CORPUS.items()),
        frame(spark, LABEL_SCHEMA, []),
    )


def test_builtin_labelling_functions_suffice_without_labels(spark, model):
    actual = scores(spark, model, make_synthetic_corpus(3, 200, ["aa"]).values())
    assert ((actual >= 0.3) == (np.arange(200) % 5 == 0)).mean() >= 0.99


def reference_term_counts(text, query_terms):
    """Return the total word count and the number of words that start with each term."""
    tokens = [
        f"{word.lower()} " for word in re.findall("[A-Za-z\x80-\U0010ffff]+", text)
    ]
    return len(tokens), [
        sum(word.startswith(term) for word in tokens) for term in query_terms
    ]


def reference_votes(voters, text):
    n_words, hits = reference_term_counts(text, voters.terms)
    hits_by_term = dict(zip(voters.terms, hits, strict=True))
    lexicon_votes = [
        sum(map(hits_by_term.get, lexicon.terms))
        >= max(lexicon.min_hits, lexicon.min_share * n_words)
        for lexicon in voters.lexicons
    ]
    return list(
        map(
            int,
            lexicon_votes
            + [bool(re.search(pattern, text, re.ASCII)) for pattern in voters.patterns],
        )
    )


def reference_posterior(label_model, votes):
    factors = (
        label_model.likelihoods[:, voter, vote, votes[label_model.parents[voter]]]
        for voter, vote in enumerate(votes)
    )
    negative, positive = math.prod(factors, start=label_model.priors)
    return positive / (negative + positive)


def reference_features(model, text):
    n_words, term_counts = reference_term_counts(text, model.terms)
    hits = [sum(term_counts), *term_counts]
    return [
        1,
        math.log1p(n_words / 100),
        *map(math.log1p, hits),
        *(n >= max(2, 0.005 * n_words) for n in hits),
    ]


def test_votes_posteriors_and_scores_match_python_reference(spark, model):
    # The abusive texts are synthetic test data.
    texts = [
        *UNLABELLED_CORPUS.values(),
        *EDGE_CASE_TEXTS[1:],
        "Shut up, you are such a FOOL",
        "GET OUT NOW! sh*t Pigs pigment",
    ]
    votes = [reference_votes(model.voters, text) for text in texts]
    assert model.voters.vote(pa.array(texts)).tolist() == [
        sum(bit << n for n, bit in enumerate(doc_votes)) for doc_votes in votes
    ]
    features = np.array([reference_features(model, text) for text in texts])
    expected = 1 / (1 + np.exp(-features @ model.weights))
    np.testing.assert_allclose(scores(spark, model, texts), expected, rtol=1e-9)
    # The weights are optimal for the posterior labels of the training texts, so the gradient is zero.
    residuals = expected[:400] - [
        reference_posterior(model.label_model, doc_votes) for doc_votes in votes[:400]
    ]
    np.testing.assert_allclose(
        residuals @ features[:400] + 0.1 * model.weights, 0, atol=1e-6
    )
