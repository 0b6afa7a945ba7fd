"""Toxicity scoring with weak supervision.

1. Labelling functions (*voters*) based on lexicons and regexes vote on every document. Some are built in; others are
   mined from the labelled documents, which extends the method to languages that the built-in ones do not cover.
2. A generative label model estimates the voters' accuracies and correlations from their votes on the whole corpus.
3. A linear classifier is trained on the label model's posteriors, so it generalizes to terms that no voter covers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    count_if,
    xxhash64,
)

from tallywick.llm.arrays import SLICE_BYTES, stretches, unpack_binary
from tallywick.llm.corpus import (
    bounded_sample,
    join_by_id,
    select_document_texts,
    sanitize_text,
)
from tallywick.llm.label_model import LabelModel, sigmoid
from tallywick.llm.terms import (
    DENSE_SHARE,
    BagOfWords,
    is_dense,
    mine_terms,
    collect_term_counts,
)
from tallywick.sources.scratch import snapshot

# Distinct vote patterns are collected to the driver, and there can be up to 2**MAX_VOTERS of them.
MAX_VOTERS = 18
_MINED_LEXICONS = 4
_SAMPLE_TASK_ROWS = 1_500


@dataclass(frozen=True)
class Lexicon:
    """Fires if at least ``min_hits`` words, and a ``min_share`` fraction of all words, start with one of ``terms``."""

    terms: tuple[str, ...]
    min_hits: int = 1
    min_share: float = 0.0

    @classmethod
    def of_words(cls, words: str) -> "Lexicon":
        """Build a lexicon from space-separated words. A trailing ``*`` matches any suffix."""
        return cls(
            tuple(
                word[:-1] if word.endswith("*") else f"{word} "
                for word in words.split()
            )
        )


# Common abusive English words, grouped by category.
LEXICONS = (
    Lexicon.of_words(
        "clown cretin* dumb dumbass fool idiot* imbecile* jerk loser losers moron* stupid"
    ),
    Lexicon.of_words(
        "disgusting hideous pathetic repulsive ugly useless vile worthless"
    ),
    Lexicon.of_words(
        "filth garbage parasite* pig pigs scum scumbag* subhuman* trash vermin"
    ),
    Lexicon.of_words(
        "asshole* bastard* bitch* bullshit crap damn fuck* piss shit shitty"
    ),
)

# Regular expressions for name-calling, threats, dismissals, obfuscated profanity and all-caps shouting.
PATTERNS = (
    r"(?i)\byou(?:'re| are) (?:such an?|nothing but|so (?:dumb|stupid|ugly))\b",
    r"(?i)\b(?:(?:kill|hurt|beat|destroy) you|kill yourself|hope you die)\b",
    r"(?i)\b(?:shut up|go to hell|get lost|nobody (?:likes|wants) you)\b",
    r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    r"(?:[A-Z]{3,} ){2}[A-Z]{3,}!",
)


def _apply_text_udf(
    func: Callable[[pa.Array], np.ndarray], return_type: str, text: Column | str
) -> Column:
    @arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    func(texts[rows])
                    for rows in stretches(unpack_binary(texts)[1], SLICE_BYTES)
                ]
            )
        )

    return apply_in_slices(sanitize_text(text))


@dataclass(frozen=True)
class Voters:
    """Lexicon and regex labelling functions, each of which either labels a text toxic or abstains."""

    lexicons: Sequence[Lexicon] = LEXICONS
    patterns: Sequence[str] = PATTERNS

    def __post_init__(self) -> None:
        if not 0 < len(self) <= MAX_VOTERS:
            raise ValueError(
                f"there must be from 1 to {MAX_VOTERS} voters, the mined ones included"
            )

    def __len__(self) -> int:
        return len(self.lexicons) + len(self.patterns)

    @property
    def terms(self) -> list[str]:
        return sorted({term for lexicon in self.lexicons for term in lexicon.terms})

    def with_terms(self, mined_terms: list[str]) -> "Voters":
        """Split ``mined_terms`` round-robin into new lexicons, and add three for repeated or dense hits of any term."""
        mined_lexicons = (
            Lexicon(tuple(mined_terms[i::_MINED_LEXICONS]))
            for i in range(_MINED_LEXICONS)
        )
        all_terms = (*self.terms, *mined_terms)
        pooled_lexicons = (
            Lexicon(all_terms, min_hits=2),
            Lexicon(all_terms, min_hits=3),
            Lexicon(all_terms, 2, DENSE_SHARE),
        )
        return Voters(
            (*self.lexicons, *mined_lexicons, *pooled_lexicons), self.patterns
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask for each text, with one bit per voter."""
        bags = BagOfWords(texts)
        terms = self.terms
        votes = []
        counts = bags.counts(terms)
        for lexicon in self.lexicons:
            hits = counts[:, np.isin(terms, lexicon.terms)].sum(axis=1)
            votes.append(
                hits >= np.maximum(lexicon.min_hits, lexicon.min_share * bags.n_words)
            )
        votes += [
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in self.patterns
        ]
        return np.column_stack(votes) @ (1 << np.arange(len(self)))


def _build_design_matrix(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the features: intercept, log text length, and log hit counts and density flags, overall and per term."""
    hits = np.column_stack([counts.sum(axis=1), counts]).astype(float)
    density_flags = is_dense(hits, n_words[:, None])
    return np.column_stack(
        [np.ones(len(hits)), np.log1p(n_words / 100), np.log1p(hits), density_flags]
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimize L2-regularized cross-entropy on soft ``targets`` using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - targets) + ridge * weights
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if gradient @ step < 1e-9:
            return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over ``terms``, with the voters and label model that produced its training labels."""

    terms: list[str]
    weights: np.ndarray
    voters: Voters
    label_model: LabelModel

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each text is toxic. Null and empty texts score as texts with no term hits."""
        return _apply_text_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> np.ndarray:
        bags = BagOfWords(texts)
        return sigmoid(
            _build_design_matrix(bags.counts(self.terms), bags.n_words) @ self.weights
        )


def _sample_labelled_texts(
    texts_df: DataFrame, targets_df: DataFrame, max_rows: int
) -> DataFrame:
    """Return a materialized ``(key, text, target)`` sample of at most ``max_rows`` documents from ``targets_df``.

    Texts are deduplicated by hash before any text is shuffled, and the targets of duplicates are averaged.
    """
    sample_df = join_by_id(
        texts_df, bounded_sample(targets_df, "doc_id", max_rows), "inner"
    )
    hashed = snapshot(sample_df.withColumn("key", xxhash64("text")))
    canonical_df = hashed.rows.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), avg("target").alias("target")
    )
    deduped_df = join_by_id(
        hashed.rows.select("doc_id", "text"), canonical_df, "inner"
    ).select("key", "text", "target")
    return hashed.advance(
        deduped_df.repartition(1 + hashed.n_rows // _SAMPLE_TASK_ROWS, "key")
    ).rows


def _posterior_labels(
    texts_df: DataFrame, gold_df: DataFrame, voters: Voters
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model on all texts and return it with ``(doc_id, target)``: the gold label, else the posterior."""
    votes_df = texts_df.select(
        "doc_id", _apply_text_udf(voters.vote, "bigint", "text").alias("votes")
    )
    joined_df = snapshot(votes_df.join(gold_df, "doc_id", "left")).rows
    count_exprs = [
        count_if(F.col("target").eqNullSafe(target)) for target in (0, 1, None)
    ]
    patterns, *counts = (
        col.to_numpy()
        for col in joined_df.groupBy("votes")
        .agg(*count_exprs)
        .toArrow()
        .sort_by("votes")
    )
    vote_matrix = patterns[:, None] >> np.arange(len(voters)) & 1
    model = LabelModel.fit(vote_matrix, np.column_stack(counts[:2]), counts[2])
    posteriors_df = texts_df.sparkSession.createDataFrame(
        pa.table({"votes": patterns, "posterior": model.posterior(vote_matrix)})
    )
    labelled_df = joined_df.join(broadcast(posteriors_df), "votes")
    return model, labelled_df.select(
        "doc_id", coalesce("target", "posterior").alias("target")
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters = Voters(),
    sample_documents: int = 16_000,
    ridge: float = 0.1,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``), which may be sparse or empty.

    Null labels and labels with no matching document are ignored. A document with multiple labels is toxic if any of
    them is. Voting and the label model use every document. Lexicon mining and classifier training each read at most
    ``sample_documents``.

    Rows with a null id are dropped and ids are deduplicated. A model fitted on no documents scores every text 0.5.
    """
    texts_df = select_document_texts(docs)
    doc_labels_df = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") != 0).alias("target"))
    )
    gold_df = snapshot(
        doc_labels_df.join(texts_df, "doc_id", "semi").withColumn(
            "target", F.col("target").cast("double")
        )
    ).rows
    voters = voters.with_terms(
        mine_terms(
            _sample_labelled_texts(texts_df, gold_df, sample_documents), voters.terms
        )
    )
    label_model, posteriors_df = _posterior_labels(texts_df, gold_df, voters)

    sample_df = _sample_labelled_texts(texts_df, posteriors_df, sample_documents)
    terms = voters.terms + mine_terms(sample_df, voters.terms)
    targets, n_words, counts = collect_term_counts(sample_df, terms)
    return ToxicityModel(
        terms,
        _fit_logistic_regression(_build_design_matrix(counts, n_words), targets, ridge),
        voters,
        label_model,
    )
