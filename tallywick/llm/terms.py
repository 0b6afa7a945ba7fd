"""Mine the words and word stems that are predictive of a document class.

A *term* is a prefix of a lowercase word; a term ending in a space matches a whole word. Some terms are predictive
whenever they are present. Others appear occasionally in any text and are predictive only where they are *dense*.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log

from tallywick.llm.arrays import (
    LETTERS,
    Words,
    list_array,
    offsets_to_parent_indices,
    run_offsets,
    slice_text_batches,
)

STEM_LENGTHS = range(4, 11)
# Number of terms counted per pass, and the minimum number of positive documents a term must appear in.
BATCH_TERMS = 1_000
MIN_DOCUMENTS = 2
# Minimum marginal log-likelihood ratio, in nats, for a term to be selected.
MIN_EVIDENCE = 6.0
DENSE_SHARE = 0.005


def is_dense(hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Return whether there are at least two hits and they make up at least ``DENSE_SHARE`` of the words."""
    return hits >= np.maximum(2, DENSE_SHARE * n_words)


class BagOfWords:
    """A tokenized batch of texts, used to count terms."""

    def __init__(self, texts: pa.Array):
        words = Words.split(pc.ascii_lower(texts), LETTERS)
        vocabulary, self._codes = words.vocabulary()
        self._words = pc.binary_join_element_wise(pc.utf8_lower(vocabulary), "", " ")
        self._doc = offsets_to_parent_indices(words.offsets)
        self.n_words = words.counts

    def counts(self, terms: Sequence[str]) -> np.ndarray:
        """Return a ``[text, term]`` matrix counting the words that start with each term. ``terms`` must be distinct."""
        term_array = pa.array(terms, pa.string())
        flat_indices = [np.zeros(0, np.int64)]
        for length in {len(term) for term in terms}:
            term_indices = (
                pc.index_in(pc.utf8_slice_codeunits(self._words, 0, length), term_array)
                .fill_null(-1)
                .to_numpy()
            )
            is_hit = np.array([len(term) == length for term in terms] + [False])[
                term_indices
            ]
            positions = np.flatnonzero(is_hit[self._codes])
            flat_indices.append(
                self._doc[positions] * len(terms) + term_indices[self._codes[positions]]
            )
        shape = len(self.n_words), len(terms)
        return (
            np.bincount(np.concatenate(flat_indices), minlength=math.prod(shape))
            .astype(np.int32)
            .reshape(shape)
        )

    def all_terms(self) -> tuple[pa.StringArray, np.ndarray, np.ndarray, np.ndarray]:
        """Return all terms that occur and their sparse counts as ``(terms, term_indices, doc_indices, hits)``."""
        stems = [
            pc.utf8_slice_codeunits(self._words, 0, length) for length in STEM_LENGTHS
        ]
        encoded = pa.concat_arrays([*stems, self._words]).dictionary_encode()
        is_valid = (
            np.array([*STEM_LENGTHS, 0])[:, None]
            < pc.utf8_length(self._words).to_numpy()
        )
        term_indices = (
            encoded.indices.to_numpy().astype(np.int64).reshape(is_valid.shape)
        )
        pairs = (term_indices[:, self._codes] * len(self.n_words) + self._doc)[
            is_valid[:, self._codes]
        ]
        unique_pairs, hits = np.unique(pairs, return_counts=True)
        return encoded.dictionary, *np.divmod(unique_pairs, len(self.n_words)), hits


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document count and target sum, separately for where it is present and where it is dense."""
    for batch in slice_text_batches(batches):
        bags = BagOfWords(batch["text"])
        terms, term_indices, doc_indices, hits = bags.all_terms()
        for dense, mask in [
            (False, hits > 0),
            (True, is_dense(hits, bags.n_words[doc_indices])),
        ]:
            offsets = run_offsets(term_indices[mask])
            targets = batch["target"].to_numpy()[doc_indices[mask]]
            yield pa.record_batch(
                {
                    "term": terms.take(term_indices[mask][offsets[:-1]]),
                    "dense": np.full(len(offsets) - 1, dense),
                    "documents": np.diff(offsets),
                    "positives": np.add.reduceat(targets, offsets[:-1]),
                }
            )


def _count_term_hits(
    terms: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        bags = BagOfWords(batch["text"])
        counts = bags.counts(terms)
        doc_indices, term_indices = np.nonzero(counts)
        offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        hits = {
            "terms": list_array(term_indices.astype(np.int32), offsets),
            "hits": list_array(counts[doc_indices, term_indices], offsets),
        }
        yield pa.record_batch(
            {
                "key": batch["key"],
                "target": batch["target"],
                "n_words": bags.n_words,
                **hits,
            }
        )


def collect_term_counts(
    sample: DataFrame, terms: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the targets, word counts and term counts of a bounded ``sample`` of ``(key, text, target)`` rows."""
    schema = (
        "key bigint, target double, n_words bigint, terms array<int>, hits array<int>"
    )
    table = (
        sample.mapInArrow(partial(_count_term_hits, terms), schema)
        .toArrow()
        .sort_by("key")
    )
    counts = np.zeros((len(table), len(terms)), np.int32)
    doc_indices = pc.list_parent_indices(table["terms"].combine_chunks())
    counts[doc_indices.to_numpy(), pc.list_flatten(table["terms"]).to_numpy()] = (
        pc.list_flatten(table["hits"]).to_numpy()
    )
    return table["target"].to_numpy(), table["n_words"].to_numpy(), counts


def _log_likelihood_ratio(
    positives: np.ndarray, negatives: np.ndarray, prior: float
) -> np.ndarray:
    """Return the log-likelihood ratio for a term's documents having a higher positive rate than ``prior``."""
    positive_rate = np.clip(
        (positives + prior) / (positives + negatives + 1), prior, None
    )
    return positives * np.log(positive_rate / prior) + negatives * np.log(
        (1 - positive_rate) / (1 - prior)
    )


def _find_candidate_terms(
    sample: DataFrame, prior: float, known_terms: Sequence[str]
) -> tuple[list[str], list[float]]:
    """Return new terms whose :func:`_log_likelihood_ratio` reaches ``MIN_EVIDENCE``, best first, with upper bounds."""
    partial_counts = sample.mapInArrow(
        _tally, "term string, dense boolean, documents bigint, positives double"
    )
    by_term = partial_counts.groupBy("term", "dense")
    totals = by_term.agg(
        F.sum("documents").alias("n"), F.round(F.sum("positives"), 6).alias("p")
    )
    positive_rate = (col("p") + prior) / (col("n") + 1)
    score = col("p") * log(positive_rate / prior) + (col("n") - col("p")) * log(
        (1 - positive_rate) / (1 - prior)
    )
    enriched = totals.filter((col("p") >= MIN_DOCUMENTS) & (positive_rate > prior))
    # Add a margin to cover rounding error in the sums.
    upper_bounds = (
        enriched.filter(~col("term").isin(*known_terms))
        .groupBy("term")
        .agg(F.max(score + 1e-3).alias("bound"))
    )
    ranked = (
        upper_bounds.filter(col("bound") >= MIN_EVIDENCE)
        .toArrow()
        .sort_by([("bound", "descending")])
    )
    return ranked["term"].to_pylist(), ranked["bound"].to_pylist()


def _iter_term_indicators(
    terms: list[str], n_words: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[str, bool, np.ndarray]]:
    """Yield ``(term, dense, doc_indices)`` twice per term: for where it is present, then for where it is dense."""
    for term, hits in zip(terms, counts.T, strict=True):
        yield term, False, np.flatnonzero(hits).astype(np.int32)
        yield term, True, np.flatnonzero(is_dense(hits, n_words)).astype(np.int32)


def mine_terms(sample: DataFrame, known_terms: Sequence[str] = ()) -> list[str]:
    """Return the predictive terms in a materialized, bounded ``sample`` of ``(key, text, target)``, best first.

    ``target`` is the probability that a text belongs to the class. Terms are selected greedily, and documents are
    downweighted by how well earlier terms explain them. This avoids selecting ordinary words from a few heavily
    duplicated documents, and lets underrepresented languages contribute terms. ``known_terms`` are applied first and
    are not returned.

    A term's score can only decrease as documents are downweighted, so candidates are evaluated lazily in batches. A
    batch is counted only when its best term could be selected next, which gives the same result as counting them all.
    """
    prior = sample.select(avg("target")).first()[0]
    if prior is None or not 0 < prior < 1:
        return []
    known_terms = list(dict.fromkeys(known_terms))
    candidates, bounds = _find_candidate_terms(sample, prior, known_terms)
    targets, n_words, counts = collect_term_counts(sample, known_terms)
    residuals = targets.copy()
    queue = []
    n_evaluated = 0
    selected = []

    def compute_gain(doc_indices: np.ndarray) -> float:
        return _log_likelihood_ratio(
            residuals[doc_indices].sum(), (1 - targets[doc_indices]).sum(), prior
        ).round(9)

    def enqueue_candidate(term: str, dense: bool, doc_indices: np.ndarray) -> None:
        if (gain := compute_gain(doc_indices)) >= MIN_EVIDENCE:
            heapq.heappush(queue, (-gain, -len(term), term, dense, doc_indices))

    def downweight_documents(doc_indices: np.ndarray) -> None:
        residuals[doc_indices] *= 1 - targets[doc_indices].sum() / (
            len(doc_indices) + 0.1
        )

    for _, _, doc_indices in _iter_term_indicators(known_terms, n_words, counts):
        downweight_documents(doc_indices)
    while queue or n_evaluated < len(candidates):
        if n_evaluated < len(candidates) and (
            not queue or bounds[n_evaluated] >= -queue[0][0]
        ):
            batch = candidates[n_evaluated : n_evaluated + BATCH_TERMS]
            n_evaluated += len(batch)
            for indicator in _iter_term_indicators(
                batch, *collect_term_counts(sample, batch)[1:]
            ):
                enqueue_candidate(*indicator)
            continue
        neg_gain, _, term, dense, doc_indices = heapq.heappop(queue)
        if compute_gain(doc_indices) < -neg_gain:
            enqueue_candidate(term, dense, doc_indices)
        else:
            selected.append(term)
            downweight_documents(doc_indices)
    return list(dict.fromkeys(selected))
