"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word is scored from its affixes, byte n-grams and lexicon membership; learned transition weights model language
switches. Documents have only one label each, so the CRF is trained on document segments concatenated into synthetic
code-switched sequences. Each task trains on its own shard of the segments, and after every epoch the parameters are
averaged, weighted by each task's accumulated squared gradients (Agarwal et al., 2014).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
)

from tallywick.functions.arrays import from_numpy_rows, to_numpy_rows
from tallywick.llm.arrays import (
    LETTERS,
    SLICE_BYTES,
    Words,
    sliding_uint64,
    hash_spans,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    stretches,
    struct_array,
    slice_text_batches,
    unpack_binary,
)
from tallywick.llm.chain import Posterior, iter_chunked_marginals
from tallywick.llm.corpus import (
    repartition_by_group,
    join_by_id,
    lot,
    deduplicate_by_key,
    sanitize_text,
)
from tallywick.operators.ordering import top_per_group
from tallywick.sources.scratch import snapshot

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LABELLING_SCHEMA = (
    "struct<lang: string, score: double, n_words: bigint, "
    "spans: array<struct<lang: string, start: bigint, end: bigint, n_words: bigint>>>"
)

_PARAMETERS = "label bigint, values array<double>"
_HASHED_FEATURES = 2**17
_AFFIX_BYTES = (1, 2, 3, 4, 5)
_GRAM_BYTES = (2, 3, 4)
_LEXICON_WORDS = 500
# Mean length, in words, of the segments that are concatenated into training sequences.
_STRETCH_WORDS = 24
_BATCH_WORDS = 8_192
# Target number of words per training shard. Shards grow beyond this once MAX_SHARDS is reached.
SHARD_WORDS = 200_000
MAX_SHARDS = 64
# Limit the words scored per chunk and the probabilities held in memory, regardless of text length.
_RATED_WORDS = 2**16
_HELD_PROBABILITIES = 2**21


@dataclass(frozen=True)
class _Chains:
    """Tokenized texts, keeping only words that contain a letter, encoded as indices into a lowercase ``vocabulary``."""

    words: Words
    vocabulary: pa.StringArray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Chains":
        words = Words.split(pc.ascii_lower(texts), LETTERS)
        vocabulary, codes = words.vocabulary()
        valid_idx = np.flatnonzero(
            pc.match_substring_regex(vocabulary, r"\pL").to_numpy(zero_copy_only=False)[
                codes
            ]
        )
        offsets = np.searchsorted(valid_idx, words.offsets)
        valid_words = replace(
            words,
            starts=words.starts[valid_idx],
            ends=words.ends[valid_idx],
            offsets=offsets,
        )
        return cls(valid_words, pc.utf8_lower(vocabulary), codes[valid_idx])


def _extract_features(
    words: pa.StringArray, lexicons: list[pa.StringArray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse features as parallel arrays of word indices and feature indices, one entry per occurrence."""
    data, offsets = unpack_binary(words)
    starts = offsets[:-1]
    ends = offsets[1:]
    word_at = offsets_to_parent_indices(offsets)
    windows = sliding_uint64(data).copy()
    bytes_left = ends[word_at] - np.arange(len(data))
    templates = [(size, starts[ends - starts >= size]) for size in _AFFIX_BYTES]
    templates += [(size, np.flatnonzero(bytes_left == size)) for size in _AFFIX_BYTES]
    templates += [(size, np.flatnonzero(bytes_left >= size)) for size in _GRAM_BYTES]
    word_indices = [
        np.arange(len(words)),
        *(word_at[positions] for _, positions in templates),
    ]
    keys = [
        (windows[positions] & (256**size - 1)) << 8 | i
        for i, (size, positions) in enumerate(templates)
    ]
    hashed_features = mix64(np.concatenate([hash_spans(data, starts, ends), *keys])) & (
        _HASHED_FEATURES - 1
    )

    lexicon_hits = [np.flatnonzero(pc.is_in(words, lexicon)) for lexicon in lexicons]
    lexicon_features = np.repeat(
        _HASHED_FEATURES + np.arange(len(lexicon_hits)), list(map(len, lexicon_hits))
    )
    return np.concatenate(word_indices + lexicon_hits), np.append(
        hashed_features.view(np.int64), lexicon_features
    )


def _word_scores(
    weights: np.ndarray, word: np.ndarray, feature: np.ndarray, n_words: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(word, lang_weights[feature], n_words) for lang_weights in weights]
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF with ``weights[language, feature]`` and ``transitions[language, next language]``."""

    languages: list[str]
    lexicons: list[pa.StringArray]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, text: Column | str = "text") -> Column:
        """Predict the language of each text, returning a ``LABELLING_SCHEMA`` struct.

        ``lang`` is the language with the highest expected word count (ties are broken by name), and ``score`` is its
        expected fraction of the words. ``spans`` are runs of words with the same most likely language, as UTF-8 byte
        ranges. Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has
        no languages.
        """

        @arrow_udf(LABELLING_SCHEMA)
        def label_words(texts: pa.Array) -> pa.Array:
            chunk_bytes = 4 * SLICE_BYTES // max(len(self.languages), 4)
            return pa.concat_arrays(
                [
                    self._label(texts[rows])
                    for rows in stretches(unpack_binary(texts)[1], chunk_bytes)
                ]
            )

        return label_words(sanitize_text(text))

    def _label(self, texts: pa.Array) -> pa.StructArray:
        chains = _Chains.of(texts if self.languages else pa.repeat("", len(texts)))
        words = chains.words
        lang_names = pa.array([*self.languages, UNDETERMINED])
        doc_idx = offsets_to_parent_indices(words.offsets)
        expected_counts = np.zeros((len(texts), max(len(self.languages), 1)))
        predictions = np.zeros(len(doc_idx), np.int32)
        for chunk, marginals in (
            self._marginals(chains, np.diff(doc_idx, prepend=-1) > 0)
            if len(doc_idx)
            else ()
        ):
            expected_counts += np.column_stack(
                [
                    np.bincount(doc_idx[chunk], probs, len(texts))
                    for probs in marginals.T
                ]
            )
            predictions[chunk] = marginals.argmax(axis=1)

        runs = run_offsets(doc_idx, predictions)
        text_starts = words.text_starts[doc_idx[runs[:-1]]]
        spans = struct_array(
            lang=lang_names.take(predictions[runs[:-1]]),
            start=words.starts[runs[:-1]] - text_starts,
            end=words.ends[runs[1:] - 1] - text_starts,
            n_words=np.diff(runs),
        )
        return struct_array(
            lang=lang_names.take(
                np.where(
                    words.counts > 0,
                    expected_counts.argmax(axis=1),
                    len(self.languages),
                )
            ),
            score=np.minimum(
                expected_counts.max(axis=1) / np.maximum(words.counts, 1), 1.0
            ),
            n_words=words.counts,
            spans=list_array(spans, np.searchsorted(runs, words.offsets)),
        )

    def _marginals(
        self, chains: _Chains, is_first: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        chunks = (
            chains.vocabulary.slice(start, _RATED_WORDS)
            for start in range(0, len(chains.vocabulary), _RATED_WORDS)
        )
        scores = np.vstack(
            [
                _word_scores(
                    self.weights, *_extract_features(chunk, self.lexicons), len(chunk)
                )
                for chunk in chunks
            ]
        )
        chunk_size = _HELD_PROBABILITIES // len(self.languages)
        return iter_chunked_marginals(
            scores, chains.codes, is_first, self.transitions, chunk_size
        )


def _sample_texts(docs: DataFrame, n_documents: int) -> DataFrame:
    """Sample up to ``n_documents`` rows of ``(doc_id, lang, text)`` by id, with an equal quota per language."""
    projected = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("lang").cast("string"),
        sanitize_text().alias("text"),
    )
    labelled = deduplicate_by_key(projected.filter("lang IS NOT NULL"))
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} language labels")
    quota = max(n_documents // max(len(lang_counts), 1), 1)
    with_counts = labelled.join(
        broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    candidates = with_counts.filter(lot("doc_id") * F.col("count") < 1.1 * quota + 50)
    sampled = top_per_group(candidates, ["lang"], [lot("doc_id"), "doc_id"], quota)
    return join_by_id(labelled, sampled.select("doc_id"), "semi")


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each text's words into segments whose boundaries and ``key`` are hashed from document id and position."""
    for batch in slice_text_batches(batches):
        chains = _Chains.of(batch["text"])
        doc_idx = offsets_to_parent_indices(chains.words.offsets)
        seeds = mix64(batch["doc_id"].to_numpy().view(np.uint64) + 1)
        keys = mix64(
            seeds[doc_idx]
            + (np.arange(len(doc_idx)) - chains.words.offsets[doc_idx]).view(np.uint64)
        )
        offsets = run_offsets(doc_idx, np.cumsum(mix64(keys) % _STRETCH_WORDS == 0))
        words = list_array(chains.vocabulary.take(chains.codes), offsets)
        starts = offsets[:-1]
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(doc_idx[starts]),
                "key": keys[starts].view("i8"),
                "words": words,
            }
        )


def _build_lexicons(sample: DataFrame, languages: list[str]) -> list[pa.StringArray]:
    counts = (
        sample.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    top_words = top_per_group(
        counts, ["lang"], [desc("count"), "word"], _LEXICON_WORDS
    ).toArrow()
    return [
        top_words.filter(pc.field("lang") == lang)["word"].combine_chunks()
        for lang in languages
    ]


def _compute_gradients(
    model: LanguageModel, words: pa.StringArray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the log-likelihood gradients of one labelled sequence with respect to the weights and transitions.

    Each gradient is the observed counts minus the expected counts.
    """
    encoded = words.dictionary_encode()
    observed = np.eye(len(model.languages))[labels]
    codes, (word, feature) = encoded.indices.to_numpy(), _extract_features(
        encoded.dictionary, model.lexicons
    )
    scores = _word_scores(model.weights, word, feature, len(encoded.dictionary))
    posterior = Posterior.of(
        scores[codes], np.arange(len(codes)) == 0, model.transitions
    )
    residuals = (
        np.bincount(codes, col) for col in (observed - posterior.marginals()).T
    )
    weight_gradient = np.stack(
        [
            np.bincount(feature, residual[word], model.weights.shape[1])
            for residual in residuals
        ]
    )
    return [
        weight_gradient,
        observed[:-1].T @ observed[1:] - posterior.transition_counts(),
    ]


def _train_epoch(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run one AdaGrad epoch over concatenated segments and yield each language's parameters and squared gradients."""
    model = replace(
        model, weights=model.weights.copy(), transitions=model.transitions.copy()
    )
    parameters = (model.weights, model.transitions)
    learning_rates = (0.1, 0.5)
    accumulators = [np.full_like(param, 0.1) for param in parameters]
    for batch in batches:
        labels = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
        lengths = batch["words"].value_lengths().to_numpy()
        for rows in stretches(lengths_to_offsets(lengths), _BATCH_WORDS):
            gradients = _compute_gradients(
                model,
                batch["words"][rows].flatten(),
                np.repeat(labels[rows], lengths[rows]),
            )
            for param, lr, accumulator, gradient in zip(
                parameters, learning_rates, accumulators, gradients, strict=True
            ):
                accumulator += gradient**2
                param += lr * gradient / np.sqrt(accumulator)
    rows = {
        "values": from_numpy_rows(np.hstack(parameters)),
        "squares": from_numpy_rows(np.hstack(accumulators)),
    }
    yield pa.record_batch({"label": np.arange(len(model.languages)), **rows})


def _average_parameters(versions: pa.Table) -> pa.Table:
    values, accumulators = (
        to_numpy_rows(versions[name].combine_chunks()) for name in ("values", "squares")
    )
    mean = np.average(values, axis=0, weights=accumulators, keepdims=True)
    return pa.table({"label": versions["label"][:1], "values": from_numpy_rows(mean)})


def fit_language_model(
    docs: DataFrame, sample_documents: int = 3_000, epochs: int = 2
) -> LanguageModel:
    """Train on the ``text`` and non-null ``lang`` of ``docs``, maximizing the conditional likelihood with AdaGrad.

    Training uses every word of at most ``sample_documents`` documents, regardless of corpus size. Long texts are
    split across tasks. A language is skipped if its sampled texts contain no letters.

    Rows with a null id are dropped. Labelled rows are deduplicated by id, keeping the maximum text and then the
    maximum label. Empty or unlabelled input returns a model with no languages.
    """
    segments = _sample_texts(docs, sample_documents).mapInArrow(
        _cut_stretches, "lang string, key long, words array<string>"
    )
    with snapshot(
        segments, languages=collect_set("lang"), n_words=F.sum(F.size("words"))
    ) as sample:
        languages = sorted(sample.measures["languages"])
        n_langs = len(sample.measures["languages"])
        lexicons = _build_lexicons(sample.rows, languages)
        model = LanguageModel(
            languages,
            lexicons,
            np.zeros((n_langs, _HASHED_FEATURES + n_langs)),
            np.zeros((n_langs, n_langs)),
        )
        if not languages:
            return model
        n_shards = min(math.ceil(sample.measures["n_words"] / SHARD_WORDS), MAX_SHARDS)
        with_shard = sample.rows.withColumn(
            "shard", pmod("key", lit(n_shards)).cast("int")
        )
        shards = repartition_by_group(with_shard, n_shards, "shard", "key")
        for _ in range(epochs):
            trained = shards.mapInArrow(
                partial(_train_epoch, model), f"{_PARAMETERS}, squares array<double>"
            )
            averaged = (
                trained.groupBy("label")
                .applyInArrow(_average_parameters, _PARAMETERS)
                .toArrow()
                .sort_by("label")
            )
            weights, transitions = np.hsplit(
                to_numpy_rows(averaged["values"].combine_chunks()), [-n_langs]
            )
            model = replace(
                model, weights=weights.copy(), transitions=transitions.copy()
            )
        return model


def has_letter(text: Column | str = "text") -> Column:
    """Return whether the text contains a Unicode letter and can therefore be labelled."""
    return sanitize_text(text).rlike(r"\p{L}")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` (default: all learned) and scores at least ``min_score``.

    Null texts and texts without letters are dropped. Rows are evaluated independently, with no shuffle. A model with
    no languages would drop every row, so it raises ``ValueError`` if any text contains a letter.
    """
    if not model.languages and not docs.filter(has_letter()).isEmpty():
        raise ValueError(
            "the model has learned no language: no text with a letter had a label"
        )
    prediction = model.label()
    is_allowed = prediction["lang"].isin(
        model.languages if languages is None else languages
    )
    return docs.filter(
        is_allowed & (prediction["n_words"] > 0) & (prediction["score"] >= min_score)
    )
