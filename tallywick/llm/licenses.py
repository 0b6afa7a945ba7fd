"""License detection as an exact set-containment join between text blocks and license templates.

Tokens are word bigrams, so a notice still matches after changes to line breaks, punctuation or a few words, while
the same words scattered across a page do not. Tokens are ordered by corpus-wide frequency. A block that contains
enough of a template must share one of its rarest tokens (prefix filter), have enough tokens overall (length filter)
and have enough tokens after the shared one (positional filter). Only the remaining candidates are intersected.

Set containment cannot distinguish two adjacent notices from one notice that matches two templates. Matches are
therefore located in the text, and a better match from the same family suppresses another only where they overlap.
"""

import itertools
import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    signum,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallywick.functions.columns import evaluate_once
from tallywick.llm.arrays import (
    LETTERS_AND_DIGITS,
    Words,
    list_array,
    offsets_to_parent_indices,
    run_offsets,
    struct_array,
    slice_text_batches,
)
from tallywick.llm.corpus import select_document_texts
from tallywick.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from tallywick.sources.scratch import snapshot

# Templates are copied to every task, so their total word count is capped.
MAX_TEMPLATE_WORDS = 1_000_000

_SCANNED = (
    "doc_id bigint, n_words bigint, phrases array<struct<word: bigint, label: string>>, "
    "blocks array<struct<block: bigint, tokens: array<int>>>, places array<bigint>, sequence array<int>"
)
_MATCHES = pa.list_(
    pa.struct(
        {
            "first_word": pa.int64(),
            "label": pa.string(),
            "containment": pa.float64(),
            "is_best": pa.bool_(),
            "stated_label": pa.string(),
        }
    )
)


def _split_words(text: str) -> list[str]:
    return [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xFF]+", text.encode().lower())
    ]


def _version_token_positions(template: LicenseTemplate) -> range:
    """Return the positions of tokens that end in a version word, or an empty range if the text has no version."""
    words = _split_words(template.text)
    version = _split_words(template.label.removeprefix(template.name))
    starts = (
        start
        for start in range(1, len(words))
        if words[start : start + len(version)] == version
    )
    return next(
        (range(start - 1, start - 1 + len(version)) for start in starts), range(0)
    )


@dataclass(frozen=True)
class _Catalogue:
    """Integer-encoded templates and phrases. Word IDs index into ``words`` and token IDs index into ``pairs``."""

    words: pa.StringArray
    pairs: np.ndarray
    sets: list[np.ndarray]
    wordings: list[list[int]]
    phrases: list[tuple[list[int], str]]
    stride: int

    @classmethod
    def of(
        cls, templates: Sequence[LicenseTemplate], phrases: Mapping[str, str]
    ) -> "_Catalogue":
        template_words = [_split_words(template.text) for template in templates]
        phrase_words = list(map(_split_words, phrases))
        if min(map(len, template_words), default=0) < 2 or not all(phrase_words):
            raise ValueError(
                "there must be templates, each of two words or more, and every phrase needs a word"
            )
        if sum(map(len, template_words + phrase_words)) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"templates and phrases may have {MAX_TEMPLATE_WORDS} words in all"
            )
        vocab = {
            word: word_id
            for word_id, word in enumerate(
                sorted(set(itertools.chain(*template_words, *phrase_words)))
            )
        }
        template_bigrams = [
            [vocab[a] * len(vocab) + vocab[b] for a, b in itertools.pairwise(words)]
            for words in template_words
        ]
        pairs = np.unique(np.concatenate(template_bigrams))
        encoded_phrases = [
            ([vocab[word] for word in words], label)
            for words, label in zip(phrase_words, phrases.values(), strict=True)
        ]
        sequences = [
            np.searchsorted(pairs, bigrams).tolist() for bigrams in template_bigrams
        ]
        return cls(
            pa.array(list(vocab)),
            pairs,
            list(map(np.unique, sequences)),
            sequences,
            encoded_phrases,
            max(map(len, template_words)),
        )


def _find_phrase_positions(
    catalogue: _Catalogue, word_ids: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return the starting word position and label of every phrase occurrence in each text."""
    doc_idx, occurrences = offsets_to_parent_indices(offsets), []
    for phrase, label in catalogue.phrases:
        starts = np.flatnonzero(word_ids == phrase[0])
        starts = starts[starts + len(phrase) <= offsets[doc_idx[starts] + 1]]
        for i, word_id in enumerate(phrase):
            starts = starts[word_ids[starts + i] == word_id]
        occurrences += [(start, label) for start in starts.tolist()]
    occurrences.sort()
    starts = np.array([start for start, _ in occurrences], np.int64)
    labels = pa.array([label for _, label in occurrences], pa.string())
    return list_array(
        struct_array(word=starts - offsets[doc_idx[starts]], label=labels),
        np.searchsorted(starts, offsets),
    )


def _tokens(
    catalogue: _Catalogue, word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each token's text index, word position and ID. Tokens in no template cannot match and are dropped."""
    doc_idx = offsets_to_parent_indices(offsets)
    positions = np.flatnonzero(
        (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (doc_idx[:-1] == doc_idx[1:])
    )
    token_ids = pd.Index(catalogue.pairs).get_indexer(
        word_ids[positions] * len(catalogue.words) + word_ids[positions + 1]
    )
    positions = positions[token_ids >= 0]
    return (
        doc_idx[positions],
        positions - offsets[doc_idx[positions]],
        token_ids[token_ids >= 0],
    )


def _build_token_blocks(
    doc_idx: np.ndarray, half_idx: np.ndarray, token_ids: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return each text's blocks with their distinct tokens. Block ``k`` spans half-blocks ``k`` and ``k + 1``."""
    token_rows = np.column_stack([doc_idx, half_idx, token_ids])
    rows = np.concatenate([token_rows, token_rows[token_rows[:, 1] > 0] - [0, 1, 0]])
    rows = rows[np.lexsort(rows.T[::-1])]
    doc_idx, block_idx, token_ids = rows[run_offsets(*rows.T)[:-1]].T
    block_offsets = run_offsets(doc_idx, block_idx)
    blocks = struct_array(
        block=block_idx[block_offsets[:-1]],
        tokens=list_array(token_ids.astype(np.int32), block_offsets),
    )
    return list_array(
        blocks, np.searchsorted(doc_idx[block_offsets[:-1]], np.arange(n_texts + 1))
    )


def _scan(
    catalogue: _Catalogue, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = Words.split(pc.ascii_lower(batch["text"]), LETTERS_AND_DIGITS)
        word_ids = (
            pc.index_in(words.strings(), catalogue.words)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        doc_idx, positions, token_ids = _tokens(catalogue, word_ids, words.offsets)
        offsets = np.searchsorted(doc_idx, np.arange(len(batch) + 1))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "phrases": _find_phrase_positions(catalogue, word_ids, words.offsets),
                "blocks": _build_token_blocks(
                    doc_idx, positions // catalogue.stride, token_ids, len(batch)
                ),
                "places": list_array(positions, offsets),
                "sequence": list_array(token_ids.astype(np.int32), offsets),
            }
        )


def _rank_tokens_by_frequency(blocks: DataFrame, n_tokens: int) -> np.ndarray:
    """Rank tokens by the number of corpus blocks that contain them, rarest first."""
    token_counts = (
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .toArrow()
    )
    counts = np.zeros(n_tokens, np.int64)
    counts[token_counts["token"].to_numpy()] = token_counts["count"].to_numpy()
    return np.argsort(np.argsort(counts, kind="stable"))


def _template_prefixes(
    spark: SparkSession, sets: list[np.ndarray], needed: list[int]
) -> DataFrame:
    """Return one row per template prefix token. ``sets`` holds token ranks and ``needed`` the minimum overlaps."""
    columns = {
        "template": pa.array(range(len(sets)), pa.int32()),
        "wanted": pa.array(map(np.sort, sets), pa.list_(pa.int32())),
        "needed": pa.array(needed, pa.int32()),
    }
    prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
    return spark.createDataFrame(pa.table(columns)).withColumn("token", explode(prefix))


def _containment_join(
    blocks: DataFrame, catalogue: _Catalogue, needed: list[int]
) -> DataFrame:
    """Return ``(doc_id, block, template, containment)`` for every matching block-template pair."""
    ranks = _rank_tokens_by_frequency(blocks, len(catalogue.pairs))
    prefixes = _template_prefixes(
        blocks.sparkSession, [ranks[token_set] for token_set in catalogue.sets], needed
    )

    rank_lookup = from_json(lit(json.dumps(ranks.tolist())), "array<int>")
    sorted_ranks = evaluate_once(
        tokens=sort_array(transform("tokens", lambda token: get(rank_lookup, token)))
    )
    ranked_blocks = blocks.where(size("tokens") >= min(needed)).select(
        "doc_id", "block", sorted_ranks
    )
    prefix = F.slice("tokens", 1, size("tokens") - min(needed) + 1)
    prefix_matches = ranked_blocks.select(
        "*", posexplode(prefix).alias("place", "token")
    ).join(broadcast(prefixes), "token")
    candidates = prefix_matches.where(size("tokens") - col("place") >= col("needed"))
    with_overlap = candidates.select(
        "*", evaluate_once(common=array_intersect("tokens", "wanted"))
    )
    # The join emits a pair once per shared prefix token, so deduplicate by keeping the row for the first one.
    return with_overlap.where(
        "token = common[0] AND size(common) >= needed"
    ).selectExpr(
        "doc_id", "block", "template", "size(common) / size(wanted) AS containment"
    )


def _find_match_regions(
    hits: dict[int, int], template_sequence: list[int]
) -> Iterator[dict[int, int]]:
    """Yield subsets of ``hits`` (position to token) that align with the template to within half its length."""
    token_offsets = defaultdict(list)
    for offset, token in enumerate(template_sequence):
        token_offsets[token].append(offset)
    # Each hit implies a start position for the notice, assuming no insertions or deletions before the hit.
    starts = sorted(
        (pos - offset, pos)
        for pos, token in hits.items()
        for offset in token_offsets[token]
    )
    for start in {start for start, _ in starts}:
        low, high = bisect_left(starts, (start,)), bisect_left(
            starts, (start + len(template_sequence) // 2 + 1,)
        )
        yield {pos: hits[pos] for _, pos in starts[low:high]}


def _score_matches(
    templates: Sequence[LicenseTemplate],
    catalogue: _Catalogue,
    needed: list[int],
    text: dict,
) -> list[tuple]:
    """Build the ``matches`` for one text. Regions claim word positions in descending score order; ties share them.

    A region is accepted if it has enough tokens at positions not yet claimed within its license family. A match with
    scattered tokens ranks below all regions and is accepted only if none of its positions is claimed. The stated
    label includes the template's version only if an accepted region contains it.
    """
    candidates = []
    for match_idx, match in enumerate(text["found"]):
        template_idx = match["template"]
        containment = match["containment"]
        template_tokens, family = (
            set(catalogue.wordings[template_idx]),
            templates[template_idx].family,
        )
        block_slice = slice(
            *(
                bisect_left(text["places"], (match["block"] + step) * catalogue.stride)
                for step in (0, 2)
            )
        )
        block_tokens = zip(
            text["places"][block_slice], text["sequence"][block_slice], strict=True
        )
        hits = {pos: token for pos, token in block_tokens if token in template_tokens}
        candidates.append(
            ((0, 0, containment, len(template_tokens)), match_idx, family, hits, None)
        )
        for region in _find_match_regions(hits, catalogue.wordings[template_idx]):
            if (overlap := len(set(region.values()))) >= needed[template_idx]:
                candidates.append(
                    (
                        (overlap / len(template_tokens), overlap, containment),
                        match_idx,
                        family,
                        region,
                        needed[template_idx],
                    )
                )

    claimed = defaultdict(dict)
    accepted = defaultdict(set)
    for score, match_idx, family, region, min_overlap in sorted(
        candidates, key=lambda candidate: candidate[0], reverse=True
    ):
        available = {
            pos: token
            for pos, token in region.items()
            if claimed[family].get(pos, score) == score
        }
        if available == region or (
            min_overlap and len(set(available.values())) >= min_overlap
        ):
            claimed[family].update(dict.fromkeys(available, score))
            accepted[match_idx].update(region.values() if min_overlap else ())

    def build_match_row(match_idx: int, match: dict) -> tuple:
        template = templates[match["template"]]
        sequence = catalogue.wordings[match["template"]]
        version_tokens = {sequence[pos] for pos in _version_token_positions(template)}
        is_best = match_idx in accepted
        stated_label = (
            (template.label if version_tokens <= accepted[match_idx] else template.name)
            if is_best
            else None
        )
        return (
            match["block"] * catalogue.stride,
            template.label,
            match["containment"],
            is_best,
            stated_label,
        )

    return sorted(itertools.starmap(build_match_row, enumerate(text["found"])))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = 80,
) -> DataFrame:
    """Scan ``docs`` (``doc_id, text``) for licenses and return ``(doc_id, n_words, phrases, matches, labels, score)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Positions are zero-based.
    Blocks are twice as long as the longest template and overlap by half, so every notice fits entirely in one block.

    - ``phrases``: the ``word`` position and ``label`` of every exact phrase occurrence.
    - ``matches``: every block (identified by ``first_word``) containing at least ``percent`` of a template's tokens,
      with the ``label``, the ``containment``, and whether it ``is_best`` among overlapping matches in its family.
      A best match has a ``stated_label``, which omits the version if the text has a different version or none.
    - ``labels``: the distinct phrase labels and stated labels, sorted.
    - ``score``: 1 if a phrase matched, else the highest containment, else 0 (including for null or empty text).

    Rows with a null ID are dropped, duplicate IDs are processed once, and other columns are ignored. Empty input
    produces empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"the percentage must be from 1 to 100, not {percent}")
    catalogue = _Catalogue.of(templates, phrases)
    scanned = snapshot(
        select_document_texts(docs).mapInArrow(partial(_scan, catalogue), _SCANNED)
    ).rows
    min_overlaps = [-(-percent * len(token_set) // 100) for token_set in catalogue.sets]
    block_matches = _containment_join(
        scanned.select("doc_id", inline("blocks")), catalogue, min_overlaps
    )

    @arrow_udf(from_arrow_type(_MATCHES))
    def score_matches_udf(texts: pa.Array) -> pa.Array:
        scored = [
            _score_matches(templates, catalogue, min_overlaps, text) if text else []
            for text in texts.to_pylist()
        ]
        return pa.array(scored, _MATCHES)

    doc_matches = block_matches.groupBy("doc_id").agg(
        collect_list(struct("block", "template", "containment")).alias("found")
    )
    matches = score_matches_udf(
        when(col("found").isNotNull(), struct("found", "places", "sequence"))
    )
    with_matches = scanned.join(doc_matches, "doc_id", "left").select(
        "doc_id", "n_words", "phrases", matches.alias("matches")
    )
    labels = concat("phrases.label", array_compact("matches.stated_label"))
    score = greatest(signum(size("phrases")), array_max("matches.containment"))
    return with_matches.withColumns(
        {"labels": sort_array(array_distinct(labels)), "score": score}
    )
