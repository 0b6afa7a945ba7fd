"""Line deduplication by pairwise alignment.

Documents that share a rare line are aligned with patience diff, and their common blocks of lines are deleted from
the document with the greater ``doc_id``. Boilerplate lines that appear in many documents generate no candidate pairs.
Heavily duplicated content has no rare lines, so documents are also paired on any shared *passage*, regardless of
its frequency. A passage is the shortest run of lines, starting or ending at a given line, that is long enough to be
deleted. A text too short to contain a passage is paired with the first text that has identical lines.

A document is paired only with the first document containing one of its lines or passages, so the number of pairs is
linear in the number of lines rather than quadratic in the size of a duplicate cluster. Candidate generation and
alignment shuffle only hashes.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_union,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallywick.functions.columns import evaluate_once
from tallywick.llm.arrays import (
    NOT_SPACE,
    Words,
    hash_runs,
    hash_spans,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    slice_text_batches,
)
from tallywick.llm.corpus import (
    join_by_id,
    deduplicate_by_key,
    temp_column_name,
    select_document_texts,
    sanitize_text,
    exclude_documents,
)
from tallywick.operators.joins import lookup
from tallywick.sources.scratch import snapshot

# Per non-blank line: its hash, line number, weight, and the hashes of the passages that start and end at it.
_LINE_SIGNATURE_SCHEMA = (
    "doc_id bigint, hashes array<bigint>, numbers array<int>, weights array<int>, "
    "passages array<bigint>, endings array<bigint>"
)
_BLOCK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "first_line": pa.int32(),
        "last_line": pa.int32(),
    }
)


@dataclass(frozen=True)
class LineDedupRules:
    """Thresholds that determine which lines count as duplicates.

    A line is rare if it appears in at most ``rare_documents`` documents. A common block is deleted if it has at least
    ``block_words`` words, since shorter blocks may match by chance. A passage has at least ``passage_words`` words,
    which defaults to ``block_words`` so that no block is missed.

    A shorter block is also deleted when a chance match is unlikely:

    - one of its lines reaches ``line_words`` or ``line_characters``;
    - it makes up the whole of both texts; or
    - it is aligned, contains a line that occurs exactly once in each text, and the long common blocks cover at least
      half the lines of either text.

    A single boilerplate line is not enough to link two documents.
    """

    rare_documents: int = 10
    passage_words: int | None = None
    block_words: int = 10
    line_words: int = 5
    line_characters: int = 30

    def __post_init__(self) -> None:
        if self.passage_words is None:
            object.__setattr__(self, "passage_words", self.block_words)
        if not 1 <= self.block_words <= self.passage_words:
            raise ValueError(f"a block needs from 1 to passage_words words: {self}")


def _line_weights(
    words: Words, line_offsets: np.ndarray, rules: LineDedupRules
) -> np.ndarray:
    """Return each line's word count, or ``passage_words`` if the line is long enough to be deleted on its own."""
    starts = words.starts[line_offsets[:-1]]
    ends = words.ends[line_offsets[1:] - 1]
    word_counts = np.diff(line_offsets)
    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    char_counts = (
        ends
        - starts
        - (
            np.searchsorted(continuation_bytes, ends)
            - np.searchsorted(continuation_bytes, starts)
        )
    )
    return np.where(
        (word_counts >= rules.line_words) | (char_counts >= rules.line_characters),
        rules.passage_words,
        word_counts,
    )


def _compute_line_signatures(
    rules: LineDedupRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = Words.split(batch["text"], NOT_SPACE)
        newlines = np.flatnonzero(words.data == ord("\n"))
        word_doc_idx = offsets_to_parent_indices(words.offsets)
        newlines_before = np.searchsorted(newlines, words.starts)
        line_offsets = run_offsets(word_doc_idx, newlines_before)
        first_word, doc_offsets = line_offsets[:-1], np.searchsorted(
            line_offsets, words.offsets
        )
        doc_idx = word_doc_idx[first_word]

        hashes = hash_spans(
            words.data, words.starts[first_word], words.ends[line_offsets[1:] - 1]
        )
        line_numbers = (
            newlines_before[first_word]
            - np.searchsorted(newlines, words.text_starts)[doc_idx]
        )
        weights = _line_weights(words, line_offsets, rules)
        positions = np.arange(len(hashes))
        text_ends = doc_offsets[doc_idx + 1]
        cum_weights = lengths_to_offsets(weights)
        ends = np.searchsorted(cum_weights, cum_weights[:-1] + rules.passage_words)
        run_hashes = hash_runs(hashes, positions, np.minimum(ends, text_ends))
        starts = (
            np.searchsorted(cum_weights, cum_weights[1:] - rules.passage_words, "right")
            - 1
        )
        endings = hash_runs(hashes, np.maximum(starts, 0), positions + 1)
        # A single-line passage reuses the line hash, so it is indexed only once.
        is_passage = weights >= rules.passage_words
        passages = np.where(is_passage, hashes, run_hashes)
        columns = {
            "hashes": hashes.view(np.int64),
            "numbers": line_numbers.astype(np.int32),
            "weights": weights.astype(np.int32),
            # Keep the run from the first line even if it is shorter than a passage: it represents the whole text.
            "passages": pa.array(
                passages.view(np.int64),
                mask=(ends > text_ends) & (positions > doc_offsets[doc_idx]),
            ),
            "endings": pa.array(
                endings.view(np.int64),
                mask=is_passage | (starts < doc_offsets[doc_idx]),
            ),
        }
        list_columns = {
            name: list_array(values, doc_offsets) for name, values in columns.items()
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **list_columns})


def _find_candidate_pairs(signatures: DataFrame, rules: LineDedupRules) -> DataFrame:
    """Return ``(doc_id, source_id)`` pairs, where the source is the first document with a shared rare line or passage."""
    passages = array_compact(array_union("passages", "endings"))
    hashes_by_kind = {True: passages, False: array_except("hashes", "passages")}
    structs = (
        struct(lit(kind).alias("is_passage"), hashes.alias("anchors"))
        for kind, hashes in hashes_by_kind.items()
    )
    anchor_lists = signatures.select("doc_id", inline(array(*structs)))
    anchors = anchor_lists.select(
        "doc_id", "is_passage", explode("anchors").alias("anchor")
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("source_id"),
        count("*").alias("holders"),
        bool_or("is_passage").alias("is_passage"),
    )
    eligible_anchors = anchor_stats.filter(
        f"holders > 1 AND (is_passage OR holders <= {rules.rare_documents})"
    ).drop("is_passage")
    pairs = lookup(
        anchors.drop("is_passage"), eligible_anchors, ["anchor"], frequency="holders"
    )
    return pairs.filter("doc_id > source_id").select("doc_id", "source_id").distinct()


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _unique_line_positions(
    lines: Sequence[int], start: int, end: int
) -> dict[int, int]:
    counts = Counter(lines[start:end])
    return {lines[pos]: pos for pos in range(start, end) if counts[lines[pos]] == 1}


def patience_matches(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the sorted index pairs of equal lines aligned by patience diff.

    The common prefix and suffix are matched first. Between them, the longest increasing subsequence of lines that
    occur once on each side is matched, and the remaining gaps are aligned in the same way.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        left_unique, right_unique = _unique_line_positions(
            left, i, i_end
        ), _unique_line_positions(right, j, j_end)
        if chain := _longest_increasing_subsequence(
            [
                (pos, right_unique[line])
                for line, pos in left_unique.items()
                if line in right_unique
            ]
        ):
            matches += chain
            gap_bounds = zip(
                [(i - 1, j - 1), *chain], [*chain, (i_end, j_end)], strict=True
            )
            gaps += [
                (low[0] + 1, high[0], low[1] + 1, high[1]) for low, high in gap_bounds
            ]
    return sorted(matches)


def _first_matches(
    left: Sequence[int | None], right: Sequence[int | None]
) -> list[tuple[int, int]]:
    """Pair each index in ``left`` with the first index of the same hash in ``right``, if there is one."""
    first_index = {
        key: j for j, key in reversed(list(enumerate(right))) if key is not None
    }
    return [(i, first_index[key]) for i, key in enumerate(left) if key in first_index]


def _find_common_blocks(
    target: dict, source: dict, rules: LineDedupRules
) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` range in ``target`` of each block that the two line signatures share.

    Alignment preserves line order, so it misses moved or repeated blocks. Unmatched lines therefore fall back to the
    first occurrence in ``source`` of the passages that they start and end, and then of the line itself.
    """
    target_lines = target["hashes"]
    source_lines = source["hashes"]
    if target_lines == source_lines:
        yield 0, len(target_lines)
        return
    aligned = patience_matches(target_lines, source_lines)
    fallback_matches = (
        _first_matches(target[field], source[field])
        for field in ("passages", "endings", "hashes")
    )
    covered = [False] * len(target_lines)
    short_blocks = []
    for matches in (aligned, *fallback_matches):
        end_by_shift = {}
        for i, j in matches:
            shift = j - i
            if end_by_shift.get(shift, 0) > i or all(
                covered[i : i + rules.passage_words]
            ):
                continue
            start, end = i, i + 1
            while (
                min(start, start + shift) > 0
                and target_lines[start - 1] == source_lines[start + shift - 1]
            ):
                start -= 1
            while (
                end < min(len(target_lines), len(source_lines) - shift)
                and target_lines[end] == source_lines[end + shift]
            ):
                end += 1
            end_by_shift[shift] = end
            if sum(target["weights"][start:end]) < rules.block_words:
                if matches is aligned:
                    short_blocks.append((start, end))
            elif not all(covered[start:end]):
                covered[start:end] = [True] * (end - start)
                yield start, end
    if short_blocks and 2 * sum(covered) >= min(len(target_lines), len(source_lines)):
        unique = (
            _unique_line_positions(target_lines, 0, len(target_lines)).keys()
            & _unique_line_positions(source_lines, 0, len(source_lines)).keys()
        )
        for start, end in short_blocks:
            if not all(covered[start:end]) and not unique.isdisjoint(
                target_lines[start:end]
            ):
                yield start, end


def _align_document_pairs(
    rules: LineDedupRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = []
        for target_struct, source_struct in zip(
            batch["ours"], batch["theirs"], strict=True
        ):
            target = target_struct.as_py()
            source = source_struct.as_py()
            pair = {"doc_id": target["doc_id"], "source_id": source["doc_id"]}
            line_numbers = target["numbers"]
            for start, end in _find_common_blocks(target, source, rules):
                blocks.append(
                    {
                        **pair,
                        "first_line": line_numbers[start],
                        "last_line": line_numbers[end - 1],
                    }
                )
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def find_copied_blocks(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Return ``(doc_id, source_id, first_line, last_line)`` for each block a document shares with an earlier one.

    Lines are split on line feeds, numbered from 0 and compared without leading or trailing whitespace. Blank lines
    are skipped. Every run of whole lines that has at least ``passage_words`` words and appears in an earlier document
    is covered.

    Rows with a null ID are dropped, duplicate IDs are processed once, and other columns are ignored. Empty input
    produces empty output.
    """
    signatures = snapshot(
        select_document_texts(docs).mapInArrow(
            partial(_compute_line_signatures, rules), _LINE_SIGNATURE_SCHEMA
        )
    )
    pairs = snapshot(_find_candidate_pairs(signatures.rows, rules)).rows
    source_signature = struct("doc_id", "hashes", "passages", "endings").alias("theirs")
    with_sources = lookup(
        pairs,
        signatures.select(col("doc_id").alias("source_id"), source_signature),
        ["source_id"],
    )
    signature_pairs = with_sources.join(
        signatures.rows.select("doc_id", struct("*").alias("ours")), "doc_id"
    )
    output_schema = "doc_id bigint, source_id bigint, first_line int, last_line int"
    return signature_pairs.select("ours", "theirs").mapInArrow(
        partial(_align_document_pairs, rules), output_schema
    )


def dedup_lines(
    docs: DataFrame,
    rules: LineDedupRules = LineDedupRules(),
    report_col: str = "removed",
) -> DataFrame:
    """Delete the blocks found by :func:`find_copied_blocks` from ``text``, leaving other columns unchanged.

    Adds or replaces ``report_col``, a struct of the deleted ``lines`` and the ``source_ids`` that contain them. If
    nothing was deleted (including for null or empty text), the struct is null and the text is unchanged.
    """
    copied_lines = find_copied_blocks(docs, rules).withColumn(
        "line", explode(sequence("first_line", "last_line"))
    )
    aggregations = {
        "lines": collect_set("line"),
        "source_ids": collect_set("source_id"),
    }
    removed_col = temp_column_name()
    lines_col = temp_column_name()
    reports = copied_lines.groupBy("doc_id").agg(
        struct(
            *(sort_array(values).alias(name) for name, values in aggregations.items())
        ).alias(removed_col)
    )
    is_changed = col(removed_col).isNotNull()
    split_lines = evaluate_once(
        **{lines_col: when(is_changed, split(sanitize_text(), "\n"))}
    )
    with_reports = join_by_id(deduplicate_by_key(docs), reports, "left").select(
        "*", split_lines
    )
    retained_indices = array_except(
        sequence(lit(0), size(lines_col) - 1), col(removed_col)["lines"]
    )
    deduped_text = array_join(
        transform(retained_indices, lambda i: get(lines_col, i)), "\n"
    )
    deduped = with_reports.withColumns(
        {
            "text": when(is_changed, deduped_text).otherwise(col("text")),
            report_col: col(removed_col),
        }
    )
    return deduped.drop(lines_col, removed_col)


def drop_copied_lines(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Apply :func:`dedup_lines`, keeping the input schema and dropping documents that deduplication left blank."""
    report_col = temp_column_name()
    deduped = dedup_lines(docs, rules, report_col)
    return deduped.filter(col(report_col).isNull() | col("text").rlike(r"\S")).to(
        docs.schema
    )


def recover_original_texts(docs: DataFrame, corpus: DataFrame) -> DataFrame | None:
    """Return the original ``(doc_id, text)`` of ``docs`` from ``corpus``, or None if no document has lost a line.

    A ``corpus`` row matches only if it has the document's ID and all of its lines, so an unrelated table returns None.
    """
    originals = select_document_texts(corpus)
    line_hashes = transform(split("text", "\n"), lambda line: F.hash(line))
    original_hashes = originals.select("doc_id", line_hashes.alias("had"))
    current_hashes = select_document_texts(docs).select(
        "doc_id", line_hashes.alias("has")
    )
    changed = original_hashes.join(
        current_hashes.hint("merge"), "doc_id", "left"
    ).filter("NOT has <=> had")
    flagged = changed.selectExpr(
        "doc_id", "array_size(array_except(has, had)) <=> 0 AS is_shortened"
    )
    materialized = snapshot(flagged, n_shortened=count_if("is_shortened"))
    return (
        exclude_documents(originals, materialized.rows.filter("NOT is_shortened"))
        if materialized.measures["n_shortened"]
        else None
    )
