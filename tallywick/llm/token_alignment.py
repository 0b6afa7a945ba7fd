"""Align the tokens that two tokenizers produce for the same texts, for cross-tokenizer distillation.

Side A is a byte-level tokenizer, whose input is the text with a leading space. Side B is a SentencePiece model, which
adds that space itself. Token boundaries shared by both sides split a text into *groups*, and two tokens are *linked*
if their byte ranges overlap. An id pair's *count* is the number of documents in which it is linked.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    split,
    struct,
    substring_index,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallywick.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    slice_text_batches,
    unpack_binary,
)
from tallywick.llm.corpus import select_document_texts
from tallywick.llm.sentence_pieces import PieceEncoder, PieceModel
from tallywick.llm.spill_counts import (
    RUN,
    SPILL_OCCURRENCES,
    PairCounts,
    PairSpace,
    SpillBuffer,
)
from tallywick.llm.tokens import Encoder, Vocabulary, worker_singleton
from tallywick.sources.scratch import snapshot

_SIZES = ("n_a", "n_b", "n_groups", "n_links")
# Each row is either a document or a spilled run, so a single pass over the texts produces both.
_ALIGNED = pa.schema(
    {
        **dict.fromkeys(("doc_id", *_SIZES), pa.int64()),
        "groups": pa.string(),
        "run": RUN,
    }
)
# Separator after an id: within one side of a group, before the B side, before the next group, or at end of text.
_SEPARATORS = (",", "|", ";", "")

Tokens = tuple[np.ndarray, np.ndarray]


def _concat_table_entries(
    table: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Look up each list of ids in ``table`` and concatenate the entries into one value per list."""
    data, entry_offsets = unpack_binary(table.take(ids))
    return pack_binary(data, entry_offsets[offsets], table.type)


def _mask_token_lists(mask: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Empty the token lists for which ``mask`` is false."""
    lengths = np.diff(offsets)
    return (
        (ids, offsets)
        if mask.all()
        else (ids[np.repeat(mask, lengths)], lengths_to_offsets(lengths * mask))
    )


class _Aligner:
    """Aligns batches of texts using the encoders and id-to-bytes lookup tables of both tokenizers."""

    def __init__(self, a: Vocabulary, b: PieceModel):
        self._encode_a = Encoder(a).encode_open
        self._encode_b = PieceEncoder(b).encode
        self._bytes = a.token_bytes(), b.token_bytes()
        self._lengths = [pc.binary_length(table).to_numpy() for table in self._bytes]
        self._n_ids = max(map(len, self._bytes))
        id_strings = pa.array(np.arange(self._n_ids)).cast(pa.string())
        self._numerals = pa.concat_arrays(
            [pc.binary_join_element_wise(id_strings, "", sep) for sep in _SEPARATORS]
        )

    def align(
        self, texts: pa.Array
    ) -> tuple[dict[str, np.ndarray | pa.Array], np.ndarray, np.ndarray]:
        """Return the size and group columns for each text, and the A and B ids of all links in text order."""
        (a, a_offsets), (b, b_offsets) = self._tokens(texts)
        a_ends = np.cumsum(self._lengths[0][a], dtype=np.int32)
        b_ends = np.cumsum(self._lengths[1][b], dtype=np.int32)
        # There is exactly one link between consecutive token boundaries, whichever side they come from.
        end_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        end_flags[a_ends] = 1
        end_flags[b_ends] |= 2
        link_flags = end_flags[end_flags > 0]
        a_idx, b_idx = (
            np.cumulative_sum(
                link_flags & bit > 0, dtype=np.int32, include_initial=True
            )
            for bit in (1, 2)
        )
        link_offsets = np.searchsorted(a_idx, a_offsets.astype(np.int32))
        group_bounds = np.flatnonzero(np.append(True, link_flags == 3))
        size_offsets = (
            a_offsets,
            b_offsets,
            np.searchsorted(group_bounds, link_offsets),
            link_offsets,
        )
        columns = dict(zip(_SIZES, map(np.diff, size_offsets), strict=True))
        columns["groups"] = self._written(
            a, b, a_idx[group_bounds], b_idx[group_bounds], a_offsets + b_offsets
        )
        return columns, a[a_idx[:-1]], b[b_idx[:-1]]

    def _tokens(self, texts: pa.Array) -> list[Tokens]:
        """Encode with both tokenizers. A text that fails to round-trip on either side gets no tokens."""
        prefixed = pc.binary_join_element_wise(" ", texts, "")
        sides = self._encode_a(prefixed), self._encode_b(texts)
        decoded_sides = (
            _concat_table_entries(table, *side)
            for table, side in zip(self._bytes, sides, strict=True)
        )
        is_lossless = pc.and_(
            *(
                pc.equal(decoded, prefixed.cast(pa.binary()))
                for decoded in decoded_sides
            )
        )
        return [
            _mask_token_lists(is_lossless.to_numpy(zero_copy_only=False), *side)
            for side in sides
        ]

    def _written(
        self,
        a: np.ndarray,
        b: np.ndarray,
        a_bounds: np.ndarray,
        b_bounds: np.ndarray,
        offsets: np.ndarray,
    ) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``, given the group boundaries on each side."""
        a_positions = np.arange(len(a), dtype=np.int32) + np.repeat(
            b_bounds[:-1], np.diff(a_bounds)
        )
        b_positions = np.arange(len(b), dtype=np.int32) + np.repeat(
            a_bounds[1:], np.diff(b_bounds)
        )
        entries = np.empty(len(a) + len(b), np.int32)
        entries[a_positions], entries[b_positions] = a, b
        entries[a_bounds[1:] + b_bounds[:-1] - 1] += self._n_ids
        entries[a_bounds[1:] + b_bounds[1:] - 1] += 2 * self._n_ids
        entries[np.unique(offsets)[1:] - 1] += self._n_ids
        return _concat_table_entries(self._numerals, entries, offsets)


def _build_aligned_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    (n_rows,) = set(map(len, columns.values()))
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type)) for field in _ALIGNED
    ]
    return pa.record_batch(arrays, schema=_ALIGNED)


def _align_batches(
    aligner: Callable[[], _Aligner],
    space: PairSpace,
    spill_links: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def runs_to_batches(runs: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        return (_build_aligned_batch(run=pa.array([run], RUN)) for run in runs)

    buffer = SpillBuffer(space, spill_links)
    for batch in slice_text_batches(batches):
        columns, *links = aligner().align(batch["text"])
        yield _build_aligned_batch(doc_id=batch["doc_id"], **columns)
        yield from runs_to_batches(
            buffer.add(batch["doc_id"].to_numpy(), columns["n_links"], *links)
        )
    yield from runs_to_batches(buffer.spill())


def parse_groups(groups: Column | str = "groups") -> Column:
    """Parse a text's serialized groups into ``array<struct<a: array<int>, b: array<int>>>``."""

    def parse_group(group: Column) -> Column:
        a, b = (
            split(substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return struct(a.alias("a"), b.alias("b"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


@dataclass(frozen=True)
class TokenAlignment:
    """The token alignment of a corpus, materialized in scratch storage."""

    aligned: DataFrame
    counts: PairCounts

    def pairs(self) -> DataFrame:
        """Return the A-to-B vocabulary mapping: ``(a_id, b_id, documents, is_best)`` for every linked pair."""
        return self.counts.totals()

    def documents(self) -> DataFrame:
        """Return ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum)`` and the ``keep`` columns per document.

        ``n_best`` is the number of links with the highest count for their A id, including ties. ``count_sum`` is the
        sum of the counts of all links.
        """
        sum_cols = ["n_best", "count_sum"]
        joined_df = self.aligned.join(
            self.counts.by_document().hint("merge"), "doc_id", "left"
        ).fillna(0, sum_cols)
        return joined_df.select(
            "doc_id", *_SIZES, *sum_cols, *self.aligned.drop("doc_id", *_SIZES).columns
        )


def align_tokenizers(
    docs: DataFrame,
    a: Vocabulary,
    b: PieceModel,
    keep: Sequence[Column | str] = ("groups",),
    radix_bits: int = 4,
    spill_links: int = SPILL_OCCURRENCES,
) -> TokenAlignment:
    """Align each full text in ``docs`` (``doc_id, text``) and count the linked pairs across the corpus.

    ``groups`` serializes a text's ids as ``a1,a2|b1;a3|b2,b3``; see :func:`parse_groups`. It is several times larger
    than the text, so ``keep`` selects what to store: the column itself, columns derived from it, or nothing.

    Special token strings are treated as ordinary text. A text that is null or empty, or that does not round-trip byte
    for byte on either side, has no tokens: all its metrics are 0 and ``groups`` is the empty string.

    Rows with a null id are dropped, ids are deduplicated, and other columns are not read. Empty input gives empty
    output.
    """
    space = PairSpace(len(a.token_bytes()), len(b.token_bytes()), radix_bits)
    aligner = worker_singleton(docs.sparkSession, partial(_Aligner, a, b))
    combined_df = select_document_texts(docs).mapInArrow(
        partial(_align_batches, aligner, space, spill_links),
        from_arrow_schema(_ALIGNED),
    )
    snapshot_df = snapshot(combined_df.select("doc_id", *_SIZES, *keep, "run")).rows
    runs_df = snapshot_df.select("run.*").where("partition IS NOT NULL")
    return TokenAlignment(
        snapshot_df.where("doc_id IS NOT NULL").drop("run"),
        PairCounts.of(space, runs_df),
    )
