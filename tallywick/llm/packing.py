"""Cost-balanced packing of tokenized documents into training sequences.

With attention masked at document boundaries, a piece of ``n`` tokens costs about ``linear * n + quadratic * n**2``.
Sequences with equal token counts can therefore differ widely in compute time, and the slowest one stalls the training
step. To balance the load, pieces are assigned longest first, each to the lowest-cost sequence with enough free space.
"""

import heapq
import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tallywick.llm.arrays import (
    groups,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    concat_ranges,
    struct_array,
    slice_text_batches,
    unpack_binary,
)
from tallywick.llm.corpus import repartition_by_group, select_document_texts
from tallywick.llm.tokens import Encoder, Vocabulary, worker_encoder

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, cost double, ids binary, "
    "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)
_OUTPUT_TOKENS = 2**19

# A slice of a document chunk: (chunk index, start offset within the chunk, token count).
Piece = tuple[int, int, int]


@dataclass(frozen=True)
class Packer:
    """Packing settings: sequence length, cost model, and the fraction of padding allowed before chunks are split.

    The default costs model a transformer of width 1024: 24 * width**2 operations per token in the dense layers and
    4 * width per token pair in attention.
    """

    capacity: int = 1024
    linear: float = 1.0
    quadratic: float = 1 / (6 * 1024)
    max_padding: float = 0.005
    pad_id: int = 0

    def __post_init__(self) -> None:
        if self.capacity < 1 or min(self.linear, self.quadratic, self.max_padding) < 0:
            raise ValueError(
                f"the capacity must be positive and no other setting negative: {self}"
            )

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        return self.linear * length + self.quadratic * length**2

    def assign(self, lengths: Sequence[int]) -> list[list[Piece]]:
        """Assign chunks of 1 to ``capacity`` tokens to sequences, breaking ties by lowest chunk and sequence index.

        Starts with the minimum number of sequences that can hold all tokens. A chunk that fits in none of them opens
        a new sequence while ``max_padding`` allows. After that, it is split to fill the sequence with the most free
        space, and the remainder is requeued.
        """
        min_sequences = math.ceil(sum(lengths) / self.capacity)
        max_sequences = math.floor(
            sum(lengths) * (1 + self.max_padding) / self.capacity
        )
        sequences: list[list[Piece]] = [[] for _ in range(min_sequences)]
        queue = sorted(
            (-length, chunk_idx, 0) for chunk_idx, length in enumerate(lengths)
        )
        # Chunk lengths never increase, so a sequence moves from ``space_heap`` to ``cost_heap`` as soon as one fits.
        space_heap = [
            (-self.capacity, seq_idx, 0.0) for seq_idx in range(min_sequences)
        ]
        cost_heap = []
        while queue:
            neg_length, chunk_idx, start = heapq.heappop(queue)
            while space_heap and space_heap[0][0] <= neg_length:
                neg_space, seq_idx, cost = heapq.heappop(space_heap)
                heapq.heappush(cost_heap, (cost, seq_idx, neg_space))
            if cost_heap:
                cost, seq_idx, neg_space = heapq.heappop(cost_heap)
            elif len(sequences) < max_sequences:
                cost, seq_idx, neg_space = 0.0, len(sequences), -self.capacity
                sequences.append([])
            else:
                neg_space, seq_idx, cost = heapq.heappop(space_heap)
                heapq.heappush(
                    queue, (neg_length - neg_space, chunk_idx, start - neg_space)
                )
            piece_length = min(-neg_length, -neg_space)
            sequences[seq_idx].append((chunk_idx, start, piece_length))
            heapq.heappush(
                space_heap,
                (neg_space + piece_length, seq_idx, cost + self.cost(piece_length)),
            )
        return sequences


def _tokenize_and_chunk(
    encoder: Callable[[], Encoder], capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize each document and split it into chunks of ``capacity`` tokens, plus any remainder."""
    for batch in slice_text_batches(batches):
        ids, offsets = encoder().encode(batch["text"])
        doc_tokens = np.diff(offsets)
        n_chunks = -(-doc_tokens // capacity)
        doc_idx = offsets_to_parent_indices(lengths_to_offsets(n_chunks))
        start = capacity * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": start,
                "length": np.minimum(doc_tokens[doc_idx] - start, capacity),
                "doc_tokens": doc_tokens[doc_idx],
                "ids": pack_binary(ids, np.append(offsets[doc_idx] + start, len(ids))),
            }
        )


def _plan_sequences(
    packer: Packer, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, list[list[Piece]]]]:
    """Yield one pool's chunks with their sequence assignments. Full chunks stream through; the rest are buffered."""
    remainders = []
    for batch in batches:
        is_full = batch["length"].to_numpy() == packer.capacity
        remainders.append(batch.filter(~is_full))
        yield batch, [
            [(chunk_idx, 0, packer.capacity)]
            for chunk_idx in np.flatnonzero(is_full).tolist()
        ]
    chunks = pa.concat_batches(remainders)
    yield chunks, packer.assign(chunks["length"].to_pylist())


def _assemble_sequences(
    packer: Packer, chunks: pa.RecordBatch, sequences: Sequence[list[Piece]]
) -> dict[str, pa.Array]:
    """Build the output columns by copying each piece's token ids into its sequence."""
    chunk_idx, piece_start, length = np.array(list(itertools.chain(*sequences))).T
    seq_offsets = lengths_to_offsets(np.array([len(pieces) for pieces in sequences]))
    token_offsets = lengths_to_offsets(length)
    seq_idx = offsets_to_parent_indices(seq_offsets)
    n_tokens = np.diff(token_offsets[seq_offsets])
    offset = token_offsets[:-1] - token_offsets[seq_offsets[seq_idx]]
    padded_offsets = lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, packer.capacity)
    )

    bytes_per_id = len(chunks["ids"][0].as_py()) // chunks["length"][0].as_py()
    (source_ids, chunk_offsets), ids = unpack_binary(
        chunks["ids"], f"<u{bytes_per_id}"
    ), np.full(padded_offsets[-1], packer.pad_id, "<u4")
    copy_ranges = np.column_stack(
        [
            padded_offsets[seq_idx] + offset,
            chunk_offsets[chunk_idx] + piece_start,
            length,
        ]
    )
    for dst, src, size in copy_ranges.tolist():
        ids[dst : dst + size] = source_ids[src : src + size]

    doc_id, start, doc_tokens = (
        chunks[name].to_numpy()[chunk_idx] for name in ("doc_id", "start", "doc_tokens")
    )
    pieces = struct_array(
        doc_id=doc_id,
        start=start + piece_start,
        length=length,
        doc_tokens=doc_tokens,
        offset=offset,
    )
    cost = np.add.reduceat(packer.cost(length.astype(float)), seq_offsets[:-1])
    return {
        "n_tokens": n_tokens,
        "cost": cost,
        "ids": pack_binary(ids, padded_offsets),
        "pieces": list_array(pieces, seq_offsets),
    }


def _pack_pools(
    packer: Packer, n_pools: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pool, pool_batches in groups(batches, "pool"):
        id_counter = itertools.count(pool, n_pools)
        for chunks, sequences in _plan_sequences(packer, pool_batches):
            for seq_batch in itertools.batched(
                sequences, max(_OUTPUT_TOKENS // packer.capacity, 1)
            ):
                sequence_ids = np.fromiter(id_counter, np.int64, len(seq_batch))
                yield pa.record_batch(
                    {
                        "sequence_id": sequence_ids,
                        **_assemble_sequences(packer, chunks, seq_batch),
                    }
                )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packer: Packer = Packer(),
    pool_documents: int = 8_192,
) -> DataFrame:
    """Pack ``docs`` (``doc_id, text``) into rows of ``SEQUENCE_SCHEMA``, with every token in exactly one piece.

    ``ids`` holds little-endian unsigned 32-bit integers, padded to the capacity unless ``n_tokens`` is a power of
    two. A piece begins at ``start`` in its document and at ``offset`` in its sequence. An empty or null text is
    encoded as just the end-of-document token.

    Chunks are hash-partitioned into pools to avoid skew from individual sources, duplicates or long documents.
    Each pool buffers the remainders of about ``pool_documents`` documents in memory. Its padding is at most
    ``max_padding`` of its tokens, or else less than one sequence. Sequence ids are interleaved across pools, so only
    the highest ids have gaps. The result is independent of the input partitioning.

    Rows with a null id are dropped, ids are deduplicated, other columns are ignored, and empty input returns no rows.
    """
    texts = select_document_texts(docs)
    n_pools = max(math.ceil(texts.count() / pool_documents), 1)
    chunk_fn = partial(
        _tokenize_and_chunk,
        worker_encoder(docs.sparkSession, vocabulary),
        packer.capacity,
    )
    chunks = texts.mapInArrow(
        chunk_fn,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )
    pooled_df = chunks.withColumn("pool", pmod(F.hash("doc_id", "start"), lit(n_pools)))
    sorted_df = repartition_by_group(pooled_df, n_pools, "pool", "doc_id", "start")
    return sorted_df.mapInArrow(partial(_pack_pools, packer, n_pools), SEQUENCE_SCHEMA)
