"""Word shingle sets and the document frequencies that a similarity join uses to order them.

Each shingle is represented by a 64-bit hash. Shingles are shuffled in packed blocks to the task that counts them. Only
those found in more than one document are shuffled back, so the rest of the join skips the bulk of the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, when

from tallywick.llm.arrays import (
    NOT_SPACE,
    Words,
    groups,
    hash_runs,
    list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    concat_ranges,
    run_offsets,
    slice_text_batches,
    unpack_binary,
)
from tallywick.llm.corpus import (
    repartition_by_group,
    collect_most_frequent,
    exclude_documents,
)
from tallywick.operators.joins import lookup, coalesce_for_work
from tallywick.sources.scratch import snapshot

# Target number of shingles counted per task.
BUCKET_SHINGLES = 2_000_000
# Target average block size. A task buffers up to BUCKET_SHINGLES shingles to reach it.
BLOCK_SHINGLES = 64
# Hot shingles are detected by sampling one in this many occurrences. To avoid skew, they use the estimated count
# instead of being shuffled to a single task. Any count gives a valid ordering, so this cannot change the result.
PROBE_EVERY = 64
MIN_PROBES = 8
MAX_HOT_SHINGLES = 2**20


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles as a flat array with offsets.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words produces one
    shingle, and a text with no words produces none.
    """
    words = Words.split(pc.ascii_lower(texts), NOT_SPACE)
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    offsets = lengths_to_offsets(n_shingles)
    hashes = hash_runs(
        words.hashes(),
        starts,
        starts + np.repeat(np.minimum(words.counts, width), n_shingles),
    )
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    unique_indices = run_offsets(hashes, offsets_to_parent_indices(offsets))[:-1]
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def _summarize_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's shingle count, a 128-bit digest of its shingle set, and a sample of its shingles."""
    for batch in slice_text_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        sums = np.cumulative_sum(
            np.column_stack([shingles, mix64(shingles)]), axis=0, include_initial=True
        )
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets)).view(
            np.uint64
        )
        sampled = np.flatnonzero(mix64(shingles + doc_ids) % PROBE_EVERY == 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": pack_binary(
                    np.diff(sums[offsets], axis=0).ravel(), 2 * np.arange(len(offsets))
                ),
                "probes": list_array(
                    shingles[sampled].view(np.int64), np.searchsorted(sampled, offsets)
                ),
            }
        )


def _pack_blocks(
    key: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition the columns by ``key`` into one row per non-empty ``bucket``, with values packed as binary."""
    bucket = (mix64(key.view(np.uint64)) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    offsets = run_offsets(bucket[order])
    packed = {
        name: pack_binary(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket[order[offsets[:-1]]].astype(np.int32), **packed}
    )


def _unpack_blocks(blocks: pa.Table) -> list[np.ndarray]:
    """Unpack the int64 columns packed by :func:`_pack_blocks`."""
    return [
        unpack_binary(column.combine_chunks(), np.int64)[0]
        for column in blocks.columns[1:]
    ]


def _iter_postings(
    width: int, min_chunk_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Yield ``[doc_ids, shingles]`` in chunks of at least ``min_chunk_size`` postings. The last may be smaller."""
    buffer, n_buffered = [], 0
    for batch in slice_text_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        buffer.append(
            (np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets)), shingles)
        )
        n_buffered += len(shingles)
        if n_buffered >= min_chunk_size:
            yield [np.concatenate(column) for column in zip(*buffer, strict=True)]
            buffer, n_buffered = [], 0
    if n_buffered:
        yield [np.concatenate(column) for column in zip(*buffer, strict=True)]


def _bucket_postings(
    width: int, hot: pa.Table, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (document, shingle) blocks bucketed by shingle. Hot shingles are bucketed by document to avoid skew."""
    hot_shingles = pd.Index(hot["shingle"].to_numpy().view(np.uint64))
    for doc_ids, shingles in _iter_postings(
        width, min(BLOCK_SHINGLES * n_buckets, BUCKET_SHINGLES), batches
    ):
        key = np.where(
            hot_shingles.get_indexer(shingles) < 0, shingles, doc_ids.view(np.uint64)
        )
        yield _pack_blocks(key, n_buckets, doc_ids=doc_ids, shingles=shingles)


def _filter_shared_shingles(
    hot: pa.Table, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (document, shingle, count) blocks, bucketed by document, for shingles found in multiple documents."""
    hot_shingles = pd.Index(hot["shingle"].to_numpy())
    hot_counts = np.append(PROBE_EVERY * hot["count"].to_numpy(), 0)
    for _, bucket_batches in groups(batches, "bucket"):
        doc_ids, shingles = _unpack_blocks(pa.Table.from_batches(bucket_batches))
        ordered = np.sort(shingles)
        duplicates, n_repeats = np.unique(
            ordered[1:][ordered[1:] == ordered[:-1]], return_counts=True
        )
        estimates = hot_counts[hot_shingles.get_indexer(shingles)]
        counts = np.where(
            estimates,
            estimates,
            np.append(n_repeats + 1, 1)[pd.Index(duplicates).get_indexer(shingles)],
        )
        doc_ids, shingles, counts = (
            values[counts > 1] for values in (doc_ids, shingles, counts)
        )
        yield _pack_blocks(
            doc_ids, n_buckets, doc_ids=doc_ids, shingles=shingles, counts=counts
        )


def _bucket_set_sizes(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, sizes = (column.to_numpy() for column in batch.columns)
        yield _pack_blocks(doc_ids, n_buckets, doc_ids=doc_ids, sizes=sizes)


def _assemble_shared_sets(
    min_percent: int, size_blocks: pa.Table, shared_blocks: pa.Table
) -> pa.Table:
    """Return one row for each document in a bucket that shares at least ``min_percent`` of its shingles."""
    (all_doc_ids, sizes), (doc_ids, shingles, counts) = _unpack_blocks(
        size_blocks
    ), _unpack_blocks(shared_blocks)
    doc_indices = pd.Index(all_doc_ids).get_indexer(doc_ids)
    n_shared = np.bincount(doc_indices, minlength=len(all_doc_ids))
    is_candidate = 100 * n_shared >= min_percent * np.maximum(sizes, 1)
    indices = np.flatnonzero(is_candidate[doc_indices])
    indices = indices[np.argsort(doc_indices[indices], kind="stable")]
    offsets = lengths_to_offsets(n_shared[is_candidate])
    list_columns = {
        "shingles": list_array(shingles[indices], offsets),
        "counts": list_array(counts[indices], offsets),
    }
    return pa.table(
        {
            "doc_id": all_doc_ids[is_candidate],
            "n_shingles": sizes[is_candidate],
            **list_columns,
        }
    )


@dataclass(frozen=True)
class ShingledCorpus:
    """The deduplicated shingle sets of a corpus.

    ``members`` has ``(doc_id, n_shingles, representative)`` for every document. The representative is the smallest id
    with the same shingle set; a document without shingles is its own representative. ``shared`` has ``(doc_id,
    n_shingles, shingles, counts)``: each representative's potentially shared shingles and their document frequencies.
    A representative is included only if those shingles make up at least ``min_percent`` of its set.
    """

    members: DataFrame
    shared: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, width: int, min_percent: int) -> "ShingledCorpus":
        schema = "doc_id bigint, n_shingles bigint, digest binary, probes array<bigint>"
        summaries = snapshot(
            texts.mapInArrow(partial(_summarize_shingle_sets, width), schema)
        )
        by_digest = summaries.rows.where("n_shingles > 0").groupBy("digest")
        duplicates = by_digest.agg(
            F.min("doc_id").alias("first"), count("*").alias("copies")
        ).where("copies > 1")
        assignments = lookup(
            summaries.rows,
            coalesce_for_work(duplicates, summaries.n_rows),
            ["digest"],
            "left",
            "copies",
        ).selectExpr(
            "doc_id", "n_shingles", "nvl(first, doc_id) AS representative", "probes"
        )
        is_representative = col("doc_id") == col("representative")
        members = snapshot(
            assignments, shingles=F.sum(when(is_representative, col("n_shingles")))
        )
        representatives = members.rows.where(is_representative)

        n_shingles = members.measures["shingles"] or 1
        sample_counts = (
            representatives.select(explode("probes").alias("shingle"))
            .groupBy("shingle")
            .count()
        )
        frequent = snapshot(
            coalesce_for_work(
                sample_counts.where(col("count") >= MIN_PROBES),
                n_shingles / PROBE_EVERY,
            )
        )
        hot = collect_most_frequent(frequent, "count", MAX_HOT_SHINGLES)
        n_buckets = math.ceil(n_shingles / BUCKET_SHINGLES)
        blocks = exclude_documents(
            texts, members.rows.where(~is_representative)
        ).mapInArrow(
            partial(_bucket_postings, width, hot, n_buckets),
            "bucket int, doc_ids binary, shingles binary",
        )
        shared_postings = repartition_by_group(blocks, n_buckets, "bucket").mapInArrow(
            partial(_filter_shared_shingles, hot, n_buckets),
            "bucket int, doc_ids binary, shingles binary, counts binary",
        )
        sizes = representatives.select("doc_id", "n_shingles").mapInArrow(
            partial(_bucket_set_sizes, n_buckets),
            "bucket int, doc_ids binary, sizes binary",
        )
        shared = (
            sizes.groupBy("bucket")
            .cogroup(shared_postings.groupBy("bucket"))
            .applyInArrow(
                lambda size_blocks, shared_blocks: _assemble_shared_sets(
                    min_percent, size_blocks, shared_blocks
                ),
                "doc_id bigint, n_shingles bigint, shingles array<bigint>, counts array<bigint>",
            )
        )
        return cls(members.rows.drop("probes"), shared)
