"""Compute the document frequency of id pairs with an external sort, and join the counts back to the documents.

1. Each task buffers a bounded number of pair-document records, sorts them, partitions them by the low bits of the
   first id, and spills each partition as a compressed *run*.
2. Each partition's runs are heap-merged, ``FAN_IN`` at a time, until one remains. A run stores its distinct pairs
   separately from their postings, and only the pairs are merged, so a pair found in every document is not a hot key.
3. The merged run is sorted by the first id, so the maximum count per first id comes from adjacent entries. It is
   replicated to buckets of about ``RUNS_PER_TASK`` spilled runs, which are streamed against it to compute each
   document's contribution.

Memory use depends on the number of distinct pairs per partition, which is bounded by the vocabulary sizes, and not on
the number of documents.
"""

import heapq
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tallywick.llm.arrays import groups, run_offsets
from tallywick.llm.corpus import repartition_by_group
from tallywick.sources.scratch import snapshot

# A task spills once it has buffered this many pair occurrences.
SPILL_OCCURRENCES = 3_000_000
FAN_IN = 128
RUNS_PER_TASK = 64
# Pairs per block. A merge buffers about one block from each input run.
BLOCK_PAIRS = 4_096

# ``blocks`` stores the pairs and their document frequencies. ``holders`` stores the postings: for each record, the
# document's index in ``doc_ids`` and the number of times the pair occurs in that document.
_PAIR_FIELDS = {"partition": pa.int32(), "blocks": pa.list_(pa.binary())}
RUN = pa.struct({**_PAIR_FIELDS, "holders": pa.binary(), "doc_ids": pa.binary()})
_MERGED = pa.schema({**_PAIR_FIELDS, "serial": pa.int32()})

Block = tuple[np.ndarray, np.ndarray]


def _compress(*columns: np.ndarray) -> bytes:
    """Compress equal-length unsigned columns into one frame, split into byte planes for a better compression ratio."""
    widths = [max(1, -(-int(column.max()).bit_length() // 8)) for column in columns]
    planes = (
        (column >> 8 * n).astype(np.uint8)
        for column, width in zip(columns, widths)
        for n in range(width)
    )
    return zstandard.compress(b"".join([bytes(widths), *planes]), 1)


def _decompress(frame: bytes, n_columns: int) -> list[np.ndarray]:
    content = np.frombuffer(zstandard.decompress(frame), np.uint8)
    widths = content[:n_columns].tolist()
    planes = iter(content[n_columns:].reshape(sum(widths), -1))
    return [
        sum(next(planes).astype(np.int64) << 8 * n for n in range(width))
        for width in widths
    ]


def _encode_blocks(pairs: np.ndarray, counts: np.ndarray) -> list[bytes]:
    chunks = (
        slice(start, start + BLOCK_PAIRS) for start in range(0, len(pairs), BLOCK_PAIRS)
    )
    return [
        _compress(np.diff(pairs[chunk], prepend=0), counts[chunk]) for chunk in chunks
    ]


def _decode_blocks(frames: Iterable[bytes]) -> Iterator[Block]:
    for frame in frames:
        deltas, counts = _decompress(frame, 2)
        yield np.cumsum(deltas), counts


def _concat_blocks(blocks: Iterable[Block]) -> Block:
    pairs, counts = zip(*blocks, strict=True)
    return np.concatenate(pairs), np.concatenate(counts)


def _sum_counts_by_pair(blocks: list[Block]) -> Block:
    pairs, counts = _concat_blocks(blocks)
    order = np.argsort(pairs, kind="stable")
    group_starts = run_offsets(pairs[order])[:-1]
    return pairs[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def merge_runs(runs: Iterable[Iterable[Block]]) -> Iterator[Block]:
    """Merge runs sorted by ascending pair, summing the counts of equal pairs.

    A heap orders the blocks by their first pair, so buffered pairs below the next block's first pair are safe to emit.
    """
    buffer = []
    n_buffered = 0
    flush_threshold = BLOCK_PAIRS
    for block in heapq.merge(*runs, key=lambda block: block[0][0]):
        if n_buffered >= flush_threshold:
            pairs, counts = _sum_counts_by_pair(buffer)
            n_final = np.searchsorted(pairs, block[0][0])
            yield pairs[:n_final], counts[:n_final]
            buffer = [(pairs[n_final:], counts[n_final:])]
            n_buffered = len(pairs) - n_final
            flush_threshold = 2 * n_buffered + BLOCK_PAIRS
        buffer.append(block)
        n_buffered += len(block[0])
    if buffer:
        yield _sum_counts_by_pair(buffer)


@dataclass(frozen=True)
class PairSpace:
    """Encodes pairs of ids below ``n_a`` and ``n_b`` as integers that sort by partition, first id and second id."""

    n_a: int
    n_b: int
    radix_bits: int = 4

    @property
    def n_partitions(self) -> int:
        return 2**self.radix_bits

    @property
    def partition_size(self) -> int:
        return math.ceil(self.n_a / self.n_partitions) * self.n_b

    def number(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        high, low = np.divmod(np.arange(self.n_a), self.n_partitions)
        return (low * self.partition_size + high * self.n_b)[a] + b

    def ids(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, offset = np.divmod(pairs, self.partition_size)
        high, b = np.divmod(offset, self.n_b)
        return high * self.n_partitions + low, b


class SpillBuffer:
    """Buffers a task's pair occurrences and spills them as ``RUN`` rows. A document is never split across spills."""

    def __init__(self, space: PairSpace, capacity: int):
        self._space, self._capacity = space, capacity
        self._held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(
        self, doc_ids: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> Iterator[dict]:
        """Buffer ``sizes[k]`` consecutive pairs for each ``doc_ids[k]``, and spill if the buffer is full."""
        if len(a):
            self._held.append(
                (doc_ids[sizes > 0], sizes[sizes > 0], self._space.number(a, b))
            )
        if sum(len(pairs) for _, _, pairs in self._held) >= self._capacity:
            yield from self.spill()

    def spill(self) -> Iterator[dict]:
        if not self._held:
            return
        doc_ids, sizes, keys = map(np.concatenate, zip(*self._held, strict=True))
        self._held.clear()
        doc_bits = len(doc_ids).bit_length()
        keys <<= doc_bits
        keys |= np.repeat(np.arange(len(doc_ids), dtype=np.int32), sizes)
        keys.sort()
        partition_starts = np.searchsorted(
            keys,
            np.arange(self._space.n_partitions) * self._space.partition_size
            << doc_bits,
        )
        encoded_doc_ids = _compress(np.diff(doc_ids, prepend=0).view(np.uint64))
        for partition, partition_keys in enumerate(
            np.split(keys, partition_starts[1:])
        ):
            if len(partition_keys):
                key_offsets = run_offsets(partition_keys)
                pairs = partition_keys[key_offsets[:-1]] >> doc_bits
                doc_indices = partition_keys[key_offsets[:-1]] & (2**doc_bits - 1)
                pair_offsets = run_offsets(pairs)
                blocks = _encode_blocks(pairs[pair_offsets[:-1]], np.diff(pair_offsets))
                postings = _compress(
                    np.diff(doc_indices, prepend=0) & (2**doc_bits - 1),
                    np.diff(key_offsets),
                )
                yield {
                    "partition": partition,
                    "blocks": blocks,
                    "holders": postings,
                    "doc_ids": encoded_doc_ids,
                }


def _merge_lots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, bucket_batches in groups(batches, "lot"):
        runs = pa.Table.from_batches(bucket_batches)
        merged = merge_runs(map(_decode_blocks, runs["blocks"].to_pylist()))
        blocks = list(
            itertools.chain.from_iterable(itertools.starmap(_encode_blocks, merged))
        )
        yield pa.record_batch(
            [[runs["partition"][0].as_py()], [blocks], [bucket]], schema=_MERGED
        )


def _read_totals(
    space: PairSpace, frames: list[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a fully merged run into pairs, counts, and a mask of the pairs with the maximum count per first id."""
    pairs, counts = _concat_blocks(_decode_blocks(frames))
    group_offsets = run_offsets(pairs // space.n_b)
    return (
        pairs,
        counts,
        counts
        == np.repeat(
            np.maximum.reduceat(counts, group_offsets[:-1]), np.diff(group_offsets)
        ),
    )


def _list_totals(
    space: PairSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for frames in itertools.chain.from_iterable(batch["blocks"] for batch in batches):
        pairs, counts, is_best = _read_totals(space, frames.as_py())
        yield pa.record_batch(
            [*space.ids(pairs), counts, is_best],
            ["a_id", "b_id", "documents", "is_best"],
        )


def _compute_contributions(
    space: PairSpace, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-document partial sums. Each bucket must start with its partition's merged run, then spilled runs."""
    for _, bucket_batches in groups(batches, "lot"):
        rows = (
            row.as_py() for batch in bucket_batches for row in batch.to_struct_array()
        )
        all_pairs, totals, is_best = _read_totals(space, next(rows)["blocks"])
        for run in rows:
            doc_ids = np.cumsum(*_decompress(run["doc_ids"], 1))
            pairs, doc_counts = _concat_blocks(_decode_blocks(run["blocks"]))
            deltas, occurrences = _decompress(run["holders"], 2)
            doc_indices = np.cumsum(deltas) & (2 ** len(doc_ids).bit_length() - 1)
            pair_indices = np.searchsorted(all_pairs, pairs)
            sums = np.zeros((2, len(doc_ids)), np.int64)
            for doc_sums, weights in zip(sums, (is_best, totals), strict=True):
                np.add.at(
                    doc_sums,
                    doc_indices,
                    occurrences * np.repeat(weights[pair_indices], doc_counts),
                )
            yield pa.record_batch(
                [doc_ids, *sums], ["doc_id", "n_best", "count_sum"]
            ).filter(sums[1] > 0)


def _bucket_id(n_buckets: int, number: Column) -> Column:
    return (col("partition") * n_buckets + number).cast("int").alias("lot")


def _assign_runs_to_buckets(runs: DataFrame, n_buckets: int) -> DataFrame:
    """Hash each partition's runs into buckets (the ``lot`` column) by ``serial``, so even identical runs spread out."""
    return runs.select(
        "*", _bucket_id(n_buckets, pmod(xxhash64("serial"), lit(n_buckets)))
    ).drop("serial")


def _replicate_to_buckets(
    merged: DataFrame, n_buckets: int, n_partitions: int
) -> DataFrame:
    """Replicate each partition's merged run to all of its buckets, in two stages to parallelize the copying."""
    range_starts = merged.withColumn(
        "first", expr(f"explode(sequence(0, {n_buckets - 1}, {FAN_IN}))")
    )
    repartitioned = range_starts.repartition(
        n_partitions * math.ceil(n_buckets / FAN_IN), "partition", "first"
    )
    replicas = repartitioned.withColumn(
        "number",
        expr(f"explode(sequence(first, least(first + {FAN_IN}, {n_buckets}) - 1))"),
    )
    return replicas.select("partition", "blocks", _bucket_id(n_buckets, col("number")))


@dataclass(frozen=True)
class PairCounts:
    """The spilled runs of a corpus, and one merged run per partition."""

    space: PairSpace
    runs: DataFrame
    n_spills: int
    merged: DataFrame

    @classmethod
    def of(cls, space: PairSpace, runs: DataFrame) -> "PairCounts":
        """Merge the runs in a materialized DataFrame with the ``RUN`` schema."""
        # Spills never share documents, so ``doc_ids`` identifies a spill.
        runs = runs.withColumn("serial", xxhash64("doc_ids"))
        n_spills = runs.groupBy("partition").count().agg(F.max("count")).first()[0] or 1
        merged = runs.select("partition", "blocks", "serial")
        n_buckets = n_spills
        while True:
            n_buckets = math.ceil(n_buckets / FAN_IN)
            bucketed = repartition_by_group(
                _assign_runs_to_buckets(merged, n_buckets),
                space.n_partitions * n_buckets,
                "lot",
            )
            merged = bucketed.mapInArrow(
                _merge_lots, "partition int, blocks array<binary>, serial int"
            )
            if n_buckets == 1:
                return cls(space, runs, n_spills, snapshot(merged.drop("serial")).rows)

    def totals(self) -> DataFrame:
        """Return ``(a_id, b_id, documents, is_best)``, where ``is_best`` marks the most frequent pairs per ``a_id``."""
        schema = "a_id bigint, b_id bigint, documents bigint, is_best boolean"
        return self.merged.mapInArrow(partial(_list_totals, self.space), schema)

    def by_document(self) -> DataFrame:
        """Aggregate each document's pair occurrences into ``(doc_id, n_best, count_sum)``.

        ``n_best`` counts occurrences of ``is_best`` pairs. ``count_sum`` sums document frequency over all occurrences.
        """
        n_buckets = math.ceil(self.n_spills / RUNS_PER_TASK)
        spilled = _assign_runs_to_buckets(self.runs, n_buckets).withColumn(
            "is_spilled", lit(True)
        )
        all_runs = spilled.unionByName(
            _replicate_to_buckets(self.merged, n_buckets, self.space.n_partitions),
            allowMissingColumns=True,
        )
        bucketed = repartition_by_group(
            all_runs, self.space.n_partitions * n_buckets, "lot", "is_spilled"
        )
        partial_sums = bucketed.mapInArrow(
            partial(_compute_contributions, self.space),
            "doc_id bigint, n_best bigint, count_sum bigint",
        )
        return partial_sums.groupBy("doc_id").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
        )
