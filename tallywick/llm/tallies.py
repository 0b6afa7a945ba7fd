"""Count the keys extracted from a corpus, and sum per-key weights for each text.

The key table grows with the corpus, so it stays distributed. Only its most frequent rows are broadcast to the tasks.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from tallywick.llm.arrays import (
    NOT_SPACE,
    Words,
    list_array,
    run_offsets,
    slice_text_batches,
)
from tallywick.llm.corpus import collect_most_frequent
from tallywick.sources.scratch import Snapshot, snapshot

# Returns a batch's keys as a flat array with offsets. Keys must be in [0, 2**62), and every text needs at least one.
Extractor = Callable[[Words], tuple[np.ndarray, np.ndarray]]

# A task merges its buffered counts once they exceed this many rows, and flushes them if over half this many remain.
HELD_KEYS = 1_500_000
COPIED_KEYS = 2**20


def _merge_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    """Aggregate arrays with rows ``(key, count, uses)`` by key. Clears the input list."""
    rows = np.concatenate(partial_counts, axis=1)
    partial_counts.clear()
    rows = rows.take(np.argsort(rows[0], kind="stable"), axis=1)
    group_starts = run_offsets(rows[0])[:-1]
    return np.vstack(
        [rows[0, group_starts], np.add.reduceat(rows[1:], group_starts, axis=1)]
    )


@dataclass(frozen=True)
class KeyModel:
    """A model that scores a text by its keys. ``length`` names the output column for the number of keys.

    ``weigh`` maps the materialized ``(key, count, uses)`` table to ``key``, ``uses`` and one or more double weight
    columns. ``count`` is the number of occurrences in texts flagged ``is_counted``; ``uses`` covers all texts.
    """

    length: str
    extract: Extractor
    weigh: Callable[[Snapshot], Snapshot]


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    return (
        (batch, Words.split(pc.ascii_lower(batch["text"]), NOT_SPACE))
        for batch in slice_text_batches(batches)
    )


def _tally(
    extractors: list[Extractor], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_batches(model_index: int, rows: np.ndarray) -> list[pa.RecordBatch]:
        columns = [np.full(rows.shape[1], model_index, np.int8), *rows]
        return pa.table(columns, ["model", "key", "count", "uses"]).to_batches(100_000)

    buffers = [[] for _ in extractors]
    for batch, words in _split(batches):
        for model_index, buffer in enumerate(buffers):
            keys, offsets = extractors[model_index](words)
            is_counted = np.repeat(
                batch["is_counted"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            flagged_keys, uses = np.unique(keys << 1 | is_counted, return_counts=True)
            buffer.append(
                np.stack([flagged_keys >> 1, uses * (flagged_keys & 1), uses])
            )
            if sum(counts.shape[1] for counts in buffer) > HELD_KEYS:
                buffer.append(_merge_counts(buffer))
                if buffer[0].shape[1] > HELD_KEYS / 2:
                    yield from to_batches(model_index, buffer.pop())
    for model_index, buffer in enumerate(buffers):
        if buffer:
            yield from to_batches(model_index, _merge_counts(buffer))


def _count_keys(texts: DataFrame, extractors: list[Extractor]) -> list[Snapshot]:
    """Compute a ``(key, count, uses)`` table for each extractor in a single pass."""
    schema = "model tinyint, key bigint, count bigint, uses bigint"
    partial_counts = texts.select("text", "is_counted").mapInArrow(
        partial(_tally, extractors), schema
    )
    # Tasks have already pre-aggregated their counts, so repartition first to skip Spark's map-side aggregation.
    grouped = partial_counts.repartition("key").groupBy("model", "key")
    counts = snapshot(
        grouped.agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))
    )
    return [
        replace(counts, rows=counts.rows.where(f"model = {n}").drop("model"))
        for n in range(len(extractors))
    ]


def _sum_copied(
    models: list[tuple[str, Extractor, pa.Table]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    key_indexes = [pd.Index(table["key"].to_numpy()) for _, _, table in models]
    weights = {
        name: np.append(table[name].to_numpy(), 0.0)
        for _, _, table in models
        for name in table.column_names[1:]
    }
    for batch, words in _split(batches):
        columns = {"doc_id": batch["doc_id"]}
        for (length_col, extract, table), key_index in zip(
            models, key_indexes, strict=True
        ):
            keys, offsets = extract(words)
            positions = key_index.get_indexer(keys)
            missing = np.flatnonzero(positions < 0)
            columns[f"{length_col}_others"] = list_array(
                keys[missing], np.searchsorted(missing, offsets)
            )
            columns[length_col] = np.diff(offsets)
            columns |= {
                name: np.add.reduceat(weights[name][positions], offsets[:-1])
                for name in table.column_names[1:]
            }
        yield pa.record_batch(columns)


def sum_weights(texts: DataFrame, models: Sequence[KeyModel]) -> DataFrame:
    """Return each model's key count and summed weights for every ``(doc_id, text, is_counted)`` row.

    The texts are scanned twice, regardless of the number of models. Each model's ``COPIED_KEYS`` most frequent keys are
    broadcast. Only the remaining keys are joined, so the join has no hot keys.
    """
    counts = _count_keys(texts, [model.extract for model in models])
    tables = {}
    broadcast_models = []
    fields = ["doc_id bigint"]
    for model, model_counts in zip(models, counts, strict=True):
        table = tables[f"{model.length}_others"] = model.weigh(model_counts)
        hot_weights = collect_most_frequent(table, "uses", COPIED_KEYS).drop_columns(
            "uses"
        )
        broadcast_models.append((model.length, model.extract, hot_weights))
        fields += [f"{model.length}_others array<bigint>", f"{model.length} bigint"]
        fields += [f"{name} double" for name in hot_weights.column_names[1:]]
    hot_sums = snapshot(
        texts.select("doc_id", "text").mapInArrow(
            partial(_sum_copied, broadcast_models), ", ".join(fields)
        )
    ).rows

    partial_sums = hot_sums.drop(*tables)
    for missing_keys_col, table in tables.items():
        joined = hot_sums.select("doc_id", explode(missing_keys_col).alias("key")).join(
            table.rows, "key"
        )
        partial_sums = partial_sums.unionByName(
            joined.drop("key", "uses"), allowMissingColumns=True
        )
    return partial_sums.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
    )
