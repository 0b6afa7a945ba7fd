"""Approximate word statistics from fixed-size, mergeable sketches, for vocabularies too large to shuffle."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
)

from tallywick.functions.words import tokens
from tallywick.operators.text.counts import tokenize
from tallywick.sources.scratch import snapshot


def estimate_vocabulary_growth(
    lines: DataFrame, date_col: str, precision: int = 14
) -> DataFrame:
    """Return the exact ``n_tokens`` and approximate distinct counts ``day_words`` and ``words_so_far`` per date.

    The estimates use HyperLogLog sketches with ``2 ** precision`` registers; 14 gives a standard error
    below 1%. The cumulative union processes only one sketch per date.
    """
    by_date = tokenize(lines, keep=[date_col]).groupBy(date_col)
    daily = by_date.agg(
        count("*").alias("n_tokens"), hll_sketch_agg("word", precision).alias("sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy(date_col))
    return daily.select(
        date_col,
        "n_tokens",
        hll_sketch_estimate("sketch").alias("day_words"),
        hll_sketch_estimate(cumulative_sketch).alias("words_so_far"),
    )


def find_frequent_words(
    lines: DataFrame, support: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Return ``(word, estimate, n_tokens)`` for every token with a relative frequency of at least ``support``.

    Estimates never overcount, and undercount by at most ``error * n_tokens``. Tokens within that error of the
    support threshold may also be returned. Each task keeps a Misra-Gries summary of ``1 / error`` counters, and the
    summaries are merged by addition (Agarwal et al., "Mergeable Summaries", 2012).
    """
    if not 0 < error < support:
        raise ValueError(
            f"the error must lie between 0 and the support {support}, not at {error}"
        )
    capacity = math.ceil(1 / error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"word": pa.string(), "n": pa.int64()})
        counters, n_tokens = schema.empty_table(), 0
        for batch in batches:
            words = batch["tokens"].flatten()
            n_tokens += len(words)
            combined = pa.concat_tables(
                [counters, pa.table(words.value_counts().flatten(), schema=schema)]
            )
            merged = combined.group_by("word", use_threads=False).aggregate(
                [("n", "sum")]
            )
            counts = merged["n_sum"].to_numpy()
            decrement = (
                np.partition(counts, -capacity - 1)[-capacity - 1]
                if len(counts) > capacity
                else 0
            )
            counters = pa.table(
                [merged["word"], counts - decrement], schema=schema
            ).filter(pc.field("n") > 0)
        yield from counters.to_batches()
        yield pa.record_batch([[None], [n_tokens]], schema=schema)

    token_lists = lines.select(tokens("line").alias("tokens"))
    summaries = token_lists.mapInArrow(summarize_partition, "word string, n bigint")
    # The row with a null word holds the exact token count. No estimate can exceed it, so max() retrieves it.
    estimates = snapshot(
        summaries.groupBy("word").agg(F.sum("n").alias("estimate")),
        total=F.max("estimate"),
    )
    with_total = estimates.rows.withColumn(
        "n_tokens", lit(estimates.measures["total"]).cast("bigint")
    )
    return with_total.filter(
        isnotnull("word") & (col("estimate") >= (support - error) * col("n_tokens"))
    )
