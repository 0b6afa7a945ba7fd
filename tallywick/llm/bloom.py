"""A Bloom filter built from native DataFrame functions, used to drop non-matching rows before a join's shuffle.

All bits of a key are in one 64-bit word, so a membership test is a single array access in generated code.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_or,
    call_function,
    collect_list,
    expr,
    flatten,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tallywick.sources.scratch import Snapshot

# These settings give a false positive rate of about 0.1%.
BITS_PER_KEY = 32
BITS_SET = 4
# The filter is sent to every task, so it is capped at 16 MiB. Beyond that capacity, the false positive rate rises.
MAX_WORDS = 2**21
_CHUNK_WORDS = 2**14


def _word_index_and_mask(key: Column | str, n_words: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(BITS_SET)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", one, position) for position in bit_positions),
    )
    return pmod(shiftright(key_hash, 6 * BITS_SET), lit(n_words)).cast("int"), mask


def _collect_sorted_bits(order_col: str) -> Column:
    return sort_array(collect_list(struct(order_col, "bits")))["bits"]


def might_contain(table: Snapshot, key: str) -> Column:
    """Return a predicate for ``key`` being in ``table``, with rare false positives only. The key types must match."""
    n_words = min(table.n_rows * BITS_PER_KEY // 64 + 1, MAX_WORDS)
    zero_words = table.rows.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    word_masks = zero_words.union(
        table.rows.select(*_word_index_and_mask(key, n_words))
    )
    words = word_masks.groupBy("word").agg(bit_or("bits").alias("bits"))
    chunks = words.groupBy(expr(f"word div {_CHUNK_WORDS}").alias("chunk")).agg(
        _collect_sorted_bits("word").alias("bits")
    )
    word_index, mask = _word_index_and_mask(key, n_words)
    return (
        get(
            chunks.select(flatten(_collect_sorted_bits("chunk"))).scalar(), word_index
        ).bitwiseAND(mask)
        == mask
    )
