"""How probable a text is: by prediction by partial matching (PPM) on bytes, and by word unigrams as a baseline.

Both read a text as its words, which lie between ASCII white space and have A-Z in lower case, and then an end.
"""

from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, log10, signum, struct, when

from tallywick.llm.arrays import (
    Words,
    sliding_uint64,
    list_array,
    concat_ranges,
    unpack_binary,
)
from tallywick.llm.corpus import select_document_texts
from tallywick.llm.tallies import KeyModel, sum_weights
from tallywick.sources.scratch import Snapshot, snapshot

# A context and its next byte are packed into one key, which leaves room for six bytes of context.
MAX_ORDER = 6
_ALPHABET = 256
_END_KEY = 0
_TOKEN_COUNTS = (
    "n_tokens",
    "bigint(known) AS n_known",
    "bigint(trained) AS train_tokens",
)
_BITS_PER_BYTE = "-score / log10(2) / n_bytes AS bits_per_byte"


def _byte_grams(order: int, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each coded byte with the ``order`` before it, the oldest lowest. Line feeds stand for the start and the end."""
    spaced = pc.binary_join(list_array(words.strings(), words.offsets), " ")
    data, borders = unpack_binary(
        pc.binary_join_element_wise("\n" * order, spaced, "\n", "")
    )
    overhanging = concat_ranges(borders[1:] - order, np.full(len(spaced), order))
    grams = np.delete(
        sliding_uint64(data) & (_ALPHABET ** (order + 1) - 1), overhanging
    )
    return grams.view(np.int64), borders - order * np.arange(len(borders))


def _word_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A 62-bit hash of each word, and a key for the end."""
    keys = np.insert((words.hashes() >> 2).view(np.int64), words.offsets[1:], _END_KEY)
    return keys, words.offsets + np.arange(len(words.offsets))


def _method_c_log_prob(
    count: Column, total: Column, kinds: Column, after_escape: Column
) -> Column:
    """Method C: a context gives each byte its count, and the escape one for each kind of byte that it has seen."""
    escape = when(kinds > 0, log10(kinds / (total + kinds))).otherwise(0.0)
    return when(count > 0, log10(count / (total + kinds))).otherwise(
        escape + after_escape
    )


def _build_trie_level(grams: DataFrame, order: int) -> DataFrame:
    """One level of the context trie, from the ``(key, count)`` of its edges.

    An edge gains its context's ``total`` count and ``kinds`` of bytes, and if its own count is 0 the log probability
    of its byte ``after_escape``. That comes from the next shorter context with this context's bytes excluded.
    A context has at most 256 edges and an edge at most 256 longer ones, so no window or join key here can be large.
    """
    context = Window.partitionBy(col("key").bitwiseAND(_ALPHABET**order - 1))
    is_seen = col("count") > 0
    sums = {
        "total": F.sum("count").over(context),
        "kinds": count_if(is_seen).over(context),
    }
    if order == 0:
        return grams.withColumns(sums).withColumn(
            "after_escape", -log10(_ALPHABET - col("kinds"))
        )

    # A key that cannot be null draws no filter from the join, so that the join and the sum can share one shuffle.
    linked = grams.withColumn("suffix", expr("nvl(key >> 8, 0)")).repartition("suffix")
    shortened = linked.groupBy(col("suffix").alias("key")).agg(
        F.sum("count").alias("count")
    )
    shorter = _build_trie_level(shortened, order - 1).select(
        col("key").alias("suffix"), struct("*").alias("shorter")
    )
    excluded = F.sum(when(is_seen, col("shorter.count")).otherwise(0)).over(context)
    level = linked.join(shorter, "suffix").withColumns({**sums, "excluded": excluded})
    after_escape = _method_c_log_prob(
        col("shorter.count"),
        col("shorter.total") - col("excluded"),
        col("shorter.kinds") - col("kinds"),
        col("shorter.after_escape"),
    )
    return level.select(
        *grams.columns,
        "total",
        "kinds",
        when(~is_seen, after_escape).alias("after_escape"),
    )


def _build_ppm_model(order: int) -> KeyModel:
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}, not {order}")

    def weigh(counts: Snapshot) -> Snapshot:
        log_probability = _method_c_log_prob(
            col("count"), col("total"), col("kinds"), col("after_escape")
        )
        return snapshot(
            _build_trie_level(counts.rows, order).select(
                "key", "uses", log_probability.alias("score")
            )
        )

    return KeyModel("n_bytes", partial(_byte_grams, order), weigh)


def _compute_unigram_weights(counts: Snapshot) -> Snapshot:
    """Add-one unigrams. The end, which every text has once, carries the number of training tokens."""
    n_tokens, n_kinds = counts.rows.selectExpr(
        "nvl(sum(count), 0)", "count_if(count > 0)"
    ).first()
    score = log10((col("count") + 1) / (n_tokens + n_kinds + 1)).alias("base_score")
    trained = expr(f"if(key = {_END_KEY}, {n_tokens}D, 0D) AS trained")
    return counts.select("key", "uses", score, signum("count").alias("known"), trained)


_UNIGRAMS = KeyModel("n_tokens", _word_keys, _compute_unigram_weights)


def _score_documents(
    docs: DataFrame, is_training: Column, *models: KeyModel
) -> DataFrame:
    return sum_weights(
        select_document_texts(docs).withColumn(
            "is_counted", is_training.eqNullSafe(True)
        ),
        models,
    )


def ppm_scores(docs: DataFrame, is_training: Column, order: int = 5) -> DataFrame:
    """``(doc_id, n_bytes, score, bits_per_byte)``, where ``score`` is the text's log10 probability under PPM.

    The model has escape method C and full exclusion. It is trained on every document for which ``is_training``, a
    condition on ``doc_id`` and ``text``, holds, and is not pruned. What is coded is the words with single spaces
    between them and an end byte, so a null or empty text is that byte alone. Without training, a byte costs 8 bits.

    The cost of a byte depends only on the ``order`` bytes before it, so it is worked out once per distinct gram.

    Rows without an id are left out, a repeated id counts once, other columns are not read, and no rows give none.
    """
    return _score_documents(docs, is_training, _build_ppm_model(order)).selectExpr(
        "doc_id", "n_bytes", "score", _BITS_PER_BYTE
    )


def unigram_scores(docs: DataFrame, is_training: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, score)`` under add-one word unigrams.

    The end is a token, so a null or empty text has one. ``score`` sums log10((c + 1) / (N + V + 1)), where training
    saw the token c times among N tokens of V kinds. A token is known if c > 0.
    """
    return _score_documents(docs, is_training, _UNIGRAMS).selectExpr(
        "doc_id", *_TOKEN_COUNTS, "base_score AS score"
    )


def ppm_and_unigram_scores(
    docs: DataFrame, is_training: Column, order: int = 5
) -> DataFrame:
    """Both kinds of scores from the two passes that either needs. That of the unigrams is called ``base_score``."""
    scored = _score_documents(docs, is_training, _UNIGRAMS, _build_ppm_model(order))
    return scored.selectExpr(
        "doc_id", *_TOKEN_COUNTS, "base_score", "score", "n_bytes", _BITS_PER_BYTE
    )
