"""Bitmap signatures that prune candidate pairs in a set similarity join without false negatives.

Signatures are small enough to shuffle with every posting. A set's *parity* bitmap toggles one bit per element. Shared
elements cancel out, so the Hamming distance between two parity bitmaps is a lower bound on the size of the sets'
symmetric difference (Sandes, Teodoro and Melo, 2017). A prefix's *mask* sets one bit per element, so two prefixes
whose masks have no bit in common are disjoint.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, element_at, lit, shiftright

from tallywick.functions.arrays import from_numpy_rows

MASK_WORDS = 2
MAX_PARITY_WORDS = 32


def _build_bitmaps(
    sets: pa.ListArray, n_words: int, bitwise_op: np.ufunc
) -> np.ndarray:
    elements = sets.flatten().to_numpy()
    bitmaps = np.zeros((len(sets), n_words), np.int64)
    bitwise_op.at(
        bitmaps,
        (sets.value_parent_indices().to_numpy(), (elements >> 6) % n_words),
        1 << (elements & 63),
    )
    return bitmaps


@dataclass(frozen=True)
class Signatures:
    """Signature layout: ``parity_words`` 64-bit parity words, then one prefix mask per ordering except the first."""

    parity_words: int
    orders: int

    @classmethod
    def for_sets_of(cls, size: float, orders: int) -> "Signatures":
        """Allocate about one parity bit per element, enough to distinguish a similarity of 0.7 from 0.8."""
        return cls(min(math.ceil(size / 64) + 1, MAX_PARITY_WORDS), orders)

    def of(self, sets: DataFrame) -> DataFrame:
        """Compute ``(doc_id, signature)`` from ``(doc_id, shingles, prefixes)``, with the set size as the last word."""
        input_df = sets.select("doc_id", "shingles", "prefixes")
        return input_df.mapInArrow(self._sign, "doc_id bigint, signature array<bigint>")

    def most_overlap(self, left: Column, right: Column) -> Column:
        """Return an upper bound on the number of shingles that two sets share."""
        hamming_distance = sum(
            bit_count(left[i].bitwiseXOR(right[i])) for i in range(self.parity_words)
        )
        return shiftright(
            element_at(left, -1) + element_at(right, -1) - hamming_distance, 1
        )

    def prefixes_may_meet(self, left: Column, right: Column) -> Column:
        """Return a predicate that is false if the prefix masks are disjoint under any ordering after the first."""
        may_overlap = lit(True)
        for start in range(
            self.parity_words,
            self.parity_words + MASK_WORDS * (self.orders - 1),
            MASK_WORDS,
        ):
            common_bits = (
                left[i].bitwiseAND(right[i]) for i in range(start, start + MASK_WORDS)
            )
            may_overlap &= reduce(Column.bitwiseOR, common_bits) != 0
        return may_overlap

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = (
                pc.list_element(batch["prefixes"], order)
                for order in range(1, self.orders)
            )
            parity = _build_bitmaps(
                batch["shingles"], self.parity_words, np.bitwise_xor
            )
            masks = (
                _build_bitmaps(prefix, MASK_WORDS, np.bitwise_or) for prefix in prefixes
            )
            signatures = np.column_stack(
                [parity, *masks, batch["shingles"].value_lengths()]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "signature": from_numpy_rows(signatures)}
            )
