"""Test how shingle postings are bucketed into blocks for the shuffle to the counting tasks."""

import numpy as np
import pyarrow as pa
import pytest

from tallywick.llm import shingles


@pytest.mark.parametrize("n_buckets", [1, 30, 1_000])
def test_blocks_stay_large_and_preserve_all_postings_for_any_bucket_count(n_buckets):
    texts = [" ".join(f"w{doc}x{word}" for word in range(204)) for doc in range(900)]
    batches = pa.table({"doc_id": range(900), "text": texts}).to_batches(
        max_chunksize=5
    )
    no_hot_shingles = pa.table({"shingle": pa.array([], pa.int64())})
    blocks = pa.Table.from_batches(
        shingles._bucket_postings(5, no_hot_shingles, n_buckets, iter(batches))
    )

    doc_ids, hashes = shingles._unpack_blocks(blocks)
    expected, _ = shingles.shingle_sets(pa.array(texts), 5)
    assert np.array_equal(np.bincount(doc_ids), np.full(900, 200))
    assert np.array_equal(
        hashes.view(np.uint64)[np.lexsort((hashes.view(np.uint64), doc_ids))], expected
    )
    assert len(hashes) / len(blocks) > shingles.BLOCK_SHINGLES / 2
