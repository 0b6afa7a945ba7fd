"""Test token ids from the encoder, the token store and sequence packing against whole-text tokenization."""

import itertools
import random
import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallywick.llm import tokens
from tallywick.llm.packing import Packer, pack_documents
from tallywick.llm.reports import TOKENIZER_FILE, explode_pieces
from tallywick.llm.token_store import TokenStore, write_token_store
from tallywick.llm.tokens import Encoder, Vocabulary
from tests.helpers import frame, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    collect_by_id,
    make_corpus,
    generate_text,
    make_dirty_df,
)

VOCABULARY = Vocabulary.load(TOKENIZER_FILE, end_id=2)
CORPUS = make_corpus(
    *(generate_text(seed, 5 + seed % 40) for seed in range(300)),
    generate_text(0, 3_000, "bb"),
)


def make_whole_text_encoder(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        vocabulary.end_id,
    ]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def unpack_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


ids_of = make_whole_text_encoder(VOCABULARY)
ENCODER = Encoder(VOCABULARY)
EXPECTED_TOKEN_IDS = {doc_id: ids_of(text) for doc_id, text in CORPUS.items()}


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text("ab s't re1.,-\n\t\r  é×Ωж\u0085 ­ 　日\x1f") | st.text(), max_size=4
    )
)
def test_chunked_encoding_matches_whole_text_encoding(texts):
    assert encode_texts(ENCODER, texts) == list(map(ids_of, texts))


def test_encoding_is_stable_under_cache_eviction_for_both_tokenizer_types(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 10)
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]]
    for vocabulary in (VOCABULARY, Vocabulary.load("word_bpe_49k.json", end_id=2**20)):
        encoder = Encoder(vocabulary)
        expected = list(map(make_whole_text_encoder(vocabulary), texts))
        assert encode_texts(encoder, texts) == encode_texts(encoder, texts) == expected


@pytest.fixture(scope="module")
def store_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("stores") / "a store"
    write_token_store(
        make_dirty_df(spark, CORPUS),
        str(folder),
        VOCABULARY,
        shard_documents=100,
        dictionary_bytes=4_096,
    )
    return folder


def test_store_round_trips_all_token_ids_in_order(spark, store_folder):
    (store_folder / "shard-000000-left-by-a-lost-task.bin").write_bytes(b"half a file")
    actual = collect_by_id(TokenStore.open(spark, str(store_folder)).read())
    start = 0
    assert (
        actual.keys() == EXPECTED_TOKEN_IDS.keys()
        and len(list(store_folder.glob("*.idx"))) == 4
    )
    for doc_id, ids in sorted(EXPECTED_TOKEN_IDS.items()):
        row = actual[doc_id]
        assert (row["start"], row["n_tokens"], unpack_ids(row["ids"])) == (
            start,
            len(ids),
            ids,
        )
        start += len(ids)


def test_short_documents_are_fetched_by_id_and_compress_better_with_dictionary(
    spark, store_folder
):
    doc_ids = sorted(CORPUS)[:300:7]
    requests_df = frame(
        spark,
        "doc_id bigint",
        [(doc_id,) for doc_id in [*doc_ids, doc_ids[0], None, -99, 2**62]],
    )
    actual = collect_by_id(TokenStore.open(spark, str(store_folder)).fetch(requests_df))
    assert {doc_id: unpack_ids(row["ids"]) for doc_id, row in actual.items()} == {
        key: EXPECTED_TOKEN_IDS[key] for key in doc_ids
    }
    no_dict_compressor = zstandard.ZstdCompressor(write_checksum=True)
    no_dict_bytes = sum(
        len(no_dict_compressor.compress(np.array(EXPECTED_TOKEN_IDS[doc_id], "<u2")))
        for doc_id in doc_ids
    )
    assert sum(row["stored_bytes"] for row in actual.values()) < 0.9 * no_dict_bytes


def test_store_rejects_overwrite_and_mismatched_dictionary(
    spark, store_folder, tmp_path
):
    with pytest.raises(FileExistsError):
        write_token_store(frame(spark, TEXT_SCHEMA, []), str(store_folder), VOCABULARY)
    with pytest.raises(PythonException, match="another dictionary"):
        replace(
            TokenStore.open(spark, str(store_folder)), dictionary=b"not the same"
        ).read().collect()
    (tmp_path / "manifest.json").write_text(
        (store_folder / "manifest.json").read_text()
    )
    (tmp_path / "dictionary.zstd").write_bytes(b"not the same")
    with pytest.raises(ValueError, match="recorded hash"):
        TokenStore.open(spark, str(tmp_path))


def test_assigns_each_item_to_lowest_cost_sequence_with_capacity():
    lengths = [6, 4, 3, 2, 1]
    by_tokens = Packer(10, linear=1, quadratic=0)
    by_attention = Packer(10, linear=0, quadratic=1)
    assert [
        [item for item, _, _ in pieces] for pieces in by_tokens.assign(lengths)
    ] == [[0, 3], [1, 2, 4]]
    assert [
        [item for item, _, _ in pieces] for pieces in by_attention.assign(lengths)
    ] == [[0], [1, 2, 3, 4]]


def test_splits_items_only_when_max_padding_would_be_exceeded():
    assert Packer(10, max_padding=1).assign([6, 6, 6]) == [
        [(0, 0, 6)],
        [(1, 0, 6)],
        [(2, 0, 6)],
    ]
    assert Packer(10, max_padding=0).assign([6, 6, 6]) == [
        [(0, 0, 6), (2, 0, 4)],
        [(1, 0, 6), (2, 4, 2)],
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 16), max_size=40), st.sampled_from([0, 0.1, 1]))
def test_assigns_every_token_exactly_once(lengths, max_padding):
    sequences = Packer(16, max_padding=max_padding).assign(lengths)
    assigned = [
        (item, start + offset)
        for item, start, size in itertools.chain(*sequences)
        for offset in range(size)
    ]
    assert sorted(assigned) == [
        (item, offset)
        for item, length in enumerate(lengths)
        for offset in range(length)
    ]
    assert all(0 < sum(size for _, _, size in pieces) <= 16 for pieces in sequences)
    assert all(size > 0 for _, _, size in itertools.chain(*sequences))
    assert 16 * len(sequences) <= max(
        sum(lengths) + 15, sum(lengths) * (1 + max_padding)
    )


def reference_assignment(packer, lengths):
    """Assign items longest first, using a linear scan over all sequences for each item."""
    sequences = [[] for _ in range(-(-sum(lengths) // packer.capacity))]
    pending = dict(enumerate(lengths))

    def free_capacity(pieces):
        return packer.capacity - sum(size for _, _, size in pieces)

    while pending:
        item = max(sorted(pending), key=pending.get)
        if candidates := [
            pieces for pieces in sequences if free_capacity(pieces) >= pending[item]
        ]:
            target = min(
                candidates,
                key=lambda pieces: sum(packer.cost(size) for _, _, size in pieces),
            )
        elif (len(sequences) + 1) * packer.capacity <= sum(lengths) * (
            1 + packer.max_padding
        ):
            sequences.append(target := [])
        else:
            target = max(sequences, key=free_capacity)
        target.append(
            (
                item,
                lengths[item] - pending[item],
                min(pending[item], free_capacity(target)),
            )
        )
        if remainder := pending.pop(item) - target[-1][2]:
            pending[item] = remainder
    return sequences


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(1, 16), max_size=40),
    st.sampled_from([0, 0.125, 1]),
    st.sampled_from([0, 0.25, 4]),
)
def test_assignment_matches_reference(lengths, max_padding, quadratic):
    packer = Packer(16, quadratic=quadratic, max_padding=max_padding)
    assert packer.assign(lengths) == reference_assignment(packer, lengths)


def test_packed_sequences_contain_all_documents_with_low_padding(spark):
    sequences_df = pack_documents(
        make_dirty_df(spark, CORPUS),
        VOCABULARY,
        Packer(96, pad_id=9),
        pool_documents=120,
    ).cache()
    pieces_by_doc = defaultdict(dict)
    rows = sequences_df.collect()
    for row in rows:
        ids, offset = unpack_ids(row.ids), 0
        for piece in row.pieces:
            assert (piece.offset, piece.doc_tokens) == (
                offset,
                len(EXPECTED_TOKEN_IDS[piece.doc_id]),
            )
            pieces_by_doc[piece.doc_id][piece.start] = ids[
                offset : (offset := offset + piece.length)
            ]
        assert offset == row.n_tokens <= 96 and ids[offset:] == (
            [] if offset.bit_count() == 1 else [9] * (96 - offset)
        )
    assert {
        doc: [i for _, ids in sorted(pieces.items()) for i in ids]
        for doc, pieces in pieces_by_doc.items()
    } == EXPECTED_TOKEN_IDS
    assert (
        len({row.sequence_id for row in rows})
        == len(rows)
        < 1.02 * sum(map(len, EXPECTED_TOKEN_IDS.values())) / 96
    )
    for piece in explode_pieces(sequences_df).collect():
        expected_ids = EXPECTED_TOKEN_IDS[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())

    clean_sequences_df = pack_documents(
        frame(spark, TEXT_SCHEMA, CORPUS.items()),
        VOCABULARY,
        Packer(96, pad_id=9),
        pool_documents=120,
    )
    assert collect_sorted_rows(clean_sequences_df) == collect_sorted_rows(sequences_df)
    sequences_df.unpersist()


def test_balanced_packing_has_lower_cost_variance_than_sequential_packing():
    rng = random.Random(0)
    packer = Packer(quadratic=1 / 256)
    lengths = sorted(
        (rng.choice([16, 32, 64, 512]) for _ in range(2_000)), reverse=True
    )
    balanced_costs = [
        sum(packer.cost(size) for _, _, size in pieces)
        for pieces in packer.assign(lengths)
    ]
    sequential_costs = np.bincount(
        (np.cumsum(lengths) - 1) // 1024, packer.cost(np.array(lengths))
    )
    assert np.std(balanced_costs) < np.std(sequential_costs) and min(
        balanced_costs
    ) > min(sequential_costs[:-1])
