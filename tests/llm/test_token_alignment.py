"""Test token alignment against a pure Python reference that runs both tokenizers on whole texts."""

import functools
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallywick.llm import spill_counts
from tallywick.llm.reports import PIECE_MODEL_FILE
from tallywick.llm.sentence_pieces import PieceEncoder, PieceModel
from tallywick.llm.spill_counts import merge_runs
from tallywick.llm.token_alignment import align_tokenizers, parse_groups
from tallywick.llm.tokens import Vocabulary
from tests.helpers import frame, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TEXT_SCHEMA,
    losing_executors,
    make_corpus,
    generate_text,
    make_dirty_df,
)
from tests.llm.test_tokens import VOCABULARY, encode_texts, ids_of

MODEL = PieceModel.load(PIECE_MODEL_FILE)
PIECES = SentencePieceProcessor(model_proto=MODEL.definition)
ENCODER = PieceEncoder(MODEL)
TOKENIZER = Tokenizer.from_str(VOCABULARY.definition)
# A byte-level vocabulary maps these bytes to the same code points. The rest map to consecutive code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODEPOINT_TO_BYTE = dict(zip(PRINTABLE_BYTES, PRINTABLE_BYTES)) | dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 256)
)

CORPUS = make_corpus(
    *(
        generate_text(seed, seed % 30 + 1, lang)
        for seed, lang in zip(range(60), itertools.cycle(SYLLABLES))
    ),
    *["The very same text, copied."] * 30,
    "a \u2581mark that one side reads as a space",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "  two  spaces\n\n\tand 2024-01-02  ",
    generate_text(1, 5_000, "cc"),
)


@functools.cache
def a_bytes(token):
    return bytes(CODEPOINT_TO_BYTE[ord(char)] for char in TOKENIZER.id_to_token(token))


@functools.cache
def b_bytes(token):
    piece = PIECES.id_to_piece(token)
    return (
        bytes([int(piece[1:-1], 16)])
        if PIECES.is_byte(token)
        else piece.replace("\u2581", " ").encode()
    )


def reference_alignment(text):
    """Return the alignment groups and links for a text. A link pairs two tokens that cover the same byte."""
    sides = (ids_of(f" {text}")[:-1], a_bytes), (PIECES.encode(text or ""), b_bytes)
    if not text or any(
        b"".join(map(to_bytes, ids)) != f" {text}".encode() for ids, to_bytes in sides
    ):
        return [], []
    tokens_by_byte = (
        [(n, token) for n, token in enumerate(ids) for _ in to_bytes(token)]
        for ids, to_bytes in sides
    )
    links = list(dict.fromkeys(zip(*tokens_by_byte, strict=True)))
    groups = []
    for a, b in links:
        if not groups or a not in groups[-1][0] and b not in groups[-1][1]:
            groups.append(({}, {}))
        groups[-1][0][a], groups[-1][1][b] = a[1], b[1]
    return [(list(a.values()), list(b.values())) for a, b in groups], [
        (a[1], b[1]) for a, b in links
    ]


def reference_results(texts):
    """Return the expected document rows and token pair rows."""
    aligned = {
        doc_id: reference_alignment(text) for doc_id, text in sorted(texts.items())
    }
    counts = Counter(pair for _, links in aligned.values() for pair in set(links))
    max_counts = defaultdict(int)
    for (a, _), count in counts.items():
        max_counts[a] = max(max_counts[a], count)
    documents = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in range(2)),
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in links),
            sum(counts[pair] for pair in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for doc_id, (groups, links) in aligned.items()
    ]
    return documents, sorted(
        (a, b, count, count == max_counts[a]) for (a, b), count in counts.items()
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(st.text("ab the1.,-\n\t\r  é\u2581ж\x00日😀<s>") | st.text(), max_size=4)
)
def test_chunked_encoding_matches_sentencepiece(texts):
    assert MODEL.is_local and encode_texts(ENCODER, texts) == list(
        map(PIECES.encode, texts)
    )


def test_non_local_model_encodes_whole_texts():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert encode_texts(
        PieceEncoder(PieceModel(MODEL.definition, is_local=False)), texts
    ) == PIECES.encode(texts)


@pytest.mark.parametrize("seed", range(5))
def test_merge_runs_sums_counts_by_key(monkeypatch, seed):
    monkeypatch.setattr(spill_counts, "BLOCK_PAIRS", 4)
    rng = random.Random(seed)
    runs = [
        Counter(rng.choices(range(rng.choice([9, 400])), k=rng.randrange(200)))
        for _ in range(3 * seed)
    ]
    blocks = (
        [
            tuple(np.array(batch).T)
            for batch in itertools.batched(sorted(run.items()), 4)
        ]
        for run in runs
    )
    merged = [
        entry
        for pairs, counts in merge_runs(blocks)
        for entry in zip(pairs, counts, strict=True)
    ]
    assert merged == sorted(sum(runs, Counter()).items())


def test_alignment_matches_reference_after_many_spills_and_merge_passes(
    spark, monkeypatch, short_batches
):
    monkeypatch.setattr(spill_counts, "FAN_IN", 3)
    monkeypatch.setattr(spill_counts, "RUNS_PER_TASK", 6)
    with losing_executors(spark):
        alignment = align_tokenizers(
            make_dirty_df(spark, CORPUS),
            VOCABULARY,
            MODEL,
            radix_bits=1,
            spill_links=50,
        )
    expected_documents, expected_pairs = reference_results(CORPUS)
    assert (
        alignment.counts.n_spills > 9
        and sum(not row[1] for row in expected_documents) == 3
    )
    assert (
        max(Counter(a for a, _, _, is_best in expected_pairs if is_best).values()) > 1
    )
    assert collect_sorted_rows(alignment.documents()) == expected_documents
    assert collect_sorted_rows(alignment.pairs()) == expected_pairs
    parsed = {
        row[0]: list(map(tuple, row[1]))
        for row in alignment.aligned.select("doc_id", parse_groups()).collect()
    }
    assert parsed == {
        doc_id: reference_alignment(text)[0] for doc_id, text in CORPUS.items()
    }


def test_handles_min_and_max_bigint_doc_ids(spark):
    texts = {2**63 - 1: "one two", -(2**63): "two three", 0: None}
    alignment = align_tokenizers(
        frame(spark, TEXT_SCHEMA, texts.items()).coalesce(1), VOCABULARY, MODEL, keep=()
    )
    assert collect_sorted_rows(alignment.documents()) == [
        row[:-1] for row in reference_results(texts)[0]
    ]


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokenizers(
            frame(spark, TEXT_SCHEMA, []), Vocabulary.load("word_bpe_49k.json"), MODEL
        )
