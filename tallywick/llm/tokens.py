"""Encode full texts to token ids using a Hugging Face ``tokenizers`` file."""

import itertools
import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallywick.llm.arrays import (
    byte_class,
    hash_spans,
    byte_class_mask,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)

# An encoder clears its cache once the cached pieces exceed this many bytes.
REMEMBERED_BYTES = 12 * 2**20
_SLOTS = 2**22
_PIECES_PER_CALL = 2_048

_SPACE = byte_class(rb"[ \n]")
_VISIBLE = byte_class(rb"[!-~]")
_ALPHANUMERIC = byte_class(rb"[0-9A-Za-z]")
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_TWO_BYTE_LEAD = byte_class(rb"[\xC3-\xDF]")
# Latin, Greek and Cyrillic letters with an optional leading space: a single match of the pre-tokenizer regex.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ϵЀ-ҁ]+$"


def _byte_level_alphabet() -> np.ndarray:
    """Build the byte-to-Unicode table: visible bytes map to themselves, the rest to code points from U+0100 up."""
    fallback_code_points = itertools.count(256)
    is_visible = [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
    return np.array(
        [
            byte if is_visible[byte] else next(fallback_code_points)
            for byte in range(256)
        ],
        "<u2",
    )


_BYTE_LETTERS = _byte_level_alphabet()


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition that is shipped to tasks, and the EOS id appended to every document."""

    definition: str
    end_id: int
    dtype: str
    cuts_words: bool

    @classmethod
    def load(
        cls, name: str, end_id: int = 0, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from a local directory, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            definition,
            end_id,
            "<u2" if max_id < 2**16 else "<u4",
            _is_plain_byte_level(json.loads(definition)),
        )

    def token_bytes(self) -> pa.BinaryArray:
        """Return the raw bytes of each id in a byte-level vocabulary. Special tokens map to their literal strings."""
        definition = json.loads(self.definition)
        if (definition["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("the vocabulary is not byte-level")
        byte_decoder = {
            code_point: byte for byte, code_point in enumerate(_BYTE_LETTERS.tolist())
        }
        bytes_by_id = {
            i: token.translate(byte_decoder).encode("latin-1")
            for token, i in definition["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        return pa.array(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)], pa.binary()
        )


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer applies the byte-level pre-tokenizer regex without any preprocessing."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in definition["added_tokens"])
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer regex splits regardless of context.

    These are before whitespace that follows a visible character, before punctuation that follows a letter or digit,
    and on both sides of a newline that precedes a visible character.
    """
    visible = byte_class_mask(data, _VISIBLE)
    alphanumeric = byte_class_mask(data, _ALPHANUMERIC)
    ends_visible = visible.copy()
    is_lead_byte = byte_class_mask(data, _TWO_BYTE_LEAD)
    ends_visible[1:] |= is_lead_byte[:-1]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        ends_visible[:-1] & byte_class_mask(data[1:], _SPACE)
        | alphanumeric[:-1] & (visible & ~alphanumeric)[1:]
    )
    newlines = np.flatnonzero((data[:-1] == ord("\n")) & (visible | is_lead_byte)[1:])
    is_split[newlines] = is_split[newlines + 1] = True
    return is_split


class CachingEncoder(ABC):
    """Base class for encoders that split texts into pieces and tokenize only the cache misses."""

    def __init__(self, dtype: np.dtype | str):
        self._dtype = dtype
        self._forget()

    @abstractmethod
    def _tokenize(self, pieces: pa.StringArray) -> pa.BinaryArray:
        """Return the packed token ids of each piece."""

    def _encode_cut(
        self, data: np.ndarray, offsets: np.ndarray, is_split: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts delimited by ``offsets`` to flat ids and offsets, splitting before ``is_split`` bytes."""
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        ids, piece_offsets = unpack_binary(self._ids_between(data, splits), self._dtype)
        return ids, piece_offsets[np.searchsorted(splits, offsets)]

    def _forget(self) -> None:
        self._pieces, self._ids, self._entry_in_slot = (
            pa.array([""]),
            pa.array([b""]),
            np.zeros(_SLOTS, np.int32),
        )

    def _ids_between(self, data: np.ndarray, splits: np.ndarray) -> pa.BinaryArray:
        """Return the ids of each piece. Cache lookups are by hash, with a byte comparison to rule out collisions."""
        if self._pieces.nbytes > REMEMBERED_BYTES:
            self._forget()
        pieces = pack_binary(data, splits, pa.string())
        slots = hash_spans(data, splits[:-1], splits[1:]) & (_SLOTS - 1)
        entries = self._entry_in_slot[slots.view(np.int64)]
        misses = np.flatnonzero(pc.not_equal(self._pieces.take(entries), pieces))
        uncached = pieces.take(misses).dictionary_encode()
        entries[misses] = self._entry_in_slot[slots[misses]] = (
            len(self._pieces) + uncached.indices.to_numpy()
        )
        batch_starts = range(0, len(uncached.dictionary), _PIECES_PER_CALL)
        new_ids = (
            self._tokenize(uncached.dictionary.slice(start, _PIECES_PER_CALL))
            for start in batch_starts
        )
        self._pieces = pa.concat_arrays([self._pieces, uncached.dictionary])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(entries)


class Encoder(CachingEncoder):
    """Produces the same ids as running the tokenizer on each full text, followed by the EOS id.

    Special token strings are treated as ordinary text. A few words make up most of a corpus, so for plain byte-level
    tokenizers, texts are split at positions that no token can span and each distinct piece is tokenized once. Other
    tokenizers receive unsplit texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary.dtype)
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets of each text."""
        ids, offsets = self.encode_open(texts)
        return np.insert(
            ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    def encode_open(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but without appending EOS ids."""
        data, offsets = unpack_binary(texts)
        is_split = (
            _find_safe_split_points(data)
            if self._vocabulary.cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        return self._encode_cut(data, offsets, is_split)

    def _tokenize(self, pieces: pa.StringArray) -> pa.BinaryArray:
        """Tokenize pieces. Plain words go directly to the model, which is much faster than the full pipeline."""
        is_word = pc.and_(
            pc.match_substring_regex(pieces, _PLAIN_WORD), self._vocabulary.cuts_words
        )
        delimited_bytes, _ = unpack_binary(
            pc.binary_join_element_wise(pieces.filter(is_word), "", ".")
        )
        byte_level_words = (
            _BYTE_LETTERS[delimited_bytes].tobytes().decode("utf-16-le").split(".")[:-1]
        )
        word_tokens = list(map(self._tokenizer.model.tokenize, byte_level_words))
        other_pieces = pieces.filter(pc.invert(is_word)).to_pylist()
        other_ids = [
            self._tokenizer.encode(piece, add_special_tokens=False).ids
            for piece in other_pieces
        ]

        ids = itertools.chain(
            map(attrgetter("id"), itertools.chain(*word_tokens)), *other_ids
        )
        lengths = np.fromiter(map(len, word_tokens + other_ids), np.int64)
        words_first = pack_binary(
            np.fromiter(ids, self._vocabulary.dtype), lengths_to_offsets(lengths)
        )
        return words_first.take(pc.sort_indices(pc.sort_indices(pc.invert(is_word))))


def worker_singleton[T](spark: SparkSession, make: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for a lazily created object that is shared, with its state, by all tasks on a Python worker."""
    # A worker deserializes a broadcast value once, and releases it when it moves on to other work.
    holder = spark.sparkContext.broadcast([])

    def get_instance():
        if not holder.value:
            holder.value.append(make())
        return holder.value[0]

    return get_instance


def worker_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Return a getter for the encoder shared by all tasks on a Python worker."""
    return worker_singleton(spark, partial(Encoder, vocabulary))
