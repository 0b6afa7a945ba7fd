"""Encode full texts to token ids using a ``sentencepiece`` model file."""

import itertools
import os
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallywick.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary
from tallywick.llm.tokens import CachingEncoder

# The meta symbol SentencePiece uses to represent a space.
SPACE_MARK = "\u2581"


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model that is shipped to executors with each task.

    ``is_local`` indicates whether texts can safely be split at any position that no piece spans.
    """

    definition: bytes
    is_local: bool

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "PieceModel":
        """Load a model file from a local directory, defaulting to the ``TOKENIZER_DIR`` environment variable."""
        model_proto = Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        return cls(
            model_proto, _is_local(SentencePieceProcessor(model_proto=model_proto))
        )

    def token_bytes(self) -> pa.BinaryArray:
        """Return the byte string of each token, indexed by token id."""
        return pa.array(
            _token_bytes(SentencePieceProcessor(model_proto=self.definition)),
            pa.binary(),
        )


def _token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = enumerate(model.id_to_piece(list(range(len(model)))))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(i)
            else piece.replace(SPACE_MARK, " ").encode()
        )
        for i, piece in pieces
    ]


def _is_local(model: SentencePieceProcessor) -> bool:
    """Return whether the model can encode segments of a text independently.

    This requires that normalization only prepends a space, that a newline is always a standalone token, and that all
    scores are integers, which rules out rounding errors.
    """
    characters = map(
        chr, itertools.chain(range(0xD800), range(0xE000, sys.maxunicode + 1))
    )
    probe = f"  {''.join(characters)}  "
    return (
        model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
        and [token for token in _token_bytes(model) if b"\n" in token] == [b"\n"]
        and all(
            score.is_integer() for score in model.get_score(list(range(len(model))))
        )
    )


class PieceEncoder(CachingEncoder):
    """A caching encoder that produces the same token ids as running the model on each full text.

    Texts are split between any two characters that are never adjacent within a piece, and each distinct segment is
    encoded once. If the model does not support splitting, texts are encoded whole.
    """

    def __init__(self, model: PieceModel):
        self._model = SentencePieceProcessor(model_proto=model.definition)
        self._is_local = model.is_local
        super().__init__(np.min_scalar_type(len(self._model)))
        # Prefix each segment with a newline so the model's dummy prefix space cannot merge into the first piece.
        self._lead = "\n" if model.is_local else ""
        self._n_lead_ids = len(self._model.encode(self._lead))
        self._may_cut = np.full((256, 256), model.is_local)
        self._may_cut[:, 0x80:0xC0] = False
        for token in _token_bytes(self._model):
            self._may_cut[list(token[:-1]), list(token[1:])] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. An empty text produces no tokens."""
        if self._is_local:
            normalized = pc.binary_join_element_wise(
                " ", pc.replace_substring(texts, SPACE_MARK, " "), ""
            )
            texts = pc.if_else(pc.equal(texts, ""), texts, normalized)
        data, offsets = unpack_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return self._encode_cut(data, offsets, is_boundary)

    def _tokenize(self, segments: pa.StringArray) -> pa.BinaryArray:
        prefixed = pc.binary_join_element_wise(self._lead, segments, "").to_pylist()
        ids = [
            segment_ids[self._n_lead_ids :]
            for segment_ids in self._model.encode(prefixed, num_threads=1)
        ]
        lengths = np.fromiter(map(len, ids), np.int64)
        return pack_binary(
            np.fromiter(itertools.chain.from_iterable(ids), self._dtype),
            lengths_to_offsets(lengths),
        )
