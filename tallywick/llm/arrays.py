"""NumPy views of Arrow text columns, for vectorized processing of millions of words without a Python loop.

A list of lists is stored as flat values plus *offsets*: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# A task processes about this much text at a time, which bounds its memory usage.
SLICE_BYTES = 2**20

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table that flags the bytes matching a regular expression."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTERS = byte_class(rb"[A-Za-z\x80-\xFF]")
LETTERS_AND_DIGITS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def byte_class_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``keys`` are constant. The arrays must have equal length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct column from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_binary(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Pack flat values into an Arrow column that holds the raw bytes of each list."""
    if values.nbytes >= 2**31:
        raise OverflowError("a column cannot hold 2 GB or more")
    byte_offsets = pa.py_buffer(offsets.astype(np.int32) * np.int32(values.itemsize))
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def unpack_binary(
    column: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a non-null string or binary column. Inverse of :func:`pack_binary`."""
    large_column = column.cast(pa.large_binary())
    _, offset_buffer, data = large_column.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_column) + 1, 8 * large_column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def stretches(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Return slices of consecutive lists, each covering about ``size`` values or one longer list."""
    cumulative_sizes = offsets[:-1] + np.arange(len(offsets) - 1)
    return itertools.starmap(
        slice, itertools.pairwise(run_offsets(cumulative_sizes // size).tolist())
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, so that each slice has about ``SLICE_BYTES`` in its ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in stretches(unpack_binary(batch["text"])[1], SLICE_BYTES)
        )


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group batches sorted by the integer column ``key`` into one iterator of batches per key value."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in itertools.pairwise(
            run_offsets(batch[key].to_numpy()).tolist()
        )
    )
    return itertools.groupby(runs, lambda run: run[key][0].as_py())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must not be empty."""
    n_chunks = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(n_chunks)
    chunk_starts = np.repeat(starts - 8 * chunk_offsets[:-1], n_chunks) + np.arange(
        0, 8 * chunk_offsets[-1], 8
    )
    remaining_bytes = np.repeat(ends, n_chunks) - chunk_starts
    chunks = (
        sliding_uint64(data)[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        mix64(mix64(chunks) + remaining_bytes.view(np.uint64)), chunk_offsets[:-1]
    )


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each run of hashes, using prefix sums."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


@dataclass(frozen=True)
class Words:
    """Tokenized texts: word ``k`` is ``data[starts[k]:ends[k]]``, and ``offsets`` groups the words by text."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes) -> "Words":
        """Tokenize texts into maximal runs of bytes that belong to a :func:`byte_class`."""
        data, text_offsets = unpack_binary(texts)
        in_word = byte_class_mask(data, word_bytes)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets[:-1], starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.StringArray:
        gaps_and_words = pack_binary(
            self.data,
            np.append(0, np.column_stack([self.starts, self.ends])),
            pa.string(),
        )
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))

    def vocabulary(self) -> tuple[pa.StringArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        encoded = self.strings().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()
