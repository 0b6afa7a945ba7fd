"""The seekable Zstandard format: independent frames followed by a seek table of frame sizes in a skippable frame.

Any Zstandard decoder can read the file sequentially. Decoders that support the seek table get random access to frames.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from tallywick.llm.arrays import lengths_to_offsets

# Magic numbers, checksum flag and struct layouts from version 0.1 of the format.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
HEADER, HEADER_BYTES = "<II", 8
SEEK_TABLE_ENTRY = np.dtype(
    [("stored_bytes", "<u4"), ("content_bytes", "<u4"), ("checksum", "<u4")]
)
FOOTER, FOOTER_BYTES = "<IBI", 9


def _frame_checksum(frame: bytes) -> int:
    """Return the frame's trailing checksum: the low 32 bits of its content's XXH64, as stored in the seek table."""
    return int.from_bytes(frame[-4:], "little")


class SeekableWriter:
    """Appends frames to a stream, keeping only their seek table entries in memory."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> int:
        """Compress and write one frame, and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append((len(frame), len(content), _frame_checksum(frame)))
        return len(self._entries) - 1

    def finish(self) -> None:
        entries = np.array(self._entries, SEEK_TABLE_ENTRY)
        seek_table = entries.tobytes() + struct.pack(
            FOOTER, len(entries), HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Reads individual frames from a checksummed file. Raises ``ValueError`` if the file is truncated or corrupt."""

    def __init__(self, file: pa.NativeFile):
        self._file, size = file, file.size()
        footer = file.read_at(FOOTER_BYTES, max(size - FOOTER_BYTES, 0)).rjust(
            FOOTER_BYTES
        )
        n_frames, flags, magic = struct.unpack(FOOTER, footer)
        table_bytes = n_frames * SEEK_TABLE_ENTRY.itemsize + FOOTER_BYTES
        table_start = size - table_bytes - HEADER_BYTES
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC) or table_start < 0:
            raise ValueError("the file does not end in a seek table with checksums")
        seek_table = file.read_at(size - table_start, table_start)
        self._entries = np.frombuffer(
            seek_table, SEEK_TABLE_ENTRY, n_frames, HEADER_BYTES
        )
        self._starts = lengths_to_offsets(self._entries["stored_bytes"])
        if (
            struct.unpack_from(HEADER, seek_table) != (SKIPPABLE_MAGIC, table_bytes)
            or self._starts[-1] != table_start
        ):
            raise ValueError("the seek table does not fit the file")

    def __len__(self) -> int:
        return len(self._entries)

    def frame(self, index: int) -> bytes:
        """Fetch one frame with a single read and return its decompressed content."""
        stored_bytes, content_bytes, checksum = self._entries[index].tolist()
        frame = self._file.read_at(stored_bytes, self._starts[index])
        try:
            if (zstandard.frame_content_size(frame), _frame_checksum(frame)) == (
                content_bytes,
                checksum,
            ):
                return zstandard.decompress(frame)
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged: {error}") from error
        raise ValueError(
            f"frame {index} is damaged: it is not the one that the seek table lists"
        )
