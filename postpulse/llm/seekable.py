"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard tool can read the file sequentially. The seek table stores the frame sizes, which allows
random access to individual frames.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Struct layouts and magic numbers defined by the format.
_SKIPPABLE_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1


class SeekableWriter:
    """Buffers records and writes them in frames of about `frame_bytes`. A record never spans two frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, level: int = 3):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_SKIPPABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table))
            + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed = self._compressor.compress(self._frame)
            self._stream.write(compressed)
            self._entries.append(struct.pack(_ENTRY, len(compressed), len(self._frame)))
            self._frame.clear()


class SeekableReader:
    """Reads individual frames using the seek table at the end of the file."""

    def __init__(self, file: pa.NativeFile):
        footer_bytes = struct.calcsize(_FOOTER)
        footer_offset = max(0, file.size() - footer_bytes)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(footer_bytes, footer_offset).ljust(footer_bytes)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("The file does not end in a plain Zstandard seek table")
        table_bytes = num_frames * struct.calcsize(_ENTRY)
        entries = struct.iter_unpack(
            _ENTRY, file.read_at(table_bytes, footer_offset - table_bytes)
        )
        self._offsets = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame, verifying its checksum."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
