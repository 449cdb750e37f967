"""Read and write token id files in the Zstandard seekable format, with the following layout:

    one Zstandard frame per document
    a skippable metadata frame: the token id width in bytes, and the document ids
    a skippable seek table frame: each preceding frame's compressed size, decompressed size and checksum

Any Zstandard tool can decompress the file to a raw stream of token ids. Documents with a null id must come last.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and record layouts of the seekable format; all integers are little-endian.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")

_DOCUMENTS_MAGIC = 0x184D2A50


class CorruptFile(ValueError):
    """Raised when a token file is truncated or corrupt."""


class FrameWriter:
    def __init__(self, stream: BinaryIO, token_dtype: np.dtype, level: int):
        self._stream = stream
        self._id_type = token_dtype
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(self._id_type, copy=False).tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        non_null_ids = np.array(
            [doc_id for doc_id in self.doc_ids if doc_id is not None], "<i8"
        )
        self._write_frame(
            _build_skippable_frame(
                _DOCUMENTS_MAGIC,
                bytes([self._id_type.itemsize]) + non_null_ids.tobytes(),
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self.doc_ids) + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))


class FrameReader:
    """Random-access reader that loads the seek table and metadata eagerly and reads document frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_start = stream.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._read(footer_start, _FOOTER.size))
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise CorruptFile("the file does not end with a seek table")
        entries = self._read(
            footer_start - n_frames * _ENTRY.size, n_frames * _ENTRY.size
        )
        self._sizes, content_sizes, self._checksums = (
            np.frombuffer(entries, "<u4").reshape(-1, 3).T.astype(np.int64)
        )
        self._positions = np.cumsum(self._sizes) - self._sizes

        metadata = self._frame(n_frames - 1)[_SKIPPABLE_HEADER.size :]
        self._id_type = np.dtype(f"<u{metadata[0]}")
        non_null_ids = np.frombuffer(metadata[1:], "<i8").tolist()
        self.doc_ids: list[int | None] = non_null_ids + [None] * (
            n_frames - 1 - len(non_null_ids)
        )
        self.tokens_before = (
            np.cumsum(content_sizes) - content_sizes
        ) // self._id_type.itemsize

    def ids(self, frame_index: int) -> np.ndarray:
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFile(f"frame {frame_index} cannot be decompressed") from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptFile(f"frame {frame_index} does not match its checksum")
        return np.frombuffer(content, self._id_type)

    def _frame(self, frame_index: int) -> bytes:
        return self._read(
            int(self._positions[frame_index]), int(self._sizes[frame_index])
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFile("the file is too short")
        self._stream.seek(offset)
        return self._stream.read(size)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
