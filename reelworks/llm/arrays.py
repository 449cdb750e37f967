"""NumPy views of Arrow string arrays, and vectorized operations on array segments."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

_NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each segment."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function whose high output bits depend on every input bit."""
    values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    return (values ^ (values >> 29)) * GOLDEN_RATIO_64


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and the offsets of each text in it. Nulls are treated as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def classify_bytes(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Map each byte to its class using a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(class_table), np.uint8)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class WordSpans:
    """Word offsets in a text batch. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word ``bounds[t]``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, class_table: bytes = _NON_WHITESPACE_TABLE
    ) -> WordSpans:
        """Tokenize texts into runs of bytes with the same nonzero class. Splits on ASCII whitespace by default."""
        data, text_offsets = get_utf8_buffers(texts)
        byte_classes = classify_bytes(data, class_table)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        in_word = byte_classes != 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word's length and first and last eight bytes. Equal words get equal hashes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = (self.ends - self.starts).view(np.uint64)
        excess_bits = 64 - 8 * np.minimum(lengths, 8)
        head = uint64_windows[self.starts] << excess_bits
        tail = uint64_windows[np.maximum(self.ends - 8, self.starts)] << excess_bits
        return mix_hash64(mix_hash64(head + lengths) + tail)
