"""Batch tokenization using a ``tokenizers`` definition file."""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelworks.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    classify_bytes,
    get_utf8_buffers,
)
from reelworks.llm.batches import get_chunk_slices

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_BYTES = 16 << 20
_TOKENIZER_CALL_BYTES = 64 << 10
_WORDS_PER_LINE = 64

# UTF-8 byte classes, in order: space or line feed; full stop or comma; ASCII letter; any other byte that cannot end a
# Unicode whitespace character; and the lead byte of an accented Latin letter, which never ends a character.
_GAP = 1
_STOP = 2
_LETTER = 3
_SOLID = 4
_ACCENT = 5
_WHITESPACE_LAST_BYTES = {
    chr(code).encode()[-1]: 0 for code in range(0x3001) if chr(code).isspace()
}
_EXPLICIT_BYTE_CLASSES = {
    b" \n": _GAP,
    b".,": _STOP,
    string.ascii_letters.encode(): _LETTER,
    b"\xc3": _ACCENT,
}
_CLASS_BY_BYTE = _WHITESPACE_LAST_BYTES | {
    byte: byte_class
    for members, byte_class in _EXPLICIT_BYTE_CLASSES.items()
    for byte in members
}
_BYTE_CLASSES = bytes(_CLASS_BY_BYTE.get(byte, _SOLID) for byte in range(256))


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, which is serialized with the tasks, and the end-of-document token id."""

    definition: str
    end_id: int = 0

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> Vocabulary:
        """Load a tokenizer file on the driver. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file.read_text(encoding="utf-8"), end_id)

    @property
    def id_type(self) -> np.dtype:
        """The token id dtype: little-endian uint16 if all ids fit, otherwise little-endian uint32."""
        return _get_encoder(self).id_type

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending the end id to each text. Nulls are treated as empty."""
        encoded = _get_encoder(self).encode(texts)
        # Python workers are reused across tasks, and Arrow would retain the freed buffers for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        return encoded


class _CachingEncoder:
    """Encoder that tokenizes each distinct word once and caches the ids, up to ``_REMEMBERED_BYTES``.

    A byte-level tokenizer never merges across the start of a whitespace run, or between a letter and the punctuation
    after it, so splitting there does not change the ids. Other tokenizers receive the full texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        self._by_word = _encodes_words_independently(self._tokenizer)
        self._token_bytes = _bytes_per_token(self._tokenizer)
        self.id_type = np.dtype(
            "<u2" if max(len(self._token_bytes) - 1, self._end_id) < 1 << 16 else "<u4"
        )
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_utf8_buffers(texts)
        if self._by_word:
            is_boundary = _find_word_boundaries(data)
            is_boundary[text_offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            words = to_binary_array(data, word_offsets).dictionary_encode()
            ids_by_word = self._look_up(words.dictionary).take(words.indices)
            ids = ids_by_word.values.to_numpy()
            offsets = ids_by_word.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ]
        else:
            ids, offsets = self._tokenize(to_binary_array(data, text_offsets))
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, tokenizing only the cache misses. The words must be distinct."""
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        new_ids = self._tokenize_words(new_words)
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in bulk, concatenating them into lines wherever tokens cannot merge across the boundary.

        Per-word offsets are recovered from the tokens' byte lengths.
        """
        data, offsets = get_utf8_buffers(words)
        starts_line = ~_find_word_boundaries(data)[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_LINE == 0
        )
        ids, _ = self._tokenize(to_binary_array(data, offsets[starts_line]))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, lengths = [], []
        for chunk in get_chunk_slices(texts, _TOKENIZER_CALL_BYTES):
            strings = texts[chunk].cast(pa.string()).to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            id_chunks.append(np.fromiter(chain.from_iterable(ids), self.id_type))
            lengths += map(len, ids)
        return np.concatenate(id_chunks), lengths_to_offsets(lengths)


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where it is safe to split. The start and end of the data are false."""
    classes = classify_bytes(data, _BYTE_CLASSES)
    is_non_space = classes > _GAP
    is_non_space[1:] |= classes[:-1] == _ACCENT
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & (classes[1:] == _GAP) | (
        classes[:-1] == _LETTER
    ) & (classes[1:] == _STOP)
    return is_boundary


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray:
    """Return byte lengths by token id. A byte-level vocabulary uses one character per byte, except in added tokens."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    sizes |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            _find_word_boundaries(np.frombuffer(token.content.encode(), np.uint8)).any()
            for token in added_tokens
        )
    )
