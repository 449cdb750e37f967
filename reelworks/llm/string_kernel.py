"""The blended-spectrum presence kernel.

Each text is represented as the set of its character n-grams up to a maximum length, ignoring frequency. The kernel of
two texts is the size of the intersection of their sets, divided by the geometric mean of the two sizes. N-grams are
hashed into ``BUCKETS`` buckets, which bounds the set size regardless of text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelworks.llm.batches import get_chunk_slices

# The first buckets are reserved for single characters; longer n-grams are hashed into the rest.
_CHARACTER_BUCKETS = 1 << 16
_HASH_BITS = 20
BUCKETS = _CHARACTER_BUCKETS + (1 << _HASH_BITS)

_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_BYTES = 1 << 17
_BLOCK_TEXTS = 128


@dataclass(frozen=True)
class Spectra:
    """N-gram presence matrix for a block of texts: ``present[t, g]`` is true if text ``t`` contains ``grams[g]``."""

    grams: np.ndarray
    present: np.ndarray

    @classmethod
    def blocks(cls, texts: pa.Array, max_ngram: int) -> Iterator[Spectra]:
        """Yield the spectra of the full, lowercased texts, one block at a time.

        Each text is padded with a space on both sides so that its first and last words are treated like any other.
        """
        lowercased = pc.utf8_lower(texts.fill_null(""))
        for chunk in get_chunk_slices(
            lowercased, _BLOCK_BYTES, _BLOCK_BYTES // _BLOCK_TEXTS
        ):
            block = [f" {text} " for text in lowercased[chunk].to_pylist()]
            if block and len(block[0]) > _BLOCK_BYTES:
                yield cls._of_long_text(block.pop(0), max_ngram)
            if block:
                yield cls._of(block, max_ngram)

    @classmethod
    def _of_long_text(cls, text: str, max_ngram: int) -> Spectra:
        seen = np.zeros(BUCKETS, bool)
        for start in range(0, len(text), _BLOCK_BYTES):
            seen[
                cls._of(
                    [text[start : start + _BLOCK_BYTES + max_ngram - 1]], max_ngram
                ).grams
            ] = True
        ngrams = np.flatnonzero(seen).astype(np.int32)
        return cls(ngrams, np.ones((1, len(ngrams)), bool))

    @classmethod
    def _of(cls, texts: list[str], max_ngram: int) -> Spectra:
        codepoints = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        lengths = np.array([len(text) for text in texts], np.int64)
        hashes = np.ones(len(codepoints), np.uint32)
        # N-grams that would run past the end of their text go to a sentinel bucket.
        buckets = np.full((max_ngram, len(codepoints)), BUCKETS)
        remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
            len(codepoints)
        )
        for shift in range(min(max_ngram, len(codepoints))):
            count = len(codepoints) - shift
            hashes = (hashes[:count] + codepoints[shift:]) * _MULTIPLIER
            bucket_ids = (
                _CHARACTER_BUCKETS + (hashes >> (32 - _HASH_BITS))
                if shift
                else codepoints % _CHARACTER_BUCKETS
            )
            np.copyto(
                buckets[shift, :count],
                bucket_ids,
                where=remaining_chars[:count] > shift,
            )

        seen = np.zeros(BUCKETS + 1, bool)
        seen[buckets] = seen[BUCKETS] = True
        ngrams = np.flatnonzero(seen)
        column_by_bucket = np.empty(BUCKETS + 1, np.int32)
        column_by_bucket[ngrams] = np.arange(len(ngrams))
        present = np.zeros((len(texts), len(ngrams)), bool)
        present.ravel()[
            column_by_bucket.take(buckets)
            + np.repeat(np.arange(len(texts)) * len(ngrams), lengths)
        ] = True
        return cls(ngrams[:-1].astype(np.int32), present[:, :-1])

    def known(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' unit vectors restricted to a sorted vocabulary, and each column's vocabulary index."""
        indices, in_vocab = _lookup_ngrams(self.grams, vocabulary)
        norms = np.sqrt(
            np.count_nonzero(self.present, axis=1, keepdims=True), dtype=np.float32
        )
        return self.present.compress(in_vocab, axis=1) / norms, indices[in_vocab]

    def share_of_known_characters(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's distinct characters that are in the vocabulary."""
        num_chars = np.searchsorted(self.grams, _CHARACTER_BUCKETS)
        present, (_, in_vocab) = self.present[:, :num_chars], _lookup_ngrams(
            self.grams[:num_chars], vocabulary
        )
        return (present & in_vocab).sum(axis=1) / present.sum(axis=1)


@dataclass(frozen=True)
class Landmarks:
    """Reference texts against which the kernel is evaluated, stored as one presence bit per n-gram and landmark."""

    vocabulary: np.ndarray
    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, ngram_sets: list[np.ndarray]) -> Landmarks:
        vocabulary = np.unique(np.concatenate(ngram_sets))
        bits = np.zeros((len(vocabulary), -(-len(ngram_sets) // 8)), np.uint8)
        for index, ngrams in enumerate(ngram_sets):
            bits[np.searchsorted(vocabulary, ngrams), index // 8] |= 128 >> index % 8
        return cls(vocabulary, bits, np.sqrt([len(ngrams) for ngrams in ngram_sets]))

    def kernel(self, spectra: Spectra) -> np.ndarray:
        """Compute the kernel matrix between the texts and the landmarks."""
        vectors, indices = spectra.known(self.vocabulary)
        return vectors @ self._presence(indices) / self.norms

    def own_kernel(self) -> np.ndarray:
        return sum(block.T @ block for block in self._blocks()) / np.outer(
            self.norms, self.norms
        )

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to per-n-gram weights.

        Multiplying the texts' unit vectors by these weights equals ``kernel(...) @ coefficients`` but is much cheaper.
        """
        scaled = coefficients / self.norms[:, None]
        return np.concatenate(
            [block @ scaled for block in self._blocks()], dtype=np.float32
        )

    def _blocks(self, size: int = 8192) -> Iterator[np.ndarray]:
        return (
            self._presence(slice(start, start + size))
            for start in range(0, len(self.vocabulary), size)
        )

    def _presence(self, indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self.bits[indices], axis=1, count=len(self.norms)).astype(
            np.float32
        )


def _lookup_ngrams(
    ngrams: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's index in a sorted vocabulary and a mask of the n-grams that were found."""
    indices = np.minimum(np.searchsorted(vocabulary, ngrams), len(vocabulary) - 1)
    return indices, vocabulary[indices] == ngrams
