"""Split texts into overlapping passages so that identical word windows get the same anchor.

A window's anchor is the minimum hash of its word n-grams (winnowing; Schleimer, Wilkerson and Aiken, 2003). It depends
only on the window's words. Adjacent windows usually share an anchor, and each such run of windows forms a passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from reelworks.llm.arrays import GOLDEN_RATIO_64, WordSpans, concat_ranges, mix_hash64

# Longer runs of windows, which occur only in repetitive text, are split into multiple passages.
MAX_WINDOWS = 64

_ANCHOR_WORDS = 8
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Passages:
    """Parallel arrays of each passage's ``text`` index, word ``offset``, number of ``windows`` and ``anchor`` hash.

    Each window belongs to exactly one passage. ``recurs`` is true if the anchor occurs more than once in the passage.
    """

    text: np.ndarray
    offset: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray

    @classmethod
    def of(cls, words: WordSpans, window_size: int) -> Passages:
        ngram_size = min(_ANCHOR_WORDS, window_size)
        hashes = _hash_windows(words.hashes(), ngram_size)
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - window_size + 1, 0)
        )
        anchor_positions = _sliding_argmin(hashes, window_size - ngram_size + 1)[starts]
        anchors = hashes[anchor_positions]
        text_indices = np.repeat(
            np.arange(len(words.counts)), np.maximum(words.counts - window_size + 1, 0)
        )

        is_run_start = np.ones(len(starts), bool)
        is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        window_ids = np.arange(len(starts))
        first = np.flatnonzero(
            (window_ids - np.maximum.accumulate(window_ids * is_run_start))
            % MAX_WINDOWS
            == 0
        )
        window_counts = np.diff(first, append=len(starts))
        offsets = starts[first] - words.bounds[text_indices[first]]
        anchor_repeats = (
            anchor_positions[first] != anchor_positions[first + window_counts - 1]
        )
        return cls(
            text_indices[first],
            offsets,
            window_counts,
            anchors[first].view(np.int64),
            anchor_repeats,
        )


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for shift in range(width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + num_windows]
    return mix_hash64(combined)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing only the high 32 bits."""
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)
