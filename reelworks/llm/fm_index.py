"""A compressed FM-index over word ids with vectorized backward search (Ferragina and Manzini, 2000)."""

from __future__ import annotations

import numpy as np

# The symbol that terminates every passage. Word ids start at 1.
SEPARATOR = 0

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
_SEARCH_BATCH_SIZE = 8192


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._blocks)
        self._ones_before = np.cumsum(popcounts, dtype=np.int32) - popcounts

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block_indices = positions >> 6
        masked_blocks = self._blocks.take(block_indices) & _LOW_BIT_MASKS.take(
            positions & 63
        )
        return self._ones_before.take(block_indices) + np.bitwise_count(masked_blocks)


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, in the pointerless wavelet matrix layout.

    The tree is shaped by a prefix code, so frequent symbols have shallow leaves. The levels therefore use at most
    one bit per symbol more than the sequence's entropy (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        self._codes, self._depths = _build_prefix_code(counts)
        self._levels: list[tuple[BitVector, int]] = []
        self.n_bits = 0
        # Set a sentinel bit above the last bit of each code to mark its end.
        codes = (self._codes | np.int64(1) << self._depths).take(symbols)
        while len(codes):
            bits = (codes & 1).astype(bool)
            zero_bit_codes = codes.compress(~bits)
            self._levels.append((BitVector(bits), len(zero_bit_codes)))
            self.n_bits += len(bits)
            codes = np.concatenate([zero_bit_codes, codes.compress(bits)]) >> 1
            codes = codes[: np.count_nonzero(codes > 1)]
        self._leaf_shifts = (
            np.cumsum(counts)
            - counts
            - self._descend(np.arange(len(counts)), np.zeros_like(counts))
        )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: for each symbol, count all smaller symbols plus equal ones before its position."""
        return self._descend(symbols, positions) + self._leaf_shifts.take(symbols)

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to its symbol's leaf. Sorting by descending depth keeps the active queries contiguous."""
        depths = self._depths.take(symbols)
        order = np.argsort(-depths, kind="stable")
        codes = self._codes.take(symbols.take(order))
        level_positions = positions.take(order, axis=-1)
        level_positions[..., np.count_nonzero(depths) :] = 0
        active_counts = len(symbols) - np.cumsum(np.bincount(depths))[:-1]
        for level, count in enumerate(active_counts):
            (bits, n_zeros), active_positions = (
                self._levels[level],
                level_positions[..., :count],
            )
            ones_before = bits.rank(active_positions)
            active_positions -= ones_before
            active_positions += (codes[:count] >> level & 1) * (
                n_zeros + ones_before - active_positions
            )
        leaf_positions = np.empty_like(level_positions)
        leaf_positions[..., order] = level_positions
        return leaf_positions


class FMIndex:
    """Stores the Burrows-Wheeler transform of its passages in a wavelet tree, without the text or suffix array."""

    def __init__(self, symbols: np.ndarray, duplicate_mask: np.ndarray):
        """Index ``SEPARATOR``-terminated passages in ``symbols``. Those flagged in ``duplicate_mask`` count twice."""
        suffix_array = _build_suffix_array(symbols)
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._doubled = BitVector(duplicate_mask[suffix_array])

    def matching_statistics(
        self, symbols: np.ndarray, ends: np.ndarray, at_least: int, limit: int
    ) -> np.ndarray:
        """For each exclusive end offset, return the length of the longest match with ``at_least`` or more occurrences.

        ``symbols`` holds passages encoded with the index's word ids. Matches never cross a separator, and their length
        is capped at ``limit``.
        """
        lengths = np.zeros(len(ends), np.int64)
        for batch_start in range(0, len(ends), _SEARCH_BATCH_SIZE):
            query_indices = np.arange(
                batch_start, min(batch_start + _SEARCH_BATCH_SIZE, len(ends))
            )
            intervals = np.repeat([[0], [self._size]], len(query_indices), axis=1)
            for length in range(1, limit + 1):
                prev_symbols = symbols[ends[query_indices] - length]
                intervals = self._transform.sorted_rank(prev_symbols, intervals)
                low, high = intervals + self._doubled.rank(intervals)
                is_match = (high - low >= at_least) & (prev_symbols != SEPARATOR)
                query_indices = query_indices[is_match]
                intervals = intervals.compress(is_match, axis=1)
                if not len(query_indices):
                    break
                lengths[query_indices] = length
        return lengths


def _build_prefix_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's Shannon code (least significant bit first) and code length (0 for unused symbols).

    Each level lists the 0-children of the previous level's internal nodes, then their 1-children. Leaves come last, so
    symbols whose codes end at that level can be truncated without moving the others.
    """
    depths = np.zeros(len(counts), np.int8)
    depths[counts > 0] = np.maximum(
        np.ceil(np.log2(counts.sum() / counts[counts > 0])), 1
    )
    internal_counts = [1]
    for n_leaves in np.bincount(depths)[1:]:
        internal_counts.append(2 * internal_counts[-1] - n_leaves)
    codes, nodes = np.zeros((2, len(counts)), np.int64)
    for depth in range(len(internal_counts) - 1, 0, -1):
        nodes[depths == depth] = np.arange(
            internal_counts[depth], 2 * internal_counts[depth - 1]
        )
        bits = nodes >= internal_counts[depth - 1]
        nodes -= bits * internal_counts[depth - 1]
        codes = codes << 1 | bits
    return codes, depths


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. Separators sort first, by position."""
    suffix_array = np.argsort(symbols, kind="stable")
    ranks = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = np.where(
        symbols[suffix_array] == SEPARATOR, tied - len(symbols), symbols[suffix_array]
    )
    prefix_length = 1
    while len(tied):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffix_array[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied.compress(~(is_group_start[:-1] & is_group_start[1:]))
        starts = suffix_array[tied]
        keys = ranks[starts] * len(symbols) + ranks[starts + prefix_length]
        order = np.argsort(keys)
        suffix_array[tied], keys = starts[order], keys[order]
        prefix_length *= 2
    return suffix_array
