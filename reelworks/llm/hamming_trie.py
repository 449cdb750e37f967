"""Hamming distance self-join of 64-bit keys using a binary trie.

The trie is implicit: a node is a range of sorted keys, and its children are the keys with a 0 and a 1 in the next bit.
Node pairs are traversed in batches. A pair's distance increases by one when its nodes take different branches, and the
pair is pruned once it exceeds the maximum distance, so distant keys are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from reelworks.llm.arrays import lengths_to_offsets

_PAIR_BATCH_SIZE = 1 << 15


def find_pairs_within_distance(
    keys: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of unique index pairs for keys in the same trie within Hamming distance ``max_distance``.

    Trie ``t`` is ``keys[offsets[t]:offsets[t + 1]]``, whose keys must be distinct, unsigned and sorted ascending.
    """
    ones_before = [
        lengths_to_offsets(keys >> bit & 1).astype(np.int32) for bit in range(64)
    ]
    low, high = offsets[:-1], offsets[1:]
    stack = [(63, np.array([low, high, low, high, np.zeros_like(low)], np.int32))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIR_BATCH_SIZE:
            stack.append((bit, pairs[:, _PAIR_BATCH_SIZE:]))
            pairs = pairs[:, :_PAIR_BATCH_SIZE]

        # When both nodes hold a single key there is no further branching, so compare all remaining bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1) | (
            bit < 0
        )
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            stack.append(
                (
                    bit - 1,
                    _expand_child_pairs(
                        pairs.compress(~is_leaf_pair, axis=1),
                        ones_before[bit],
                        max_distance,
                    ),
                )
            )


def find_component_roots(
    keys: np.ndarray, offsets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each key's connected component.

    Edges are streamed from ``find_pairs_within_distance`` and are not stored.
    """
    roots = np.arange(len(keys))
    for left, right in find_pairs_within_distance(keys, offsets, max_distance):
        while (needs_union := roots[left] != roots[right]).any():
            left = roots[left[needs_union]]
            right = roots[right[needs_union]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    return roots


def _expand_child_pairs(
    pairs: np.ndarray, ones_before: np.ndarray, max_distance: int
) -> np.ndarray:
    left_low, left_high, right_low, right_high, distances = pairs
    left_split = left_high - (ones_before[left_high] - ones_before[left_low])
    right_split = right_high - (ones_before[right_high] - ones_before[right_low])
    # When a node is paired with itself, child pair (1, 0) duplicates (0, 1), so force it to be pruned.
    mirrored_distances = np.where(left_low == right_low, max_distance, distances) + 1
    children = np.hstack(
        [
            [left_low, left_split, right_low, right_split, distances],
            [left_split, left_high, right_split, right_high, distances],
            [left_low, left_split, right_split, right_high, distances + 1],
            [left_split, left_high, right_low, right_split, mirrored_distances],
        ]
    )
    is_candidate = (
        (children[0] < children[1])
        & (children[2] < children[3])
        & (children[4] <= max_distance)
    )
    return children.compress(is_candidate, axis=1)
