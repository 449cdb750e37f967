"""Learned space partitions (Dong, Indyk, Razenshteyn and Wagner, 2020), fitted on a sample of vectors.

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax classifier is then trained to
predict which partitions contain a given vector's neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_GRAPH_NEIGHBOURS = 10
_BLOCK_SIZE = 256
_SMOOTHING_STEPS = 12
_SWAP_PASSES = 8
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class PartitionRouter:
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_partitions: int) -> PartitionRouter:
        neighbours = build_knn_graph(sample, _GRAPH_NEIGHBOURS)
        partition_ids = partition_graph(sample, neighbours, n_partitions)
        centre = np.median(sample, axis=0)
        scale = np.median(np.sqrt(np.square(sample - centre).mean(axis=1))) or 1.0
        coefficients = _fit_softmax(
            (sample - centre) / scale,
            np.column_stack([partition_ids, partition_ids[neighbours]]),
            n_partitions,
        )
        weights = coefficients[:-1] / scale
        return cls(weights, coefficients[-1] - centre @ weights)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.weights + self.biases).argmax(axis=1)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(
            -(vectors @ self.weights + self.biases), axis=1, kind="stable"
        )


def build_knn_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest neighbours, or of all other vectors if there are fewer."""
    k = min(k, len(vectors) - 1)
    squared_norms = np.square(vectors).sum(axis=1)
    blocks = []
    for start in range(0, len(vectors), _BLOCK_SIZE):
        distances = squared_norms - 2 * vectors[start : start + _BLOCK_SIZE] @ vectors.T
        np.fill_diagonal(distances[:, start:], np.inf)
        blocks.append(np.argpartition(distances, k, axis=1)[:, :k].copy())
    return np.concatenate(blocks)


def partition_graph(
    vectors: np.ndarray, neighbours: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Assign each graph node to a partition by recursive bisection. Partition sizes are equal up to rounding."""
    partition_ids = np.zeros(len(vectors), np.int64)
    out_edges = np.stack(
        [np.repeat(np.arange(len(vectors)), neighbours.shape[1]), neighbours.ravel()]
    )
    stack = [
        (np.arange(len(vectors)), np.hstack([out_edges, out_edges[::-1]]), n_partitions)
    ]
    while stack:
        nodes, edges, n_parts = stack.pop()
        if n_parts == 1:
            continue
        is_upper = _bisect(
            vectors[nodes], edges, len(nodes) * (n_parts // 2) // n_parts
        )
        partition_ids[nodes[is_upper]] += n_parts // 2
        for side_mask, n_side_parts in (
            (~is_upper, n_parts // 2),
            (is_upper, n_parts - n_parts // 2),
        ):
            local_indices = np.cumsum(side_mask) - 1
            stack.append(
                (
                    nodes[side_mask],
                    local_indices[edges[:, side_mask[edges].all(axis=0)]],
                    n_side_parts,
                )
            )
    return partition_ids


def _bisect(vectors: np.ndarray, edges: np.ndarray, lower_size: int) -> np.ndarray:
    """Bisect the graph and return a boolean mask of the nodes in the upper partition.

    Projections onto the first principal component are smoothed over the edges to approximate the Fiedler vector, whose
    order gives the initial cut. The cut is refined by swapping nodes with most of their edges on the other side, taking
    the same number from each side.
    """
    n_nodes, (sources, targets) = len(vectors), edges
    centred = vectors - vectors.mean(axis=0)
    scores = centred @ np.linalg.svd(centred, full_matrices=False)[2][0]
    degrees = np.bincount(sources, minlength=n_nodes)
    for _ in range(_SMOOTHING_STEPS):
        scores = (scores + np.bincount(sources, scores[targets], n_nodes)) / (
            1 + degrees
        )
    is_upper = np.ones(n_nodes, bool)
    is_upper[np.argsort(scores, kind="stable")[:lower_size]] = False

    for _ in range(_SWAP_PASSES):
        gains = (
            2 * np.bincount(sources, is_upper[sources] != is_upper[targets], n_nodes)
            - degrees
        )
        candidates = np.argsort(-gains, kind="stable")[: np.count_nonzero(gains > 0)]
        to_lower = candidates[is_upper[candidates]]
        to_upper = candidates[~is_upper[candidates]]
        # Swap only half of the candidates to keep neighbours from oscillating between sides.
        n_swaps = (min(len(to_lower), len(to_upper)) + 1) // 2
        is_upper[to_lower[:n_swaps]], is_upper[to_upper[:n_swaps]] = False, True
    return is_upper


def _fit_softmax(
    features: np.ndarray, labels: np.ndarray, n_classes: int
) -> np.ndarray:
    """Fit a softmax classifier with Adam and return its weights, with the biases as the last row.

    Each example's soft target is the class distribution in its row of ``labels``.
    """
    features = np.column_stack([features, np.ones(len(features))])
    weights, first_moment, second_moment = np.zeros((3, features.shape[1], n_classes))
    rng = np.random.default_rng(0)
    for step in range(1, _TRAINING_STEPS + 1):
        batch_indices = rng.integers(len(features), size=_BLOCK_SIZE)
        logits = features[batch_indices] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors,
            (np.arange(_BLOCK_SIZE)[:, None], labels[batch_indices]),
            1 / labels.shape[1],
        )
        gradient = features[batch_indices].T @ errors / _BLOCK_SIZE
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights
