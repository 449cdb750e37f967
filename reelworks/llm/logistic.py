"""Logistic regression on the most predictive words and a few numeric features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelworks.llm.arrays import WordSpans

# Words are runs of letters and digits, or of ASCII punctuation such as "!!". Other symbols are only delimiters.
_BYTE_CLASSES = bytes(
    0 if byte <= 32 else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\p{L}\p{M}\p{N}\x00-\x7F]"
_NUM_SWEEPS = 40
# A word is significant if its log-likelihood ratio exceeds this fraction of the maximum expected by chance.
_SIGNIFICANCE = 0.65


def hash_word_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct 32-bit hashes of each text's lowercased words."""
    words = WordSpans.of(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SYMBOL_PATTERN, " "
        ),
        _BYTE_CLASSES,
    )
    text_indices = np.repeat(np.arange(len(texts), dtype=np.uint64), words.counts)
    keys = np.sort(text_indices << 32 | words.hashes() >> 32)
    keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1, dtype=np.uint64))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), keys.astype(np.uint32).view(np.int32)
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class LinearModel:
    words: np.ndarray
    word_weights: np.ndarray
    input_weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: pa.ListArray,
        inputs: np.ndarray,
        labels: np.ndarray,
        max_words: int,
        penalty: float,
    ) -> LinearModel:
        """Fit by coordinate descent, using at most ``max_words`` word features.

        ``penalty`` is the L2 strength. L2 spreads weight across co-occurring words, so each is also predictive alone.
        """
        words = _select_predictive_words(features, labels, max_words)
        rows, word_ids = _find_feature_indices(features, words)
        rows_by_word = np.split(
            rows[np.argsort(word_ids, kind="stable")], np.cumsum(np.bincount(word_ids))
        )[:-1]
        all_rows = slice(None)
        columns = [(all_rows, values) for values in (1.0, *inputs.T)] + [
            (row_idx, 1.0) for row_idx in rows_by_word
        ]

        weights = np.zeros(len(columns))
        weights[0] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        margins = np.full(len(labels), weights[0])
        for _ in range(_NUM_SWEEPS):
            for col_idx, (row_idx, values) in enumerate(columns):
                probs = sigmoid(margins[row_idx])
                ridge = penalty if col_idx else 1e-6
                gradient = ((probs - labels[row_idx]) * values).sum() + ridge * weights[
                    col_idx
                ]
                hessian = (probs * (1 - probs) * values**2).sum() + ridge
                step = min(max(-gradient / hessian, -1), 1)
                weights[col_idx] += step
                margins[row_idx] += step * values

        (bias,), input_weights, word_weights = np.split(
            weights, [1, 1 + inputs.shape[1]]
        )
        return cls(words, word_weights, input_weights, float(bias))

    def margins(self, features: pa.ListArray, inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        rows, word_ids = _find_feature_indices(features, self.words)
        return (
            self.bias
            + inputs @ self.input_weights
            + np.bincount(rows, self.word_weights[word_ids], len(features))
        )


def _find_feature_indices(
    features: pa.ListArray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word index of every feature found in ``words``."""
    word_ids = pc.index_in(features.flatten(), value_set=pa.array(words))
    matches = np.flatnonzero(word_ids.is_valid().to_numpy(zero_copy_only=False))
    row_ends = np.cumsum(features.value_lengths().to_numpy())
    return (
        np.searchsorted(row_ends, matches, side="right"),
        word_ids.drop_null().to_numpy(),
    )


def _select_predictive_words(
    features: pa.ListArray, labels: np.ndarray, max_words: int
) -> np.ndarray:
    """Select words significantly associated with the positive class by a likelihood-ratio test, strongest first.

    Negatively associated words are excluded, so padding a text with benign words cannot evade the classifier.
    """
    counts = pc.value_counts(features.flatten())
    words, doc_freqs = (
        column.to_numpy()
        for column in counts.filter(pc.greater(counts.field(1), 1)).flatten()
    )
    if not len(words):
        return words
    positive_word_ids = pc.index_in(
        features.filter(labels > 0).flatten(), value_set=pa.array(words)
    )
    positive_counts = np.bincount(
        positive_word_ids.drop_null().to_numpy(), minlength=len(words)
    )
    with_word = _log_likelihood(positive_counts, doc_freqs)
    without_word = _log_likelihood(
        labels.sum() - positive_counts, len(labels) - doc_freqs
    )
    gains = with_word + without_word - _log_likelihood(labels.sum(), len(labels))
    gains[positive_counts <= doc_freqs * labels.mean()] = 0
    best = np.lexsort((words, -gains))[:max_words]
    return words[best[gains[best] > _SIGNIFICANCE * np.log(len(words))]]


def _log_likelihood(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the Bernoulli log-likelihood at the maximum-likelihood success rate."""
    return sum(
        n * np.log(np.maximum(n, 1) / np.maximum(trials, 1))
        for n in (successes, trials - successes)
    )
