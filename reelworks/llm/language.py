"""Language identification using one-vs-rest kernel ridge regression with a string kernel.

The regression is restricted to the span of a few landmark texts (the Nystroem method). With ``K`` the kernel between
training texts and landmarks, ``L`` the kernel among landmarks and ``Y`` the one-hot labels, the coefficients solve
``(K^T K + ridge * L) A = K^T Y``. Tasks aggregate both products, so only landmark-sized matrices are collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.llm.batches import map_batches, make_text_udf
from reelworks.llm.columns import unwrap_rows, wrap_rows
from reelworks.llm.sampling import bounded_sample
from reelworks.llm.string_kernel import Landmarks, Spectra

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_NUM_FIT_TASKS = 12
# If the landmarks cover less than this fraction of a text's characters, it is probably in an unseen language.
_MIN_KNOWN_FRACTION = 0.5


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. The ``max_training_rows`` and ``landmarks`` limits are split evenly across languages."""

    max_training_rows: int = 16_000
    landmarks: int = 256
    longest_gram: int = 4
    ridge: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one weight per landmark n-gram and language."""

    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    longest_gram: int

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``. Rows with no language or no letters are ignored; duplicates count once."""
        labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull())
        sample = bounded_sample(labelled, settings.max_training_rows, "lang").filter(
            F.col("text").rlike(_LETTER_PATTERN)
        )
        languages = sorted(
            row["lang"] for row in sample.select("lang").distinct().collect()
        )
        if not languages:
            return cls(
                [],
                np.empty(0, np.int32),
                np.empty((0, 0), np.float32),
                settings.longest_gram,
            )
        landmarks = _select_landmarks(
            sample, max(settings.landmarks // len(languages), 1), settings.longest_gram
        )
        normal_matrix, rhs = _compute_normal_equations(
            sample, landmarks, languages, settings.longest_gram
        )
        coefficients = np.linalg.lstsq(
            normal_matrix + settings.ridge * landmarks.own_kernel(), rhs
        )[0]
        return cls(
            languages,
            landmarks.vocabulary,
            landmarks.gram_weights(coefficients),
            settings.longest_gram,
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language from ``text`` alone, adding ``lang_pred`` and ``score`` to every row.

        The score is the predicted language's share of the positive regression outputs. Texts that are null or have no
        letters get ``und`` with score 0, as do all texts if the model has no languages. Unknown scripts are penalised.
        Ties go to the first language in code point order.
        """
        predict = make_text_udf(
            docs.sparkSession, self._predict, "language string, score double"
        )
        predicted = wrap_rows(docs, predict(F.col("text")).alias("guess"))
        return unwrap_rows(
            predicted, lang_pred=F.col("guess.language"), score=F.col("guess.score")
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letter.any():
            blocks = Spectra.blocks(texts.filter(has_letter), self.longest_gram)
            best, scores[has_letter] = map(
                np.concatenate, zip(*map(self._best_language, blocks), strict=True)
            )
            labels[has_letter] = np.array(self.languages, object)[best]
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["language", "score"]
        )

    def _best_language(self, block: Spectra) -> tuple[np.ndarray, np.ndarray]:
        vectors, vocab_indices = block.known(self.vocabulary)
        raw_scores = (vectors @ self.weights[vocab_indices]).astype(np.float64)
        positive = np.maximum(raw_scores, 0)
        confidence = positive.max(axis=1) / np.maximum(
            positive.sum(axis=1), np.finfo(np.float64).tiny
        )
        coverage_factor = np.minimum(
            block.share_of_known_characters(self.vocabulary) / _MIN_KNOWN_FRACTION, 1
        )
        return raw_scores.argmax(axis=1), confidence * coverage_factor


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with a score of at least ``min_score``.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    identified = model.identify(wrap_rows(docs, F.col("text")))
    return unwrap_rows(
        identified.filter(
            (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
        )
    )


def _select_landmarks(
    sample: DataFrame, per_language: int, max_ngram: int
) -> Landmarks:
    def extract_ngram_sets(texts: pa.Array) -> pa.Array:
        blocks = Spectra.blocks(texts, max_ngram)
        return pa.array(
            [
                block.grams[present].tobytes()
                for block in blocks
                for present in block.present
            ],
            pa.binary(),
        )

    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    landmark_keys = sample.select("lang", "draw", row_number.alias("turn")).filter(
        F.col("turn") <= per_language
    )
    docs = sample.join(F.broadcast(landmark_keys), ["lang", "draw"]).coalesce(
        _NUM_FIT_TASKS
    )
    rows = docs.select(
        "draw",
        make_text_udf(sample.sparkSession, extract_ngram_sets, "binary")(F.col("text")),
    ).collect()
    return Landmarks.of([np.frombuffer(ngrams, np.int32) for _, ngrams in sorted(rows)])


def _compute_normal_equations(
    sample: DataFrame, landmarks: Landmarks, languages: list[str], max_ngram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``K^T K`` and ``K^T Y`` by summing per-task partial results."""
    num_landmarks = len(landmarks.norms)

    def sum_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_landmarks, num_landmarks + len(languages)))
        for batch in batches:
            kernel = np.concatenate(
                [
                    landmarks.kernel(block)
                    for block in Spectra.blocks(batch["text"], max_ngram)
                ]
            )
            one_hot = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            total += kernel.T @ np.hstack([kernel, one_hot])
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = map_batches(
        sample.coalesce(_NUM_FIT_TASKS), sum_products, "total binary"
    ).collect()
    total = sum(np.frombuffer(row["total"]) for row in partial_sums).reshape(
        num_landmarks, -1
    )
    return total[:, :num_landmarks], total[:, num_landmarks:]
