"""Toxicity classifier chain: one linear model per category, with earlier categories' probabilities as extra features.

Later models are trained on out-of-fold predictions so that they learn how reliable the earlier models are on unseen
texts. Each category's threshold is also tuned on these predictions. The models for one category (one per fold and one
on the full sample) are fitted in parallel tasks; only their weights and out-of-fold margins are collected.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.batches import make_text_udf
from reelworks.llm.columns import unwrap_rows, wrap_rows
from reelworks.llm.logistic import LinearModel, sigmoid, hash_word_features
from reelworks.llm.sampling import bounded_sample
from reelworks.scratch import materialize, scratch_scope, eager_shuffle_cleanup


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. ``max_training_rows`` caps the labelled sample that each fitting task holds as word hashes."""

    max_training_rows: int = 20_000
    folds: int = 4
    max_words: int = 1024
    penalty: float = 0.3


@dataclass(frozen=True)
class CategoryClassifier:
    """One category's model and the log-odds threshold above which a text is classified as positive."""

    category: str
    model: LinearModel
    threshold: float


@dataclass(frozen=True)
class ClassifierChain:
    links: list[CategoryClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        settings: ChainSettings = ChainSettings(),
    ) -> ClassifierChain:
        """Fit one classifier per category, in order. ``labels`` has ``doc_id`` and a 0/1 or boolean column for each.

        A null label excludes the row for that category only, and labels without a document are ignored. Conflicting
        labels for an id resolve to positive. A category missing either class never predicts positive.
        """
        spark, classifiers = docs.sparkSession, []
        with scratch_scope(spark), eager_shuffle_cleanup(spark):
            examples = _sample_training_examples(docs, labels, categories, settings)
            label_table = (
                examples.select("doc_id", "fold", "labels").toArrow().sort_by("doc_id")
            )
            folds = label_table["fold"].to_numpy()
            label_matrix = np.array(label_table["labels"].to_pylist(), float).reshape(
                len(label_table), len(categories)
            )
            chain_features = np.empty((len(label_table), 0))
            for category, y_true in zip(categories, label_matrix.T, strict=True):
                model, oof_margins = _fit_folds(
                    examples, folds, chain_features, y_true, settings
                )
                classifiers.append(
                    CategoryClassifier(
                        category,
                        model,
                        find_best_threshold(
                            oof_margins[y_true >= 0], y_true[y_true >= 0]
                        ),
                    )
                )
                chain_features = np.column_stack([chain_features, sigmoid(oof_margins)])
        return cls(classifiers)

    def classify(self, docs: DataFrame) -> DataFrame:
        """Score the full texts, adding ``<category>_probability`` and a boolean ``<category>`` for each category.

        All rows are returned. Null and empty texts are negative for every category, with probability 0.
        """
        predict = make_text_udf(docs.sparkSession, self._margins, "array<double>")
        output_columns = {}
        for index, classifier in enumerate(self.links):
            margin = F.col("margins")[index]
            output_columns[f"{classifier.category}_probability"] = 1 / (
                1 + F.exp(-margin)
            )
            output_columns[classifier.category] = margin > classifier.threshold
        return unwrap_rows(
            wrap_rows(docs, predict(F.col("text")).alias("margins")), **output_columns
        )

    def _margins(self, texts: pa.Array) -> pa.ListArray:
        features = hash_word_features(texts)
        margins = np.empty((len(texts), len(self.links)))
        for index, classifier in enumerate(self.links):
            margins[:, index] = classifier.model.margins(
                features, sigmoid(margins[:, :index])
            )
        margins[features.value_lengths().to_numpy() == 0] = -np.inf
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(self.links), margins.ravel()
        )


def find_best_threshold(margins: np.ndarray, y_true: np.ndarray) -> float:
    """Return the midpoint between adjacent margins that maximizes F1, or infinity if there is no valid threshold."""
    order = np.argsort(-margins)
    margins = margins[order]
    true_positives = np.cumsum(y_true[order])
    candidates = np.flatnonzero(margins[:-1] > margins[1:])
    if not len(candidates) or true_positives[-1] in (0, len(y_true)):
        return np.inf
    best_index = candidates[
        np.argmax(true_positives[candidates] / (candidates + 1 + true_positives[-1]))
    ]
    return float(margins[best_index : best_index + 2].mean())


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings,
) -> DataFrame:
    """Return a deduplicated sample with ``doc_id``, ``features``, ``labels`` (-1 for missing) and ``fold``."""
    label_columns = (
        F.coalesce(F.max(F.col(name).cast("boolean")).cast("int"), F.lit(-1))
        for name in categories
    )
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.array(*label_columns).alias("labels"))
    )
    sampled = bounded_sample(materialize(doc_labels), settings.max_training_rows)
    features = make_text_udf(docs.sparkSession, hash_word_features, "array<int>")(
        F.col("text")
    )
    return materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "labels")
        .agg(F.max(features).alias("features"))
        .groupBy("features", "labels")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("fold", F.pmod(F.hash("features"), F.lit(settings.folds)))
    )


def _fit_folds(
    examples: DataFrame,
    folds: np.ndarray,
    chain_features: np.ndarray,
    y_true: np.ndarray,
    settings: ChainSettings,
) -> tuple[LinearModel, np.ndarray]:
    """Return the model fitted on all examples and the out-of-fold margins. Arrays are ordered by ``doc_id``."""

    def fit(features: pa.ListArray, train_mask: np.ndarray) -> LinearModel:
        return LinearModel.fit(
            features,
            chain_features[train_mask],
            y_true[train_mask],
            settings.max_words,
            settings.penalty,
        )

    def fit_without_fold(table: pa.Table) -> pa.Table:
        held_out = table["held_out"][0].as_py()
        doc_order = np.argsort(table["doc_id"].to_numpy())
        features = table["features"].combine_chunks()
        train_mask = (folds != held_out) & (y_true >= 0)
        holdout_mask = folds == held_out
        model = fit(features.take(doc_order[train_mask]), train_mask)
        result = model, model.margins(
            features.take(doc_order[holdout_mask]), chain_features[holdout_mask]
        )
        return pa.table({"held_out": [held_out], "result": [pickle.dumps(result)]})

    margins = np.zeros(len(y_true))
    if not len(y_true):
        return fit(pa.array([], pa.list_(pa.int32())), y_true >= 0), margins
    # The last replica holds out a nonexistent fold, so its model is trained on the full sample.
    replicas = examples.select(
        "doc_id",
        "features",
        F.explode(F.lit(list(range(settings.folds + 1)))).alias("held_out"),
    )
    by_fold = replicas.repartitionById(settings.folds + 1, "held_out").groupBy(
        "held_out"
    )
    fold_results = by_fold.applyInArrow(
        fit_without_fold, "held_out bigint, result binary"
    ).collect()
    for held_out, result in sorted(fold_results):
        model, margins[folds == held_out] = pickle.loads(result)
    return model, margins
