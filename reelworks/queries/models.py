"""Queries for training, tuning and scoring with the regression models.

A query starts with an empty registry and trains what it needs, unless it is given a ``model_dir`` with saved models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelworks.ml import evaluation, forecasts, scoring, training, tuning
from reelworks.ml.learners import DEFAULT_MODEL
from reelworks.ml.samples import TARGETS
from reelworks.plans.weekly import refresh_and_retrain
from reelworks.queries.dataset import Dataset
from reelworks.scratch import new_scratch_path

_METADATA_COLUMNS = ("trained_at", "parameters", "feature_names")


def train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear regression for each target, and return train and test predictions."""
    return _fit_and_predict(Dataset(spark, data_dir), "lr")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a random forest for each target, and return train and test predictions."""
    return _fit_and_predict(Dataset(spark, data_dir), "rf")


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save gradient-boosted trees for each target, and return train and test predictions."""
    return _fit_and_predict(Dataset(spark, data_dir), "xgb")


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all three models for all three targets, and return their metrics from the registry."""
    dataset = Dataset(spark, data_dir)
    registry = dataset.registry()
    training.train_models(dataset.tables, registry)
    return registry.latest().drop(*_METADATA_COLUMNS)


def weekly_refresh_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the catalog, retrain all nine models on it, and return their metrics from the registry."""
    dataset = Dataset(spark, data_dir)
    return refresh_and_retrain(
        dataset.responses, dataset.working_catalog(), dataset.registry()
    ).drop(*_METADATA_COLUMNS)


def model_registry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear models, retrain the revenue model, and report the registry's contents."""
    dataset = Dataset(spark, data_dir)
    registry = dataset.registry()
    training_set = training.TrainingSet.prepare(dataset.tables)
    training.train_pairs(training_set, registry, [("lr", target) for target in TARGETS])
    training.train_pairs(training_set, registry, [("lr", "revenue")])
    return registry.report()


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune random forest hyperparameters for revenue, and save the best model."""
    dataset = Dataset(spark, data_dir)
    return tuning.tune(dataset.tables, dataset.registry(), "rf")


def tune_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune gradient boosting hyperparameters for revenue, and save the best model."""
    dataset = Dataset(spark, data_dir)
    return tuning.tune(dataset.tables, dataset.registry(), "xgb")


def forest_feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the 50 most important features of the random forest revenue model."""
    dataset = Dataset(spark, data_dir)
    (forest,) = training.load_or_train(
        dataset.tables, dataset.registry(model_dir), ["rf"], ["revenue"]
    )
    return training.feature_importance(spark, forest)


def prediction_error_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model's prediction error and bias by genre."""
    dataset = Dataset(spark, data_dir)
    return evaluation.errors_by_genre(
        _fit_and_predict(dataset, DEFAULT_MODEL), dataset.tables
    )


def score_catalog(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict revenue, popularity and rating for every stored movie using the default models."""
    dataset = Dataset(spark, data_dir)
    return scoring.score_catalog(dataset.working_catalog(), dataset.registry(model_dir))


def forecast_in_production(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """The forecasts for the movies now in production, formatted for display."""
    dataset = Dataset(spark, data_dir)
    return scoring.forecast_in_production(dataset.tables, dataset.registry(model_dir))


def forecast_unstored_movies(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return default-model forecasts for newly discovered movies above the budget threshold, before ingestion."""
    dataset = Dataset(spark, data_dir)
    location = new_scratch_path(spark, "forecasts")
    return forecasts.forecast_new_movies(
        dataset.responses, dataset.tables, dataset.registry(model_dir), location
    )


def verify_forecasts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """How far each model's forecasts for movies in production were from the figures fetched after their release."""
    dataset = Dataset(spark, data_dir)
    location = new_scratch_path(spark, "verified")
    return forecasts.evaluate_forecasts(
        dataset.responses, dataset.tables, dataset.registry(model_dir), location
    )


def forecast_title(
    spark: SparkSession, data_dir: str, text: str = "war", model: str = "lr"
) -> DataFrame:
    """Return a model's three forecasts for the first movie whose title contains ``text``, formatted for display."""
    dataset = Dataset(spark, data_dir)
    return scoring.forecast_title(dataset.tables, dataset.registry(), text, model)


def accuracy_by_scaling(
    spark: SparkSession, data_dir: str, model: str = "lr"
) -> DataFrame:
    """Compare a model's test metrics when served with fixed versus fitted scaling parameters."""
    dataset = Dataset(spark, data_dir)
    return scoring.accuracy_by_scaling(
        dataset.tables,
        training.load_or_train(dataset.tables, dataset.registry(), [model]),
    )


def predict_calls(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return a response for every logged prediction request."""
    dataset = Dataset(spark, data_dir)
    return scoring.answer_calls(
        dataset.calls, dataset.working_catalog(), dataset.registry(model_dir)
    )


def _fit_and_predict(dataset: Dataset, model: str) -> DataFrame:
    training_set = training.TrainingSet.prepare(dataset.tables)
    trained_models = training.train_pairs(
        training_set, dataset.registry(), [(model, target) for target in TARGETS]
    )
    return training_set.predictions(*trained_models)
