"""Evaluate the three learners on held-out movies using their default hyperparameters."""

import numpy
import pytest
from pyspark.sql import functions as F

from reelworks import Catalog
from reelworks.ml.learners import MODELS, LinearLearner
from reelworks.ml.registry import ModelRegistry
from reelworks.ml.samples import TARGETS
from reelworks.ml.scoring import accuracy_by_scaling
from reelworks.ml.training import TrainingSet, feature_importance, train_models
from reelworks.queries import models as model_queries
from reelworks.queries.responses import parse_movie_details


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def trained(spark, data_root, model_dir):
    snapshot = Catalog(spark, str(data_root / "sf0.1")).snapshot()
    registry = ModelRegistry(spark, model_dir)
    models = {
        (model.name, model.target): model for model in train_models(snapshot, registry)
    }
    return (
        snapshot,
        models,
        {(row.model, row.target): row for row in registry.latest().collect()},
    )


@pytest.mark.parametrize("target", TARGETS)
@pytest.mark.parametrize("model", MODELS)
def test_model_generalizes_to_held_out_movies(trained, model, target):
    _, _, records = trained
    record = records[model, target]
    assert 0.2 < record.test_r2 <= 1 and 0 < record.train_r2 <= 1
    assert record.test_rmse >= record.test_mae > 0
    assert (
        record.test_samples
        == -(-record.n_samples // 5)
        == record.n_samples - record.train_samples
    )


def test_budget_is_top_feature_of_revenue_random_forest(spark, trained):
    _, models, _ = trained
    top_features = (
        feature_importance(spark, models["rf", "revenue"]).orderBy("rank").collect()
    )
    importances = [row.importance_pct for row in top_features]
    assert top_features[0].feature == "budget" and len(top_features) == 50
    assert importances == sorted(importances, reverse=True) and sum(importances) <= 100


def test_random_forest_predicts_within_training_label_range(trained):
    snapshot, models, _ = trained
    predictions = (
        TrainingSet.prepare(snapshot)
        .predictions(*(models["rf", target] for target in TARGETS))
        .collect()
    )
    for target in TARGETS:
        labels = [
            row.label
            for row in predictions
            if (row.target, row.split) == (target, "train")
        ]
        predicted = [row.prediction for row in predictions if row.target == target]
        assert min(labels) <= min(predicted) and max(predicted) <= max(labels)


def test_served_predictions_correlate_with_actuals(
    spark, data_root, trained, model_dir
):
    def compute_correlations(df, *group_cols):
        return [
            row[-1]
            for row in df.groupBy(*group_cols)
            .agg(F.corr("prediction", "actual"))
            .collect()
        ]

    data_dir = str(data_root / "sf0.1")
    actuals_df = parse_movie_details(spark, data_dir).unpivot(
        "movie_id", list(TARGETS), "target", "actual"
    )
    new_movies_df = model_queries.forecast_unstored_movies(
        spark, data_dir, model_dir
    ).join(actuals_df, ["movie_id", "target"])
    correlations = [
        *compute_correlations(
            model_queries.score_catalog(spark, data_dir, model_dir).filter(
                "is_training"
            ),
            "target",
        ),
        *compute_correlations(new_movies_df.filter("actual > 0"), "target"),
        *compute_correlations(
            model_queries.verify_forecasts(spark, data_dir, model_dir),
            "model",
            "target",
        ),
    ]
    assert len(correlations) == 15 and min(correlations) > 0.3


def test_serving_with_fitted_scaling_reproduces_recorded_metrics(trained):
    snapshot, models, records = trained
    metrics = accuracy_by_scaling(
        snapshot, [models["lr", "revenue"], models["xgb", "popularity"]]
    ).collect()
    assert len(metrics) == 4
    for row in metrics:
        assert (
            row.rmse == pytest.approx(records[row.model, row.target].test_rmse)
        ) == (row.scaling == "fitted")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_linear_fit_reaches_least_squares_optimum_with_collinear_features(
    spark, data_root, scale
):
    training_set = TrainingSet.prepare(
        Catalog(spark, str(data_root / scale)).snapshot()
    )
    for target in TARGETS:
        regressor = training_set.fit(LinearLearner(), target).regressor
        rows = regressor.transform(
            training_set.samples(target).filter("split = 'train'")
        ).collect()
        design_matrix = numpy.array([[1.0, *row.features] for row in rows])
        labels, predictions = numpy.array(
            [(row.label, row.prediction) for row in rows]
        ).T
        ols_predictions = design_matrix @ numpy.linalg.lstsq(design_matrix, labels)[0]
        assert ((predictions - labels) ** 2).mean() - (
            (ols_predictions - labels) ** 2
        ).mean() < 1e-4 * labels.var()
