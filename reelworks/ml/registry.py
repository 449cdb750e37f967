"""Registry of saved models and their training records.

Each model version is saved in its own folder and becomes visible only once its record is published. An interrupted
training run therefore leaves the previous version active::

    <location>/models/<model>-<target>-<version>/   the Spark model and its feature space
    <location>/records/<model>-<target>-<version>.json
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import product
from typing import Any

from pyspark.ml.regression import (
    GBTRegressionModel,
    LinearRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession

from reelworks.ml.evaluation import METRICS
from reelworks.ml.features import FeatureSpace
from reelworks.ml.learners import MODELS
from reelworks.ml.samples import TARGETS
from reelworks.sources.folder import Folder
from reelworks.sources.frames import create_local_df

# (model name, target)
ModelKey = tuple[str, str]
Regressor = LinearRegressionModel | RandomForestRegressionModel | GBTRegressionModel

RECORD_SCHEMA = """
    model string, target string, n_samples bigint, train_samples bigint, test_samples bigint, n_features int,
    target_mean double, target_std double, target_min double, target_max double,
    train_rmse double, test_rmse double, train_mae double, test_mae double, train_r2 double, test_r2 double,
    trained_at timestamp_ntz, parameters map<string, string>, feature_names array<string>
"""

_REGRESSORS = {
    "lr": LinearRegressionModel,
    "rf": RandomForestRegressionModel,
    "xgb": GBTRegressionModel,
}


class ModelNotFoundError(LookupError):
    """No model has been saved for this model name and target."""


@dataclass(frozen=True)
class TrainedModel:
    """A fitted regressor with the feature space that it expects."""

    name: str
    target: str
    regressor: Regressor
    space: FeatureSpace


class ModelRegistry:
    """Versioned models saved at one location. The ``before_commit`` hook may raise to abort publishing a model."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        before_commit: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self.location = location
        self._before_commit = before_commit
        self._models = Folder(spark, f"{location}/models")
        self._records = Folder(spark, f"{location}/records")

    def save(self, model: TrainedModel, metadata: Mapping[str, Any]) -> None:
        """Save a model as the current version for its name and target, with ``metadata`` in its training record."""
        trained_at = datetime.now(UTC).replace(tzinfo=None)
        name = f"{model.name}-{model.target}-{trained_at:%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:8]}"
        folder = self._models.child(name)
        model.regressor.save(folder.path("regressor"))
        model.space.save(folder)
        record = {
            **metadata,
            "model": model.name,
            "target": model.target,
            "trained_at": trained_at.isoformat(timespec="milliseconds"),
            "n_features": len(model.space.names),
            "feature_names": model.space.names,
        }
        self._before_commit()
        self._records.publish_text(f"{name}.json", json.dumps(record))

    def load(self, model: str, target: str) -> TrainedModel:
        name = self._current_names().get((model, target))
        if name is None:
            raise ModelNotFoundError(
                f"no {model} model for {target} at {self._models.location}"
            )
        folder = self._models.child(name)
        return TrainedModel(
            model,
            target,
            _REGRESSORS[model].load(folder.path("regressor")),
            FeatureSpace.load(folder),
        )

    def pairs(self) -> set[ModelKey]:
        """Return the (model, target) pairs that have a saved model."""
        return set(self._current_names())

    def history(self) -> DataFrame:
        """Return the records of all training runs."""
        return self._read(self._records.names())

    def latest(self) -> DataFrame:
        """Return the latest training record for each model and target."""
        return self._read([f"{name}.json" for name in self._current_names().values()])

    def report(self) -> DataFrame:
        """Report availability, test metrics and training date for every model and target, without loading any model."""
        metric_exprs = (
            f"coalesce(test_{metric}, 0D) AS {metric}" for metric in METRICS
        )
        saved_models = self.latest().selectExpr(
            "model",
            "target",
            "true AS available",
            "n_samples",
            *metric_exprs,
            "date(trained_at) AS last_trained",
        )
        model_keys = create_local_df(
            self.spark, product(MODELS, TARGETS), "model string, target string"
        )
        return model_keys.join(saved_models, ["model", "target"], "left").fillna(
            {"available": False}
        )

    def _current_names(self) -> dict[ModelKey, str]:
        # Versions start with the training timestamp, so the last name for each key is the latest version.
        return {
            tuple(name.split("-")[:2]): name.removesuffix(".json")
            for name in self._records.names()
        }

    def _read(self, names: list[str]) -> DataFrame:
        if not names:
            return create_local_df(self.spark, [], RECORD_SCHEMA)
        return self.spark.read.schema(RECORD_SCHEMA).json(
            [self._records.path(name) for name in names], mode="FAILFAST"
        )
