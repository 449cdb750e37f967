"""The three regressors and their default hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

from reelworks.ml.samples import SEED

# Candidate split thresholds per feature. Budgets are heavy-tailed, and Spark's default of 32 bins the largest together.
_MAX_BINS = 256
_MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class LinearLearner:
    """Ordinary least squares with an intercept."""

    name: ClassVar[str] = "lr"

    def estimator(self) -> LinearRegression:
        # The normal equations take one pass over the data. Indicator features make them singular, so Spark falls back
        # to an in-memory iterative solver; the tight tolerance ensures it converges to the optimum. Above 4,096
        # features Spark minimises the same loss with L-BFGS instead, taking one pass per iteration.
        return LinearRegression(regParam=0.0, maxIter=2000, tol=1e-9)


@dataclass(frozen=True)
class RandomForestLearner:
    """A random forest. Spark has no minimum samples per split, so ``min_split`` is recorded but not applied."""

    name: ClassVar[str] = "rf"

    trees: int = 100
    max_depth: int | None = 15
    min_split: int = 5
    min_leaf: int = 2
    max_features: str = "sqrt"

    def estimator(self) -> RandomForestRegressor:
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.max_depth or _MAX_TREE_DEPTH,
            minInstancesPerNode=self.min_leaf,
            featureSubsetStrategy=self.max_features,
            cacheNodeIds=True,
            maxBins=_MAX_BINS,
            seed=SEED,
        )


@dataclass(frozen=True)
class GBTLearner:
    """Gradient-boosted trees with squared error loss. ``feature_share`` is the fraction of features sampled per split."""

    name: ClassVar[str] = "xgb"

    rounds: int = 120
    max_depth: int = 5
    learning_rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8

    def estimator(self) -> GBTRegressor:
        return GBTRegressor(
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            # Spark fits each tree to twice the residual, so halve the step size to get the intended learning rate.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            maxBins=_MAX_BINS,
            seed=SEED,
        )


Learner = LinearLearner | RandomForestLearner | GBTLearner

LEARNERS: dict[str, Learner] = {
    learner.name: learner
    for learner in (LinearLearner(), RandomForestLearner(), GBTLearner())
}
MODELS = tuple(LEARNERS)
DEFAULT_MODEL = GBTLearner.name
