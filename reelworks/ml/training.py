"""Train, evaluate and save regressors."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.rules import is_trainable
from reelworks.ml.evaluation import METRICS, regression_metrics
from reelworks.ml.features import FeatureSpace
from reelworks.ml.learners import LEARNERS, MODELS, Learner
from reelworks.ml.registry import ModelRegistry, ModelKey, TrainedModel
from reelworks.ml.samples import (
    TARGETS,
    validate_choices,
    compute_holdout_cutoffs,
    assign_split,
    target_profile,
)
from reelworks.operators.keyed import union_all
from reelworks.parallel import map_parallel, run_parallel
from reelworks.schema import MOVIES
from reelworks.scratch import materialize, scratch_scope, write_table
from reelworks.sources.catalog import Snapshot
from reelworks.sources.folder import Folder
from reelworks.sources.frames import create_local_df
from reelworks.sources.links import read_stored_links

logger = logging.getLogger(__name__)

# Each training task sends statistics for every tree node, so extra partitions add overhead. Small fits add partitions
# quickly to keep the cluster's cores busy; larger fits add them only to cap the rows per task.
_MIN_PARTITIONS = 2
_SMALL_FIT_MAX_PARTITIONS = 12
_SMALL_FIT_ROWS_PER_PARTITION = 35_000
_MAX_ROWS_PER_PARTITION = 125_000
# Each running tree fit caches its own binned copy of its rows, at 2 to 4 KB per row. This limit is about 1 GB per core.
_CACHED_ROWS_PER_CORE = 350_000


class InsufficientSamplesError(ValueError):
    """A target has too few samples for at least one train row and one test row."""


@dataclass(frozen=True)
class TrainingSet:
    """The encoded training movies, built once and reused for every model and target."""

    space: FeatureSpace
    rows: DataFrame
    profiles: Mapping[str, Row]
    cutoffs: Mapping[str, int]
    partitions: int

    @classmethod
    def prepare(cls, tables: Snapshot, partitions: int | None = None) -> TrainingSet:
        """Build the training set. By default, ``partitions`` is derived from the number of training rows.

        Spark seeds its row sampling per partition, so the count affects the model and is saved with its hyperparameters.
        """
        movies = tables.read(MOVIES)

        def encode() -> tuple[FeatureSpace, DataFrame]:
            space, encoded = _encode_training_movies(tables)
            # A learner reads its input several times, and assembling a vector costs far more than reading one.
            return space, materialize(space.assemble(encoded).drop("code"))

        (space, assembled), profiles, cutoffs = run_parallel(
            tables.spark,
            encode,
            lambda: target_profile(movies).collect(),
            lambda: compute_holdout_cutoffs(movies).collect(),
        )
        recommended_partitions = choose_num_partitions(
            max(profile.train_samples for profile in profiles)
        )
        if partitions is None:
            partitions = recommended_partitions
        elif (
            partitions < recommended_partitions
            and recommended_partitions > _MIN_PARTITIONS
        ):
            logger.warning(
                "training in %d partitions; this many samples call for %d",
                partitions,
                recommended_partitions,
            )
        vectors = repartition_deterministically(assembled, partitions)
        return cls(
            space,
            vectors,
            {profile.target: profile for profile in profiles},
            dict(cutoffs),
            partitions,
        )

    def require_samples(self, target: str) -> None:
        if self.profiles[target].n_samples < 2:
            raise InsufficientSamplesError(
                f"{target} has {self.profiles[target].n_samples} samples; training needs at least two"
            )

    def samples(self, target: str) -> DataFrame:
        """Return ``movie_id``, ``label``, ``split`` and the ``features`` vector for each movie with a non-null target."""
        self.require_samples(target)
        label = F.col(target).alias("label")
        split = assign_split(self.cutoffs[target])
        return self.rows.dropna(subset=target).select(
            "movie_id", label, split, "features"
        )

    def fit(self, learner: Learner, target: str) -> TrainedModel:
        """Fit a learner on the target's train split."""
        regressor = learner.estimator().fit(
            self.samples(target).filter("split = 'train'")
        )
        return TrainedModel(learner.name, target, regressor, self.space)

    def predictions(self, *models: TrainedModel) -> DataFrame:
        """Return ``target``, ``movie_id``, ``label``, ``split`` and ``prediction`` for each model on its target's samples."""
        return union_all(
            model.regressor.transform(self.samples(model.target)).select(
                F.lit(model.target).alias("target"),
                "movie_id",
                "label",
                "split",
                "prediction",
            )
            for model in models
        )

    def scores(self, model: TrainedModel) -> dict[str, float | None]:
        """Compute the metrics on both splits, with keys such as ``train_rmse`` and ``test_r2``."""
        metrics_by_split = (
            self.predictions(model)
            .groupBy("split")
            .agg(*regression_metrics())
            .collect()
        )
        return {
            f"{row.split}_{metric}": row[metric]
            for row in metrics_by_split
            for metric in METRICS
        }


def choose_num_partitions(num_rows: int) -> int:
    """Return the partition count for training on ``num_rows`` rows, independent of cluster size."""
    required_partitions = math.ceil(num_rows / _MAX_ROWS_PER_PARTITION)
    if required_partitions > _SMALL_FIT_MAX_PARTITIONS:
        # Round up to a multiple of 12, which divides evenly across most core counts.
        return (
            math.ceil(required_partitions / _SMALL_FIT_MAX_PARTITIONS)
            * _SMALL_FIT_MAX_PARTITIONS
        )
    return max(
        _MIN_PARTITIONS,
        required_partitions,
        min(
            math.ceil(num_rows / _SMALL_FIT_ROWS_PER_PARTITION),
            _SMALL_FIT_MAX_PARTITIONS,
        ),
    )


def max_concurrent_fits(spark: SparkSession, num_rows: int) -> int:
    """Return how many fits of ``num_rows`` rows each can run concurrently without evicting each other's cached data."""
    return max(
        1,
        spark.sparkContext.defaultParallelism
        * _CACHED_ROWS_PER_CORE
        // max(num_rows, 1),
    )


def repartition_deterministically(df: DataFrame, partitions: int) -> DataFrame:
    """Repartition and sort so the layout depends only on ``partitions``, making training reproducible on any cluster."""
    return df.repartition(partitions, "movie_id").sortWithinPartitions("movie_id")


def train_and_save(
    training_set: TrainingSet, registry: ModelRegistry, learner: Learner, target: str
) -> TrainedModel:
    """Fit one model and save it with its hyperparameters, metrics and label statistics."""
    model = training_set.fit(learner, target)
    metrics = training_set.scores(model)
    parameters = {**asdict(learner), "partitions": training_set.partitions}
    registry.save(
        model,
        {**training_set.profiles[target].asDict(), **metrics, "parameters": parameters},
    )
    logger.info("saved %s for %s with %s", learner.name, target, metrics)
    return model


def train_pairs(
    training_set: TrainingSet, registry: ModelRegistry, model_keys: Sequence[ModelKey]
) -> list[TrainedModel]:
    """Train and save several models with default hyperparameters, in parallel as far as memory allows."""
    for _, target in model_keys:
        training_set.require_samples(target)
    max_concurrency = max_concurrent_fits(
        registry.spark,
        max(profile.train_samples for profile in training_set.profiles.values()),
    )
    return map_parallel(
        registry.spark,
        lambda key: train_and_save(training_set, registry, LEARNERS[key[0]], key[1]),
        model_keys,
        max_concurrency,
    )


def train_models(
    tables: Snapshot,
    registry: ModelRegistry,
    models: Iterable[str] = MODELS,
    targets: Iterable[str] = TARGETS,
    partitions: int | None = None,
) -> list[TrainedModel]:
    """Train and save each model for each target. All models for a target use the same train/test split."""
    model_keys = _validate_model_keys(models, targets)
    with scratch_scope(tables.spark):
        return train_pairs(
            TrainingSet.prepare(tables, partitions), registry, model_keys
        )


def load_or_train(
    tables: Snapshot,
    registry: ModelRegistry,
    models: Iterable[str] = MODELS,
    targets: Iterable[str] = TARGETS,
) -> list[TrainedModel]:
    """Load the requested models, training and saving any that are missing from the registry."""
    model_keys = _validate_model_keys(models, targets)
    saved_keys = registry.pairs()
    missing_keys = [key for key in model_keys if key not in saved_keys]
    loaded = map_parallel(
        tables.spark,
        lambda key: registry.load(*key),
        [key for key in model_keys if key in saved_keys],
    )
    if not missing_keys:
        return loaded
    with scratch_scope(tables.spark):
        return loaded + train_pairs(TrainingSet.prepare(tables), registry, missing_keys)


def export_training_set(tables: Snapshot, location: str) -> DataFrame:
    """Write the vectors and labels in single precision, with their feature space, for training outside Spark."""
    folder = Folder(tables.spark, location)
    space, encoded = _encode_training_movies(tables)
    vectors = encoded.select(
        "movie_id", space.decode(), *(F.col(target).cast("float") for target in TARGETS)
    )
    exported = write_table(vectors, folder.path("vectors"))
    space.save(folder)
    return exported


def feature_importance(
    spark: SparkSession, model: TrainedModel, limit: int = 50
) -> DataFrame:
    """Return a tree model's top features by importance, as a percentage of the total reduction in squared error."""
    importances = zip(
        model.space.names,
        model.regressor.featureImportances.toArray().tolist(),
        strict=True,
    )
    top_features = sorted(importances, key=lambda feature: -feature[1])[:limit]
    rows = [
        (rank, name, 100 * importance)
        for rank, (name, importance) in enumerate(top_features, start=1)
    ]
    return create_local_df(
        spark, rows, "rank int, feature string, importance_pct double"
    )


def _validate_model_keys(
    models: Iterable[str], targets: Iterable[str]
) -> list[ModelKey]:
    return list(
        product(validate_choices(models, MODELS), validate_choices(targets, TARGETS))
    )


def _encode_training_movies(tables: Snapshot) -> tuple[FeatureSpace, DataFrame]:
    movies = tables.read(MOVIES)
    links = read_stored_links(tables)
    space = FeatureSpace.fit(movies, links)
    return space, space.with_codes(movies.filter(is_trainable()), links).select(
        "movie_id", "code", *TARGETS
    )
