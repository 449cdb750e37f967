"""Predicting with saved models: for the whole catalogue, for movies in production, and for users' calls."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.rules import is_in_production, is_trainable
from reelworks.functions.text import format_dollars, format_target_value
from reelworks.ml.evaluation import regression_metrics
from reelworks.ml.features import FeatureSpace
from reelworks.ml.learners import DEFAULT_MODEL, MODELS
from reelworks.ml.registry import ModelRegistry, TrainedModel
from reelworks.ml.samples import TARGETS, validate_choices, train_test_split
from reelworks.ml.training import load_or_train
from reelworks.operators.keyed import anti_join, union_all
from reelworks.plans.serving import (
    index_titles,
    look_up_title,
    resolve_titles,
    build_title_searches,
)
from reelworks.schema import MOVIES, Table
from reelworks.scratch import materialize_lookup, materialize
from reelworks.sources.catalog import Catalog, Snapshot, Transaction
from reelworks.sources.links import read_stored_links

SCALINGS = ("fixed", "fitted")

PREDICTIONS = Table(
    "predictions",
    {
        "movie_id": "bigint",
        "target": "string",
        "actual": "double",
        "is_training": "boolean",
        "prediction": "double",
    },
    key=("movie_id", "target"),
)
PREDICTION_RESPONSES = Table(
    "prediction_answers",
    {
        "call_id": "bigint",
        "outcome": "string",
        "movie_id": "bigint",
        "movie_title": "string",
        "budget": "double",
        "language": "string",
        "release_date": "date",
        "target": "string",
        "model": "string",
        "prediction": "double",
    },
    key=("call_id",),
)


def predict(
    movies: DataFrame,
    links: DataFrame,
    models: Sequence[TrainedModel],
    scaling: str = "fixed",
) -> DataFrame:
    """Return one row per movie and model, with its ``indicators`` names, ``model``, ``target`` and ``prediction``.

    ``scaling`` is 'fixed' for the constant scaling parameters, or 'fitted' to match the training encoding exactly.
    Models that share a feature space are scored in one pass over the movies and their unioned links.
    """
    return union_all(
        _predict_in_space(space, space.with_codes(movies, links), model_group)
        for space, model_group in _group_by_feature_space(models, scaling)
    )


def predict_requested(
    requests: DataFrame, links: DataFrame, models: Sequence[TrainedModel]
) -> DataFrame:
    """Like ``predict``, but score each movie only for the (``model``, ``target``) pairs in its ``wanted`` array."""
    scored_dfs = []
    for space, model_group in _group_by_feature_space(models, "fixed"):
        encoded = materialize(space.with_codes(requests, links))
        for model in model_group:
            is_requested = f"exists(wanted, pair -> pair.model = '{model.name}' AND pair.target = '{model.target}')"
            scored_dfs.append(
                _predict_in_space(space, encoded.filter(is_requested), [model])
            )
    return union_all(scored_dfs)


def score_catalog(
    catalog: Catalog,
    registry: ModelRegistry,
    model: str = DEFAULT_MODEL,
    targets: Iterable[str] = TARGETS,
    scaling: str = "fixed",
) -> DataFrame:
    """Overwrite the predictions table with the predicted and actual values for every stored movie and target."""
    validate_choices([scaling], SCALINGS)
    models = load_or_train(catalog.snapshot(), registry, [model], targets)
    actual = F.coalesce(
        *(F.when(F.col("target") == target, F.col(target)) for target in TARGETS)
    )
    with catalog.transaction() as txn:
        scored = predict(txn.read(MOVIES), read_stored_links(txn), models, scaling)
        scored = scored.withColumns(
            {"actual": actual, "is_training": is_trainable().eqNullSafe(True)}
        )
        return txn.replace(PREDICTIONS, scored.select(*PREDICTIONS.columns))


def forecast_in_production(
    tables: Snapshot, registry: ModelRegistry, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Every target's forecast for the movies now in production, with the figures formatted for display."""
    movies = tables.read(MOVIES).filter(is_in_production())
    return _format_for_display(
        predict(
            movies, read_stored_links(tables), load_or_train(tables, registry, [model])
        )
    )


def forecast_title(
    tables: Snapshot,
    registry: ModelRegistry,
    query_text: str,
    model: str = DEFAULT_MODEL,
    targets: Iterable[str] = TARGETS,
) -> DataFrame:
    """Return formatted forecasts for the first movie whose title contains ``query_text``, or no rows if none matches."""
    models = load_or_train(tables, registry, [model], targets)
    movie = materialize(look_up_title(tables, query_text))
    return _format_for_display(
        predict(
            movie,
            read_stored_links(tables).join(movie, "movie_id", "left_semi"),
            models,
        )
    )


def accuracy_by_scaling(tables: Snapshot, models: Sequence[TrainedModel]) -> DataFrame:
    """Compute each model's test metrics under each ``scaling`` to measure the accuracy lost to fixed scaling."""
    movies = tables.read(MOVIES)
    test_samples = materialize(train_test_split(movies).filter("split = 'test'"))
    test_movies = movies.join(test_samples, "movie_id", "left_semi")
    scored = union_all(
        predict(test_movies, read_stored_links(tables), models, scaling).withColumn(
            "scaling", F.lit(scaling)
        )
        for scaling in SCALINGS
    )
    grouped = scored.join(test_samples, ["movie_id", "target"]).groupBy(
        "model", "target", "scaling"
    )
    return grouped.agg(F.count("*").alias("test_samples"), *regression_metrics())


class PredictionRequestHandler:
    """Handles prediction requests using one catalog snapshot and the nine models current at initialization.

    A response's ``outcome`` is 'invalid' (no query text or target), 'not_found', 'no_model' or 'ok'. Only 'ok' includes
    a movie and a prediction. Each query text is looked up once and each movie is scored once per requested model.
    Titles are indexed at initialization, either for arbitrary requests or just for those in ``only_for``.
    """

    def __init__(
        self,
        tables: Snapshot,
        registry: ModelRegistry,
        only_for: DataFrame | None = None,
    ):
        self._tables = tables
        self._models = load_or_train(tables, registry)
        self._titles = index_titles(
            tables.read(MOVIES),
            None if only_for is None else build_title_searches(only_for),
        )

    def answer(self, txn: Transaction, calls: DataFrame) -> DataFrame:
        """Append a row to ``PREDICTION_RESPONSES`` for each unprocessed prediction request, and return the new rows."""
        txn.create(PREDICTION_RESPONSES)
        requests = calls.filter("route = 'predict'").selectExpr(
            "call_id",
            "query_text",
            "target_name AS target",
            f"coalesce(model_name, '{DEFAULT_MODEL}') AS model",
        )
        requests = materialize(
            anti_join(
                requests.distinct(),
                txn.keys(PREDICTION_RESPONSES),
                PREDICTION_RESPONSES.key,
            )
        )
        resolved = materialize(
            requests.join(
                materialize_lookup(resolve_titles(requests, self._titles)),
                "query_text",
                "left",
            )
        )
        outcome_sql = """CASE WHEN query_text IS NULL OR target IS NULL THEN 'invalid'
                          WHEN movie_id IS NULL THEN 'not_found'
                          WHEN prediction IS NULL THEN 'no_model'
                          ELSE 'ok' END"""
        responses = (
            resolved.join(
                materialize_lookup(self._forecasts(resolved)),
                ["movie_id", "model", "target"],
                "left",
            )
            .withColumn("outcome", F.expr(outcome_sql))
            .withColumn("movie_id", F.expr("if(outcome = 'ok', movie_id, NULL)"))
        )
        return txn.append(
            PREDICTION_RESPONSES, responses.select(*PREDICTION_RESPONSES.columns)
        )

    def _forecasts(self, resolved: DataFrame) -> DataFrame:
        valid_requests = resolved.filter(
            F.col("model").isin(*MODELS) & F.col("target").isin(*TARGETS)
        )
        requests_by_movie = valid_requests.groupBy("movie_id").agg(
            F.collect_set(F.struct("model", "target")).alias("wanted")
        )
        movies = (
            self._tables.read(MOVIES)
            .drop("overview")
            .join(requests_by_movie, "movie_id")
        )
        links = read_stored_links(self._tables).join(
            requests_by_movie, "movie_id", "left_semi"
        )
        # The literals are the response defaults for a null budget, language or release date.
        return predict_requested(movies, links, self._models).selectExpr(
            "movie_id",
            "model",
            "target",
            "title AS movie_title",
            "coalesce(budget, 0D) AS budget",
            "coalesce(original_language, 'N/A') AS language",
            "coalesce(release_date, DATE '1900-01-01') AS release_date",
            "prediction",
        )


def answer_calls(
    calls: DataFrame, catalog: Catalog, registry: ModelRegistry
) -> DataFrame:
    """Process the logged prediction requests that have no response in the catalog yet, and return the new responses."""
    handler = PredictionRequestHandler(
        catalog.snapshot(), registry, only_for=calls.filter("route = 'predict'")
    )
    with catalog.transaction() as txn:
        return handler.answer(txn, calls)


def _group_by_feature_space(
    models: Sequence[TrainedModel], scaling: str
) -> list[tuple[FeatureSpace, list[TrainedModel]]]:
    validate_choices([scaling], SCALINGS)
    spaces = [
        model.space if scaling == "fitted" else model.space.with_fixed_scaling()
        for model in models
    ]
    return [
        (
            space,
            [
                model
                for model, model_space in zip(models, spaces, strict=True)
                if model_space == space
            ],
        )
        for index, space in enumerate(spaces)
        if space not in spaces[:index]
    ]


def _predict_in_space(
    space: FeatureSpace, encoded: DataFrame, models: Sequence[TrainedModel]
) -> DataFrame:
    scored = space.assemble(encoded)
    for model in models:
        scored = model.regressor.transform(scored).withColumnRenamed(
            "prediction", f"{model.name}_{model.target}"
        )
    stack_args = ", ".join(
        f"'{model.name}', '{model.target}', {model.name}_{model.target}"
        for model in models
    )
    stack_expr = F.expr(
        f"stack({len(models)}, {stack_args}) AS (model, target, prediction)"
    )
    return scored.select(*encoded.drop("code").columns, space.indicators(), stack_expr)


def _format_for_display(scored: DataFrame) -> DataFrame:
    return scored.select(
        "movie_id",
        "target",
        "title",
        "release_date",
        format_dollars(F.coalesce("budget", F.lit(0.0))).alias("budget_text"),
        "prediction",
        format_target_value(F.col("target"), F.col("prediction")).alias(
            "prediction_text"
        ),
    )
