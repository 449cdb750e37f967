"""Forecast movies that are not in the catalog, and evaluate forecasts against actuals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.rules import is_in_production, is_trainable
from reelworks.ml.evaluation import METRICS, regression_metrics
from reelworks.ml.learners import DEFAULT_MODEL
from reelworks.ml.registry import ModelRegistry
from reelworks.ml.samples import TARGETS
from reelworks.ml.scoring import predict
from reelworks.ml.training import load_or_train
from reelworks.operators.keyed import last_per_key, union_all
from reelworks.plans.discovery import INGEST_YEARS
from reelworks.plans.extract import extract_fetched_rows
from reelworks.plans.ingest import NewMovies
from reelworks.plans.serving import ID_LISTS, RECORD_COLUMNS, with_id_lists
from reelworks.schema import MOVIES
from reelworks.scratch import materialize, scratch_scope, write_table
from reelworks.sources.catalog import Snapshot
from reelworks.sources.links import read_stored_links
from reelworks.sources.responses import FETCH_ORDER, Responses


def forecast_records(
    records: DataFrame,
    tables: Snapshot,
    registry: ModelRegistry,
    model: str = DEFAULT_MODEL,
    targets: Iterable[str] = TARGETS,
) -> DataFrame:
    """Forecast stored or new movies from records in the ``serving.build_movie_records`` schema, one per ``movie_id``.

    Returns one row per movie and target, with the ``indicators`` in the model's feature space and the ``prediction``.
    IDs need no matching dimension row. The catalog is read only to train models missing from the registry.
    """
    links = union_all(
        records.select(
            F.lit(kind).alias("kind"), "movie_id", F.explode(column).alias("ref_id")
        )
        for column, kind in ID_LISTS.items()
    )
    scored = predict(
        records.select(*RECORD_COLUMNS),
        links,
        load_or_train(tables, registry, [model], targets),
    )
    return scored.select(
        "movie_id", "target", *RECORD_COLUMNS[1:], "indicators", "prediction"
    )


def forecast_new_movies(
    responses: Responses,
    tables: Snapshot,
    registry: ModelRegistry,
    location: str,
    years: Sequence[int] = INGEST_YEARS,
    model: str = DEFAULT_MODEL,
    targets: Iterable[str] = TARGETS,
) -> DataFrame:
    """Forecast the movies the next ingest would add, using their latest responses, and write to a new location."""
    with scratch_scope(tables.spark):
        new_movies = NewMovies(
            responses, tables.keys(MOVIES), years, RECORD_COLUMNS[1:]
        )
        records = materialize(with_id_lists(new_movies.kept, new_movies.links()))
        return write_table(
            forecast_records(records, tables, registry, model, targets), location
        )


def evaluate_forecasts(
    responses: Responses, tables: Snapshot, registry: ModelRegistry, location: str
) -> DataFrame:
    """Compare all models' forecasts for the movies stored as in production with the figures fetched after release.

    Forecasts use stored values only. The comparisons, one per movie, model and target with a fetched value, are written
    to ``<location>/errors`` and returned. ``<location>/scores`` gets each model's scores beside its test scores.
    """
    models = load_or_train(tables, registry)
    with scratch_scope(tables.spark):
        upcoming = (
            tables.read(MOVIES).filter(is_in_production()).select(*RECORD_COLUMNS)
        )
        actuals = materialize(
            _get_released_actuals(responses, materialize(upcoming.select("movie_id")))
        )
        movies, links = (
            df.join(actuals, "movie_id", "left_semi")
            for df in (upcoming, read_stored_links(tables))
        )
        scored = predict(movies, links, models).join(actuals, ["movie_id", "target"])
        columns = [
            "movie_id",
            "model",
            "target",
            "fetched_at",
            "actual",
            "prediction",
            "prediction - actual AS error",
        ]
        errors = write_table(scored.selectExpr(*columns), f"{location}/errors")

    key_columns = ["model", "target"]
    grouped = errors.withColumnRenamed("actual", "label").groupBy(*key_columns)
    forecast_metrics = grouped.agg(F.count("*").alias("movies"), *regression_metrics())
    test_metrics = registry.latest().select(
        *key_columns, *(f"test_{metric}" for metric in METRICS)
    )
    test_metrics.join(forecast_metrics, key_columns, "left").fillna(
        {"movies": 0}
    ).coalesce(1).write.parquet(f"{location}/scores")
    return errors


def _get_released_actuals(responses: Responses, movie_ids: DataFrame) -> DataFrame:
    """Return the ``actual`` value per ``target`` for the given movies whose latest response is eligible for training."""
    columns = ["budget", "vote_count", "status", "release_date", *TARGETS]
    latest = last_per_key(
        extract_fetched_rows(responses.narrowed_to(movie_ids), MOVIES, columns),
        MOVIES.key,
        FETCH_ORDER,
    )
    released = latest.filter(is_trainable()).join(movie_ids, "movie_id", "left_semi")
    return released.unpivot(
        ["movie_id", "fetched_at"], list(TARGETS), "target", "actual"
    ).dropna(subset="actual")
