"""Queries that run each streaming job over a full log replay, restarting from its checkpoint partway through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelworks.ml.scoring import PREDICTION_RESPONSES, PredictionRequestHandler
from reelworks.plans.ingest import IngestResult
from reelworks.plans.refresh import REFRESHED_COLUMNS
from reelworks.queries.dataset import Dataset
from reelworks.schema import MOVIES, ROLES, TABLES
from reelworks.sources.logs import CALL_LOG, RESPONSE_LOG
from reelworks.streaming import ingest, monitors, predictions, refresh
from reelworks.streaming.replay import replay


def stream_ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream movies, dimensions and links into the catalog, and return every inserted row and pending link."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.working_catalog()
    replay(
        dataset.responses.log,
        RESPONSE_LOG,
        lambda log: ingest.start_catalog_ingest(log, catalog),
    )
    snapshot = catalog.snapshot()
    inserted = {
        table: snapshot.appended_since(dataset.tables, table)
        for table in TABLES
        if table is not ROLES
    }
    return IngestResult(inserted, ingest.get_pending_links(snapshot)).outcomes(
        held_back_as="pending"
    )


def stream_ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new movies in micro-batches, and return each with its source response."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.working_catalog()
    replay(
        dataset.responses.log,
        RESPONSE_LOG,
        lambda log: ingest.start_movie_ingest(log, catalog),
    )
    snapshot = catalog.snapshot()
    return snapshot.read(ingest.STREAMED_MOVIES).join(
        snapshot.appended_since(dataset.tables, MOVIES), "movie_id"
    )


def stream_refresh_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the established movies in micro-batches, and return their final values."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.working_catalog()
    replay(
        dataset.responses.log,
        RESPONSE_LOG,
        lambda log: refresh.start_movie_refresh(log, catalog),
    )
    tracked_movies = catalog.read(refresh.TRACKED_MOVIES).join(
        catalog.read(MOVIES), "movie_id"
    )
    return tracked_movies.select("movie_id", *REFRESHED_COLUMNS, "applied_seq")


def stream_movie_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each movie's details, credits and keywords had all been received."""
    dataset = Dataset(spark, data_dir)
    output_catalog = dataset.empty_catalog()
    replay(
        dataset.responses.log,
        RESPONSE_LOG,
        lambda log: monitors.start_readiness_monitor(log, output_catalog),
    )
    return monitors.movie_readiness(output_catalog.snapshot())


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily response and failure counts per entity."""
    dataset = Dataset(spark, data_dir)
    output_catalog = dataset.empty_catalog()
    replay(
        dataset.responses.log,
        RESPONSE_LOG,
        lambda log: monitors.start_health_monitor(log, output_catalog),
    )
    return output_catalog.read(monitors.FETCH_HEALTH)


def stream_predict_calls(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Process prediction requests in micro-batches with exactly-once semantics."""
    dataset = Dataset(spark, data_dir)
    handler = PredictionRequestHandler(dataset.tables, dataset.registry(model_dir))
    output_catalog = dataset.empty_catalog()
    replay(
        dataset.calls,
        CALL_LOG,
        lambda requests: predictions.start_predictions(
            requests, handler, output_catalog
        ),
    )
    return output_catalog.read(PREDICTION_RESPONSES)
