"""Streaming refresh of established movies from the response log, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelworks.functions.rules import is_established
from reelworks.operators.keyed import last_per_key
from reelworks.parallel import map_parallel
from reelworks.plans.extract import extract_fetched_rows
from reelworks.plans.refresh import REFRESHED_COLUMNS
from reelworks.schema import MOVIES, Table
from reelworks.scratch import materialize
from reelworks.sources.catalog import Catalog, Transaction
from reelworks.sources.frames import conform_to_schema
from reelworks.sources.responses import FETCH_ORDER, Responses
from reelworks.streaming.batches import commit_batches

# Movies that the stream keeps up to date, each with the last response applied to it.
TRACKED_MOVIES = Table(
    "followed_movies",
    {"movie_id": "bigint", "applied_at": "timestamp_ntz", "applied_seq": "bigint"},
    key=("movie_id",),
)


def start_movie_refresh(
    response_log: DataFrame, catalog: Catalog, every: str | None = None
) -> StreamingQuery:
    """Update each tracked movie's metrics from its most recently fetched response.

    Only movies that were established when the stream first started are tracked. No response is dropped for being late,
    and a late response never overwrites a newer one.
    """
    with catalog.transaction() as change:
        if not change.has(TRACKED_MOVIES):
            change.replace(
                TRACKED_MOVIES,
                conform_to_schema(
                    change.read(MOVIES).filter(is_established()), TRACKED_MOVIES
                ),
            )
    fetched_movies = extract_fetched_rows(
        Responses(response_log), MOVIES, REFRESHED_COLUMNS
    )
    return commit_batches(
        fetched_movies, catalog, "movie_refresh", _merge_batch, every=every
    )


def _merge_batch(change: Transaction, fetched_movies: DataFrame) -> None:
    newer_responses = materialize(
        last_per_key(fetched_movies, MOVIES.key, FETCH_ORDER)
        .join(change.read(TRACKED_MOVIES), "movie_id")
        .filter("applied_seq IS NULL OR (fetched_at, seq) > (applied_at, applied_seq)")
    )
    updates = {
        MOVIES: newer_responses.select("movie_id", *REFRESHED_COLUMNS),
        TRACKED_MOVIES: newer_responses.selectExpr(
            "movie_id", "fetched_at AS applied_at", "seq AS applied_seq"
        ),
    }
    map_parallel(
        change.spark, lambda table: change.update(table, updates[table]), updates
    )
