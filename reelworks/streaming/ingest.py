"""Streaming ingest from the response log, which should be delivered in ``seq`` order.

The first valid response for a key wins, and no discover listing is needed. Batch boundaries do not affect the result. A
response that arrives after one with a higher ``seq`` was processed for the same key is recorded in ``LATE_RESPONSES``.

Each body is parsed once, in its own batch. Data that depends on another response is buffered as typed rows, and a batch
reprocesses only the rows whose missing movie or dimension row it supplies.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelworks.functions.rules import exceeds_budget_threshold
from reelworks.operators.keyed import anti_join, first_per_key, union_all
from reelworks.parallel import run_parallel
from reelworks.plans.extract import (
    DETAIL_ENTITIES,
    LINK_LISTS,
    LIST_ENTITIES,
    extract_fetched_rows,
    extract_first_seen_genres,
    explode_links,
)
from reelworks.plans.landing import append_to_quarantine
from reelworks.plans.linking import (
    LINKS_WITH_DETAILS,
    DIMENSION_KEY,
    add_genres,
    add_links,
    stack_dimension_ids,
    read_dimension_ids,
)
from reelworks.schema import GENRE_LINK, MOVIES, Table
from reelworks.scratch import materialize
from reelworks.sources.catalog import Catalog, Snapshot, Transaction
from reelworks.sources.links import STACKED_COLUMNS
from reelworks.sources.responses import ParsedResponses, Responses
from reelworks.streaming.batches import commit_batches

logger = logging.getLogger(__name__)

_REQUEST_KEY = ["entity", "request_id"]

# Movies inserted by a stream, each with the ``seq`` of its source response.
STREAMED_MOVIES = Table(
    "streamed_movies", {"movie_id": "bigint", "seq": "bigint"}, key=("movie_id",)
)
# The first valid response for each movie's credits and keywords, and for each person, company, keyword and genre.
PROCESSED_RESPONSES = Table(
    "taken_responses",
    {"entity": "string", "request_id": "bigint", "seq": "bigint"},
    key=tuple(_REQUEST_KEY),
)
# Responses that would have been processed instead of ``taken_seq``, had they arrived in order.
LATE_RESPONSES = Table(
    "overtaken_responses", {**PROCESSED_RESPONSES.columns, "taken_seq": "bigint"}
)
# Links that arrived before their movie, and dimension rows that arrived before any link to them.
BUFFERED_LINKS = Table("early_links", STACKED_COLUMNS, key=tuple(STACKED_COLUMNS))
BUFFERED_DIMENSIONS = {
    link.dimension: Table(
        f"early_{link.dimension.name}", link.dimension.columns, link.dimension.key
    )
    for link in LINKS_WITH_DETAILS
}
# Links of streamed movies that arrived before their dimension row, including links that were already stored.
PENDING_LINKS = Table(
    "waiting_links",
    {**STACKED_COLUMNS, "was_stored": "boolean"},
    key=tuple(STACKED_COLUMNS),
)

STREAM_TABLES = (
    STREAMED_MOVIES,
    PROCESSED_RESPONSES,
    LATE_RESPONSES,
    BUFFERED_LINKS,
    PENDING_LINKS,
)
STREAM_TABLES += tuple(BUFFERED_DIMENSIONS.values())


def start_movie_ingest(
    response_log: DataFrame, catalog: Catalog, every: str | None = None
) -> StreamingQuery:
    """Insert each new movie from its first response above the budget threshold. Existing movies are never updated."""
    catalog.create(STREAMED_MOVIES, LATE_RESPONSES)
    fetched_movies = extract_fetched_rows(Responses(response_log), MOVIES).filter(
        exceeds_budget_threshold()
    )
    return commit_batches(
        fetched_movies, catalog, "movie_ingest", _insert_movies, every=every
    )


def start_catalog_ingest(
    response_log: DataFrame, catalog: Catalog, every: str | None = None
) -> StreamingQuery:
    """Insert movies as ``start_movie_ingest`` does, along with their links and the referenced dimension rows.

    Responses for a movie and its people may arrive in any order. Buffered rows and pending links are stored in the
    catalog and committed with each batch, so they survive restarts. Invalid responses are quarantined.
    """
    catalog.create(*STREAM_TABLES)
    return commit_batches(
        response_log, catalog, "catalog_ingest", _ingest_batch, every=every
    )


def get_pending_links(tables: Snapshot) -> DataFrame:
    """Return the stacked links that will be inserted as soon as their dimension row arrives."""
    pending_links = _filter_unresolved_links(tables, tables.read(PENDING_LINKS))
    return pending_links.filter("NOT was_stored").select(*STACKED_COLUMNS)


def _insert_movies(change: Transaction, fetched_movies: DataFrame) -> DataFrame:
    """Insert each new movie from its first response and return the inserted rows."""
    first_responses = materialize(first_per_key(fetched_movies, MOVIES.key, ["seq"]))
    request_exprs = ["'movie' AS entity", "movie_id AS request_id", "seq"]
    processed = change.read(STREAMED_MOVIES).selectExpr(*request_exprs)
    new_movies = anti_join(first_responses, change.keys(MOVIES), MOVIES.key)
    run_parallel(
        change.spark,
        lambda: change.append(MOVIES, new_movies),
        lambda: change.append(STREAMED_MOVIES, new_movies),
        lambda: _record_late_responses(
            change, first_responses.selectExpr(*request_exprs), processed
        ),
    )
    return new_movies


def _record_late_responses(
    change: Transaction, first_responses: DataFrame, taken: DataFrame
) -> None:
    late_responses = first_responses.join(
        taken.withColumnRenamed("seq", "taken_seq"), _REQUEST_KEY
    ).filter("seq < taken_seq")
    if not late_responses.isEmpty():
        count = change.append(
            LATE_RESPONSES, late_responses.subtract(change.read(LATE_RESPONSES))
        ).count()
        logger.warning(
            "%d responses came out of order and too late; see %s",
            count,
            LATE_RESPONSES.name,
        )


def _ingest_batch(change: Transaction, batch: DataFrame) -> None:
    responses = ParsedResponses.of(batch)
    movies = extract_fetched_rows(
        responses, MOVIES, [*MOVIES.value_columns, *LINK_LISTS["movie"]]
    ).filter(exceeds_budget_threshold())
    previously_processed = change.read(PROCESSED_RESPONSES)
    new_movies, first_responses, new_genres, _ = run_parallel(
        change.spark,
        lambda: _insert_movies(change, movies),
        lambda: materialize(_get_first_responses(responses)),
        lambda: add_genres(change, extract_first_seen_genres(responses)),
        lambda: append_to_quarantine(responses, change),
    )
    new_responses, _ = run_parallel(
        change.spark,
        lambda: change.append(
            PROCESSED_RESPONSES,
            anti_join(first_responses, previously_processed, _REQUEST_KEY),
        ),
        lambda: _record_late_responses(change, first_responses, previously_processed),
    )
    streamed_links, *_ = run_parallel(
        change.spark,
        lambda: _route_links(change, responses, new_responses),
        *(
            partial(_buffer_dimension_rows, change, responses, new_responses, dimension)
            for dimension in BUFFERED_DIMENSIONS
        ),
    )

    retry_links = _get_links_to_retry(change, new_responses, new_genres)
    buffered_links = change.read(BUFFERED_LINKS).join(
        new_movies, "movie_id", "left_semi"
    )
    links = materialize(
        union_all(
            [explode_links(new_movies), streamed_links, buffered_links, retry_links]
        ).distinct()
    )
    link_result = add_links(
        change, links, lambda dimension, _: change.read(BUFFERED_DIMENSIONS[dimension])
    )
    change.append(PENDING_LINKS, link_result.placed.filter("dimension = 'missing'"))
    _drop_consumed_rows(change)


def _get_first_responses(responses: Responses) -> DataFrame:
    entities = (
        *LIST_ENTITIES,
        *(DETAIL_ENTITIES[dimension] for dimension in BUFFERED_DIMENSIONS),
    )
    valid_responses = [
        responses.good(entity).select(*PROCESSED_RESPONSES.columns)
        for entity in entities
    ]
    genres = responses.good("genre_list", "genres").selectExpr(
        "entity", "explode(genres.id) AS request_id", "seq"
    )
    return (
        union_all([*valid_responses, genres])
        .groupBy(*_REQUEST_KEY)
        .agg(F.min("seq").alias("seq"))
    )


def _route_links(
    change: Transaction, responses: Responses, taken: DataFrame
) -> DataFrame:
    """Return the new credit and keyword links of streamed movies, and buffer those whose movie is not stored yet."""
    list_responses = (
        responses.good(entity, *LINK_LISTS[entity]).withColumnRenamed(
            "request_id", "movie_id"
        )
        for entity in LIST_ENTITIES
    )
    exploded_links = union_all(
        explode_links(df.join(taken, "seq", "left_semi")) for df in list_responses
    )
    links = materialize(exploded_links.distinct())
    change.append(BUFFERED_LINKS, anti_join(links, change.keys(MOVIES), MOVIES.key))
    streamed_movie_ids = change.keys(STREAMED_MOVIES).join(
        links, "movie_id", "left_semi"
    )
    return links.join(streamed_movie_ids, "movie_id", "left_semi")


def _buffer_dimension_rows(
    change: Transaction, responses: Responses, taken: DataFrame, dimension: Table
) -> None:
    existing_keys = change.keys(dimension).join(
        _get_dimension_ids(taken, dimension), dimension.id_column, "left_semi"
    )
    rows = extract_fetched_rows(responses, dimension).join(taken, "seq", "left_semi")
    change.append(
        BUFFERED_DIMENSIONS[dimension],
        rows.join(existing_keys, dimension.id_column, "left_anti").distinct(),
    )


def _get_links_to_retry(
    change: Transaction, taken: DataFrame, new_genres: DataFrame
) -> DataFrame:
    """Return the pending links whose dimension row arrives in this batch.

    If another job may have committed since the last batch, also match against the stored dimension rows.
    """
    no_external_commits = change.notes.get(PENDING_LINKS.name) == change.version - 1
    change.notes[PENDING_LINKS.name] = change.version
    new_ids = stack_dimension_ids(
        {GENRE_LINK: new_genres}
        | {
            link: _get_dimension_ids(taken, link.dimension)
            for link in LINKS_WITH_DETAILS
        }
    )
    pending_links = change.keys(PENDING_LINKS)
    return pending_links.join(
        new_ids if no_external_commits else new_ids.union(read_dimension_ids(change)),
        DIMENSION_KEY,
        "left_semi",
    )


def _get_dimension_ids(taken: DataFrame, dimension: Table) -> DataFrame:
    return taken.filter(F.col("entity") == DETAIL_ENTITIES[dimension]).selectExpr(
        f"request_id AS {dimension.id_column}"
    )


def _drop_consumed_rows(change: Transaction) -> None:
    """Drop consumed rows during compaction. They are never reprocessed, so they can safely remain until then."""
    change.merge_small_folders(PENDING_LINKS, partial(_filter_unresolved_links, change))
    for table, buffer_table in {MOVIES: BUFFERED_LINKS, **BUFFERED_DIMENSIONS}.items():
        change.merge_small_folders(
            buffer_table, partial(anti_join, stored=change.keys(table), key=table.key)
        )


def _filter_unresolved_links(tables: Snapshot, links: DataFrame) -> DataFrame:
    return links.join(read_dimension_ids(tables), DIMENSION_KEY, "left_anti")
