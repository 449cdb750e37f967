"""Monthly ingest of newly discovered movies above the budget threshold, with their links and dimension rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.rules import exceeds_budget_threshold
from reelworks.functions.text import format_key, relabel
from reelworks.operators.keyed import with_exists_flag, union_all
from reelworks.parallel import run_parallel
from reelworks.plans.discovery import INGEST_YEARS, get_ids_by_year
from reelworks.plans.extract import (
    DETAIL_ENTITIES,
    LIST_ENTITIES,
    extract_current_genres,
    extract_current_link_lists,
    extract_current_rows,
    explode_links,
)
from reelworks.plans.landing import parse_new_files, append_to_quarantine
from reelworks.plans.linking import (
    LINKS_WITH_DETAILS,
    IS_INSERTED,
    DIMENSION_KEY,
    add_genres,
    add_links,
    make_details_lookup,
    stack_dimension_ids,
    read_dimension_ids,
)
from reelworks.plans.quarantine import QUARANTINED_LINKS
from reelworks.schema import GENRES, LINK_TABLES, LINKS, MOVIES, Table
from reelworks.scratch import materialize, scratch_scope
from reelworks.sources.catalog import Catalog, Snapshot
from reelworks.sources.csv_files import CsvFolder
from reelworks.sources.frames import create_local_df
from reelworks.sources.links import STACKED_COLUMNS, link_table_name, unstack
from reelworks.sources.responses import Responses

logger = logging.getLogger(__name__)

INGEST_AUDIT = Table(
    "ingest_audit",
    {
        "year": "int",
        "table_name": "string",
        "collected": "bigint",
        "inserted": "bigint",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "duration_seconds": "double",
    },
)
AUDITED_TABLES = (*DETAIL_ENTITIES, *LINK_TABLES)


@dataclass(frozen=True)
class IngestResult:
    """The inserted rows, by table, and the quarantined stacked links from an ingest run."""

    inserted: dict[Table, DataFrame]
    held_back: DataFrame

    def outcomes(self, held_back_as: str = "quarantined") -> DataFrame:
        """Return ``table_name``, ``row_key`` and ``outcome`` for each inserted or quarantined row."""
        parts = [(table, df, "inserted") for table, df in self.inserted.items()]
        parts += [
            (link.table, unstack(link, self.held_back), held_back_as) for link in LINKS
        ]
        return union_all(
            df.select(F.lit(table.name), format_key(table.key), F.lit(outcome)).toDF(
                "table_name", "row_key", "outcome"
            )
            for table, df, outcome in parts
        )


class NewMovies:
    """Discovered movies not yet stored (``candidates``) and the subset above the budget threshold (``kept``).

    ``kept`` contains the requested columns, the link arrays and the earliest ``year`` each movie is listed in.
    """

    def __init__(
        self,
        responses: Responses,
        stored: DataFrame,
        years: Sequence[int],
        columns: Sequence[str],
    ):
        self.candidates = _find_candidates(responses, stored, years)
        self._responses = responses.narrowed_to(self.candidates.select("movie_id"))
        eligible = extract_current_link_lists(
            self._responses, "movie", *columns
        ).filter(exceeds_budget_threshold())
        self.kept = materialize(eligible.join(self.candidates, "movie_id"))

    def links(self) -> DataFrame:
        """Return distinct stacked links for ``kept``, with the movie's ``year`` and occurrence count (``entries``)."""
        years = self.kept.select("movie_id", "year")
        link_dfs = (
            extract_current_link_lists(self._responses, entity).join(years, "movie_id")
            for entity in LIST_ENTITIES
        )
        return union_all(
            explode_links(df, "year")
            .groupBy(*STACKED_COLUMNS, "year")
            .agg(F.count("*").alias("entries"))
            for df in (self.kept, *link_dfs)
        )


def classify_by_budget(
    responses: Responses, movies: DataFrame, years: Sequence[int] = INGEST_YEARS
) -> DataFrame:
    """Assign each discovered movie not yet stored an ``outcome``: 'kept', 'low_budget' or 'failed' (no response)."""
    candidates = _find_candidates(responses, movies, years)
    candidate_responses = responses.narrowed_to(candidates.select("movie_id"))
    budgets = extract_current_rows(candidate_responses, MOVIES, ["budget"]).fillna(
        {"budget": 0.0}
    )
    outcome = (
        F.when(exceeds_budget_threshold(), "kept")
        .when(F.col("budget").isNull(), "failed")
        .otherwise("low_budget")
    )
    return candidates.join(budgets, "movie_id", "left").withColumn("outcome", outcome)


def get_referenced_dimensions(
    responses: Responses, snapshot: Snapshot, years: Sequence[int] = INGEST_YEARS
) -> DataFrame:
    """Return dimension ids referenced by movies to ingest, with a ``movies`` count and ``stored``/``fetched`` flags."""
    new_movies = NewMovies(responses, snapshot.keys(MOVIES), years, ["budget"])
    referenced_ids = (
        new_movies.links()
        .groupBy(*DIMENSION_KEY)
        .agg(F.count_distinct("movie_id").alias("movies"))
    )
    fetched_ids = stack_dimension_ids(
        {link: _get_fetched_ids(responses, link.dimension) for link in LINKS}
    )
    referenced_ids = with_exists_flag(
        referenced_ids, read_dimension_ids(snapshot), DIMENSION_KEY, "stored"
    )
    return with_exists_flag(
        referenced_ids, fetched_ids, DIMENSION_KEY, "fetched"
    ).withColumnRenamed("ref_id", "id")


def build_fetch_worklist(
    responses: Responses, snapshot: Snapshot, years: Sequence[int] = INGEST_YEARS
) -> DataFrame:
    """Return ``entity`` and ``request_id`` for each request the crawler must still make to complete the ingest.

    This covers details of discovered movies, credits and keywords for those above the budget threshold, and any
    referenced people, companies and keywords not yet stored. Responses can reference further ids, so fetch and
    rebuild the worklist until it is empty.
    """
    new_movies = NewMovies(responses, snapshot.keys(MOVIES), years, ["budget"])
    missing_ids = (
        new_movies.links()
        .select(*DIMENSION_KEY)
        .distinct()
        .join(read_dimension_ids(snapshot), DIMENSION_KEY, "left_anti")
    )
    entity = relabel(
        "kind",
        {link.kind: DETAIL_ENTITIES[link.dimension] for link in LINKS_WITH_DETAILS},
    )
    required_requests = [
        new_movies.candidates.select(F.lit("movie"), "movie_id"),
        new_movies.kept.select(F.explode(F.lit(list(LIST_ENTITIES))), "movie_id"),
        missing_ids.filter(entity.isNotNull()).select(entity, "ref_id"),
    ]
    request_key = ["entity", "request_id"]
    completed = (
        responses.without_listings()
        .inspected()
        .filter("reason IS NULL")
        .select(*request_key)
        .distinct()
    )
    return union_all(df.toDF(*request_key) for df in required_requests).join(
        completed, request_key, "left_anti"
    )


def ingest(
    responses: Responses, catalog: Catalog, years: Sequence[int] = INGEST_YEARS
) -> IngestResult:
    """Ingest new movies for the given release years into a catalog, with an audit record per year and table.

    Invalid responses and links without a dimension row are quarantined. The commit is atomic, so an interrupted run
    leaves no movie without its links and the next run redoes the work. Repeating a completed run inserts nothing.

    Newly landed files are parsed once for both valid and rejected rows. Only the required responses are parsed from
    older files.
    """
    started_at = datetime.now(UTC)
    logger.info("ingest of the years %s started", list(years))
    with catalog.transaction() as txn:
        responses = parse_new_files(responses, txn)
        new_movies, genres, _ = run_parallel(
            catalog.spark,
            lambda: NewMovies(responses, txn.keys(MOVIES), years, MOVIES.value_columns),
            lambda: add_genres(txn, extract_current_genres(responses)),
            lambda: append_to_quarantine(responses, txn),
        )
        movies, links = run_parallel(
            catalog.spark,
            lambda: txn.append(MOVIES, new_movies.kept.select(*MOVIES.columns)),
            lambda: materialize(new_movies.links()),
        )
        link_result = add_links(txn, links, make_details_lookup(responses))
        quarantined, _ = run_parallel(
            catalog.spark,
            lambda: txn.append(QUARANTINED_LINKS, link_result.held_back),
            lambda: txn.append(
                INGEST_AUDIT,
                _build_audit_rows(
                    _compute_audit_counts(new_movies.kept, link_result.placed),
                    years,
                    started_at,
                ),
            ),
        )
    return IngestResult(
        {MOVIES: movies, GENRES: genres, **link_result.inserted}, quarantined
    )


def ingest_to_csv(
    responses: Responses, folder: CsvFolder, years: Sequence[int]
) -> IngestResult:
    """Ingest new movies for the given release years into a CSV-backed catalog.

    The files cannot be committed atomically, so movies are appended last. Until then they still count as new, so
    retrying an interrupted run appends exactly the missing rows.
    """
    with scratch_scope(folder.spark):
        new_movies, genres = run_parallel(
            folder.spark,
            lambda: NewMovies(
                responses, folder.keys(MOVIES), years, MOVIES.value_columns
            ),
            lambda: add_genres(folder, extract_current_genres(responses)),
        )
        link_result = add_links(
            folder, materialize(new_movies.links()), make_details_lookup(responses)
        )
        quarantined = folder.append(
            QUARANTINED_LINKS,
            link_result.held_back.subtract(folder.keys(QUARANTINED_LINKS)),
        )
        movies = folder.append(MOVIES, new_movies.kept)
    return IngestResult(
        {MOVIES: movies, GENRES: genres, **link_result.inserted}, quarantined
    )


def _find_candidates(
    responses: Responses, movies: DataFrame, years: Sequence[int]
) -> DataFrame:
    return materialize(
        get_ids_by_year(responses, years).join(movies, "movie_id", "left_anti")
    )


def _get_fetched_ids(responses: Responses, dimension: Table) -> DataFrame:
    return (
        extract_current_genres(responses)
        if dimension is GENRES
        else extract_current_rows(responses, dimension, [])
    )


def _compute_audit_counts(movies: DataFrame, link_statuses: DataFrame) -> DataFrame:
    """Count collected and inserted rows per year and table. Dimension rows count in the year first referenced."""
    new_ids = (
        link_statuses.filter("dimension = 'new'")
        .groupBy(*DIMENSION_KEY)
        .agg(F.min("year").alias("year"))
    )
    one = F.lit(1)
    count_dfs = [
        movies.select("year", F.lit(MOVIES.name), one, one),
        new_ids.select(
            "year",
            relabel("kind", {link.kind: link.dimension.name for link in LINKS}),
            one,
            one,
        ),
        link_statuses.select(
            "year", link_table_name(), "entries", F.expr(IS_INSERTED).cast("int")
        ),
    ]
    counts = union_all(
        df.toDF("year", "table_name", "collected", "inserted") for df in count_dfs
    )
    return counts.groupBy("year", "table_name").sum("collected", "inserted")


def _build_audit_rows(
    counts_df: DataFrame, years: Sequence[int], started_at: datetime
) -> DataFrame:
    """Log each year's counts for the eight audited tables and return them as audit table rows."""
    counts_by_key = {
        (year, name): (collected, inserted)
        for year, name, collected, inserted in counts_df.collect()
    }
    ended_at = datetime.now(UTC)
    duration = (ended_at - started_at).total_seconds()
    rows = []
    for year, table in product(sorted(set(years)), AUDITED_TABLES):
        collected, inserted = counts_by_key.get((year, table.name), (0, 0))
        logger.info(
            "year %d, %s: %d collected, %d inserted",
            year,
            table.name,
            collected,
            inserted,
        )
        rows.append(
            (year, table.name, collected, inserted, started_at, ended_at, duration)
        )
    logger.info("ingest ended after %.1f seconds", duration)
    return create_local_df(counts_df.sparkSession, rows, INGEST_AUDIT.ddl).coalesce(1)
