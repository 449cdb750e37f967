"""Refresh stored rows from the latest API responses. Only successful responses overwrite existing values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.rules import exceeds_budget_threshold, is_established
from reelworks.operators.keyed import union_all
from reelworks.operators.merge import apply_updates, upsert
from reelworks.plans.extract import extract_current_genres, extract_current_rows
from reelworks.plans.linking import add_genres
from reelworks.schema import GENRES, MOVIE_PEOPLE, MOVIES, PEOPLE, Table
from reelworks.scratch import new_scratch_path, write_table
from reelworks.sources.catalog import Catalog, Snapshot, Transaction
from reelworks.sources.responses import Responses

# Movie columns that keep changing after the initial insert.
REFRESHED_COLUMNS = (
    "popularity",
    "revenue",
    "status",
    "vote_average",
    "vote_count",
    "release_date",
)


@dataclass(frozen=True)
class RefreshResult:
    """Output of each executed stage, with an ``outcome`` per row: the inserted genres, and all movies and people."""

    written: dict[Table, DataFrame]

    def outcomes(self) -> DataFrame:
        """Return ``table_name``, ``id`` and ``outcome`` for inserted genres and movies and people due for refresh."""
        return union_all(
            df.selectExpr(
                f"'{table.name}' AS table_name", f"{table.id_column} AS id", "outcome"
            )
            for table, df in self.written.items()
        ).filter("outcome <> 'not_due'")


def worklist(snapshot: Snapshot) -> DataFrame:
    """Return ``entity`` and ``id`` for the movies and people that the crawler must fetch before a refresh."""
    movies = (
        snapshot.read(MOVIES)
        .filter(is_established())
        .selectExpr("'movie' AS entity", "movie_id AS id")
    )
    return movies.union(
        _get_people_to_refresh(snapshot).selectExpr(
            "'person' AS entity", "person_id AS id"
        )
    )


def preview_movie_refresh(responses: Responses, movies: DataFrame) -> DataFrame:
    """Dry-run a movie refresh and return the resulting rows with their ``outcome``. Nothing is written."""
    return union_all(
        _merge_movie_updates(responses, movies, REFRESHED_COLUMNS, is_established())
    )


def refresh_catalog(
    responses: Responses,
    catalog: Catalog,
    *,
    genres: bool = True,
    movies: bool = False,
    people: bool = False,
) -> RefreshResult:
    """Insert new genres, refresh established movies, then update the popularity of their cast and crew.

    Each stage is enabled by its own flag. People are refreshed if their movie is still established after the movie
    stage. All stages commit in one transaction. Unchanged tables are not written, so a rerun commits nothing.
    """
    if not (genres or movies or people):
        raise ValueError("switch on at least one stage")
    results = {}
    report_dir = new_scratch_path(catalog.spark, "refreshed")
    with catalog.transaction() as txn:
        if genres:
            results[GENRES] = add_genres(
                txn, extract_current_genres(responses)
            ).withColumn("outcome", F.lit("inserted"))
        if movies:
            merged = _merge_movie_updates(
                responses, txn.read(MOVIES), REFRESHED_COLUMNS, is_established()
            )
            results[MOVIES] = _write_if_changed(txn, MOVIES, *merged, report_dir)
        if people:
            results[PEOPLE] = _refresh_people(responses, txn, report_dir)
    return RefreshResult(results)


def recover_revenue_and_status(responses: Responses, catalog: Catalog) -> DataFrame:
    """Backfill revenue and status for movies above the budget threshold. Returns all movies with their ``outcome``."""
    report_dir = new_scratch_path(catalog.spark, "recovered")
    with catalog.transaction() as txn:
        merged = _merge_movie_updates(
            responses,
            txn.read(MOVIES),
            ("revenue", "status"),
            exceeds_budget_threshold(),
        )
        return _write_if_changed(txn, MOVIES, *merged, report_dir)


def upsert_movies(responses: Responses, catalog: Catalog) -> DataFrame:
    """Upsert fetched movies in one commit, inserting new ones only if they exceed the budget threshold.

    Returns the full table with each row's ``action``.
    """
    report_path = new_scratch_path(catalog.spark, "upserted")
    with catalog.transaction() as txn:
        stored = txn.read(MOVIES)
        merged = upsert(
            stored,
            extract_current_rows(responses, MOVIES),
            "movie_id",
            REFRESHED_COLUMNS,
            exceeds_budget_threshold(),
        )
        changed = write_table(merged.filter("action <> 'unchanged'"), report_path)
        movies = (
            stored.join(changed, "movie_id", "left_anti")
            .withColumn("action", F.lit("unchanged"))
            .union(changed)
        )
        if not changed.isEmpty():
            txn.replace(MOVIES, movies)
    return movies


def _merge_movie_updates(
    responses: Responses, movies: DataFrame, columns: Sequence[str], is_due: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the movies matching ``is_due`` with updates applied, and the remaining movies, which skip the join."""
    skipped = movies.filter(~is_due.eqNullSafe(True)).withColumn(
        "outcome", F.lit("not_due")
    )
    return (
        apply_updates(
            movies.filter(is_due),
            extract_current_rows(responses, MOVIES, columns),
            "movie_id",
        ),
        skipped,
    )


def _refresh_people(
    responses: Responses, txn: Transaction, report_dir: str
) -> DataFrame:
    people = txn.read(PEOPLE)
    due_ids = write_table(_get_people_to_refresh(txn), f"{report_dir}/due_people")
    popularity = extract_current_rows(responses, PEOPLE, ["popularity"])
    merged = apply_updates(
        people.join(due_ids, "person_id", "left_semi"), popularity, "person_id"
    )
    skipped = people.join(due_ids, "person_id", "left_anti").withColumn(
        "outcome", F.lit("not_due")
    )
    return _write_if_changed(txn, PEOPLE, merged, skipped, report_dir)


def _write_if_changed(
    txn: Transaction,
    table: Table,
    merged: DataFrame,
    skipped: DataFrame,
    report_dir: str,
) -> DataFrame:
    """Overwrite the table if any merged row changed. Outcomes are saved under ``report_dir``, not in the table."""
    merged = write_table(merged, f"{report_dir}/{table.name}")
    all_rows = merged.unionByName(skipped)
    if not merged.filter("outcome = 'changed'").isEmpty():
        txn.replace(table, all_rows)
    return all_rows


def _get_people_to_refresh(snapshot: Snapshot) -> DataFrame:
    due_movies = snapshot.read(MOVIES).filter(is_established())
    return (
        snapshot.read(MOVIE_PEOPLE)
        .join(due_movies, "movie_id", "left_semi")
        .select("person_id")
        .distinct()
    )
