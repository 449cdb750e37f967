"""Queries for ingesting new movies into the catalog and refreshing existing ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators.merge import UPDATE_OUTCOMES
from reelworks.plans import changes, extract, ingest, integrity, quarantine, refresh
from reelworks.plans.tables import insert_absent
from reelworks.queries.dataset import Dataset
from reelworks.schema import GENRES, KEYWORDS, MOVIES, PEOPLE, Table
from reelworks.sources.catalog import Catalog, Snapshot
from reelworks.sources.csv_files import RECORD_ORDER


def budget_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify discovered movies not yet in the catalog by whether their budget qualifies them for ingestion."""
    dataset = Dataset(spark, data_dir)
    return ingest.classify_by_budget(dataset.responses, dataset.movies)


def dimension_existence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each dimension row referenced by the movies to ingest is stored and whether it has been fetched."""
    dataset = Dataset(spark, data_dir)
    return ingest.get_referenced_dimensions(dataset.responses, dataset.tables)


def ingest_fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outstanding crawler requests that the ingest depends on."""
    dataset = Dataset(spark, data_dir)
    return ingest.build_fetch_worklist(dataset.responses, dataset.tables)


def ingest_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly ingest, and return every inserted or quarantined row."""
    dataset = Dataset(spark, data_dir)
    return ingest.ingest(dataset.responses, dataset.working_catalog()).outcomes()


def ingest_audit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly ingest, and return its audit table: collected and inserted row counts per year and table."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.working_catalog()
    ingest.ingest(dataset.responses, catalog)
    return catalog.read(ingest.INGEST_AUDIT).select(
        "year", "table_name", "collected", "inserted"
    )


def release_quarantined_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the quarantined links whose referenced row has been stored or fetched, and return each link's outcome."""
    dataset = Dataset(spark, data_dir)
    return quarantine.release_quarantined_links(
        dataset.responses, dataset.working_catalog()
    )


def insert_absent_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each new movie from the first response received for it, and return the movies table."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.working_catalog()
    insert_absent(
        catalog,
        MOVIES,
        extract.extract_fetched_rows(dataset.responses, MOVIES),
        order=["seq"],
    )
    return _with_inserted_flag(MOVIES, dataset.tables, catalog)


def insert_absent_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each new person from their first CSV record, and return the people table."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.working_catalog()
    insert_absent(
        catalog, PEOPLE, dataset.csv_archive.well_formed(PEOPLE), order=RECORD_ORDER
    )
    return _with_inserted_flag(PEOPLE, dataset.tables, catalog)


def keyword_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming keywords that would violate the unique constraint on keyword names."""
    dataset = Dataset(spark, data_dir)
    return integrity.find_keyword_name_conflicts(
        dataset.responses, dataset.tables.read(KEYWORDS)
    )


def refresh_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies and people to fetch for the weekly refresh."""
    return refresh.worklist(Dataset(spark, data_dir).tables)


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all weekly refresh stages, and return the outcomes for new genres and for movies and people due a refresh."""
    dataset = Dataset(spark, data_dir)
    return refresh.refresh_catalog(
        dataset.responses, dataset.working_catalog(), movies=True, people=True
    ).outcomes()


def refresh_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the genre refresh stage, and return the genres table."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.working_catalog()
    refresh.refresh_catalog(dataset.responses, catalog)
    return _with_inserted_flag(GENRES, dataset.tables, catalog)


def merge_movie_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the movie refresh stage, and return the movies table."""
    dataset = Dataset(spark, data_dir)
    result = refresh.refresh_catalog(
        dataset.responses, dataset.working_catalog(), genres=False, movies=True
    )
    return result.written[MOVIES].select(
        *MOVIES.columns, _is_updated().alias("updated")
    )


def merge_people_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the people refresh stage, and return the people table."""
    dataset = Dataset(spark, data_dir)
    result = refresh.refresh_catalog(
        dataset.responses, dataset.working_catalog(), genres=False, people=True
    )
    return result.written[PEOPLE].select(
        *PEOPLE.columns, _is_updated().alias("updated")
    )


def recover_revenue_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill revenue and status for movies above the budget threshold, and return those columns for all movies."""
    dataset = Dataset(spark, data_dir)
    movies = refresh.recover_revenue_and_status(
        dataset.responses, dataset.working_catalog()
    )
    return movies.select(
        "movie_id", "budget", "revenue", "status", _is_updated().alias("recovered")
    )


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched movies, inserting new ones only if above the budget threshold, and return the movies table."""
    dataset = Dataset(spark, data_dir)
    return refresh.upsert_movies(dataset.responses, dataset.working_catalog())


def diff_stored_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links of stored movies that were added or removed in the latest responses."""
    dataset = Dataset(spark, data_dir)
    return changes.diff_links(dataset.responses, dataset.tables)


def _is_updated() -> Column:
    return F.col("outcome").isin(*UPDATE_OUTCOMES)


def _with_inserted_flag(
    table: Table, base_snapshot: Snapshot, catalog: Catalog
) -> DataFrame:
    inserted_df = (
        catalog.snapshot()
        .appended_since(base_snapshot, table)
        .withColumn("inserted", F.lit(True))
    )
    return (
        base_snapshot.read(table)
        .withColumn("inserted", F.lit(False))
        .union(inserted_df)
    )
