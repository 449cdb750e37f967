"""Jobs that load, validate, append to and export the catalog's CSV files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.text import format_key
from reelworks.operators.keyed import union_all
from reelworks.plans import backfill, csv_export, csv_load, ingest, integrity
from reelworks.queries.dataset import Dataset
from reelworks.schema import (
    MOVIE_GENRES,
    MOVIE_PRODUCTIONS,
    MOVIES,
    PRODUCTIONS,
    ROLES,
    TABLES,
    Table,
)
from reelworks.scratch import new_scratch_path
from reelworks.sources.links import link_table_name

# Legacy schema of the movies file.
OLD_MOVIES = Table(
    "movies_old",
    {
        "movie_id": "bigint",
        "imdb_id": "string",
        "title": "string",
        "tagline": "string",
        "release_date": "date",
        "budget": "double",
        "runtime": "double",
    },
    key=("movie_id",),
)


def load_catalog_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalog from the CSV files and return record counts by table and load outcome."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.empty_catalog()
    csv_load.load_csv(dataset.working_csv_folder(), catalog)
    return csv_load.summarize_load(catalog.snapshot())


def top_up_catalog_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the CSV files into the existing catalog and return the record selected for each new key."""
    dataset = Dataset(spark, data_dir)
    catalog = dataset.working_catalog()
    csv_load.load_csv(dataset.csv_archive, catalog)
    new_records = catalog.read(csv_load.LOAD_LOG).filter(
        "outcome IN ('inserted', 'orphan')"
    )
    return new_records.select("table_name", "row_key", "record_no", "outcome")


def load_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load movies from the legacy-schema file, then the current one, and return each row with its source file."""
    dataset = Dataset(spark, data_dir)
    schemas = (OLD_MOVIES, MOVIES)
    catalog = dataset.empty_catalog()
    folder = dataset.csv_archive.extract(new_scratch_path(spark, "csv"), schemas)
    csv_load.load_files(
        {MOVIES: [path for schema in schemas for path in folder.paths(schema.name)]},
        catalog,
    )
    inserted = catalog.read(csv_load.LOAD_LOG).filter("outcome = 'inserted'")
    source_name = F.split_part("source", F.lit("/"), F.lit(-3))
    lineage = inserted.select(
        F.col("row_key").cast("bigint").alias("movie_id"),
        source_name.alias("source_file"),
    )
    return catalog.read(MOVIES).join(lineage, "movie_id")


def read_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the movies file into typed rows, quarantining malformed records."""
    dataset = Dataset(spark, data_dir)
    return csv_load.read_and_quarantine(
        dataset.csv_archive, MOVIES, dataset.empty_catalog()
    ).drop("source")


def csv_foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link records that violate a foreign key, as a pre-load check."""
    return integrity.find_csv_orphans(Dataset(spark, data_dir).csv_archive).drop(
        "source"
    )


def csv_unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and names that violate a unique constraint, as a pre-load check."""
    return integrity.find_csv_duplicates(Dataset(spark, data_dir).csv_archive).drop(
        "source"
    )


def reconcile_csv_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the movies file with the movies table and report the mismatched rows and columns."""
    dataset = Dataset(spark, data_dir)
    return integrity.reconcile(dataset.csv_archive, dataset.movies, MOVIES)


def ingest_year_to_csv(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2026,)
) -> DataFrame:
    """Ingest new movies for the given years into the CSV files, and count each file's keys before and after."""
    dataset = Dataset(spark, data_dir)
    folder = dataset.working_csv_folder()
    tables = [table for table in TABLES if table is not ROLES]
    # A DataFrame's file listing is fixed at creation, so this does not pick up the files appended below.
    keys_before = _label_rows_by_table((table, folder.keys(table)) for table in tables)
    ingest_result = ingest.ingest_to_csv(dataset.responses, folder, years)
    rows_by_metric = {
        "keys_before": keys_before,
        "appended": _label_rows_by_table(ingest_result.inserted.items()),
        "quarantined": ingest_result.held_back.select(link_table_name()),
        "keys_after": _label_rows_by_table(
            (table, folder.keys(table)) for table in tables
        ),
    }
    report = spark.range(1).select(
        F.explode(F.lit([table.name for table in tables])).alias("file_name")
    )
    for metric, df in rows_by_metric.items():
        counts = (
            df.toDF("file_name").groupBy("file_name").agg(F.count("*").alias(metric))
        )
        report = report.join(counts, "file_name", "left")
    return report.fillna(0)


def backfill_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill keywords and their links for the movies in the CSV files, and report appended and unresolved rows."""
    dataset = Dataset(spark, data_dir)
    return _build_backfill_report(
        backfill.backfill_keywords(dataset.responses, dataset.working_csv_folder()),
        "keyword_name",
    )


def backfill_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill people and credits for the movies in the CSV files, and report appended and unresolved rows."""
    dataset = Dataset(spark, data_dir)
    return _build_backfill_report(
        backfill.backfill_people(dataset.responses, dataset.working_csv_folder()),
        "person_name",
    )


def append_csv_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the movies file to a dataset with the legacy schema, matching columns by name, and read it back."""
    dataset = Dataset(spark, data_dir)
    folder = dataset.empty_csv_folder()
    for schema in (OLD_MOVIES, MOVIES):
        folder.append_by_name(MOVIES.name, dataset.csv_archive.read(schema))
    return folder.read(
        Table(MOVIES.name, {**OLD_MOVIES.columns, **MOVIES.columns}, MOVIES.key)
    )


def export_catalog_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full catalog to CSV and read the movies back."""
    dataset = Dataset(spark, data_dir)
    folder = dataset.empty_csv_folder()
    csv_export.export_catalog(dataset.tables, folder)
    return folder.read(MOVIES)


def export_month_to_csv(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 10, 1),
    end_date: date = date(2025, 10, 31),
) -> DataFrame:
    """Export six CSV datasets for one release month, then read back each record's key and its title or name."""
    dataset = Dataset(spark, data_dir)
    folder = dataset.empty_csv_folder()
    csv_export.export_window(dataset.responses, start_date, end_date, folder)
    name_columns = {
        MOVIES: "title",
        csv_export.ACTORS: "name",
        PRODUCTIONS: "production_name",
    }
    return union_all(
        folder.read(table)
        .select(
            F.lit(table.name),
            format_key(table.key),
            name_columns.get(table, F.lit(None)),
        )
        .toDF("dataset", "row_key", "name")
        for table in (
            *name_columns,
            csv_export.MOVIE_ACTORS,
            MOVIE_GENRES,
            MOVIE_PRODUCTIONS,
        )
    )


def _label_rows_by_table(rows_by_table: Iterable[tuple[Table, DataFrame]]) -> DataFrame:
    """Return one row per input row, containing only its table name as ``file_name``."""
    return union_all(
        df.selectExpr(f"'{table.name}' AS file_name") for table, df in rows_by_table
    )


def _build_backfill_report(
    result: backfill.BackfillResult, name_column: str
) -> DataFrame:
    link = result.link
    null_name = F.lit(None).cast("string")
    sections = [
        (link.table, result.link_rows, null_name, "appended"),
        (link.dimension, result.dimension_rows, name_column, "appended"),
        (link.dimension, result.unresolved, null_name, "unresolved"),
    ]
    columns = ("file_name", "row_key", name_column, "outcome")
    return union_all(
        df.select(F.lit(table.name), format_key(table.key), name, F.lit(outcome)).toDF(
            *columns
        )
        for table, df, name, outcome in sections
    )
