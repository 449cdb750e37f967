"""Load the ten CSV datasets into a catalog, enforcing primary and foreign keys."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.text import format_key
from reelworks.operators.keyed import union_all
from reelworks.parallel import map_parallel
from reelworks.plans.tables import create_tables
from reelworks.schema import LINK_TABLES, PARENT_TABLES, TABLES, Table
from reelworks.scratch import materialize
from reelworks.sources.catalog import Catalog, Snapshot, Transaction
from reelworks.sources.csv_files import RECORD_ORDER, CsvFiles, CsvSource
from reelworks.sources.frames import create_local_df

# The latest load's outcome for each malformed record and the first record per key. ``outcome`` is 'malformed',
# 'stored' (the key already existed), 'orphan' or 'inserted'; ``repeats`` counts later duplicates of the key.
LOAD_LOG = Table(
    "csv_load_log",
    {
        "table_name": "string",
        "source": "string",
        "record_no": "bigint",
        "row_key": "string",
        "outcome": "string",
        "repeats": "bigint",
    },
)
# Records rejected by the latest load, retained so they can be fixed and reloaded.
REJECTED_RECORDS = Table(
    "rejected_records",
    {
        "table_name": "string",
        "source": "string",
        "record_no": "bigint",
        "record_text": "string",
        "reason": "string",
    },
)


def load_csv(
    source: CsvSource, catalog: Catalog, tables: Collection[Table] = TABLES
) -> None:
    """Insert the first record for each new key, creating the tables if needed.

    Movies and dimensions are written first; a link is inserted only if all its foreign keys then resolve. All tables
    are committed in one transaction, so rerunning after an interrupted or completed load produces the same rows.
    """
    spark = catalog.spark
    with catalog.transaction() as txn:
        create_tables(txn)
        phases = (
            [table for table in phase if table in tables]
            for phase in (PARENT_TABLES, LINK_TABLES)
        )
        outcomes = union_all(
            table_outcomes
            for phase in phases
            for table_outcomes in map_parallel(
                spark, lambda table: _load_table(source, txn, table), phase
            )
        )
        rejected = outcomes.filter(
            "outcome IN ('malformed', 'orphan')"
        ).withColumnRenamed("outcome", "reason")
        reports = {LOAD_LOG: outcomes, REJECTED_RECORDS: rejected}
        map_parallel(
            spark,
            lambda table: txn.replace(table, reports[table].select(*table.columns)),
            reports,
        )


def load_files(paths_by_table: Mapping[Table, Sequence[str]], catalog: Catalog) -> None:
    """Load tables from files with any name and column layout. For duplicate keys, earlier files take precedence.

    Missing files, and files whose header lacks a key column, are rejected before anything is written.
    """
    load_csv(CsvFiles(catalog.spark, paths_by_table), catalog, paths_by_table)


def read_and_quarantine(source: CsvSource, table: Table, catalog: Catalog) -> DataFrame:
    """Return a dataset's typed, well-formed records and overwrite ``REJECTED_RECORDS`` with the malformed ones."""
    rejected = source.malformed(table).withColumns(
        {"table_name": F.lit(table.name), "reason": F.lit("malformed")}
    )
    with catalog.transaction() as txn:
        txn.replace(REJECTED_RECORDS, rejected)
    return source.well_formed(table)


def summarize_load(snapshot: Snapshot) -> DataFrame:
    """Return each table's record counts by outcome for the latest load, along with its current row count."""
    outcome_counts = (
        snapshot.read(LOAD_LOG)
        .groupBy("table_name")
        .agg(
            F.expr("count(*) + sum(repeats) AS records"),
            F.expr("count_if(outcome = 'malformed') AS malformed"),
            F.expr("count_if(outcome = 'stored') + sum(repeats) AS duplicate"),
            F.expr("count_if(outcome = 'orphan') AS orphan"),
            F.expr("count_if(outcome = 'inserted') AS loaded"),
        )
    )
    rows = union_all(
        snapshot.read(table).select(F.lit(table.name).alias("table_name"))
        for table in TABLES
    )
    row_counts = rows.groupBy("table_name").agg(F.count("*").alias("table_rows"))
    table_names = create_local_df(
        snapshot.spark, [(table.name,) for table in TABLES], "table_name string"
    )
    return (
        table_names.join(outcome_counts, "table_name", "left")
        .join(row_counts, "table_name", "left")
        .fillna(0)
    )


def _load_table(source: CsvSource, txn: Transaction, table: Table) -> DataFrame:
    records = materialize(
        _with_outcome(_deduplicate_records(source.records(table), table), txn, table)
    )
    txn.append(table, records.filter("outcome = 'inserted'").select(*table.columns))
    return records.select(
        F.lit(table.name).alias("table_name"),
        *RECORD_ORDER,
        F.when(F.col("malformed_text").isNull(), format_key(table.key)).alias(
            "row_key"
        ),
        F.coalesce("malformed_text", F.concat_ws(",", *table.key)).alias("record_text"),
        "outcome",
        "repeats",
    )


def _deduplicate_records(records: DataFrame, table: Table) -> DataFrame:
    """Keep the first record per key and count its duplicates in ``repeats``. All malformed records are retained."""
    sort_key = F.struct(*RECORD_ORDER)
    record = F.struct(*RECORD_ORDER, *table.value_columns, "malformed_text")
    grouped = records.groupBy(
        *table.key, F.when(F.col("malformed_text").isNotNull(), sort_key)
    )
    first_records = grouped.agg(
        F.min_by(record, sort_key).alias("record"), (F.count("*") - 1).alias("repeats")
    )
    return first_records.select(*table.key, "record.*", "repeats")


def _with_outcome(records: DataFrame, snapshot: Snapshot, table: Table) -> DataFrame:
    columns = records.columns
    for lookup_table in (table, *table.parents):
        existing_keys = snapshot.keys(lookup_table).withColumn(
            f"in_{lookup_table.name}", F.lit(True)
        )
        records = records.join(existing_keys, list(lookup_table.key), "left")
    has_parents = (
        " AND ".join(f"in_{parent.name}" for parent in table.parents) or "true"
    )
    return records.selectExpr(
        *columns,
        f"""CASE WHEN malformed_text IS NOT NULL THEN 'malformed'
                 WHEN in_{table.name} THEN 'stored'
                 WHEN {has_parents} THEN 'inserted'
                 ELSE 'orphan' END AS outcome""",
    )
