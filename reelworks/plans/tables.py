"""Catalog creation, key-based inserts and updates, and table compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators.keyed import first_per_key, last_per_key
from reelworks.schema import ROLE_NAMES, ROLES, TABLES, Table
from reelworks.scratch import materialize
from reelworks.sources.catalog import Catalog, Snapshot, Transaction
from reelworks.sources.frames import (
    Batch,
    batch_to_df,
    conform_to_schema,
    create_local_df,
)


def seed_roles(spark: SparkSession) -> DataFrame:
    return create_local_df(spark, ROLE_NAMES.items(), ROLES.ddl).coalesce(1)


def read_with_roles(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read a catalog table, falling back to the default roles if the roles table does not exist."""
    return (
        seed_roles(snapshot.spark)
        if table is ROLES and not snapshot.has(ROLES)
        else snapshot.read(table)
    )


def create_tables(txn: Transaction) -> None:
    """Create any missing catalog tables and insert any missing default roles."""
    txn.create(*TABLES)
    txn.append(
        ROLES, seed_roles(txn.spark).join(txn.keys(ROLES), "role_id", "left_anti")
    )


def create_catalog(catalog: Catalog) -> None:
    with catalog.transaction() as txn:
        create_tables(txn)


def insert_absent(
    catalog: Catalog, table: Table, batch: Batch, order: Sequence[str] = ()
) -> DataFrame:
    """Insert and return the rows whose key is not yet in the table. Existing rows are never modified.

    The batch is deduplicated by key, keeping the first row by the ``order`` columns, or by position if none are given.
    """
    deduped = first_per_key(
        _with_arrival_order(batch_to_df(catalog.spark, batch, table.key), table, order),
        table.key,
        ["arrival"],
    )
    with catalog.transaction() as txn:
        txn.create(table)
        return txn.append(
            table,
            deduped.drop("arrival").join(txn.keys(table), list(table.key), "left_anti"),
        )


def update_rows(
    catalog: Catalog, table: Table, batch: Batch, order: Sequence[str] = ()
) -> None:
    """Update existing rows by key, overwriting the columns present in the batch, even with nulls.

    The batch is deduplicated by key, keeping the last row. Unmatched keys are ignored, and an empty batch is a no-op.
    """
    batch_df = batch_to_df(catalog.spark, batch, table.key)
    columns = [column for column in table.value_columns if column in batch_df.columns]
    if not columns:
        return
    updates = last_per_key(
        _with_arrival_order(batch_df, table, order), table.key, ["arrival"]
    ).select(table.id_column, *columns)
    with catalog.transaction() as txn:
        txn.update(table, materialize(updates))


def compact_table(catalog: Catalog, table: Table) -> None:
    """Compact the small files left by appends and updates, range-partitioning by key if the table has one."""
    with catalog.transaction() as txn:
        df = txn.read(table)
        txn.replace(table, df.sort(*table.key) if table.key else df.hint("rebalance"))


def _with_arrival_order(df: DataFrame, table: Table, order: Sequence[str]) -> DataFrame:
    arrival_order = F.struct(*order) if order else F.monotonically_increasing_id()
    return conform_to_schema(df.withColumn("arrival", arrival_order), table, "arrival")
