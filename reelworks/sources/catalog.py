"""A catalog of Parquet tables with atomic multi-table commits.

Spark cannot safely overwrite Parquet that it is reading, and a job that fails partway must not leave orphaned links.
Jobs therefore only write new folders, and commit by publishing a small manifest that lists the folders that make up
each table::

    <location>/movies.parquet              optional initial tables, read in place
    <location>/data/movies/<unique name>/  immutable data written by jobs
    <location>/commits/000000007.json      the highest version is the current state
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Container, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.operators.keyed import last_per_key
from reelworks.operators.merge import apply_updates
from reelworks.schema import Table
from reelworks.scratch import scratch_scope, write_table
from reelworks.sources.folder import Folder
from reelworks.sources.frames import create_local_df

# Streaming jobs compact a table's newest folders once its folder count exceeds this limit.
MAX_FOLDERS = 24


class MissingTableError(LookupError):
    """The table does not exist, which usually means that the catalog location is wrong."""


class ConcurrentCommitError(RuntimeError):
    """Another job committed first. Nothing was changed; retry the job."""


class Snapshot:
    """A view of the tables as of one commit, isolated from later commits."""

    def __init__(
        self,
        root: Folder,
        version: int,
        folders: dict[str, list[str]],
        notes: dict[str, Any],
    ):
        self.spark = root.spark
        self.root = root
        self.version = version
        self.folders = folders
        self.notes = notes

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def read(self, table: Table) -> DataFrame:
        base_df = self._scan(table)
        update_log = _updates_table(table)
        if not self.paths(update_log.name):
            return base_df
        latest_updates_df = last_per_key(
            self._scan(update_log), table.key, ["update_no"]
        ).drop("update_no")
        return base_df.join(
            self.keys(update_log), list(table.key), "left_anti"
        ).unionByName(latest_updates_df)

    def keys(self, table: Table) -> DataFrame:
        return self._scan(table).select(*table.key)

    def appended_since(self, base_snapshot: Snapshot, table: Table) -> DataFrame:
        """Return the rows appended since ``base_snapshot``, assuming the table has not been rewritten in between."""
        return self._scan(table, skip=base_snapshot.paths(table.name))

    def create_views(self, tables: Iterable[Table]) -> None:
        """Register each table as a temporary view of the same name, skipping tables that do not exist."""
        for table in filter(self.has, tables):
            self.read(table).createOrReplaceTempView(table.name)

    def paths(self, table_name: str) -> list[str]:
        """Return a table's data paths. The catalog's own folders are stored relative to its root so it can be moved."""
        return [
            folder if ":" in folder else self.root.path(folder)
            for folder in self.folders.get(table_name, [])
        ]

    def _scan(self, table: Table, skip: Container[str] = ()) -> DataFrame:
        if not self.has(table):
            raise MissingTableError(f"no table {table.name} at {self.root.location}")
        paths = [path for path in self.paths(table.name) if path not in skip]
        if not paths:
            return create_local_df(self.spark, [], table.ddl)
        return self.spark.read.schema(table.ddl).parquet(*paths)


class Transaction(Snapshot):
    """A snapshot with read-your-writes semantics. Different tables may be written from different threads.

    Input columns that are not in the table's schema are dropped on write.
    """

    def __init__(self, base: Snapshot):
        super().__init__(
            base.root, base.version + 1, dict(base.folders), dict(base.notes)
        )
        self.appended_to: dict[str, Table] = {}

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not already exist."""
        for table in tables:
            self.folders.setdefault(table.name, [])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return them as read back from storage."""
        folder, written_df = self._write(table, df)
        self.create(table)
        if not written_df.isEmpty():
            self.folders[table.name] = [*self.folders[table.name], folder]
            self.appended_to[table.name] = table
        return written_df

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with the given rows, and return them as read back from storage."""
        folder, written_df = self._write(table, df)
        self.folders[table.name] = [folder]
        self.folders.pop(_updates_table(table).name, None)
        return written_df

    def update(self, table: Table, updates_df: DataFrame) -> None:
        """Apply a small batch of partial row updates. ``updates_df`` has one row per key and should be materialized.

        Updates are merge-on-read: only changed rows are written, to an update log. The table is rewritten once the log
        exceeds half its size, so the amortized cost of frequent small updates is proportional to the rows changed.
        """
        join_key = table.id_column
        update_log = _updates_table(table)
        merged_df = apply_updates(
            self.read(table).join(updates_df, join_key, "left_semi"),
            updates_df,
            join_key,
        )
        update_no = max(
            self.notes.get(update_log.name, 0), len(self.paths(update_log.name))
        )
        if self.append(
            update_log,
            merged_df.filter("outcome = 'changed'").withColumn(
                "update_no", F.lit(update_no)
            ),
        ).isEmpty():
            return
        self.notes[update_log.name] = update_no + 1
        if 2 * sum(self._folder_sizes(update_log)) > sum(self._folder_sizes(table)):
            self.replace(table, self.read(table))

    def merge_small_folders(
        self, table: Table, row_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact a table's newest folders into one if it has more than ``MAX_FOLDERS``, applying ``row_filter``.

        An older folder is included only if it is no larger than the newer ones combined, so each row is rewritten a
        logarithmic number of times.
        """
        if len(self.folders.get(table.name, [])) <= MAX_FOLDERS:
            return
        sizes = self._folder_sizes(table)
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        folder, _ = self._write(
            table,
            row_filter(self._scan(table, skip=self.paths(table.name)[:start])).hint(
                "rebalance"
            ),
        )
        self.folders[table.name] = [*self.folders[table.name][:start], folder]

    def _folder_sizes(self, table: Table) -> list[int]:
        return [
            Folder(self.spark, path).size_in_bytes() for path in self.paths(table.name)
        ]

    def _write(self, table: Table, df: DataFrame) -> tuple[str, DataFrame]:
        missing_columns = set(table.columns.items()) - set(df.dtypes)
        if missing_columns:
            raise ValueError(
                f"rows for {table.name} lack the columns {sorted(missing_columns)}"
            )
        folder = f"data/{table.name}/{uuid.uuid4().hex}"
        return folder, write_table(df.select(*table.columns), self.root.path(folder))


class Catalog:
    """A set of versioned tables at one location. The ``before_commit`` hook may raise to abort a commit."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        before_commit: Callable[[], None] = lambda: None,
    ):
        self.spark = spark
        self._before_commit = before_commit
        self.root = Folder(spark, location)
        self._commits = self.root.child("commits")
        self._seen = max(
            (int(name.removesuffix(".json")) for name in self._commits.names()),
            default=0,
        )

    def snapshot(self) -> Snapshot:
        # Versions are contiguous, so a stream can probe for the next commit instead of listing them all every batch.
        version = self._seen
        while self._commits.exists(_commit_file_name(version + 1)):
            version += 1
        self._seen = version
        if version == 0:
            files = {
                name.removesuffix(".parquet"): [name]
                for name in self.root.names()
                if name.endswith(".parquet")
            }
            return Snapshot(self.root, 0, files, {})
        manifest = json.loads(self._commits.read_text(_commit_file_name(version)))
        return Snapshot(self.root, version, manifest["folders"], manifest["notes"])

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def create(self, *tables: Table) -> None:
        """Create empty tables if they do not already exist."""
        with self.transaction() as txn:
            txn.create(*tables)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit the block's writes on exit. Nothing is committed if the block raises.

        The block is also a scratch scope: only DataFrames that read catalog tables remain valid after it exits.
        """
        base = self.snapshot()
        txn = Transaction(base)
        with scratch_scope(self.spark):
            yield txn
        if (txn.folders, txn.notes) != (base.folders, base.notes):
            self._commit(txn)

    def branch(self, location: str) -> Catalog:
        """Create a shallow clone of this catalog without copying data. Changes to it do not affect the source."""
        base = self.snapshot()
        branch = Catalog(self.spark, location)
        branch._commit(
            Snapshot(
                branch.root, 1, {name: base.paths(name) for name in base.folders}, {}
            )
        )
        return branch

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders, which an operator can delete while no job is running."""
        referenced_folders = {
            folder for folders in self.snapshot().folders.values() for folder in folders
        }
        data_dir = self.root.child("data")
        all_folders = (
            f"data/{table}/{name}"
            for table in data_dir.names()
            for name in data_dir.child(table).names()
        )
        return [
            self.root.path(folder)
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _commit(self, snapshot: Snapshot) -> None:
        manifest_json = json.dumps(
            {"folders": snapshot.folders, "notes": snapshot.notes},
            indent=2,
            sort_keys=True,
        )
        self._before_commit()
        try:
            self._commits.publish_text(
                _commit_file_name(snapshot.version), manifest_json
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.root.location} was changed by another job"
            ) from exc


def _commit_file_name(version: int) -> str:
    return f"{version:09d}.json"


def _updates_table(table: Table) -> Table:
    """Return the update log table, which holds the rows changed since ``table`` was last rewritten."""
    return Table(
        f"{table.name}_updates", {**table.columns, "update_no": "int"}, table.key
    )
