"""CSV sources for the catalog: a directory of datasets, an explicit list of files, or an archive with one row per record.

All sources follow the parsing rules in ``csv_records``. Fields are mapped to columns by each file's header: extra
fields are dropped and missing columns are null. A file without a header is assumed to match the table schema.
Header rows are skipped at any position, with or without a byte order mark. A record is *well-formed* if it has the
field count expected for its file and an integer in every key field. Empty or unparseable fields become null, and
strings are never trimmed.
"""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.values import cast_string_sql
from reelworks.operators.keyed import union_all
from reelworks.schema import Table
from reelworks.sources.csv_records import (
    BYTE_ORDER_MARK,
    RECORD_PATTERN,
    CsvFile,
    field_text_sql,
    read_records,
    split_fields,
)
from reelworks.sources.folder import Folder
from reelworks.sources.frames import Batch, batch_to_df, create_local_df

# Sorting by these columns gives the order in which the records were written.
RECORD_ORDER = ("source", "record_no")

_WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "emptyValue": "",
}
_WRITE_NAME_PATTERN = re.compile(r"(\d{6})-(full|append)")


class CsvSource(ABC):
    """Base class for reading CSV datasets as typed table rows."""

    spark: SparkSession

    @abstractmethod
    def _typed(self, table: Table) -> DataFrame:
        """Return ``_source``, ``_record_no``, the table's columns and ``_malformed`` (a malformed record's raw text)."""

    def records(self, table: Table) -> DataFrame:
        """Return ``RECORD_ORDER``, the typed columns and ``malformed_text`` (null for well-formed records)."""
        return self._typed(table).toDF(*RECORD_ORDER, *table.columns, "malformed_text")

    def well_formed(self, table: Table) -> DataFrame:
        return (
            self.records(table).filter("malformed_text IS NULL").drop("malformed_text")
        )

    def malformed(self, table: Table) -> DataFrame:
        malformed_df = self.records(table).filter("malformed_text IS NOT NULL")
        return malformed_df.selectExpr(*RECORD_ORDER, "malformed_text AS record_text")

    def read(self, table: Table) -> DataFrame:
        """Return the well-formed records with the table's schema."""
        return _get_valid_rows(self._typed(table))

    def keys(self, table: Table) -> DataFrame:
        """Return the distinct keys of the well-formed records."""
        return self.read(table).select(*table.key).distinct()


class CsvFiles(CsvSource):
    """An ordered list of CSV files per table. Rejects missing files and headers that lack a key column."""

    def __init__(self, spark: SparkSession, locations: Mapping[Table, Sequence[str]]):
        self.spark = spark
        self._files = {
            table: [CsvFile.open(spark, path) for path in paths]
            for table, paths in locations.items()
        }
        for table, files in self._files.items():
            for file in files:
                if not _is_header(file.first_record, table):
                    raise ValueError(
                        f"the header of {file.location} must name {', '.join(table.key)}"
                    )

    def _typed(self, table: Table) -> DataFrame:
        return _read_files(self.spark, self._files.get(table, []), table)


class CsvFolder(CsvSource):
    """A directory of CSV datasets. A missing or empty dataset has no records.

    Files are never modified in place. Each write is published atomically as a numbered subdirectory, and a *full*
    write supersedes all earlier data::

        <location>/movies.csv                 an externally written file, or several as movies/*.csv
        <location>/movies/000001-append/      part files, each with a header
        <location>/movies/000002-full/
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)

    def paths(self, name: str) -> list[str]:
        """List the files and directories that currently make up a dataset, oldest first."""
        folder = self.root.child(name)
        entries = folder.names()
        write_paths = [
            folder.path(entry)
            for entry in entries
            if _WRITE_NAME_PATTERN.fullmatch(entry)
        ]
        full_write_indices = [
            index for index, path in enumerate(write_paths) if path.endswith("-full")
        ]
        if full_write_indices:
            return write_paths[full_write_indices[-1] :]
        root_files = (
            [self.root.path(f"{name}.csv")] if self.root.exists(f"{name}.csv") else []
        )
        return (
            root_files
            + [
                folder.path(entry)
                for entry in entries
                if not _WRITE_NAME_PATTERN.fullmatch(entry)
            ]
            + write_paths
        )

    def header(self, name: str) -> list[str]:
        """Return a dataset's header columns, or an empty list if the dataset is missing or empty."""
        first_records = (
            CsvFile.open(self.spark, path).first_record for path in self.paths(name)
        )
        return list(next(filter(None, first_records), ()))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a dataset, creating it if needed, and return them as read back from storage."""
        return self._write(table, df, "append")

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a dataset and return the rows as read back from storage."""
        return self._write(table, df, "full")

    def append_by_name(self, name: str, batch: Batch) -> None:
        """Append rows with schema evolution, matching columns by name and leaving missing values empty.

        New columns are added after the existing ones, which requires rewriting the dataset. Records that do not match
        the existing header cannot be migrated and are moved to the ``<name>_malformed`` dataset.
        """
        df = batch_to_df(self.spark, batch)
        if not df.columns:
            return
        header = self.header(name)
        merged_table = _text_table(name, [*header, *df.columns])
        column_exprs = (
            f"`{column}`" if column in df.columns else "NULL"
            for column in merged_table.columns
        )
        df = df.selectExpr(*(f"cast({expr} AS string)" for expr in column_exprs)).toDF(
            *merged_table.columns
        )
        if header in ([], list(merged_table.columns)):
            self.append(merged_table, df)
            return
        existing_table = _text_table(name, header)
        self.append(
            _text_table(f"{name}_malformed", ["source", "record_text"]),
            self.malformed(existing_table),
        )
        self.replace(
            merged_table,
            self.read(existing_table).unionByName(df, allowMissingColumns=True),
        )

    def draft_path(self) -> str:
        """Return a hidden staging path for files that ``publish`` will add to a dataset."""
        return self.root.path(f"_drafts/{uuid.uuid4().hex}")

    def publish(self, name: str, staging_path: str, mode: str) -> str:
        """Publish a staging directory as the dataset's next write. ``mode`` is 'full' or 'append'."""
        folder = self.root.child(name)
        write_numbers = [
            int(match[1])
            for match in map(_WRITE_NAME_PATTERN.fullmatch, folder.names())
            if match
        ]
        write_name = f"{max(write_numbers, default=0) + 1:06d}-{mode}"
        folder.publish(staging_path, write_name)
        return folder.path(write_name)

    def _write(self, table: Table, df: DataFrame, mode: str) -> DataFrame:
        staging_path = self.draft_path()
        df.select(*(f"`{column}`" for column in table.columns)).write.options(
            **_WRITE_OPTIONS
        ).csv(staging_path)
        return _get_valid_rows(
            _read_files(
                self.spark,
                [
                    CsvFile.open(
                        self.spark, self.publish(table.name, staging_path, mode)
                    )
                ],
                table,
            )
        )

    def _typed(self, table: Table) -> DataFrame:
        return _read_files(
            self.spark,
            [CsvFile.open(self.spark, path) for path in self.paths(table.name)],
            table,
        )


class CsvArchive(CsvSource):
    """CSV files archived as ``record_no``, ``file_name`` and ``record_text`` rows, with fields in table column order."""

    def __init__(self, df: DataFrame):
        self.spark = df.sparkSession
        self.rows = df

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> CsvArchive:
        return cls(
            spark.read.schema(
                "record_no bigint, file_name string, record_text string"
            ).parquet(location)
        )

    def extract(self, location: str, tables: Iterable[Table] = ()) -> CsvFolder:
        """Extract the archived files into a directory, preserving every record and the record order.

        If ``tables`` is given, only their files are extracted, and a header is added to any that does not start with one.
        """
        tables_by_name = {table.name: table for table in tables}
        records_df = (
            self.rows.filter(F.col("file_name").isin(*tables_by_name))
            if tables_by_name
            else self.rows
        )
        folder = CsvFolder(self.spark, location)
        staging_dir = Folder(self.spark, folder.draft_path())
        sort_columns = ("file_name", "record_no")
        sorted_df = records_df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        # Write a record as one quoted field if it would otherwise be skipped as blank or merge with adjacent records.
        text = F.col("record_text")
        quoted_text = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        lines_df = sorted_df.select(
            "file_name", F.when(text.rlike(RECORD_PATTERN), text).otherwise(quoted_text)
        )
        lines_df.write.partitionBy("file_name").text(staging_dir.location)
        for name, table in tables_by_name.items():
            partition_dir = staging_dir.child(f"file_name={name}")
            partition_dir.create()
            if not _is_header(
                CsvFile.open(self.spark, partition_dir.location).first_record, table
            ):
                partition_dir.write_text("header.csv", ",".join(table.columns))
        for partition_name in staging_dir.names():
            folder.publish(
                partition_name.removeprefix("file_name="),
                staging_dir.path(partition_name),
                "full",
            )
        return folder

    def _typed(self, table: Table) -> DataFrame:
        records_df = self.rows.filter(F.col("file_name") == table.name)
        return _parse_records(
            records_df.withColumnRenamed("file_name", "source"),
            tuple(table.columns),
            table,
        )


def _text_table(name: str, columns: list[str]) -> Table:
    return Table(name, dict.fromkeys(columns, "string"))


def _is_header(record: Sequence[str], table: Table) -> bool:
    return set(table.key) <= set(record) and not set(record).isdisjoint(table.columns)


def _get_valid_rows(typed_df: DataFrame) -> DataFrame:
    return typed_df.filter("_malformed IS NULL").drop(
        "_source", "_record_no", "_malformed"
    )


def _read_files(
    spark: SparkSession, files: Sequence[CsvFile], table: Table
) -> DataFrame:
    """Read and parse files. Consecutive files share a scan if their columns and line endings match and their paths ascend."""
    scans: list[tuple[tuple[str, ...], str, list[str]]] = []
    for file in files:
        field_names = (
            file.first_record
            if _is_header(file.first_record, table)
            else tuple(table.columns)
        )
        # The tilde sorts after any suffix that the source column appends to the file path.
        if not (
            scans
            and scans[-1][:2] == (field_names, file.line_end)
            and scans[-1][2][-1] + "~" < file.location
        ):
            scans.append((field_names, file.line_end, []))
        scans[-1][2].append(file.location)

    def read_scan(
        scan_index: int,
        field_names: tuple[str, ...],
        line_sep: str,
        locations: list[str],
    ) -> DataFrame:
        source = F.concat(F.lit(f"{scan_index:06d}:"), "source")
        return _parse_records(
            read_records(spark, locations, line_sep).withColumn("source", source),
            field_names,
            table,
        )

    if not scans:
        return create_local_df(
            spark,
            [],
            f"_source string, _record_no bigint, {table.ddl}, _malformed string",
        )
    return union_all(
        read_scan(scan_index, *scan) for scan_index, scan in enumerate(scans)
    )


def _parse_records(
    records_df: DataFrame, field_names: tuple[str, ...], table: Table
) -> DataFrame:
    def cast_column_sql(column: str) -> str:
        if column not in field_names:
            return f"cast(NULL AS {table.columns[column]})"
        return cast_string_sql(
            f"get(fields, {field_names.index(column)})", table.columns[column]
        )

    text = F.col("record_text")
    text_without_bom = F.when(
        text.startswith(f'{BYTE_ORDER_MARK}"'), F.substr(text, F.lit(2))
    ).otherwise(text)
    # The generator blocks pushdown, so each record is split only once no matter how often its fields are referenced.
    fields_df = records_df.withColumn(
        "written", split_fields(text_without_bom)
    ).selectExpr(
        "*",
        f"explode(array(transform(written, field -> {field_text_sql('field')}))) AS fields",
    )
    # Checking the first field avoids the array_join for nearly all records.
    header_candidate = F.when(
        F.col("fields")[0].endswith(field_names[0]), F.array_join("fields", ",", "")
    ).otherwise(text)
    is_header = header_candidate.isin(
        ",".join(field_names), BYTE_ORDER_MARK + ",".join(field_names)
    )
    is_valid_sql = " AND ".join(
        [
            f"size(fields) = {len(field_names)}",
            *(f"{cast_column_sql(key)} IS NOT NULL" for key in table.key),
        ]
    )
    return fields_df.filter(~is_header).selectExpr(
        "source AS _source",
        "record_no AS _record_no",
        *(f"{cast_column_sql(column)} AS `{column}`" for column in table.columns),
        f"if({is_valid_sql}, NULL, record_text) AS _malformed",
    )
