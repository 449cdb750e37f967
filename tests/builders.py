"""Builders for small test inputs. All movies, people and responses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelworks import Catalog, CsvFolder, Responses
from reelworks.schema import ROLES, TABLES, Table
from reelworks.sources.frames import create_local_df
from reelworks.sources.logs import RESPONSE_LOG

START = datetime(2026, 3, 2)
TRAINABLE = {
    "budget": 1e6,
    "revenue": 2e6,
    "vote_count": 500,
    "status": "Released",
    "release_date": date(2015, 6, 1),
    "popularity": 5.0,
    "vote_average": 6.0,
}

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "int": pyarrow.int32(),
    "double": pyarrow.float64(),
    "string": pyarrow.string(),
    "date": pyarrow.date32(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}

Row = Mapping | tuple


class Stopped(Exception):
    """Simulates a job being killed."""


def frame(spark: SparkSession, table: Table, rows: Iterable[Row]) -> DataFrame:
    """Build a DataFrame for a table from mappings or tuples of the leading columns. Omitted columns are null."""
    return create_local_df(
        spark, [tuple(record.values()) for record in _records(table, rows)], table.ddl
    ).coalesce(2)


def write_rows(path: Path, table: Table, rows: Iterable[Row]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pyarrow.schema(
        (column, _ARROW_TYPES[sql_type]) for column, sql_type in table.columns.items()
    )
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist(_records(table, rows), schema), path
    )


def make_catalog(
    spark: SparkSession, folder: Path, **rows_by_table: Iterable[Row]
) -> Catalog:
    """Create a catalog from rows keyed by table name, leaving the other tables empty."""
    for table in TABLES:
        if table is not ROLES:
            write_rows(
                folder / f"{table.name}.parquet",
                table,
                rows_by_table.get(table.name, []),
            )
    return Catalog(spark, str(folder))


def make_csv_folder(
    spark: SparkSession, folder: Path, **file_contents: str
) -> CsvFolder:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in file_contents.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return CsvFolder(spark, str(folder))


def answer(
    seq: int,
    entity: str,
    request_id: int | None,
    body: object,
    minute: int | None = None,
    **overrides,
) -> dict:
    """Build a response log row fetched ``minute`` (by default ``seq``) minutes after ``START``."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    fetched_at = START + timedelta(minutes=seq if minute is None else minute)
    return {
        "seq": seq,
        "entity": entity,
        "request_id": request_id,
        "fetched_at": fetched_at,
        "body": text,
        **overrides,
    }


def make_discover_page(seq: int, date_from: date, *movie_ids: int, **overrides) -> dict:
    return answer(
        seq,
        "discover",
        None,
        {"results": ids(*movie_ids)},
        date_from=date_from,
        page_no=1,
        **overrides,
    )


def ids(*values: object) -> list[dict]:
    return [{"id": value} for value in values]


def build_responses(spark: SparkSession, rows: Iterable[Mapping]) -> Responses:
    return Responses(frame(spark, RESPONSE_LOG, rows))


def fail_on_append(
    monkeypatch: pytest.MonkeyPatch, store_cls: type, table: Table
) -> None:
    """Patch ``store_cls.append`` to raise ``Stopped`` instead of appending to the given table."""
    original_append = store_cls.append

    def failing_append(self, target: Table, rows: DataFrame) -> DataFrame:
        if target is table:
            raise Stopped
        return original_append(self, target, rows)

    monkeypatch.setattr(store_cls, "append", failing_append)


def _records(table: Table, rows: Iterable[Row]) -> list[dict]:
    mappings = (
        row if isinstance(row, Mapping) else dict(zip(table.columns, row, strict=False))
        for row in rows
    )
    return [
        {column: record.get(column) for column in table.columns} for record in mappings
    ]
