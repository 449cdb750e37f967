"""Helpers for creating DataFrames from Python values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelworks.functions.values import cast_string_sql
from reelworks.schema import Table

Record = Mapping[str, Any]
Batch = DataFrame | Sequence[Record] | Record


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame. Using Arrow makes it a local relation, so the optimizer knows its size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def batch_to_df(
    spark: SparkSession, batch: Batch, key: Sequence[str] = ()
) -> DataFrame:
    """Convert one or more records to a DataFrame of string columns, always including ``key``. DataFrames pass through."""
    if isinstance(batch, DataFrame):
        return batch
    records = [batch] if isinstance(batch, Mapping) else batch
    if not isinstance(records, list | tuple) or not all(
        isinstance(record, Mapping) for record in records
    ):
        raise TypeError(
            f"expected a DataFrame, a list of records or one record, got {type(batch).__name__}"
        )
    column_names = list(
        dict.fromkeys([*key, *(name for record in records for name in record)])
    )
    if not column_names:
        return spark.range(0).drop("id")
    rows = (
        [
            None if record.get(name) is None else str(record[name])
            for name in column_names
        ]
        for record in records
    )
    return create_local_df(
        spark, rows, ", ".join(f"`{name}` string" for name in column_names)
    )


def conform_to_schema(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Cast ``df`` to the table's schema. Missing columns and invalid values become null; a null key raises an error."""
    source_types = dict(df.dtypes)

    def cast_column_sql(column: str, sql_type: str) -> str:
        if source_types.get(column) == "string":
            expr = cast_string_sql(column, sql_type)
        else:
            expr = f"try_cast({column if column in source_types else 'NULL'} AS {sql_type})"
        if column in table.key:
            expr = f"coalesce({expr}, raise_error('a row for {table.name} has no {column}'))"
        return f"{expr} AS {column}"

    return df.selectExpr(
        *(
            cast_column_sql(column, sql_type)
            for column, sql_type in table.columns.items()
        ),
        *extra_columns,
    )
