"""Schemas and readers for the two file-based logs: movie API responses and user calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelworks.schema import Table

# Both logs may contain duplicate deliveries, which are identical in every column.
RESPONSE_LOG = Table(
    "api_responses",
    {
        "seq": "bigint",
        "entity": "string",
        "request_id": "bigint",
        "date_from": "date",
        "date_to": "date",
        "country": "string",
        "page_no": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    key=("seq",),
)
CALL_LOG = Table(
    "user_calls",
    {
        "call_id": "bigint",
        "received_at": "timestamp_ntz",
        "route": "string",
        "query_text": "string",
        "target_name": "string",
        "model_name": "string",
    },
    key=("call_id",),
)


def read_log(
    spark: SparkSession, log_table: Table, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a log from Parquet or JSON Lines files. Malformed JSON raises an error instead of producing a row of nulls."""
    reader = (
        spark.read.schema(log_table.ddl).format(file_format).option("mode", "FAILFAST")
    )
    return reader.load(location).select(*log_table.columns)


def stream_log(
    spark: SparkSession,
    log_table: Table,
    location: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream log files from a directory and its subdirectories, oldest first."""
    reader = (
        spark.readStream.schema(log_table.ddl)
        .format(file_format)
        .options(mode="FAILFAST", recursiveFileLookup=True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(location)
