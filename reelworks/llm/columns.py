"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# The columns that identify a document inside an operator.
DOCUMENT_KEY_COLUMNS = ["id", "checksum"]


def split_words(text: Column) -> Column:
    """Split a text into words. A null text yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"{NON_WHITESPACE_PATTERN}+"), 0
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key() -> list[Column]:
    """Build the non-null ``DOCUMENT_KEY_COLUMNS``, which distinguish different texts with a null or equal ``doc_id``."""
    checksum = F.xxhash64("doc_id", "text", F.isnull("doc_id"), F.isnull("text"))
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"),
        checksum.alias("checksum"),
    ]


def wrap_rows(docs: DataFrame, *working_columns: Column) -> DataFrame:
    """Select the working columns and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(F.struct("*").alias("row"), *working_columns)


def unwrap_rows(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the ``results`` columns, overwriting any columns of the same name."""
    row = F.col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return wrapped_df.select(row.alias("row")).select("row.*")
