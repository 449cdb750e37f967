"""Helpers for tokenizing search queries and formatting keys and metrics for display."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_search_terms(text: Column) -> Column:
    """Return the sorted, distinct, lowercase words in ``text``, so that equivalent queries compare equal."""
    return F.sort_array(
        F.array_distinct(F.array_remove(F.split(F.lower(text), r"[ \t\r\n]+"), ""))
    )


def format_key(key: Sequence[str]) -> Column:
    """Concatenate the key columns with '/', so that rows from different tables can share one report."""
    return F.concat_ws("/", *key)


def relabel(column: str, labels: Mapping[str, str]) -> Column:
    """Map each value in ``column`` to its label. Unmapped values become null."""
    return F.coalesce(
        *(F.when(F.col(column) == value, label) for value, label in labels.items())
    )


def format_dollars(amount: Column) -> Column:
    """Format an amount as whole dollars with thousands separators, such as '$12,500,000'. Rounds half to even."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def format_target_value(target: Column, value: Column) -> Column:
    """Format a value for its target: revenue in dollars, rating out of ten, or popularity with two decimals."""
    two_decimals = F.replace(F.format_number(value, 2), F.lit(","))
    return (
        F.when(target == "revenue", format_dollars(value))
        .when(target == "vote_average", F.concat(two_decimals, F.lit(" / 10")))
        .otherwise(two_decimals)
    )
