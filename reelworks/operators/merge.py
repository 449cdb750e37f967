"""Merge a batch of updates into stored rows. Both sides must have one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possible outcomes for a row with a matching update.
UPDATE_OUTCOMES = ("changed", "unchanged")


def apply_updates(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite stored rows with the values of their matching update, including nulls.

    Updates for keys not in ``stored`` are ignored. The added ``outcome`` column is 'unanswered' (no matching update),
    'changed' or 'unchanged'.
    """
    update_cols = [column for column in updates.columns if column != key]
    joined = stored.join(
        updates.select(key, F.struct(*update_cols).alias("fresh")), key, "left"
    )
    outcome = F.expr(
        f"CASE WHEN fresh IS NULL THEN 'unanswered' {_change_detection_sql(update_cols, 'changed')} END"
    )
    merge_exprs = (
        (
            f"if(outcome IN {UPDATE_OUTCOMES}, fresh.{column}, {column}) AS {column}"
            if column in update_cols
            else column
        )
        for column in stored.columns
    )
    return joined.withColumn("outcome", outcome).selectExpr(*merge_exprs, "outcome")


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: str,
    update_cols: Sequence[str],
    insert_condition: Column,
) -> DataFrame:
    """Return matched stored rows with ``update_cols`` overwritten, plus new rows that satisfy ``insert_condition``.

    The added ``action`` column is 'inserted', 'updated' (at least one value differs) or 'unchanged'.
    """
    value_cols = [column for column in stored.columns if column != key]
    incoming = batch.select(
        key, F.struct(*value_cols).alias("fresh"), insert_condition.alias("admitted")
    )
    joined = incoming.join(
        stored.withColumn("is_stored", F.lit(True)), key, "left"
    ).filter("is_stored OR admitted")

    def merge_column_sql(column: str) -> str:
        return (
            f"fresh.{column}"
            if column in update_cols
            else f"if(is_stored, {column}, fresh.{column}) AS {column}"
        )

    action = f"CASE WHEN is_stored IS NULL THEN 'inserted' {_change_detection_sql(update_cols, 'updated')} END AS action"
    return joined.selectExpr(key, *map(merge_column_sql, value_cols), action)


def _change_detection_sql(columns: Sequence[str], changed_label: str) -> str:
    is_unchanged = " AND ".join(f"{column} <=> fresh.{column}" for column in columns)
    return f"WHEN {is_unchanged} THEN 'unchanged' ELSE '{changed_label}'"
