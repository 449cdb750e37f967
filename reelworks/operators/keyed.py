"""Key-based deduplication, ranking and existence checks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each key."""
    return _deduplicate_by_key(rows, key, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key."""
    return _deduplicate_by_key(rows, key, order_by, F.max_by)


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows per group with their ``rank``. Spark also applies the limit before the shuffle."""
    ranked = rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= limit)


def anti_join(rows: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``stored``. ``rows`` is read twice, so it should be materialized.

    A plain anti join shuffles every stored key, regardless of batch size. Filtering ``stored`` to the batch's keys
    first lets Spark broadcast a small batch and scan the table without shuffling it.
    """
    existing_keys = stored.select(*key).join(rows.select(*key), list(key), "left_semi")
    return rows.join(existing_keys, list(key), "left_anti")


def with_exists_flag(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the row's key exists in ``stored``, which must have unique keys."""
    existing_keys = stored.select(*key).withColumn(flag_col, F.lit(True))
    return rows.join(existing_keys, list(key), "left").fillna({flag_col: False})


def _deduplicate_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Unlike a window, partial aggregation shuffles one row per key from each task, so hot keys do not cause skew.
    value_cols = [column for column in rows.columns if column not in key]
    deduplicated = rows.groupBy(*key).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("chosen")
    )
    return deduplicated.select(*key, "chosen.*")
