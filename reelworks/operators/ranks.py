"""Exact order statistics for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.scratch import materialize_lookup

SKETCH_ACCURACY = 10_000


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` per group: the middle non-null value, or the mean of the two middle values."""
    ranked = _rank_near_quantile(df, group_cols, value_col, 0.5)
    lower = _value_at_rank("(total + 1) DIV 2")
    upper = _value_at_rank("total DIV 2 + 1")
    return ranked.groupBy(*group_cols).agg(((lower + upper) / 2).alias("median"))


def exact_quantile(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probability: Fraction
) -> DataFrame:
    """Compute the nearest-rank ``quantile`` per group: the value at rank ceil(n * probability) of n non-null values."""
    ranked = _rank_near_quantile(df, group_cols, value_col, float(probability))
    return ranked.groupBy(*group_cols).agg(
        _value_at_rank(ceil_fraction_sql("total", probability)).alias("quantile")
    )


def ceil_fraction_sql(count_expr: str, fraction: Fraction) -> str:
    """Build SQL for ``ceil(count_expr * fraction)``, using integer arithmetic to avoid floating-point error."""
    return f"(({count_expr} * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator})"


def _rank_near_quantile(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probability: float
) -> DataFrame:
    """Return distinct values near a quantile with their count (``copies``), exact ``last_rank`` and group ``total``.

    A sketch with a guaranteed error bound gives lower and upper bounds for the quantile. Values outside the bounds are
    only counted, so less than 0.1% of the group is sorted.
    """
    values = df.select(*group_cols, F.col(value_col).alias("value")).filter(
        "value IS NOT NULL"
    )
    margin = 3 / SKETCH_ACCURACY
    probabilities = [max(probability - margin, 0.0), min(probability + margin, 1.0)]
    bounds = F.percentile_approx(
        F.col("value").cast("double"), probabilities, SKETCH_ACCURACY
    )
    group_bounds = materialize_lookup(
        values.groupBy(*group_cols).agg(bounds.alias("bracket"))
    )
    side = F.expr(
        "CASE WHEN double(value) < bracket[0] THEN -1 WHEN double(value) > bracket[1] THEN 1 ELSE 0 END"
    )
    value_counts = (
        values.join(group_bounds, list(group_cols))
        .groupBy(
            *group_cols,
            side.alias("side"),
            F.when(side == 0, F.col("value")).alias("value"),
        )
        .agg(F.count("*").alias("copies"))
    )
    group_window = Window.partitionBy(*group_cols)
    return value_counts.withColumns(
        {
            "last_rank": F.sum("copies").over(group_window.orderBy("side", "value")),
            "total": F.sum("copies").over(group_window),
        }
    )


def _value_at_rank(rank_expr: str) -> Column:
    value_expr = f"max(value) FILTER (WHERE {rank_expr} BETWEEN last_rank - copies + 1 AND last_rank)"
    return F.expr(
        f"coalesce({value_expr}, raise_error('the quantile sketch missed its error bound'))"
    )
