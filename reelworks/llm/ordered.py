"""Window functions over a global ordering, computed per range partition so that no task processes all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelworks.scratch import materialize


def preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_preceding(
    value: str | Column, partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> Column:
    return F.coalesce(
        F.sum(value).over(preceding_rows_window(partition_by, order_by)), F.lit(0)
    )


def with_range_partition_id(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add the range partition id as ``range``. Spark samples the boundaries, so materialize to keep the ids stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )


def with_prefix_sum(
    df: DataFrame, name: str, value: Column, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add the exclusive prefix sum of ``value``. Only the per-partition totals pass through a single task."""
    partitioned = with_range_partition_id(df, order_by)
    totals = partitioned.groupBy("range").agg(F.sum(value).alias("total"))
    range_offsets = totals.select(
        "range", sum_preceding("total", [], ["range"]).alias("carried")
    )
    joined = partitioned.join(F.broadcast(range_offsets), "range")
    return joined.withColumn(
        name, F.col("carried") + sum_preceding(value, ["range"], order_by)
    ).drop("range", "carried")
