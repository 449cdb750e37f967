"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.scratch import materialize


def bounded_sample(
    df: DataFrame, limit: int, stratify_by: str | None = None, seed: int = 0
) -> DataFrame:
    """Return a materialized sample of at most ``limit`` distinct rows, selected by content hash.

    If ``stratify_by`` is set, it must name a class column without nulls, and each class gets an equal share of the limit.
    The added ``draw`` column is a pseudorandom sort key, such that a prefix in that order is also a balanced sample.
    """
    if stratify_by:
        class_counts = dict(df.groupBy(stratify_by).count().collect())
        count_map = F.create_map(
            *(F.lit(value) for entry in class_counts.items() for value in entry)
        )
        stratum_size, quota = (
            (count_map[F.col(stratify_by)], limit / len(class_counts))
            if class_counts
            else (F.lit(0), 0)
        )
    else:
        stratum_size, quota = F.lit(df.count()), limit
    expected_rank = (
        F.xxhash64(F.lit(seed), *df.columns) / 2.0**64 + 0.5
    ) * stratum_size
    sample = materialize(
        df.withColumn("draw", expected_rank).filter(F.col("draw") <= quota).distinct()
    )
    (cutoff,) = (
        sample.select("draw").orderBy("draw").limit(limit).agg(F.max("draw")).first()
    )
    return sample.filter(F.col("draw") <= F.lit(cutoff))
