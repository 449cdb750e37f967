"""Salting for joins that adaptive execution cannot rebalance, because one side is aggregated in the same stage."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with fewer rows than this are not worth salting.
MIN_HOT_ROWS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """The keys in a column that have more rows than an average partition, with the shard count for each."""

    column: str
    shards: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, column: str) -> HotKeys:
        """Detect hot keys. There are always fewer hot keys than partitions, which bounds the rows collected."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        skew_threshold = max(df.count() / num_partitions, MIN_HOT_ROWS)
        hot_key_counts = (
            df.groupBy(column).count().filter(F.col("count") > skew_threshold).collect()
        )
        return cls(
            column,
            {
                key: math.ceil(4 * count / skew_threshold)
                for key, count in hot_key_counts
            },
        )

    def join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Inner-join ``df`` to a lookup with one row per key, salting the hot keys.

        Each row of a hot key is assigned a shard by hashing its values, which keeps task retries deterministic. The
        matching lookup row is replicated to every shard.
        """
        if not self.shards:
            return df.join(lookup, self.column)
        when_clauses = " ".join(
            f"WHEN {key}L THEN {count}" for key, count in self.shards.items()
        )
        shard_count = F.expr(f"CASE {self.column} {when_clauses} ELSE 1 END")
        salted = df.withColumn("shard", F.pmod(F.hash(*df.columns), shard_count))
        replicated_lookup = lookup.withColumn(
            "shard", F.explode(F.sequence(F.lit(0), shard_count - 1))
        )
        return salted.join(replicated_lookup, [self.column, "shard"]).drop("shard")
