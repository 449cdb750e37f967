"""Per-key Cartesian products that split skewed keys across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators.keyed import union_all
from reelworks.parallel import run_parallel
from reelworks.scratch import materialize_lookup, materialize

ROWS_PER_TILE = 100_000


def combinations(base: DataFrame, key: str, choices: Sequence[DataFrame]) -> DataFrame:
    """Left-join every DataFrame in ``choices`` to ``base``, which must have one row per key.

    A key with more than ``ROWS_PER_TILE`` combinations is split into tiles (salt buckets) distributed across tasks. Its
    largest input is hash-partitioned across the tiles, and its other inputs are replicated to every tile.
    """
    tile_plan = materialize_lookup(_plan_tiles(base, key, choices))
    all_tiles = F.expr("sequence(0, coalesce(tiles, 1) - 1)")
    # An explicit partition count stops Spark from coalescing partitions based on their small input size.
    num_partitions = int(base.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    result = (
        base.join(tile_plan, key, "left")
        .withColumn("tile", F.explode(all_tiles))
        .repartition(num_partitions, key, "tile")
    )
    for position, df in enumerate(choices):
        is_partitioned = F.col("dealt").eqNullSafe(position)
        assigned_tile = F.array(F.pmod(F.hash(*df.columns), F.col("tiles")))
        tiles = F.explode(F.when(is_partitioned, assigned_tile).otherwise(all_tiles))
        tiled = df.join(tile_plan, key, "left").select(
            *df.columns, tiles.alias("tile"), F.lit(True).alias("found")
        )
        # Drop tiles with no rows from the partitioned input, which would otherwise look like unmatched keys.
        result = (
            result.join(tiled, [key, "tile"], "left")
            .filter(F.col("found") | ~is_partitioned)
            .drop("found")
        )
    return result.drop("tile", "tiles", "dealt")


def _plan_tiles(base: DataFrame, key: str, choices: Sequence[DataFrame]) -> DataFrame:
    """Return each skewed key with its number of ``tiles`` and the position of the input to partition (``dealt``)."""
    tagged = union_all(
        df.select(key, F.lit(position).alias("position"))
        for position, df in enumerate(choices)
    )
    row_counts = tagged.groupBy(key, "position").count()
    num_tiles = F.least(
        F.ceil(F.product("count") / ROWS_PER_TILE), F.max("count")
    ).cast("int")
    tile_plan = row_counts.groupBy(key).agg(
        num_tiles.alias("tiles"), F.max_by("position", "count").alias("dealt")
    )
    return tile_plan.filter("tiles > 1").join(base, key, "left_semi")


def find_cooccurring_pairs(first: DataFrame, second: DataFrame) -> DataFrame:
    """Find pairs of different members, one from each DataFrame, that share at least two teams.

    Both inputs contain distinct rows of ``member`` and ``team``, and should be materialized. The result has one row per
    pair and shared team, with columns ``first``, ``second`` and ``team``.

    This is a prefix-filtered join (Chaudhuri, Ganti and Kaushik, 2006). With teams ordered by size, two members who
    share two teams must share one that is neither member's largest. Each member's largest team is therefore excluded
    from candidate generation and only probed for existing candidates. No candidates are generated for the largest team
    overall or for members with a single team. Candidates for other large teams are generated in tiles.
    """
    team_sizes = materialize_lookup(
        first.union(second).groupBy("team").agg(F.count("*").alias("size"))
    )
    first_prefix, second_prefix = run_parallel(
        first.sparkSession,
        lambda: _exclude_largest_team(first, team_sizes, "first"),
        lambda: _exclude_largest_team(second, team_sizes, "second"),
    )
    candidates = materialize(
        combinations(
            first_prefix.select("team").distinct(),
            "team",
            [first_prefix, second_prefix],
        )
        .filter("first <> second")
        .selectExpr(
            "first",
            "second",
            "team",
            "least(first_largest, second_largest).team AS last_chance",
        )
    )
    # The only shared team the prefix join can miss is the smaller of the two members' largest teams.
    suffix_matches = (
        candidates.selectExpr("first", "second", "last_chance AS team")
        .distinct()
        .join(
            first.withColumnRenamed("member", "first"), ["first", "team"], "left_semi"
        )
        .join(
            second.withColumnRenamed("member", "second"),
            ["second", "team"],
            "left_semi",
        )
    )
    shared_teams = materialize(
        candidates.drop("last_chance").unionByName(suffix_matches)
    )
    recurring_pairs = materialize_lookup(
        shared_teams.groupBy("first", "second").count().filter("count > 1")
    )
    return shared_teams.join(recurring_pairs, ["first", "second"], "left_semi")


def _exclude_largest_team(
    memberships: DataFrame, team_sizes: DataFrame, name: str
) -> DataFrame:
    by_member = memberships.join(team_sizes, "team").groupBy("member")
    largest_teams = by_member.agg(
        F.max(F.struct("size", "team")).alias("largest"), F.count("*").alias("teams")
    )
    prefix = memberships.join(
        materialize_lookup(largest_teams.filter("teams > 1")), "member"
    ).filter("team <> largest.team")
    return materialize(
        prefix.selectExpr(f"member AS {name}", "team", f"largest AS {name}_largest")
    )
