"""Graph algorithms on a bipartite membership table: distinct rows of ``member`` and ``team``, both bigint.

Two members are neighbours if they share a team. Neighbour pairs are never generated; each step propagates from members
to teams and back, so the cost is linear in the number of memberships even for very large teams. The memberships are
read repeatedly and should be materialized.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators.skew import HotKeys
from reelworks.parallel import map_parallel
from reelworks.scratch import (
    materialize_lookup,
    materialize,
    new_scratch_path,
    scratch_scope,
    write_table,
)

_EXTRA_HOPS = 3
_FIRST_TRIM_DISTANCE = 4
_CHECKPOINT_INTERVAL = 4


def components(memberships: DataFrame) -> DataFrame:
    """Compute connected components, returning each ``member`` with its ``component`` label.

    Each team becomes a star graph centred on its lowest member id. Each iteration then merges nodes into nearby nodes
    with a lower hash and drops the resulting self-loops (randomized contraction; Bögeholz, Brand and Todor, 2020).
    This removes a constant fraction of the nodes, so the number of iterations is logarithmic in the component size,
    regardless of its diameter.
    """
    spark = memberships.sparkSession
    output_path = new_scratch_path(spark, "components")
    with scratch_scope(spark):
        hubs = materialize_lookup(
            memberships.groupBy("team").agg(F.min("member").alias("low"))
        )
        edges = materialize(
            memberships.join(hubs, "team").selectExpr("low", "member AS high")
        )
        merge_mappings = []
        for iteration in count():
            merge_mappings.append(_find_merge_targets(edges, iteration))
            edges = _contract_edges(edges, merge_mappings[-1])
            if edges.isEmpty():
                break
        labels = merge_mappings.pop()
        for mapping in reversed(merge_mappings):
            joined = mapping.join(labels.toDF("target", "final"), "target", "left")
            labels = joined.select("node", F.coalesce("final", "target"))
        return write_table(labels.toDF("member", "component"), output_path)


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a merge ``target`` by following the lowest-hash neighbour for a few hops."""
    endpoints = edges.selectExpr(
        "explode(array(low, high)) AS node",
        f"if(xxhash64({seed}, low) < xxhash64({seed}, high), low, high) AS better",
    )
    next_hops = materialize(
        endpoints.groupBy("node").agg(
            F.expr(f"min_by(better, xxhash64({seed}, better)) AS target")
        )
    )
    targets = next_hops
    for _ in range(_EXTRA_HOPS):
        targets = targets.join(
            next_hops.toDF("target", "further"), "target"
        ).selectExpr("node", "further AS target")
    return materialize(targets)


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    remapped = edges.join(targets.toDF("low", "one"), "low").join(
        targets.toDF("high", "other"), "high"
    )
    remaining = remapped.filter("one <> other").selectExpr(
        "least(one, other) AS low", "greatest(one, other) AS high"
    )
    return materialize(remaining.distinct())


def distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from the members in ``sources``, with no depth limit.

    Return one row per reachable ``member``, with its ``distance`` and ``via``, its lowest-id predecessor on a shortest
    path.
    """
    spark = memberships.sparkSession
    output_path = new_scratch_path(spark, "distances")
    initial_frontier = sources.select("member", F.lit(None).cast("bigint").alias("via"))
    previous_frontier = frontier = write_table(
        initial_frontier, f"{output_path}/distance=0"
    )
    next_trim_distance = _FIRST_TRIM_DISTANCE

    def read_visited() -> DataFrame:
        return spark.read.schema("member bigint, via bigint, distance int").parquet(
            output_path
        )

    for distance in count(1):
        with scratch_scope(spark):
            frontier_memberships = memberships.join(frontier, "member", "left_semi")
            teams = materialize_lookup(
                frontier_memberships.groupBy("team").agg(F.min("member").alias("via"))
            )
            neighbours = (
                memberships.join(teams, "team")
                .groupBy("member")
                .agg(F.min("via").alias("via"))
            )
            # The frontier's neighbours are at most one level closer to the sources, so earlier levels need no check.
            next_frontier = neighbours.join(
                frontier.union(previous_frontier), "member", "left_anti"
            )
            previous_frontier, frontier = frontier, write_table(
                next_frontier, f"{output_path}/distance={distance}"
            )
        if frontier.isEmpty():
            return read_visited()
        # Most members are visited early. Prune them so that a long tail of small levels does not rescan all memberships.
        if distance == next_trim_distance:
            explored = read_visited().filter(F.col("distance") < distance)
            memberships = materialize(memberships.join(explored, "member", "left_anti"))
            next_trim_distance = 2 * distance


def compute_pagerank(
    memberships: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute bipartite PageRank, returning each ``member``, its number of ``teams`` and its ``score``. Scores sum to 1.

    Each iteration distributes member scores evenly across their teams, then team totals evenly across their members.
    Iterations between checkpoints form one query plan and reuse the membership shuffles. Hot keys are salted.
    """
    spark = memberships.sparkSession
    degrees = materialize(
        memberships.groupBy("member").agg(F.count("*").alias("teams"))
    )
    uniform_score = 1 / max(degrees.count(), 1)
    hot_members, hot_teams = map_parallel(
        spark, lambda column: HotKeys.find(memberships, column), ["member", "team"]
    )

    scores = degrees.withColumn("score", F.lit(uniform_score))
    for iteration in range(1, iterations + 1):
        member_contribs = hot_members.join(
            memberships, scores.selectExpr("member", "score / teams AS share")
        )
        team_contribs = hot_teams.join(
            memberships,
            member_contribs.groupBy("team").agg(F.avg("share").alias("share")),
        )
        score = (1 - damping) * uniform_score + damping * F.sum("share")
        scores = team_contribs.groupBy("member").agg(
            F.count("*").alias("teams"), score.alias("score")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores
