"""Select the top genres, keywords, people and companies to encode as indicator features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.rules import is_trainable
from reelworks.operators.keyed import top_n_per_group, union_all
from reelworks.schema import LINKS
from reelworks.scratch import materialize_lookup
from reelworks.sources.links import count_links

# Must not exceed 64: each ID takes one bit of a 64-bit bitmask.
IDS_PER_KIND = 50


def top_link_ids(
    movies: DataFrame, links: DataFrame, limit: int = IDS_PER_KIND
) -> DataFrame:
    """Return ``kind``, ``rank``, ``id`` and ``weight`` of the flat extract's most frequent IDs, breaking ties by lowest ID.

    The extract is not built. A link appears in it once per combination of its movie's links of the other three kinds,
    so its weight is the product of those three counts, each with a minimum of 1.
    """
    return _rank_link_ids(
        movies.filter(is_trainable()).select("movie_id"), links, [], limit
    )


def rank_drift(
    before: DataFrame, after: DataFrame, links: DataFrame, limit: int = IDS_PER_KIND
) -> DataFrame:
    """Compare the top IDs of two movie snapshots, classifying each as 'entered', 'left', 'moved' or 'same'."""
    snapshots = {"rank_before": before, "rank_after": after}
    training_ids = union_all(
        movies.filter(is_trainable()).select("movie_id", F.lit(state).alias("state"))
        for state, movies in snapshots.items()
    )
    ranks = (
        _rank_link_ids(training_ids, links, ["state"], limit)
        .groupBy("kind", "id")
        .pivot("state", list(snapshots))
        .max("rank")
    )
    change_sql = """CASE WHEN rank_before IS NULL THEN 'entered'
                     WHEN rank_after IS NULL THEN 'left'
                     WHEN rank_before = rank_after THEN 'same'
                     ELSE 'moved' END AS change"""
    return ranks.selectExpr("*", change_sql)


def _rank_link_ids(
    training_ids: DataFrame, links: DataFrame, group_columns: Sequence[str], limit: int
) -> DataFrame:
    def build_weight_clause(kind: str) -> str:
        count_product = " * ".join(
            f"greatest({link.kind}, 1)" for link in LINKS if link.kind != kind
        )
        return f"WHEN '{kind}' THEN {count_product}"

    link_counts = materialize_lookup(count_links(links).join(training_ids, "movie_id"))
    weight_expr = F.expr(
        f"sum(CASE kind {' '.join(build_weight_clause(link.kind) for link in LINKS)} END) AS weight"
    )
    weights = (
        links.join(link_counts, "movie_id")
        .groupBy(*group_columns, "kind", "ref_id")
        .agg(weight_expr)
    )
    ranked = top_n_per_group(
        weights, [*group_columns, "kind"], [F.desc("weight"), "ref_id"], limit
    )
    return ranked.selectExpr(
        *group_columns, "kind || '_id' AS kind", "rank", "ref_id AS id", "weight"
    )
