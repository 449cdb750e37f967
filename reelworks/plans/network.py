"""Analyze the collaboration graph, where two people are connected if credited on the same movie in any role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators import graph
from reelworks.scratch import materialize_lookup, materialize


def find_connected_components(credits: DataFrame) -> DataFrame:
    """Return each person's connected component, identified by its lowest person id, with person and movie counts."""
    memberships = _build_memberships(credits)
    # Everyone on a movie is in the same component, so count each movie once via its lowest person id.
    movie_counts = (
        memberships.groupBy("team")
        .agg(F.min("member").alias("member"))
        .groupBy("member")
        .count()
    )
    labels = graph.components(memberships)
    totals = (
        labels.join(movie_counts, "member", "left")
        .groupBy("component")
        .agg(
            F.min("member").alias("component_id"),
            F.count("*").alias("component_people"),
            F.sum("count").alias("component_movies"),
        )
    )
    return (
        labels.join(materialize_lookup(totals), "component")
        .drop("component")
        .withColumnRenamed("member", "person_id")
    )


def influence(
    credits: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each person's movie count and PageRank score, an alternative to the API's popularity metric."""
    return graph.compute_pagerank(
        _build_memberships(credits), iterations, damping
    ).toDF("person_id", "movies", "score")


def compute_distance_from_most_credited(credits: DataFrame) -> DataFrame:
    """Return each person's shortest-path distance from the person with the most movies, or null if unreachable."""
    memberships = _build_memberships(credits)
    movie_counts = memberships.groupBy("member").count()
    source_vertex = movie_counts.orderBy(F.desc("count"), "member").limit(1)
    distances = movie_counts.join(
        graph.distances(memberships, source_vertex), "member", "left"
    )
    return distances.selectExpr(
        "member AS person_id", "distance", "via AS via_person_id"
    )


def _build_memberships(credits: DataFrame) -> DataFrame:
    return materialize(
        credits.selectExpr("person_id AS member", "movie_id AS team").distinct()
    )
