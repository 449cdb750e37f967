"""Features and statistics derived from the cast and crew credits of training movies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.functions.rules import is_trainable
from reelworks.operators.products import find_cooccurring_pairs
from reelworks.schema import (
    ACTOR,
    DIRECTOR,
    MOVIE_PEOPLE,
    MOVIE_PRODUCTIONS,
    MOVIES,
    PEOPLE,
    PRODUCER,
    PRODUCTIONS,
    WRITER,
)
from reelworks.scratch import materialize
from reelworks.sources.catalog import Snapshot

_HEAD_COUNTS = {
    "actors": ACTOR,
    "directors": DIRECTOR,
    "producers": PRODUCER,
    "writers": WRITER,
}


def build_crew_and_company_features(snapshot: Snapshot) -> DataFrame:
    """Build features per training movie: headcount by role, actor and director popularity, and company countries."""
    movies = snapshot.read(MOVIES).filter(is_trainable()).select("movie_id")
    crew_features = (
        snapshot.read(MOVIE_PEOPLE)
        .join(movies, "movie_id", "left_semi")
        .join(snapshot.read(PEOPLE), "person_id", "left")
        .groupBy("movie_id")
        .agg(
            *(
                F.expr(f"count_if(role_id = {role}) AS {name}")
                for name, role in _HEAD_COUNTS.items()
            ),
            F.expr(
                f"avg(popularity) FILTER (WHERE role_id = {ACTOR}) AS actor_popularity"
            ),
            F.expr(
                f"max(popularity) FILTER (WHERE role_id = {DIRECTOR}) AS director_popularity"
            ),
        )
    )
    countries = (
        snapshot.read(MOVIE_PRODUCTIONS)
        .join(movies, "movie_id", "left_semi")
        .join(
            snapshot.read(PRODUCTIONS).filter("origin_country <> ''"), "production_id"
        )
        .groupBy("movie_id")
        .agg(F.collect_set("origin_country").alias("countries"))
    )
    features = movies.join(crew_features, "movie_id", "left").join(
        countries, "movie_id", "left"
    )
    features = features.withColumn(
        "countries", F.expr("coalesce(sort_array(countries), array())")
    )
    return features.fillna(0, list(_HEAD_COUNTS))


def compute_track_records(snapshot: Snapshot) -> DataFrame:
    """For each credit on a training movie, compute metrics over the person's strictly earlier movies in that role.

    Credits are pre-aggregated by release date, so each window partition has at most one row per calendar day.
    """
    credits = (
        snapshot.read(MOVIE_PEOPLE)
        .distinct()
        .join(snapshot.read(MOVIES).filter(is_trainable()), "movie_id")
    )
    group_keys = ["person_id", "role_id", "release_date"]
    daily_totals = credits.groupBy(*group_keys).agg(
        F.count("*").alias("movies"),
        F.sum("revenue").alias("revenue"),
        F.sum("vote_average").alias("ratings"),
        F.count("vote_average").alias("rated"),
    )
    career_window = Window.partitionBy("person_id", "role_id").orderBy("release_date")
    prior_window = career_window.rowsBetween(Window.unboundedPreceding, -1)
    metrics = {
        "prior_movies": F.coalesce(F.sum("movies").over(prior_window), F.lit(0)),
        "prior_revenue": F.try_divide(
            F.sum("revenue").over(prior_window), F.sum("movies").over(prior_window)
        ),
        "prior_rating": F.try_divide(
            F.sum("ratings").over(prior_window), F.sum("rated").over(prior_window)
        ),
        "days_since_last": F.date_diff(
            "release_date", F.max("release_date").over(prior_window)
        ),
    }
    track_records = daily_totals.withColumns(metrics).select(*group_keys, *metrics)
    return credits.join(track_records, group_keys).select(
        *MOVIE_PEOPLE.columns, *metrics
    )


def find_director_actor_pairs(snapshot: Snapshot) -> DataFrame:
    """Find director-actor pairs that share at least two training movies, with their total budget and revenue."""
    movies = snapshot.read(MOVIES).filter(is_trainable())
    credits = materialize(
        snapshot.read(MOVIE_PEOPLE)
        .filter(F.col("role_id").isin(DIRECTOR, ACTOR))
        .distinct()
        .join(movies, "movie_id", "left_semi")
        .selectExpr("person_id AS member", "movie_id AS team", "role_id")
    )
    directors, actors = (
        credits.filter(F.col("role_id") == role).drop("role_id")
        for role in (DIRECTOR, ACTOR)
    )
    return (
        find_cooccurring_pairs(directors, actors)
        .selectExpr("first AS director_id", "second AS actor_id", "team AS movie_id")
        .join(movies, "movie_id")
        .groupBy("director_id", "actor_id")
        .agg(
            F.count("*").alias("movies"),
            F.sum("revenue").alias("total_revenue"),
            F.sum("budget").alias("total_budget"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
        )
    )
