"""Catalog profiling reports: data completeness, movie performance, and value and link distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.functions.rules import is_trainable
from reelworks.operators.keyed import union_all
from reelworks.operators.ranks import SKETCH_ACCURACY, exact_median
from reelworks.schema import (
    GENRES,
    KEYWORD_LINK,
    MOVIE_GENRES,
    MOVIE_PEOPLE,
    MOVIES,
    PERSON_LINK,
    PRODUCTION_LINK,
    Link,
)
from reelworks.scratch import materialize_lookup, materialize
from reelworks.sources.catalog import Snapshot
from reelworks.sources.links import count_links, read_stored_links

# A HyperLogLog sketch of 2**14 buckets has a standard error of 0.8%.
_HLL_BITS = 14


def compute_completeness(snapshot: Snapshot) -> DataFrame:
    """Count movies with missing values or links, and trainable movies, per release year (0 if unknown)."""
    movies = snapshot.read(MOVIES).join(
        count_links(read_stored_links(snapshot)), "movie_id", "left"
    )
    link_checks = {
        "no_genres": "genre",
        "no_people": "person",
        "no_productions": "production",
        "no_keywords": "keyword",
    }
    return movies.groupBy(F.expr("coalesce(year(release_date), 0) AS year")).agg(
        F.count("*").alias("movies"),
        F.expr("count_if(coalesce(revenue, 0) = 0) AS no_revenue"),
        F.expr("count_if(status IS NULL) AS no_status"),
        *(
            F.expr(f"count_if(coalesce({kind}, 0) = 0) AS {metric}")
            for metric, kind in link_checks.items()
        ),
        F.count_if(is_trainable()).alias("trainable"),
    )


def compute_genre_year_performance(snapshot: Snapshot) -> DataFrame:
    """Aggregate budget, revenue, median return and vote-weighted rating of training movies by genre and release year."""
    group_keys = ["genre_id", "year"]
    movies = (
        snapshot.read(MOVIES)
        .filter(is_trainable())
        .withColumn("year", F.year("release_date"))
    )
    joined = snapshot.read(MOVIE_GENRES).distinct().join(movies, "movie_id")
    joined = materialize(
        joined.select(*group_keys, "budget", "revenue", "vote_average", "vote_count")
    )
    totals = joined.groupBy(*group_keys).agg(
        F.count("*").alias("movies"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
        F.expr(
            "sum(vote_average * vote_count) / sum(vote_count) FILTER (WHERE vote_average IS NOT NULL) AS rating"
        ),
    )
    medians = exact_median(
        joined.withColumn("multiple", F.col("revenue") / F.col("budget")),
        group_keys,
        "multiple",
    )
    report = totals.join(medians, group_keys).join(
        snapshot.read(GENRES), "genre_id", "left"
    )
    return report.selectExpr(
        *group_keys,
        "genre_name",
        "movies",
        "total_budget",
        "total_revenue",
        "median AS median_return",
        "rating",
    )


def estimate_movie_quantiles(
    movies: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of budget and the three labels per release year. Zero and null are treated as missing."""
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], SKETCH_ACCURACY
    )
    return (
        movies.filter("release_date IS NOT NULL")
        .withColumn("year", F.year("release_date"))
        .unpivot(
            "year",
            ["budget", "revenue", "popularity", "vote_average"],
            "measure",
            "value",
        )
        .filter("value > 0")
        .groupBy("year", "measure")
        .agg(
            F.count("*").alias("n"),
            F.lit(list(percentiles)).alias("percent"),
            quantiles.alias("value"),
        )
        .select("year", "measure", "n", F.inline(F.arrays_zip("percent", "value")))
        .select("year", "measure", "percent", "n", "value")
    )


def estimate_people_by_genre(snapshot: Snapshot) -> DataFrame:
    """Count credits and estimate distinct people per genre, for each release year and for the period 'all'.

    The all-years estimate merges the yearly HyperLogLog sketches, so the credits are scanned only once.
    """
    years = (
        snapshot.read(MOVIES)
        .filter("release_date IS NOT NULL")
        .selectExpr("movie_id", "year(release_date) AS year")
    )
    genre_years = materialize_lookup(
        snapshot.read(MOVIE_GENRES).join(years, "movie_id").distinct()
    )
    yearly_sketches = (
        snapshot.read(MOVIE_PEOPLE)
        .join(genre_years, "movie_id")
        .groupBy("genre_id", "year")
        .agg(
            F.count("*").alias("credits"),
            F.hll_sketch_agg("person_id", _HLL_BITS).alias("sketch"),
        )
    )
    return (
        yearly_sketches.withColumn(
            "period", F.explode(F.expr("array(string(year), 'all')"))
        )
        .groupBy("genre_id", "period")
        .agg(
            F.sum("credits").alias("credits"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"),
        )
    )


def find_frequent_link_ids(snapshot: Snapshot, inverse_support: int = 500) -> DataFrame:
    """Find the keywords, people and companies that appear in at least ``1 / inverse_support`` of their link table's rows.

    A fixed-size frequent-items sketch selects candidates with no false negatives. Only the candidates are counted
    exactly, so the long tail of rare ids is never shuffled.
    """

    def count_candidates(link: Link) -> DataFrame:
        ids = snapshot.read(link.table).select(F.col(link.id_column).alias("id"))
        candidates = ids.freqItems(["id"], support=1 / (2 * inverse_support)).select(
            F.explode("id_freqItems").alias("frequent")
        )
        # Broadcast at most 2 * inverse_support candidates. Other ids group under null and still count toward the total.
        counts = (
            ids.join(F.broadcast(candidates), F.expr("id = frequent"), "left")
            .groupBy("frequent")
            .count()
        )
        return counts.selectExpr(
            f"'{link.id_column}' AS kind", "frequent AS id", "count AS links"
        )

    counts = union_all(
        map(count_candidates, (KEYWORD_LINK, PERSON_LINK, PRODUCTION_LINK))
    )
    with_totals = counts.selectExpr(
        "kind", "id", "sum(links) OVER (PARTITION BY kind) AS table_rows", "links"
    )
    return with_totals.filter(
        f"id IS NOT NULL AND links * {inverse_support} >= table_rows"
    )
