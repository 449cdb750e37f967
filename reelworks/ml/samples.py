"""Training samples, their labels, and the train/test split."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.rules import is_trainable
from reelworks.operators.products import combinations
from reelworks.operators.ranks import exact_quantile, ceil_fraction_sql
from reelworks.schema import (
    MOVIE_GENRES,
    MOVIE_KEYWORDS,
    MOVIE_PEOPLE,
    MOVIE_PRODUCTIONS,
    MOVIES,
    PEOPLE,
    PRODUCTIONS,
)
from reelworks.sources.catalog import Snapshot

# The prediction targets, the fraction of samples held out for testing, and the seed for all random operations.
TARGETS = ("revenue", "popularity", "vote_average")
TEST_FRACTION = Fraction(1, 5)
SEED = 42


def validate_choices(choices: Iterable[str], allowed: Sequence[str]) -> list[str]:
    """Return the deduplicated choices. Raise ``ValueError`` if there are none or any is not allowed."""
    names = list(dict.fromkeys(choices))
    if not names or not set(names) <= set(allowed):
        raise ValueError(f"choose from {', '.join(allowed)}; got {names}")
    return names


def build_training_base(
    movies: DataFrame, targets: Iterable[str] = TARGETS
) -> DataFrame:
    """Return one row per training movie and target. ``label`` is the movie's value for the target, and may be null."""
    targets = validate_choices(targets, TARGETS)
    feature_columns = ["budget", "runtime", "release_date", "original_language"]
    labelled = movies.filter(is_trainable()).unpivot(
        ["movie_id", *feature_columns], targets, "target", "label"
    )
    return labelled.select("movie_id", "target", "label", *feature_columns)


def build_flat_extract(tables: Snapshot, target: str = "revenue") -> DataFrame:
    """Join each training movie to the Cartesian product of its genres, credits, companies and keywords.

    Intended for tools that need one denormalized table. Training avoids it, as its size is the product of the link counts.
    """
    validate_choices([target], TARGETS)
    base_columns = [
        "movie_id",
        "title",
        "release_date",
        "runtime",
        "original_language",
        "budget",
    ]
    movies = (
        tables.read(MOVIES)
        .filter(is_trainable())
        .select(*base_columns, F.col(target).alias("target"))
    )
    people = tables.read(PEOPLE).selectExpr(
        "person_id", "popularity AS person_popularity"
    )
    productions = tables.read(PRODUCTIONS).selectExpr(
        "production_id", "origin_country AS production_country"
    )
    companies, credits = (
        tables.read(link_table).join(movies, "movie_id", "left_semi")
        for link_table in (MOVIE_PRODUCTIONS, MOVIE_PEOPLE)
    )
    link_dfs = [
        tables.read(MOVIE_GENRES),
        companies.join(productions, "production_id", "left"),
        credits.join(people, "person_id", "left"),
        tables.read(MOVIE_KEYWORDS),
    ]
    link_columns = [
        "genre_id",
        *people.columns,
        "role_id",
        *productions.columns,
        "keyword_id",
    ]
    return combinations(movies, "movie_id", link_dfs).select(
        *movies.columns, *link_columns
    )


def target_profile(movies: DataFrame) -> DataFrame:
    """Return the sample, null label, train and test counts and the label summary statistics for each target."""

    def build_profile_sql(target: str) -> str:
        test_count_sql = ceil_fraction_sql(f"count({target})", TEST_FRACTION)
        return f"""named_struct(
            'target', '{target}', 'n_samples', count({target}), 'null_labels', count_if({target} IS NULL),
            'train_samples', count({target}) - {test_count_sql}, 'test_samples', {test_count_sql},
            'target_mean', avg({target}), 'target_std', stddev_samp({target}),
            'target_min', min({target}), 'target_max', max({target}))"""

    profiles = movies.filter(is_trainable()).selectExpr(
        f"array({', '.join(map(build_profile_sql, TARGETS))}) AS profiles"
    )
    return profiles.selectExpr("inline(profiles)")


def compute_holdout_cutoffs(movies: DataFrame) -> DataFrame:
    """Return the ``cutoff``, the largest split hash in the test set, for each ``target`` with samples.

    The split hash (``draw``) is a seeded hash of the movie ID. It is collision-free on 64-bit IDs, so the cutoff holds
    out exactly ``TEST_FRACTION`` of the samples, rounded up, regardless of storage layout and without a global sort.
    """
    samples = (
        build_training_base(movies)
        .filter("label IS NOT NULL")
        .select("target", _split_hash().alias("draw"))
    )
    return exact_quantile(samples, ["target"], "draw", TEST_FRACTION).withColumnRenamed(
        "quantile", "cutoff"
    )


def assign_split(cutoff: Column | int) -> Column:
    """Return 'test' for a movie whose split hash is at or below the cutoff, otherwise 'train'."""
    return F.when(_split_hash() <= cutoff, "test").otherwise("train").alias("split")


def train_test_split(movies: DataFrame) -> DataFrame:
    """Return ``target``, ``movie_id``, ``label`` and ``split`` for every sample. One cutoff per target is broadcast."""
    samples = (
        build_training_base(movies)
        .filter("label IS NOT NULL")
        .join(F.broadcast(compute_holdout_cutoffs(movies)), "target")
    )
    return samples.select("target", "movie_id", "label", assign_split(F.col("cutoff")))


def _split_hash() -> Column:
    return F.xxhash64(F.lit(SEED), "movie_id")
