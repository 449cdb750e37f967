"""Queries over the stored catalog: lookups, searches, profiling reports and collaboration graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelworks.plans import integrity, network, reports, serving, talent
from reelworks.queries.dataset import Dataset
from reelworks.schema import MOVIE_PEOPLE


def count_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies in the catalog."""
    return serving.count_movies(Dataset(spark, data_dir).movies)


def search_titles(spark: SparkSession, data_dir: str, text: str = "war") -> DataFrame:
    """Return the movies whose title contains every term in ``text``."""
    return serving.search_titles(Dataset(spark, data_dir).movies, text)


def search_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of every title search in the call log."""
    dataset = Dataset(spark, data_dir)
    return serving.process_search_calls(dataset.calls, dataset.movies)


def in_production_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular movies now in production."""
    return serving.get_most_popular_in_production(Dataset(spark, data_dir).movies)


def movie_id_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one serving record per movie, with arrays of its genre, person, keyword and company ids."""
    return serving.build_movie_records(Dataset(spark, data_dir).tables)


def lookup_movie(spark: SparkSession, data_dir: str, text: str = "war") -> DataFrame:
    """Return the serving record of the lowest-id movie whose title contains ``text``."""
    return serving.look_up_title(Dataset(spark, data_dir).tables, text)


def lookup_movies_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested title to its serving record."""
    dataset = Dataset(spark, data_dir)
    return serving.look_up_requested_titles(dataset.calls, dataset.tables)


def catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trainable movies and movies with missing data for the recovery jobs to backfill, per release year."""
    return reports.compute_completeness(Dataset(spark, data_dir).tables)


def catalog_foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored links that violate a foreign key, since Parquet does not enforce referential integrity."""
    return integrity.find_stored_orphans(Dataset(spark, data_dir).tables)


def genre_year_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate budget, revenue, return and rating of training movies by genre and release year."""
    return reports.compute_genre_year_performance(Dataset(spark, data_dir).tables)


def approx_movie_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of budget and the three labels per release year."""
    return reports.estimate_movie_quantiles(Dataset(spark, data_dir).movies)


def approx_people_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people in each genre, per release year and overall."""
    return reports.estimate_people_by_genre(Dataset(spark, data_dir).tables)


def approx_frequent_link_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keywords, people and companies that account for a large share of their link table's rows."""
    return reports.find_frequent_link_ids(Dataset(spark, data_dir).tables)


def crew_and_company_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features per training movie: headcount by role, actor and director popularity, and company countries."""
    return talent.build_crew_and_company_features(Dataset(spark, data_dir).tables)


def person_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each credit, compute performance metrics over the person's earlier movies in that role."""
    return talent.compute_track_records(Dataset(spark, data_dir).tables)


def director_actor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring director-actor pairs, with the total budget and revenue of their shared movies."""
    return talent.find_director_actor_pairs(Dataset(spark, data_dir).tables)


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each person's connected component in the graph of people linked by shared movies."""
    return network.find_connected_components(
        Dataset(spark, data_dir).tables.read(MOVIE_PEOPLE)
    )


def person_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's centrality score in the credit graph."""
    return network.influence(Dataset(spark, data_dir).tables.read(MOVIE_PEOPLE))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's distance from the most credited person, counting one hop per shared movie."""
    return network.compute_distance_from_most_credited(
        Dataset(spark, data_dir).tables.read(MOVIE_PEOPLE)
    )
