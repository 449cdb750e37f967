"""Queries for parsing and maintaining the response log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelworks.plans import changes, discovery, extract, landing
from reelworks.queries.dataset import Dataset
from reelworks.schema import KEYWORDS, MOVIES, PEOPLE, PERSON_LINK, PRODUCTIONS
from reelworks.scratch import new_scratch_path
from reelworks.sources.links import unstack


def parse_movie_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid movie response into the movies table schema."""
    return extract.extract_fetched_rows(
        Dataset(spark, data_dir).responses, MOVIES
    ).dropDuplicates(["seq"])


def parse_movie_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's genre, company and keyword links from its latest responses."""
    responses = Dataset(spark, data_dir).responses
    links = extract.extract_current_links(responses, "movie").union(
        extract.extract_current_links(responses, "movie_keywords")
    )
    return links.select("movie_id", "kind", "ref_id")


def parse_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's lead actors, directors, producers and writers from its latest credits."""
    return unstack(
        PERSON_LINK,
        extract.extract_current_links(Dataset(spark, data_dir).responses, "credits"),
    )


def top_billed_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top-billed cast with the actors' latest details."""
    return extract.get_top_billed_actors(Dataset(spark, data_dir).responses)


def parse_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest response for each person into the people table schema."""
    return extract.extract_current_rows(Dataset(spark, data_dir).responses, PEOPLE)


def parse_companies_and_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest response for each company and keyword, and union the results."""
    responses = Dataset(spark, data_dir).responses
    companies = extract.extract_current_rows(responses, PRODUCTIONS).selectExpr(
        "'production'", "*"
    )
    keywords = extract.extract_current_rows(responses, KEYWORDS).selectExpr(
        "'keyword'", "*", "NULL"
    )
    return companies.union(keywords).toDF("kind", "id", "name", "origin_country")


def parse_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the latest valid genre list into the genres table schema."""
    return extract.extract_current_genres(Dataset(spark, data_dir).responses)


def quarantine_bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid responses to the quarantine table, and return them with their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    return landing.quarantine_bad_responses(dataset.responses, dataset.empty_catalog())


def payload_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, valid and unparseable numeric and date values in the latest responses."""
    return landing.profile_field_quality(Dataset(spark, data_dir).responses)


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the response log to the latest valid response per requested id."""
    return landing.compact_log(
        Dataset(spark, data_dir).responses, new_scratch_path(spark, "compacted")
    )


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids whose most recent fetch failed, to retry in the next crawl."""
    return landing.build_refetch_worklist(Dataset(spark, data_dir).responses)


def discover_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct movie ids discovered for the ingest years, each with the earliest year it is listed under."""
    return discovery.get_ids_by_year(Dataset(spark, data_dir).responses)


def discover_month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize discovered movies, new movies and missing pages per release month of the ingest years."""
    dataset = Dataset(spark, data_dir)
    return discovery.summarize_month_windows(dataset.responses, dataset.movies)


def discover_count_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count discovered movies by origin country and release month."""
    return discovery.count_by_country(
        Dataset(spark, data_dir).responses, new_scratch_path(spark, "ids_by_country")
    )


def movie_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's status and release date history as validity intervals."""
    return changes.build_status_history(Dataset(spark, data_dir).responses)


def weekly_popularity_risers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest popularity gains per week."""
    return changes.rank_popularity_gains(Dataset(spark, data_dir).responses)
