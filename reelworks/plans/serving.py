"""User-facing catalog queries, served per request or in batch over a call log.

Titles are matched after Unicode lowercasing. Accents and whitespace are significant, and wildcards are not supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.functions.rules import is_in_production
from reelworks.functions.text import extract_search_terms
from reelworks.operators.substrings import NGramIndex
from reelworks.schema import MOVIES
from reelworks.scratch import materialize_lookup, materialize
from reelworks.sources.catalog import Snapshot
from reelworks.sources.links import read_stored_links

# Serving record schema: the movie columns needed for prediction, and the id array columns mapped to their link kind.
RECORD_COLUMNS = (
    "movie_id",
    "title",
    "budget",
    "runtime",
    "release_date",
    "original_language",
)
ID_LISTS = {
    "genres": "genre",
    "actors": "person",
    "keywords": "keyword",
    "productions": "production",
}


def count_movies(movies: DataFrame) -> DataFrame:
    return movies.agg(F.count("*").alias("count_movies"))


def get_most_popular_in_production(movies: DataFrame, limit: int = 10) -> DataFrame:
    """The most popular movies in production, ranked. Unknown popularity comes first; ties go to the lower id."""
    sort_order = [F.desc_nulls_first("popularity"), "movie_id"]
    top = (
        movies.filter(is_in_production())
        .orderBy(*sort_order)
        .limit(limit)
        .withColumnRenamed("title", "movie_title")
    )
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("rank")
    return top.select(
        rank,
        "movie_id",
        "movie_title",
        "popularity",
        "budget",
        "status",
        "release_date",
    )


def search_titles(movies: DataFrame, query_text: str) -> DataFrame:
    """Return ``movie_id`` and ``title`` for movies whose title contains every term in ``query_text``."""
    if not query_text.split():
        raise ValueError("the search text is blank")
    for term in query_text.split():
        movies = _filter_by_title(movies, term)
    return movies.select("movie_id", "title")


def process_search_calls(calls: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the match count and first matching movie for each search call. Calls with no terms are 'invalid'."""
    searches = (
        calls.filter("route = 'search'").select("call_id", "query_text").distinct()
    )
    searches = materialize(
        searches.select(
            "call_id", extract_search_terms(F.col("query_text")).alias("parts")
        )
    )
    valid_searches = searches.filter("size(parts) > 0")
    matches = (
        index_titles(movies, only_for=valid_searches)
        .summarize(valid_searches)
        .toDF("parts", "matches", "movie_id")
    )
    matches = matches.join(movies.select("movie_id", "title"), "movie_id")
    return searches.join(materialize_lookup(matches), "parts", "left").selectExpr(
        "call_id",
        "if(size(parts) > 0, 'ok', 'invalid') AS outcome",
        "if(size(parts) > 0, coalesce(matches, 0), NULL) AS matches",
        "movie_id AS first_movie_id",
        "title AS first_title",
    )


def index_titles(movies: DataFrame, only_for: DataFrame | None = None) -> NGramIndex:
    """Build an n-gram index of distinct lowercased titles, keyed by lowest movie id and weighted by movie count."""
    by_title = movies.filter("title IS NOT NULL").groupBy(
        F.lower("title").alias("text")
    )
    titles = materialize(
        by_title.agg(F.count("*").alias("weight"), F.min("movie_id").alias("text_id"))
    )
    return NGramIndex(titles, only_for)


def build_title_searches(requests: DataFrame) -> DataFrame:
    """Build a phrase search for each distinct ``query_text``, with the lowercased text as the only item in ``parts``."""
    return (
        requests.select("query_text")
        .dropna()
        .distinct()
        .withColumn("parts", F.array(F.lower("query_text")))
    )


def resolve_titles(requests: DataFrame, title_index: NGramIndex) -> DataFrame:
    """Resolve each distinct ``query_text`` to the lowest ``movie_id`` whose title contains it, dropping non-matches."""
    searches = build_title_searches(requests)
    return searches.join(title_index.summarize(searches), "parts").selectExpr(
        "query_text", "first_id AS movie_id"
    )


def build_movie_records(
    snapshot: Snapshot, among: DataFrame | None = None
) -> DataFrame:
    """Build serving records with sorted genre, person, keyword and company ids, optionally only for ids in ``among``."""
    movies, links = snapshot.read(MOVIES), read_stored_links(snapshot)
    if among is not None:
        movies, links = (
            df.join(among, "movie_id", "left_semi") for df in (movies, links)
        )
    return with_id_lists(movies, links)


def with_id_lists(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Build serving records for the given movies by aggregating their stacked links into sorted id arrays."""
    id_arrays = links.groupBy("movie_id").agg(
        *(
            F.expr(f"collect_set(ref_id) FILTER (WHERE kind = '{kind}') AS {name}")
            for name, kind in ID_LISTS.items()
        )
    )
    array_exprs = (
        f"coalesce(sort_array({name}), array()) AS {name}" for name in ID_LISTS
    )
    return (
        movies.select(*RECORD_COLUMNS)
        .join(id_arrays, "movie_id", "left")
        .selectExpr(*RECORD_COLUMNS, *array_exprs)
    )


def look_up_title(snapshot: Snapshot, query_text: str) -> DataFrame:
    """Return the serving record of the lowest-id movie whose title contains ``query_text``, or an empty DataFrame."""
    first_match = _filter_by_title(snapshot.read(MOVIES), query_text).agg(
        F.min("movie_id").alias("movie_id")
    )
    return build_movie_records(snapshot, among=first_match)


def look_up_requested_titles(calls: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Look up each distinct ``query_text`` in the prediction calls. This is the batch version of ``look_up_title``."""
    requests = calls.filter("route = 'predict'")
    resolved = materialize(
        resolve_titles(
            requests,
            index_titles(snapshot.read(MOVIES), build_title_searches(requests)),
        )
    )
    records = build_movie_records(
        snapshot, among=resolved.select("movie_id").distinct()
    )
    return resolved.join(records, "movie_id").select("query_text", *records.columns)


def _filter_by_title(movies: DataFrame, substring: str) -> DataFrame:
    return movies.filter(F.lower("title").contains(F.lower(F.lit(substring))))
