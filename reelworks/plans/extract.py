"""Transform movie API responses into catalog table rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators.keyed import first_per_key, last_per_key
from reelworks.schema import (
    ACTOR,
    DIRECTOR,
    KEYWORDS,
    MOVIES,
    NO_ROLE,
    PEOPLE,
    PRODUCER,
    PRODUCTIONS,
    WRITER,
    Table,
)
from reelworks.scratch import materialize_lookup
from reelworks.sources.responses import FETCH_ORDER, Responses

# The source API entity for each table, and the columns whose payload field has a different name.
DETAIL_ENTITIES = {
    MOVIES: "movie",
    PEOPLE: "person",
    PRODUCTIONS: "company",
    KEYWORDS: "keyword",
}
_FIELD_NAMES = {
    "person_name": "name",
    "production_name": "name",
    "keyword_name": "name",
}

# The array fields in each entity's response that link a movie to a dimension.
LINK_LISTS = {
    "movie": ("genres", "production_companies"),
    "movie_keywords": ("keywords",),
    "credits": ("cast", "crew"),
}
# Entities that provide only link arrays for a movie.
LIST_ENTITIES = ("credits", "movie_keywords")

# The catalog only stores credits for cast billed before this position and for these crew jobs.
LEAD_CAST_LIMIT = 10
CREW_ROLES = {"Director": DIRECTOR, "Producer": PRODUCER, "Screenplay": WRITER}

_BILLING = "coalesce(entry.order, 0)"
_CREW_ROLE = "CASE entry.job {} END".format(
    " ".join(f"WHEN '{job}' THEN {role}" for job, role in CREW_ROLES.items())
)
_KIND_AND_ROLE = {
    "genres": ("genre", NO_ROLE),
    "production_companies": ("production", NO_ROLE),
    "keywords": ("keyword", NO_ROLE),
    "cast": ("person", f"CASE WHEN {_BILLING} < {LEAD_CAST_LIMIT} THEN {ACTOR} END"),
    "crew": ("person", _CREW_ROLE),
}


def extract_fetched_rows(
    responses: Responses, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return a table row with ``seq`` and ``fetched_at`` for each valid response, including duplicate deliveries."""
    fields, projection = _row_projection(table, columns)
    return responses.good(DETAIL_ENTITIES[table], *fields).selectExpr(
        "seq", "fetched_at", *projection
    )


def extract_current_rows(
    responses: Responses, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the table's key and ``columns`` (all by default) for each id with a current response."""
    fields, projection = _row_projection(table, columns)
    return responses.current(DETAIL_ENTITIES[table], *fields).selectExpr(*projection)


def extract_current_genres(responses: Responses) -> DataFrame:
    """Return the genres from the latest valid genre list."""
    return _deduplicate_genres(
        last_per_key(responses.good("genre_list", "genres"), ["entity"], FETCH_ORDER)
    )


def extract_first_seen_genres(responses: Responses) -> DataFrame:
    """Return the first occurrence of each genre across all valid genre lists."""
    return _deduplicate_genres(responses.good("genre_list", "genres"))


def extract_current_link_lists(
    responses: Responses, entity: str, *columns: str
) -> DataFrame:
    """Return ``movie_id``, link arrays and any extra ``columns`` from each movie's current ``entity`` response."""
    return responses.current(entity, *columns, *LINK_LISTS[entity]).withColumnRenamed(
        "request_id", "movie_id"
    )


def explode_links(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode the link arrays present in ``df`` into one stacked link per qualifying entry, keeping duplicates."""
    arrays = (
        f"transform(`{name}`, entry -> named_struct('kind', '{kind}', 'ref_id', entry.id, 'role_id', bigint({role})))"
        for name, (kind, role) in _KIND_AND_ROLE.items()
        if name in df.columns
    )
    links = df.selectExpr(
        "movie_id", *extra_cols, f"inline(concat({', '.join(arrays)}))"
    ).filter("role_id IS NOT NULL")
    return links.select("kind", "movie_id", "ref_id", "role_id", *extra_cols)


def extract_current_links(responses: Responses, entity: str) -> DataFrame:
    """Return the distinct stacked links from an entity's current responses."""
    return explode_links(extract_current_link_lists(responses, entity)).distinct()


def extract_lead_cast(responses: Responses) -> DataFrame:
    """Return ``movie_id``, ``actor_id`` and minimum ``billing`` for each top-billed actor in the current credits."""
    cast = responses.current("credits", "cast").selectExpr(
        "request_id AS movie_id", "explode(`cast`) AS entry"
    )
    lead_cast = cast.filter(f"{_BILLING} < {LEAD_CAST_LIMIT}").groupBy(
        "movie_id", F.col("entry.id").alias("actor_id")
    )
    return lead_cast.agg(F.expr(f"try_cast(min({_BILLING}) AS int) AS billing"))


def extract_actor_details(responses: Responses) -> DataFrame:
    return responses.current(
        "person", "gender", "name", "popularity"
    ).withColumnRenamed("request_id", "actor_id")


def get_top_billed_actors(responses: Responses) -> DataFrame:
    """Join each movie's lead cast to the current actor details, leaving nulls where none were fetched."""
    actors = extract_lead_cast(responses).join(
        materialize_lookup(extract_actor_details(responses)), "actor_id", "left"
    )
    return actors.select(
        "movie_id", "actor_id", "billing", "gender", "name", "popularity"
    )


def _row_projection(
    table: Table, columns: Sequence[str] | None
) -> tuple[list[str], list[str]]:
    """Return the payload fields to read and the SQL expressions that alias the key and fields to table columns."""
    selected_cols = table.value_columns if columns is None else columns
    field_by_column = {
        column: _FIELD_NAMES.get(column, column) for column in selected_cols
    }
    alias_exprs = (f"{field} AS {column}" for column, field in field_by_column.items())
    return list(field_by_column.values()), [
        f"request_id AS {table.id_column}",
        *alias_exprs,
    ]


def _deduplicate_genres(genre_lists: DataFrame) -> DataFrame:
    entries = genre_lists.selectExpr("seq", "posexplode(genres) AS (position, entry)")
    genres = entries.selectExpr(
        "entry.id AS genre_id", "entry.name AS genre_name", "seq", "position"
    )
    return first_per_key(genres, ["genre_id"], ["seq", "position"]).drop(
        "seq", "position"
    )
