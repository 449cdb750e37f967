"""The catalog's star schema: one fact table, five dimensions and four link tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their SQL types, and constraints.

    A foreign key column has the same name as the primary key of its parent.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    unique_name: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {sql_type}" for column, sql_type in self.columns.items()
        )

    @property
    def id_column(self) -> str:
        """The primary key column. Only valid for tables with a single-column key."""
        (column,) = self.key
        return column

    @property
    def value_columns(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.key)


@dataclass(frozen=True)
class Link:
    """A many-to-many relationship between movies and a dimension, with its link table and dimension table."""

    kind: str
    table: Table
    dimension: Table

    @property
    def id_column(self) -> str:
        return self.dimension.id_column


def _link_table(name: str, *parents: Table) -> Table:
    key_columns = tuple(parent.id_column for parent in parents)
    return Table(name, dict.fromkeys(key_columns, "bigint"), key_columns, parents)


MOVIES = Table(
    "movies",
    {
        "movie_id": "bigint",
        "title": "string",
        "overview": "string",
        "original_language": "string",
        "popularity": "double",
        "budget": "double",
        "imdb_id": "string",
        "revenue": "double",
        "runtime": "double",
        "status": "string",
        "vote_average": "double",
        "vote_count": "int",
        "release_date": "date",
    },
    key=("movie_id",),
)
GENRES = Table(
    "genres",
    {"genre_id": "bigint", "genre_name": "string"},
    key=("genre_id",),
    unique_name="genre_name",
)
PRODUCTIONS = Table(
    "productions",
    {
        "production_id": "bigint",
        "production_name": "string",
        "origin_country": "string",
    },
    key=("production_id",),
)
PEOPLE = Table(
    "people",
    {
        "person_id": "bigint",
        "gender": "int",
        "person_name": "string",
        "popularity": "double",
        "birthday": "date",
        "deathday": "date",
        "place_of_birth": "string",
    },
    key=("person_id",),
)
KEYWORDS = Table(
    "keywords",
    {"keyword_id": "bigint", "keyword_name": "string"},
    key=("keyword_id",),
    unique_name="keyword_name",
)
ROLES = Table(
    "roles",
    {"role_id": "bigint", "role_name": "string"},
    key=("role_id",),
    unique_name="role_name",
)

MOVIE_GENRES = _link_table("movie_genres", MOVIES, GENRES)
MOVIE_PRODUCTIONS = _link_table("movie_productions", MOVIES, PRODUCTIONS)
MOVIE_PEOPLE = _link_table("movie_people", MOVIES, PEOPLE, ROLES)
MOVIE_KEYWORDS = _link_table("movie_keywords", MOVIES, KEYWORDS)

PARENT_TABLES = (MOVIES, GENRES, PRODUCTIONS, PEOPLE, KEYWORDS, ROLES)
LINK_TABLES = (MOVIE_GENRES, MOVIE_PRODUCTIONS, MOVIE_PEOPLE, MOVIE_KEYWORDS)
TABLES = PARENT_TABLES + LINK_TABLES

GENRE_LINK = Link("genre", MOVIE_GENRES, GENRES)
KEYWORD_LINK = Link("keyword", MOVIE_KEYWORDS, KEYWORDS)
PERSON_LINK = Link("person", MOVIE_PEOPLE, PEOPLE)
PRODUCTION_LINK = Link("production", MOVIE_PRODUCTIONS, PRODUCTIONS)
LINKS = (GENRE_LINK, KEYWORD_LINK, PERSON_LINK, PRODUCTION_LINK)

# Every catalog is seeded with these roles. NO_ROLE is a sentinel for links that are not credits.
NO_ROLE = 0
ACTOR = 1
DIRECTOR = 2
PRODUCER = 3
WRITER = 4
ROLE_NAMES = {
    ACTOR: "Actor",
    DIRECTOR: "Director",
    PRODUCER: "Producer",
    WRITER: "Writer",
}
