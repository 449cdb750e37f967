"""Export CSV datasets for the full catalogue, or for one release window directly from the responses."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from reelworks.parallel import map_parallel, run_parallel
from reelworks.plans.discovery import get_ids_in_window
from reelworks.plans.extract import (
    extract_actor_details,
    extract_current_link_lists,
    extract_current_rows,
    extract_lead_cast,
    explode_links,
)
from reelworks.plans.tables import read_with_roles
from reelworks.schema import (
    GENRE_LINK,
    MOVIE_GENRES,
    MOVIE_PRODUCTIONS,
    MOVIES,
    PRODUCTION_LINK,
    PRODUCTIONS,
    TABLES,
    Table,
)
from reelworks.scratch import materialize, scratch_scope
from reelworks.sources.catalog import Snapshot
from reelworks.sources.csv_files import CsvFolder
from reelworks.sources.links import unstack
from reelworks.sources.responses import Responses

ACTORS = Table(
    "actors",
    {"actor_id": "bigint", "gender": "int", "name": "string", "popularity": "double"},
    key=("actor_id",),
)
MOVIE_ACTORS = Table(
    "movie_actors",
    {"movie_id": "bigint", "actor_id": "bigint"},
    key=("movie_id", "actor_id"),
)


class IncompleteExportError(RuntimeError):
    """Raised when the row count read back from an exported dataset does not match its source table."""


def export_catalog(snapshot: Snapshot, folder: CsvFolder) -> dict[str, int]:
    """Export all ten tables as loader-compatible datasets, validate them by reading them back, and return row counts."""

    def export_table(table: Table) -> tuple[str, int]:
        df = read_with_roles(snapshot, table)
        exported_count = folder.replace(table, df).count()
        expected_count = df.count()
        if exported_count != expected_count:
            raise IncompleteExportError(
                f"{table.name} has {expected_count} rows, but {exported_count} were read back"
            )
        return table.name, exported_count

    return dict(map_parallel(snapshot.spark, export_table, TABLES))


def export_window(
    responses: Responses, start_date: date, end_date: date, folder: CsvFolder
) -> None:
    """Overwrite six datasets with the movies discovered for a release window and their lead cast, genres and companies.

    No budget limit is applied. Links are kept even if the referenced actor or company was never fetched.
    """

    def export_links(
        table: Table,
        links: DataFrame,
        dimension: Table,
        extract_dimension: Callable[[Responses], DataFrame],
    ) -> None:
        referenced_ids = materialize(
            folder.replace(table, links).select(dimension.id_column).distinct()
        )
        folder.replace(
            dimension,
            extract_dimension(responses.narrowed_to(referenced_ids)).join(
                referenced_ids, dimension.id_column, "left_semi"
            ),
        )

    with scratch_scope(folder.spark):
        movie_ids = materialize(get_ids_in_window(responses, start_date, end_date))
        movie_responses = responses.narrowed_to(movie_ids)
        movies = materialize(
            extract_current_link_lists(
                movie_responses, "movie", *MOVIES.value_columns
            ).join(movie_ids, "movie_id")
        )
        genres, companies = (
            unstack(link, explode_links(movies)).distinct()
            for link in (GENRE_LINK, PRODUCTION_LINK)
        )
        lead_cast = extract_lead_cast(movie_responses).join(
            movies, "movie_id", "left_semi"
        )
        run_parallel(
            folder.spark,
            lambda: folder.replace(MOVIES, movies),
            lambda: folder.replace(MOVIE_GENRES, genres),
            lambda: export_links(
                MOVIE_ACTORS, lead_cast, ACTORS, extract_actor_details
            ),
            lambda: export_links(
                MOVIE_PRODUCTIONS,
                companies,
                PRODUCTIONS,
                partial(extract_current_rows, table=PRODUCTIONS),
            ),
        )
