"""Backfill a link type and its dimension rows for movies stored as CSV before that link type was collected."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelworks.plans.extract import extract_current_links, extract_current_rows
from reelworks.schema import KEYWORD_LINK, MOVIES, PERSON_LINK, Link
from reelworks.scratch import materialize
from reelworks.sources.csv_files import CsvFolder
from reelworks.sources.links import unstack
from reelworks.sources.responses import Responses


@dataclass(frozen=True)
class BackfillResult:
    """The appended link and dimension rows, and the referenced ids with neither a dimension row nor a response."""

    link: Link
    link_rows: DataFrame
    dimension_rows: DataFrame
    unresolved: DataFrame


def backfill_keywords(responses: Responses, folder: CsvFolder) -> BackfillResult:
    return _backfill(responses, folder, KEYWORD_LINK, "movie_keywords")


def backfill_people(responses: Responses, folder: CsvFolder) -> BackfillResult:
    return _backfill(responses, folder, PERSON_LINK, "credits")


def _backfill(
    responses: Responses, folder: CsvFolder, link: Link, entity: str
) -> BackfillResult:
    """Append the missing links, then the missing dimension rows.

    The second step checks all links in the file, not only the new ones, so a rerun recovers from a failure between the
    two steps.
    """
    movie_ids = materialize(folder.keys(MOVIES))
    fetched_links = unstack(
        link, extract_current_links(responses.narrowed_to(movie_ids), entity)
    ).join(movie_ids, "movie_id", "left_semi")
    link_rows = folder.append(
        link.table,
        fetched_links.join(folder.keys(link.table), list(link.table.key), "left_anti"),
    )

    key = link.id_column
    referenced_ids = folder.read(link.table).select(key).distinct()
    missing_ids = materialize(
        referenced_ids.join(folder.keys(link.dimension), key, "left_anti")
    )
    dimension_rows = materialize(
        extract_current_rows(responses.narrowed_to(missing_ids), link.dimension).join(
            missing_ids, key, "left_semi"
        )
    )
    folder.append(link.dimension, dimension_rows)
    return BackfillResult(
        link,
        link_rows,
        dimension_rows,
        unresolved=missing_ids.join(dimension_rows, key, "left_anti"),
    )
