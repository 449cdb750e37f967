"""Insert links along with the dimension rows they reference, preserving referential integrity."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators.keyed import anti_join, with_exists_flag, union_all
from reelworks.parallel import map_parallel
from reelworks.plans.extract import DETAIL_ENTITIES, extract_current_rows
from reelworks.schema import GENRES, LINKS, Link, Table
from reelworks.scratch import materialize
from reelworks.sources.catalog import Snapshot
from reelworks.sources.links import STACKED_COLUMNS, stack, unstack
from reelworks.sources.responses import Responses

# Links whose dimension rows are fetched individually; genres are fetched as a list.
LINKS_WITH_DETAILS = tuple(link for link in LINKS if link.dimension in DETAIL_ENTITIES)
# The columns of a stacked link that identify the referenced dimension row.
DIMENSION_KEY = ["kind", "ref_id"]
# Predicate selecting the inserted links from ``AddedLinks.placed``.
IS_INSERTED = "dimension <> 'missing' AND NOT was_stored"

# Returns a dimension's available rows, one per id. It may omit ids that are not in the given materialized DataFrame.
DetailsLookup = Callable[[Table, DataFrame], DataFrame]


class Store(Protocol):
    """The catalog interface required by the ingest, backed by either Parquet tables or CSV files."""

    def keys(self, table: Table) -> DataFrame: ...

    def append(self, table: Table, rows: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class AddedLinks:
    """The inserted dimension rows and links, by table, and the status of every input link.

    ``placed`` contains the input links with two extra columns: ``was_stored``, and ``dimension``, which indicates
    whether the referenced row was already 'stored', is 'new' or is still 'missing'.
    """

    inserted: dict[Table, DataFrame]
    placed: DataFrame

    @property
    def held_back(self) -> DataFrame:
        return self.placed.filter("dimension = 'missing' AND NOT was_stored").select(
            *STACKED_COLUMNS
        )


def add_genres(store: Store, genres: DataFrame) -> DataFrame:
    """Insert and return the genres not yet stored. Existing genre names are not updated."""
    return store.append(
        GENRES, genres.join(store.keys(GENRES), "genre_id", "left_anti")
    )


def make_details_lookup(responses: Responses) -> DetailsLookup:
    return lambda dimension, ids: extract_current_rows(
        responses.narrowed_to(ids), dimension
    )


def add_links(
    store: Store, links: DataFrame, lookup_details: DetailsLookup
) -> AddedLinks:
    """Insert referenced people, companies and keywords not yet stored, then the links whose dimension row exists.

    ``links`` must contain distinct stacked links and should be materialized.
    """
    spark = links.sparkSession
    missing_ids = materialize(
        anti_join(
            links.select(*DIMENSION_KEY).distinct(),
            read_dimension_ids(store),
            DIMENSION_KEY,
        )
    )

    def add_dimension_rows(link: Link) -> tuple[Link, DataFrame]:
        required_ids = missing_ids.filter(F.col("kind") == link.kind).select(
            F.col("ref_id").alias(link.id_column)
        )
        fetched = lookup_details(link.dimension, required_ids).join(
            required_ids, link.id_column, "left_semi"
        )
        return link, store.append(link.dimension, fetched)

    new_rows = dict(map_parallel(spark, add_dimension_rows, LINKS_WITH_DETAILS))
    stored_links = union_all(
        stack(link, store.keys(link.table)) for link in LINKS
    ).join(links, "movie_id", "left_semi")
    link_statuses = materialize(
        with_exists_flag(
            links, stored_links.distinct(), list(STACKED_COLUMNS), "was_stored"
        )
        .join(
            with_exists_flag(
                missing_ids, stack_dimension_ids(new_rows), DIMENSION_KEY, "added"
            ),
            DIMENSION_KEY,
            "left",
        )
        .withColumn(
            "dimension",
            F.expr(
                "CASE added WHEN true THEN 'new' WHEN false THEN 'missing' ELSE 'stored' END"
            ),
        )
        .drop("added")
    )
    inserts = link_statuses.filter(IS_INSERTED)
    new_links = map_parallel(
        spark,
        lambda link: (link.table, store.append(link.table, unstack(link, inserts))),
        LINKS,
    )
    return AddedLinks(
        {link.dimension: df for link, df in new_rows.items()} | dict(new_links),
        link_statuses,
    )


def stack_dimension_ids(dfs: Mapping[Link, DataFrame]) -> DataFrame:
    """Union the ids of multiple dimensions into ``kind`` and ``ref_id`` columns."""
    return union_all(
        df.select(F.lit(link.kind), link.id_column).toDF(*DIMENSION_KEY)
        for link, df in dfs.items()
    )


def read_dimension_ids(store: Store | Snapshot) -> DataFrame:
    return stack_dimension_ids({link: store.keys(link.dimension) for link in LINKS})
