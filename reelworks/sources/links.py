"""A common schema for the four link tables, so that a job can process them in a single pass.

A *stacked* link has ``kind`` ('genre', 'keyword', 'person' or 'production'), ``movie_id``, ``ref_id`` and ``role_id``,
which is ``NO_ROLE`` unless the link is a credit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.functions.text import relabel
from reelworks.operators.keyed import union_all
from reelworks.schema import LINKS, NO_ROLE, Link
from reelworks.sources.catalog import Snapshot

STACKED_COLUMNS = {
    "kind": "string",
    "movie_id": "bigint",
    "ref_id": "bigint",
    "role_id": "bigint",
}


def stack(link: Link, df: DataFrame) -> DataFrame:
    """Convert the rows of one link table to the stacked schema."""
    role_sql = (
        "role_id" if "role_id" in link.table.columns else f"{NO_ROLE}L AS role_id"
    )
    return df.selectExpr(
        f"'{link.kind}' AS kind", "movie_id", f"{link.id_column} AS ref_id", role_sql
    )


def unstack(link: Link, stacked_df: DataFrame) -> DataFrame:
    """Select the stacked links of one kind and convert them back to their table's schema."""
    links_df = stacked_df.filter(f"kind = '{link.kind}'").withColumnRenamed(
        "ref_id", link.id_column
    )
    return links_df.select(*link.table.columns)


def read_stored_links(snapshot: Snapshot) -> DataFrame:
    return union_all(stack(link, snapshot.read(link.table)) for link in LINKS)


def link_table_name() -> Column:
    return relabel("kind", {link.kind: link.table.name for link in LINKS}).alias(
        "table_name"
    )


def count_links(stacked_df: DataFrame) -> DataFrame:
    """Count links per movie, with one column named after each kind. Movies without links are omitted."""
    count_exprs = (
        F.expr(f"count_if(kind = '{link.kind}') AS {link.kind}") for link in LINKS
    )
    return stacked_df.groupBy("movie_id").agg(*count_exprs)
