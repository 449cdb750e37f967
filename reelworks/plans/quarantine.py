"""Release links quarantined during ingestion once the rows they reference have been stored or fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators.keyed import with_exists_flag, union_all
from reelworks.plans.extract import extract_current_genres
from reelworks.plans.linking import (
    DIMENSION_KEY,
    add_genres,
    add_links,
    make_details_lookup,
    stack_dimension_ids,
)
from reelworks.schema import (
    GENRE_LINK,
    GENRES,
    LINKS,
    MOVIES,
    NO_ROLE,
    PERSON_LINK,
    ROLE_NAMES,
    Table,
)
from reelworks.scratch import (
    materialize_lookup,
    materialize,
    new_scratch_path,
    write_table,
)
from reelworks.sources.catalog import Catalog, Snapshot
from reelworks.sources.links import STACKED_COLUMNS, read_stored_links, unstack
from reelworks.sources.responses import Responses

QUARANTINED_LINKS = Table(
    "quarantined_links", STACKED_COLUMNS, key=tuple(STACKED_COLUMNS)
)

_IS_VALID = f"""kind = '{PERSON_LINK.kind}' AND role_id IN {tuple(ROLE_NAMES)}
    OR kind IN {tuple(link.kind for link in LINKS if link is not PERSON_LINK)} AND role_id = {NO_ROLE}"""


def release_quarantined_links(responses: Responses, catalog: Catalog) -> DataFrame:
    """Insert quarantined links whose foreign keys now resolve, along with the dimension rows they reference.

    Returns each distinct link with the first matching ``outcome``: 'invalid' (unknown kind and role combination),
    'stored' (already exists), 'no_movie', 'released' or 'waiting'. Released links also include the dimension row's name
    (``ref_name``) and whether this run inserted it (``ref_inserted``). Released and stored links are removed from the
    quarantine table in the same commit.
    """
    report_path = new_scratch_path(catalog.spark, "released")
    with catalog.transaction() as txn:
        txn.create(QUARANTINED_LINKS)
        validated = materialize(_validate_quarantined_links(txn))
        candidates = validated.filter("outcome IS NULL").drop("outcome")
        genre_ids = unstack(GENRE_LINK, candidates).select("genre_id").distinct()
        inserted = {
            GENRES: add_genres(
                txn, extract_current_genres(responses).join(genre_ids, "genre_id")
            )
        }
        inserted |= add_links(txn, candidates, make_details_lookup(responses)).inserted

        new_ids = stack_dimension_ids(
            {link: inserted[link.dimension] for link in LINKS}
        )
        dimensions = materialize_lookup(
            with_exists_flag(_names(txn), new_ids, DIMENSION_KEY, "ref_inserted")
        )
        outcome = F.expr("nvl2(ref_inserted, 'released', 'waiting')")
        candidate_outcomes = candidates.join(
            dimensions, DIMENSION_KEY, "left"
        ).withColumn("outcome", outcome)
        outcomes = validated.filter("outcome IS NOT NULL").unionByName(
            candidate_outcomes, allowMissingColumns=True
        )
        report = write_table(
            outcomes.select("movie_id", *outcomes.drop("movie_id").columns), report_path
        )
        is_resolved = F.col("outcome").isin("stored", "released")
        if not report.filter(is_resolved).isEmpty():
            txn.replace(QUARANTINED_LINKS, report.filter(~is_resolved))
    return report


def _validate_quarantined_links(snapshot: Snapshot) -> DataFrame:
    """Deduplicate and validate quarantined links. ``outcome`` is null for links that are candidates for release."""
    links = snapshot.read(QUARANTINED_LINKS)
    stored_links = (
        read_stored_links(snapshot).join(links, "movie_id", "left_semi").distinct()
    )
    flagged = with_exists_flag(
        links.distinct(), stored_links, list(STACKED_COLUMNS), "is_stored"
    )
    return with_exists_flag(
        flagged, snapshot.keys(MOVIES), MOVIES.key, "has_movie"
    ).selectExpr(
        *STACKED_COLUMNS,
        f"""CASE WHEN ({_IS_VALID}) IS NOT TRUE THEN 'invalid'
                 WHEN is_stored THEN 'stored'
                 WHEN NOT has_movie THEN 'no_movie' END AS outcome""",
    )


def _names(snapshot: Snapshot) -> DataFrame:
    return union_all(
        snapshot.read(link.dimension)
        .select(F.lit(link.kind), link.id_column, f"{link.kind}_name")
        .toDF(*DIMENSION_KEY, "ref_name")
        for link in LINKS
    )
