"""Detect changes in a movie's responses over time, and between its latest responses and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.operators.keyed import last_per_key, top_n_per_group, union_all
from reelworks.operators.versions import build_scd2_history
from reelworks.parallel import map_parallel
from reelworks.plans.extract import (
    extract_current_link_lists,
    extract_fetched_rows,
    explode_links,
)
from reelworks.schema import (
    GENRE_LINK,
    KEYWORD_LINK,
    MOVIES,
    PERSON_LINK,
    PRODUCTION_LINK,
)
from reelworks.scratch import materialize
from reelworks.sources.catalog import Snapshot
from reelworks.sources.links import STACKED_COLUMNS, link_table_name, stack
from reelworks.sources.responses import FETCH_ORDER, Responses

_LINKS_BY_ENTITY = {
    "movie": (GENRE_LINK, PRODUCTION_LINK),
    "movie_keywords": (KEYWORD_LINK,),
    "credits": (PERSON_LINK,),
}


def build_status_history(responses: Responses) -> DataFrame:
    """Build the SCD Type 2 history of each movie's status and release date, which a refresh would overwrite."""
    tracked_cols = ["status", "release_date"]
    readings = extract_fetched_rows(responses, MOVIES, tracked_cols).distinct()
    return build_scd2_history(
        readings, "movie_id", "fetched_at", "seq", tracked_cols
    ).withColumnRenamed("readings", "responses")


def rank_popularity_gains(responses: Responses, limit: int = 10) -> DataFrame:
    """Return the movies with the largest popularity gains in each week, with weeks starting on Monday.

    The gain compares a movie's last reading of the week with that of its most recent earlier week with data.
    """
    readings = extract_fetched_rows(responses, MOVIES, ["popularity"]).filter(
        "popularity IS NOT NULL"
    )
    readings = readings.withColumn(
        "week_start", F.trunc(F.col("fetched_at").cast("date"), "week")
    )
    # Deduplicate to one row per movie and week first, so frequently polled movies do not skew the window.
    gains = (
        last_per_key(readings, ["movie_id", "week_start"], FETCH_ORDER)
        .withColumn(
            "previous",
            F.lag("popularity").over(
                Window.partitionBy("movie_id").orderBy("week_start")
            ),
        )
        .withColumn("gain", F.round(F.col("popularity") - F.col("previous"), 4))
    )
    top_gains = top_n_per_group(
        gains.filter("gain > 0"), ["week_start"], [F.desc("gain"), "movie_id"], limit
    )
    return top_gains.select(
        "week_start", "rank", "movie_id", "popularity", "previous", "gain"
    )


def diff_links(responses: Responses, snapshot: Snapshot) -> DataFrame:
    """Return links 'added' or 'removed' in each stored movie's latest responses, skipping movies with no response."""

    def diff_entity_links(entity: str) -> DataFrame:
        link_lists = materialize(
            extract_current_link_lists(responses, entity).join(
                snapshot.keys(MOVIES), "movie_id", "left_semi"
            )
        )
        stored_links = union_all(
            stack(link, snapshot.read(link.table)) for link in _LINKS_BY_ENTITY[entity]
        )
        stored_links = stored_links.join(
            link_lists, "movie_id", "left_semi"
        ).withColumn("fetched", F.lit(False))
        all_links = (
            explode_links(link_lists)
            .withColumn("fetched", F.lit(True))
            .unionByName(stored_links)
        )
        change = F.expr(
            "CASE WHEN every(fetched) THEN 'added' WHEN NOT some(fetched) THEN 'removed' END AS change"
        )
        return (
            all_links.groupBy(*STACKED_COLUMNS).agg(change).filter("change IS NOT NULL")
        )

    changed_links = union_all(
        map_parallel(responses.spark, diff_entity_links, _LINKS_BY_ENTITY)
    )
    return changed_links.select(
        link_table_name(), "movie_id", "ref_id", "role_id", "change"
    )
