"""Streaming monitors for the crawl's response log.

Responses and their duplicates may arrive months late and must still be handled, so neither query has a watermark. Their
state grows with the log, is partitioned across the cluster by key, and is stored on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelworks.operators.keyed import last_per_key
from reelworks.schema import Table
from reelworks.sources.catalog import Catalog, Snapshot, Transaction
from reelworks.sources.responses import Responses
from reelworks.streaming.batches import commit_batches

_ARRIVAL_COLUMNS = {
    "movie": "details_at",
    "credits": "credits_at",
    "movie_keywords": "keywords_at",
}

# A movie gets a new row in each commit that includes a response for it.
READINESS_LOG = Table(
    "movie_readiness",
    {
        "movie_id": "bigint",
        **dict.fromkeys([*_ARRIVAL_COLUMNS.values(), "ready_at"], "timestamp_ntz"),
        "version": "bigint",
    },
    key=("movie_id", "version"),
)
FETCH_HEALTH = Table(
    "fetch_health",
    {
        "entity": "string",
        "day": "date",
        "responses": "bigint",
        "bad": "bigint",
        "bad_share": "double",
    },
    key=("entity", "day"),
)


def start_readiness_monitor(
    response_log: DataFrame, output: Catalog, every: str | None = None
) -> StreamingQuery:
    """Track when each movie's details, credits and keywords were first fetched, and when it had all three."""
    output.create(READINESS_LOG)
    is_ready = " AND ".join(f"{name} IS NOT NULL" for name in _ARRIVAL_COLUMNS.values())
    arrivals = (
        Responses(response_log)
        .only(*_ARRIVAL_COLUMNS)
        .inspected()
        .filter("reason IS NULL")
        .groupBy(F.col("request_id").alias("movie_id"))
        .agg(
            *(
                F.expr(f"min(if(entity = '{entity}', fetched_at, NULL)) AS {column}")
                for entity, column in _ARRIVAL_COLUMNS.items()
            )
        )
        .withColumn(
            "ready_at", F.when(F.expr(is_ready), F.greatest(*_ARRIVAL_COLUMNS.values()))
        )
    )

    def append_updates(txn: Transaction, updates: DataFrame) -> None:
        txn.append(
            READINESS_LOG,
            updates.withColumn("version", F.lit(txn.version).cast("bigint")),
        )

    return commit_batches(
        arrivals,
        output,
        "movie_readiness",
        append_updates,
        output_mode="update",
        every=every,
    )


def movie_readiness(snapshot: Snapshot) -> DataFrame:
    """Return the latest readiness record for each movie."""
    return last_per_key(snapshot.read(READINESS_LOG), ["movie_id"], ["version"]).drop(
        "version"
    )


def start_health_monitor(
    response_log: DataFrame, output: Catalog, every: str | None = None
) -> StreamingQuery:
    """Maintain total and invalid response counts per entity and fetch date in ``FETCH_HEALTH``."""
    output.create(FETCH_HEALTH)
    counts = (
        Responses(response_log)
        .inspected()
        .selectExpr(
            "seq", "entity", "date(fetched_at) AS day", "reason IS NOT NULL AS is_bad"
        )
        .dropDuplicates(["seq"])
        .groupBy("entity", "day")
        .agg(F.count("*").alias("responses"), F.count_if("is_bad").alias("bad"))
        .withColumn("bad_share", F.col("bad") / F.col("responses"))
    )

    def overwrite_totals(txn: Transaction, totals: DataFrame) -> None:
        txn.replace(FETCH_HEALTH, totals)

    return commit_batches(
        counts,
        output,
        "fetch_health",
        overwrite_totals,
        output_mode="complete",
        every=every,
    )
