"""Filter predicates that select movies for ingest, refresh and model training.

All thresholds are exclusive. A null input yields null, which a filter treats as false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds above which a movie's metrics are considered reliable.
BUDGET_THRESHOLD = 50_000
REVENUE_THRESHOLD = 50_000
VOTE_COUNT_THRESHOLD = 100
RELEASED_AFTER = "2000-01-01"


def exceeds_budget_threshold() -> Column:
    """Check whether a movie's budget exceeds the threshold for ingest into the catalogue."""
    return F.col("budget") > BUDGET_THRESHOLD


def is_established() -> Column:
    """Check whether a movie qualifies for the weekly metrics refresh, regardless of status."""
    return (
        exceeds_budget_threshold()
        & (F.col("revenue") > REVENUE_THRESHOLD)
        & (F.col("vote_count") > VOTE_COUNT_THRESHOLD)
        & (F.col("release_date") > F.lit(RELEASED_AFTER).cast("date"))
    )


def is_trainable() -> Column:
    """Check whether a movie is established and released, so its revenue, popularity and rating can serve as labels."""
    return is_established() & (F.col("status") == "Released")


def is_in_production() -> Column:
    """Any production stage, such as 'In Production' or 'Post Production'."""
    return F.col("status").endswith("Production")
