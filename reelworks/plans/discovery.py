"""Extract the movies released in a date window from discover pages, worldwide or for one country.

Windows are crawled more than once and pages overlap, so all valid pages are read and ids are then deduplicated.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators.keyed import with_exists_flag
from reelworks.scratch import materialize, write_table
from reelworks.sources.frames import create_local_df
from reelworks.sources.responses import Responses

# Default release years for the monthly ingest.
INGEST_YEARS = range(2026, 2037)

_MONTH = "trunc(date_from, 'month') AS month"


def get_ids_in_window(
    responses: Responses, start_date: date, end_date: date, country: str | None = None
) -> DataFrame:
    """Return distinct ``movie_id`` values from pages whose window starts within the inclusive date range."""
    return (
        _get_pages(responses, start_date, end_date, country)
        .selectExpr("explode(results.id) AS movie_id")
        .distinct()
    )


def get_ids_by_year(
    responses: Responses, years: Sequence[int] = INGEST_YEARS
) -> DataFrame:
    """Return each ``movie_id`` listed worldwide in the given years, with the earliest ``year`` it appears in."""
    listed_ids = _get_pages_for_years(responses, years).selectExpr(
        "explode(results.id) AS movie_id", "year(date_from) AS year"
    )
    return listed_ids.groupBy("movie_id").agg(F.min("year").alias("year"))


def summarize_month_windows(
    responses: Responses, movies: DataFrame, years: Sequence[int] = INGEST_YEARS
) -> DataFrame:
    """Count received pages, listed ids, new ids and missing pages for each month of the given years."""
    pages = _get_pages_for_years(responses, years).selectExpr(
        "seq",
        _MONTH,
        "page_no",
        "coalesce(total_pages, 1) AS total_pages",
        "results.id AS ids",
    )
    pages = materialize(pages.distinct())
    totals = pages.groupBy("month").agg(
        F.count("*").alias("pages"),
        F.sum(F.size("ids")).alias("listed"),
        F.max("total_pages").alias("expected"),
    )
    page_nums = (
        pages.select("month", "page_no")
        .distinct()
        .join(totals, "month")
        .filter("page_no BETWEEN 1 AND expected")
    )
    received_counts = page_nums.groupBy("month").agg(F.count("*").alias("received"))
    listed_ids = pages.selectExpr("month", "explode(ids) AS movie_id").distinct()
    id_counts = (
        with_exists_flag(listed_ids, movies, ["movie_id"], "stored")
        .groupBy("month")
        .agg(
            F.count("*").alias("distinct_ids"),
            F.count_if(~F.col("stored")).alias("new_ids"),
        )
    )
    windows = [
        (date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1]))
        for year in sorted(set(years))
        for month in range(1, 13)
    ]
    report = create_local_df(responses.spark, windows, "month date, date_to date")
    for metrics in (totals, received_counts, id_counts):
        report = report.join(metrics, "month", "left")
    missing_expr = (
        "greatest(coalesce(expected, 1), 0) - coalesce(received, 0) AS missing_pages"
    )
    report = report.selectExpr(
        "month AS date_from",
        "date_to",
        "pages",
        "listed",
        "distinct_ids",
        "new_ids",
        missing_expr,
    )
    return report.fillna(0)


def count_by_country(responses: Responses, ids_path: str) -> DataFrame:
    """Write the distinct ids listed per origin country and month to a new path, and return their counts."""
    pages = responses.good("discover", "results").filter(
        "country IS NOT NULL AND date_from IS NOT NULL"
    )
    pages = materialize(
        pages.selectExpr("seq", "country", _MONTH, "results.id AS ids").distinct()
    )
    key = ["country", "month"]
    ids = write_table(
        pages.selectExpr(*key, "explode(ids) AS movie_id").distinct(), ids_path
    )
    totals = pages.groupBy(*key).agg(
        F.count("*").alias("pages"), F.sum(F.size("ids")).alias("listed")
    )
    return totals.join(
        ids.groupBy(*key).agg(F.count("*").alias("distinct_ids")), key, "left"
    ).fillna(0)


def _get_pages(
    responses: Responses, start_date: date, end_date: date, country: str | None = None
) -> DataFrame:
    pages = responses.good("discover", "total_pages", "results")
    return pages.filter(
        F.col("country").eqNullSafe(country)
        & F.col("date_from").between(start_date, end_date)
    )


def _get_pages_for_years(responses: Responses, years: Sequence[int]) -> DataFrame:
    if not years:
        raise ValueError("give at least one year")
    pages = _get_pages(responses, date(min(years), 1, 1), date(max(years), 12, 31))
    return pages.filter(F.year("date_from").isin(*years))
