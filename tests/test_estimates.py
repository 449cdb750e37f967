"""Check that approximate query results are within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from reelworks.queries import catalog
from tests.support import connect_duckdb


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, data_dir
):
    exact = connect_duckdb(data_dir).sql("""
        SELECT year(release_date), measure, list(amount ORDER BY amount)
        FROM (UNPIVOT movies ON budget, revenue, popularity, vote_average INTO NAME measure VALUE amount)
        WHERE amount > 0 AND release_date IS NOT NULL GROUP BY ALL""")
    groups = {(year, measure): values for year, measure, values in exact.fetchall()}
    rows = catalog.approx_movie_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, p) for group in groups for p in (10, 50, 90, 99)
    )
    for year, measure, percentile, n, value in rows:
        values, tolerance = groups[year, measure], n / 100 + 1
        assert n == len(values) and value in values
        assert (
            bisect_left(values, value) + 1 - tolerance
            <= n * percentile / 100
            <= bisect_right(values, value) + tolerance
        )


def test_approx_distinct_people_per_genre_is_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT genre_id, coalesce(year::VARCHAR, 'all'), count(*), count(DISTINCT person_id)
        FROM (SELECT movie_id, year(release_date) AS year FROM movies WHERE release_date IS NOT NULL)
        JOIN movie_genres USING (movie_id) JOIN movie_people USING (movie_id)
        GROUP BY genre_id, ROLLUP (year)""")
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    rows = catalog.approx_people_by_genre_year(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        credit_count, people_count = expected[row[:2]]
        assert row.credits == credit_count and abs(row.people - people_count) <= max(
            2, 0.05 * people_count
        )


def test_approx_frequent_ids_have_no_false_negatives_or_positives(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT kind, id, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total, count(*) AS links
        FROM (SELECT 'keyword_id' AS kind, keyword_id AS id FROM movie_keywords
              UNION ALL SELECT 'person_id', person_id FROM movie_people
              UNION ALL SELECT 'production_id', production_id FROM movie_productions)
        GROUP BY kind, id QUALIFY links * 500 >= total""")
    assert sorted(
        map(tuple, catalog.approx_frequent_link_ids(spark, data_dir).collect())
    ) == sorted(exact.fetchall())
