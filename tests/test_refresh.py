from datetime import date

import pytest

from reelworks.plans import refresh
from reelworks.schema import GENRES, MOVIES, PEOPLE
from tests.builders import TRAINABLE, answer, make_catalog, ids, build_responses
from tests.support import collect_sorted_rows

BASE_MOVIE = {**TRAINABLE, "release_date": "2015-06-01"}
BOUNDARY_CASES = [
    {"budget": 50000.0},
    {"revenue": 50000.0},
    {"vote_count": 100},
    {"release_date": date(2000, 1, 1)},
]
RESPONSE_ROWS = [
    answer(1, "genre_list", None, {"genres": ids(20)}),
    answer(2, "movie", 1, {**BASE_MOVIE, "title": "not refreshed", "budget": 1}),
    answer(3, "movie", 2, {**BASE_MOVIE, "revenue": "unknown"}),
    answer(4, "movie", 3, {"success": False}),
    *(
        answer(key, "movie", key, {**BASE_MOVIE, "popularity": 99})
        for key in (10, 11, 12, 13, 99)
    ),
    *(answer(key, "person", key, {"popularity": 8}) for key in (31, 32)),
]


@pytest.fixture
def catalog(spark, tmp_path):
    movies = [
        {"movie_id": 1, **TRAINABLE},
        {"movie_id": 2, **TRAINABLE},
        {"movie_id": 3, **TRAINABLE, "status": None},
    ]
    movies += [
        {"movie_id": key, **TRAINABLE, **overrides}
        for key, overrides in enumerate(BOUNDARY_CASES, start=10)
    ]
    return make_catalog(
        spark,
        tmp_path,
        movies=movies,
        people=[(31,), (32,)],
        movie_people=[(1, 31, 1), (2, 32, 1)],
    )


def test_only_genre_stage_is_enabled_by_default(spark, catalog):
    refreshed = refresh.refresh_catalog(build_responses(spark, RESPONSE_ROWS), catalog)
    assert collect_sorted_rows(refreshed.outcomes()) == [("genres", 20, "inserted")]


def test_refresh_selects_people_from_updated_movies_and_is_idempotent(spark, catalog):
    unchanged_rows = collect_sorted_rows(catalog.read(MOVIES).filter("movie_id <> 2"))
    refreshed = refresh.refresh_catalog(
        build_responses(spark, RESPONSE_ROWS), catalog, movies=True, people=True
    )
    assert collect_sorted_rows(refreshed.outcomes()) == [
        ("genres", 20, "inserted"),
        ("movies", 1, "unchanged"),
        ("movies", 2, "changed"),
        ("movies", 3, "unanswered"),
        ("people", 31, "changed"),
    ]
    assert (
        collect_sorted_rows(catalog.read(MOVIES).filter("revenue IS NOT NULL"))
        == unchanged_rows
    )

    after = [
        collect_sorted_rows(catalog.read(table)) for table in (GENRES, MOVIES, PEOPLE)
    ]
    for log in (RESPONSE_ROWS, []):
        refresh.refresh_catalog(
            build_responses(spark, log), catalog, movies=True, people=True
        )
        assert [
            collect_sorted_rows(catalog.read(table))
            for table in (GENRES, MOVIES, PEOPLE)
        ] == after
    assert catalog.snapshot().version == 1
    for table in (GENRES, MOVIES, PEOPLE):
        assert spark.read.parquet(
            catalog.snapshot().paths(table.name)[-1]
        ).columns == list(table.columns)


@pytest.mark.parametrize(
    "job", [refresh.upsert_movies, refresh.recover_revenue_and_status]
)
def test_merge_commits_once_and_is_idempotent(spark, catalog, job):
    before = collect_sorted_rows(catalog.read(MOVIES))
    job(build_responses(spark, RESPONSE_ROWS), catalog)
    after = collect_sorted_rows(catalog.read(MOVIES))
    assert after != before and catalog.snapshot().version == 1
    job(build_responses(spark, RESPONSE_ROWS), catalog)
    assert (
        collect_sorted_rows(catalog.read(MOVIES)) == after
        and catalog.snapshot().version == 1
    )
