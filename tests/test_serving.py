import pytest
from pyspark.sql import functions as F

from reelworks.functions.text import format_target_value
from reelworks.plans import serving
from reelworks.schema import MOVIES
from reelworks.sources.frames import create_local_df
from reelworks.sources.logs import CALL_LOG
from tests.builders import make_catalog, frame
from tests.support import collect_sorted_rows

TITLES = [
    (1, "The Reward"),
    (2, "War"),
    (3, "100% ÉTÉ"),
    (4, None),
    (5, "war"),
    (6, "a_b's"),
    (7, ""),
]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("WAR", [1, 2, 5]),
        (" ward\tthe ", [1]),
        ("été", [3]),
        ("ete", []),
        ("%", [3]),
        ("_", [6]),
        ("' or 1=1 --", []),
    ],
)
def test_search_matches_all_terms_literally_and_case_insensitively(
    spark, text, expected
):
    assert [
        key
        for key, _ in collect_sorted_rows(
            serving.search_titles(frame(spark, MOVIES, TITLES), text)
        )
    ] == expected


def test_blank_search_raises_value_error(spark):
    with pytest.raises(ValueError, match="blank"):
        serving.search_titles(frame(spark, MOVIES, TITLES), " \t")


def test_search_calls_return_one_result_per_call_id(spark):
    searches = [(1, "war WAR"), (1, "war WAR"), (2, None), (3, " \n"), (4, "nothing")]
    calls = frame(
        spark,
        CALL_LOG,
        [
            {"call_id": key, "route": "search", "query_text": text}
            for key, text in searches
        ],
    )
    assert collect_sorted_rows(
        serving.process_search_calls(calls, frame(spark, MOVIES, TITLES))
    ) == [
        (1, "ok", 3, 1, "The Reward"),
        (2, "invalid", None, None, None),
        (3, "invalid", None, None, None),
        (4, "ok", 0, None, None),
    ]


def test_title_lookup_selects_lowest_id_and_deduplicates_people(spark, tmp_path):
    snapshot = make_catalog(
        spark, tmp_path, movies=TITLES, movie_people=[(1, 9, 1), (1, 9, 2), (1, 8, 4)]
    ).snapshot()
    assert collect_sorted_rows(
        serving.look_up_title(snapshot, "War").select("movie_id", "actors", "genres")
    ) == [(1, [8, 9], [])]
    assert serving.look_up_title(snapshot, "Nonexistent").isEmpty()


def test_in_production_ranking_sorts_nulls_first_and_breaks_ties_by_id(spark):
    statuses = [
        "In Production",
        "Post Production",
        "Pre-Production",
        "in production",
        None,
    ]
    movies = [
        {"movie_id": key, "status": status, "popularity": 1.0}
        for key, status in enumerate(statuses)
    ]
    movies.append({"movie_id": 9, "status": "In Production"})
    top_movies = serving.get_most_popular_in_production(
        frame(spark, MOVIES, movies), limit=3
    )
    assert collect_sorted_rows(top_movies.select("rank", "movie_id")) == [
        (1, 9),
        (2, 0),
        (3, 1),
    ]


def test_target_value_formatting_matches_python(spark):
    formats = {
        "revenue": "${:,.0f}",
        "popularity": "{:.2f}",
        "vote_average": "{:.2f} / 10",
    }
    values = [
        0.0,
        0.5,
        1.5,
        2.5,
        0.125,
        0.375,
        2.675,
        1234.565,
        -1234567.5,
        12_500_000.0,
    ]
    rows = [(target, value) for target in formats for value in values]
    formatted = create_local_df(spark, rows, "target string, x double").select(
        format_target_value(F.col("target"), F.col("x"))
    )
    assert [text for (text,) in formatted.collect()] == [
        formats[target].format(value) for target, value in rows
    ]
