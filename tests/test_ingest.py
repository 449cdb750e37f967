from datetime import date

import pytest

from reelworks import CsvFolder, Responses
from reelworks.plans import ingest, landing
from reelworks.plans.landing import BAD_RESPONSES
from reelworks.plans.quarantine import QUARANTINED_LINKS, release_quarantined_links
from reelworks.schema import (
    GENRES,
    MOVIE_GENRES,
    MOVIE_KEYWORDS,
    MOVIE_PEOPLE,
    MOVIES,
    PEOPLE,
)
from reelworks.sources.catalog import Transaction
from reelworks.sources.logs import RESPONSE_LOG
from tests.builders import (
    Stopped,
    answer,
    make_catalog,
    make_csv_folder,
    ids,
    make_discover_page,
    build_responses,
    fail_on_append,
    write_rows,
)
from tests.support import collect_sorted_rows

# Movie 1 already exists, 2 is new, 3 is exactly at the budget threshold, 4 has no successful response,
# and 5 appears only on a country-specific discover page.
RESPONSE_ROWS = [
    make_discover_page(1, date(2027, 5, 1), 2),
    make_discover_page(2, date(2026, 1, 1), 1, 2, 3, 4),
    make_discover_page(3, date(2026, 1, 1), 5, country="FR"),
    answer(
        4,
        "genre_list",
        None,
        {"genres": [{"id": 20, "name": "first"}, {"id": 20, "name": "second"}]},
    ),
    answer(5, "movie", 1, {"budget": 9e6, "genres": ids(20)}),
    answer(6, "movie", 2, {"title": "New", "budget": 50001, "genres": ids(20, 20, 21)}),
    answer(7, "movie", 3, {"budget": 50000}),
    answer(8, "movie", 4, {"success": False}),
    answer(9, "movie", 5, {"budget": 9e6}),
    answer(10, "credits", 2, {"cast": ids(30, 31, 32)}),
    answer(11, "person", 30, {"name": "renamed"}),
    answer(12, "person", 31, {"name": "fetched", "place_of_birth": "Somewhere"}),
]
EXPECTED_OUTCOMES = [
    ("genres", "20", "inserted"),
    ("movie_genres", "2/20", "inserted"),
    ("movie_genres", "2/21", "quarantined"),
    ("movie_people", "2/30/1", "inserted"),
    ("movie_people", "2/31/1", "inserted"),
    ("movie_people", "2/32/1", "quarantined"),
    ("movies", "2", "inserted"),
    ("people", "31", "inserted"),
]


@pytest.fixture
def catalog(spark, tmp_path):
    return make_catalog(
        spark, tmp_path, movies=[(1, "Stored")], people=[(30, 1, "stored")]
    )


def test_ingest_recovers_from_failure_and_is_idempotent(
    spark, catalog, monkeypatch, no_broadcasts
):
    responses = build_responses(spark, RESPONSE_ROWS)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_on_append(patch, Transaction, MOVIE_KEYWORDS)
        ingest.ingest(responses, catalog, [2026, 2027])
    assert catalog.read(MOVIES).count() == 1

    assert (
        collect_sorted_rows(ingest.ingest(responses, catalog, [2026, 2027]).outcomes())
        == EXPECTED_OUTCOMES
    )

    people = catalog.read(PEOPLE).select("person_name", "place_of_birth")
    assert collect_sorted_rows(people) == [("fetched", "Somewhere"), ("stored", None)]
    assert collect_sorted_rows(catalog.read(GENRES)) == [(20, "first")]
    audit = catalog.read(ingest.INGEST_AUDIT)
    assert audit.filter("ended_at > started_at AND duration_seconds > 0").count() == 16
    assert collect_sorted_rows(
        audit.filter("collected > 0").select(
            "year", "table_name", "collected", "inserted"
        )
    ) == [
        (2026, "movie_genres", 3, 1),
        (2026, "movie_people", 3, 2),
        (2026, "movies", 1, 1),
        (2026, "people", 1, 1),
    ]

    assert ingest.ingest(responses, catalog, [2026, 2027]).outcomes().isEmpty()
    assert collect_sorted_rows(catalog.read(BAD_RESPONSES).select("seq", "reason")) == [
        (8, "error")
    ]


def test_quarantined_link_is_released_for_late_arriving_person(spark, catalog):
    ingest.ingest(build_responses(spark, RESPONSE_ROWS), catalog, [2026])
    report = release_quarantined_links(
        build_responses(spark, [answer(20, "person", 32, {})]), catalog
    )
    assert collect_sorted_rows(report) == [
        (2, "genre", 21, 0, "waiting", None, None),
        (2, "person", 32, 1, "released", None, True),
    ]
    assert collect_sorted_rows(
        catalog.read(MOVIE_PEOPLE)
        .join(catalog.read(PEOPLE), "person_id")
        .select("person_id")
    )[-1] == (32,)
    assert collect_sorted_rows(catalog.read(QUARANTINED_LINKS)) == [("genre", 2, 21, 0)]


def test_release_retry_inserts_only_entities_referenced_by_released_links(
    spark, tmp_path, monkeypatch
):
    expected = {
        ("Genre", 1, 20, 0): ("invalid", None, None),
        ("person", 1, 31, 0): ("invalid", None, None),
        ("person", 1, 30, 1): ("stored", None, None),
        ("person", 7, 31, 1): ("no_movie", None, None),
        ("person", 1, 30, 2): ("released", "stored", False),
        ("genre", 1, 20, 0): ("released", "first", True),
        ("keyword", 1, 40, 0): ("waiting", None, None),
    }
    write_rows(
        tmp_path / "quarantined_links.parquet", QUARANTINED_LINKS, [*expected] * 2
    )
    catalog = make_catalog(
        spark,
        tmp_path,
        movies=[(1,)],
        people=[(30, 1, "stored")],
        movie_people=[(1, 30, 1)],
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_on_append(patch, Transaction, MOVIE_PEOPLE)
        release_quarantined_links(build_responses(spark, RESPONSE_ROWS), catalog)

    report = release_quarantined_links(
        build_responses(spark, RESPONSE_ROWS), catalog
    ).collect()

    assert {
        (row.kind, row.movie_id, *row[2:4]): row[4:] for row in report
    } == expected and len(report) == len(expected)
    assert (
        collect_sorted_rows(catalog.read(MOVIE_PEOPLE)) == [(1, 30, 1), (1, 30, 2)]
        and catalog.read(PEOPLE).count() == 1
    )
    rerun_report = release_quarantined_links(
        build_responses(spark, RESPONSE_ROWS), catalog
    )
    assert sorted(row.outcome for row in rerun_report.collect()) == [
        "invalid",
        "invalid",
        "no_movie",
        "waiting",
    ]
    assert catalog.snapshot().version == 1


def test_landed_file_is_validated_once_and_its_responses_remain_available(
    spark, catalog, tmp_path
):
    write_rows(tmp_path / "the log" / "1.parquet", RESPONSE_LOG, RESPONSE_ROWS[3:])
    ingest.ingest(Responses.read(spark, str(tmp_path / "the log")), catalog, [2026])
    write_rows(
        tmp_path / "the log" / "2.parquet",
        RESPONSE_LOG,
        [*RESPONSE_ROWS[:3], answer(99, "movie", 9, "")],
    )
    responses = Responses.read(spark, str(tmp_path / "the log"))
    with pytest.raises(Stopped), catalog.transaction() as txn:
        assert collect_sorted_rows(
            landing.parse_new_files(responses, txn).bad().select("seq")
        ) == [(99,)]
        raise Stopped

    assert (
        collect_sorted_rows(ingest.ingest(responses, catalog, [2026]).outcomes())
        == EXPECTED_OUTCOMES[1:]
    )
    assert collect_sorted_rows(catalog.read(BAD_RESPONSES).select("seq")) == [
        (8,),
        (99,),
    ]


def test_existing_links_for_new_movie_are_not_duplicated_or_quarantined(
    spark, tmp_path
):
    catalog = make_catalog(
        spark, tmp_path, movies=[(1,)], movie_people=[(2, 31, 1), (2, 32, 1)]
    )
    outcomes = (
        ingest.ingest(build_responses(spark, RESPONSE_ROWS), catalog, [2027])
        .outcomes()
        .filter("table_name LIKE '%people'")
    )
    assert collect_sorted_rows(outcomes.select("row_key", "outcome")) == [
        (key, "inserted") for key in ("2/30/1", "30", "31")
    ]


def test_fetch_worklist_lists_requests_without_successful_response(spark, catalog):
    worklist = ingest.build_fetch_worklist(
        build_responses(spark, RESPONSE_ROWS), catalog.snapshot()
    )
    assert collect_sorted_rows(worklist) == [
        ("movie", 4),
        ("movie_keywords", 2),
        ("person", 32),
    ]


@pytest.mark.parametrize(
    "stopped_at", [MOVIE_PEOPLE, MOVIES], ids=lambda table: table.name
)
def test_csv_ingest_appends_each_row_exactly_once_after_failure(
    spark, tmp_path, monkeypatch, stopped_at
):
    folder = make_csv_folder(
        spark,
        tmp_path,
        movies="1,Stored" + "," * 11,
        people="30,1,stored,,,,\n",
        genres="",
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_on_append(patch, CsvFolder, stopped_at)
        ingest.ingest_to_csv(build_responses(spark, RESPONSE_ROWS), folder, [2026])

    ingest.ingest_to_csv(build_responses(spark, RESPONSE_ROWS), folder, [2026])

    assert collect_sorted_rows(folder.read(MOVIES).select("movie_id", "title")) == [
        (1, "Stored"),
        (2, "New"),
    ]
    assert collect_sorted_rows(folder.read(PEOPLE).select("person_id")) == [
        (30,),
        (31,),
    ]
    assert collect_sorted_rows(folder.read(MOVIE_PEOPLE)) == [(2, 30, 1), (2, 31, 1)]
    assert collect_sorted_rows(folder.read(MOVIE_GENRES)) == [(2, 20)]
    assert folder.read(QUARANTINED_LINKS).count() == 2
