"""Test the response log, CSV and catalog reports on inputs small enough to verify by hand."""

from datetime import date, timedelta

from reelworks.ml.top_ids import rank_drift
from reelworks.plans import changes, discovery, integrity, landing, reports, talent
from reelworks.schema import KEYWORDS, MOVIES
from reelworks.sources.links import read_stored_links
from tests.builders import (
    START,
    TRAINABLE,
    answer,
    make_catalog,
    make_csv_folder,
    frame,
    ids,
    make_discover_page,
    build_responses,
)
from tests.support import collect_sorted_rows

MINUTES_PER_WEEK = 7 * 24 * 60


def test_link_diff_only_covers_stored_movies_with_a_response(spark, tmp_path):
    catalog = make_catalog(
        spark,
        tmp_path,
        movies=[(1,)],
        movie_genres=[(1, 5), (1, 6)],
        movie_keywords=[(1, 9)],
    )
    log = [
        answer(1, "movie", 1, {"genres": ids(6, 7, 7)}),
        answer(2, "movie", 2, {"genres": ids(8)}),
    ]
    assert collect_sorted_rows(
        changes.diff_links(build_responses(spark, log), catalog.snapshot())
    ) == [
        ("movie_genres", 1, 5, 0, "removed"),
        ("movie_genres", 1, 7, 0, "added"),
    ]


def test_rank_drift_reports_entered_left_and_moved_ids(spark, tmp_path):
    genres = [(1, 5), (1, 6), (2, 5), (3, 6), (3, 7), (4, 6)]
    links = read_stored_links(
        make_catalog(spark, tmp_path, movie_genres=genres).snapshot()
    )
    movies = frame(
        spark, MOVIES, [{"movie_id": key, **TRAINABLE} for key in (1, 2, 3, 4)]
    )
    before = movies.filter("movie_id <= 2")
    after = movies.filter("movie_id > 2")
    assert collect_sorted_rows(rank_drift(before, after, links)) == [
        ("genre_id", 5, 1, None, "left"),
        ("genre_id", 6, 2, 1, "moved"),
        ("genre_id", 7, None, 2, "entered"),
    ]


def test_refetch_worklist_only_counts_failures_since_last_valid_response(spark):
    bodies = [(1, ""), (1, {}), (1, ""), (1, "<html>"), (2, ""), (2, {}), (3, None)]
    log = [answer(seq, "person", key, body) for seq, (key, body) in enumerate(bodies)]
    timestamps = [START + timedelta(minutes=minute) for minute in range(7)]
    assert collect_sorted_rows(
        landing.build_refetch_worklist(build_responses(spark, log * 2))
    ) == [
        ("person", 1, 2, timestamps[3], timestamps[1]),
        ("person", 3, 1, timestamps[6], None),
    ]


def test_field_quality_distinguishes_missing_from_invalid_in_current_responses(spark):
    birthdays = [
        (1, "never"),
        (1, "1970-01-02"),
        (2, "1970-02-30"),
        (3, 1970),
        (4, None),
    ]
    log = [
        answer(seq, "person", key, {"birthday": day})
        for seq, (key, day) in enumerate(birthdays)
    ]
    quality = landing.profile_field_quality(build_responses(spark, log)).filter(
        "field IN ('birthday', 'gender', 'budget')"
    )
    assert collect_sorted_rows(quality) == [
        ("movie", "budget", 0, 0, 0, 0),
        ("person", "birthday", 4, 1, 1, 2),
        ("person", "gender", 4, 4, 0, 0),
    ]


def test_month_window_counts_pages_ids_and_missing_pages(spark):
    def make_page(seq, page_no, *movie_ids):
        body = {"total_pages": 4, "results": ids(*movie_ids)}
        return answer(
            seq, "discover", None, body, date_from=date(2028, 2, 1), page_no=page_no
        )

    log = [
        make_page(1, 1, 7, 8),
        make_page(1, 1, 7, 8),
        make_page(2, 1, 8),
        make_page(3, 3, 9),
    ]
    windows = collect_sorted_rows(
        discovery.summarize_month_windows(
            build_responses(spark, log), frame(spark, MOVIES, [(7,)]), [2028]
        )
    )
    assert len(windows) == 12 and windows[:2] == [
        (date(2028, 1, 1), date(2028, 1, 31), 0, 0, 0, 0, 1),
        (date(2028, 2, 1), date(2028, 2, 29), 3, 4, 3, 2, 2),
    ]


def test_ids_are_counted_per_country_and_month(spark, tmp_path):
    may = date(2026, 5, 1)
    log = [
        make_discover_page(1, may, 1, 2, country="FR"),
        make_discover_page(2, may.replace(day=9), 2, country="FR"),
        make_discover_page(3, may, country="JP"),
    ]
    counts = discovery.count_by_country(
        build_responses(spark, [*log, make_discover_page(4, may, 3)]),
        str(tmp_path / "ids"),
    )
    assert collect_sorted_rows(counts) == [("FR", may, 2, 3, 2), ("JP", may, 1, 0, 0)]


def test_popularity_gain_compares_latest_readings_of_two_weeks(spark):
    readings = [
        (1, 0, 9),
        (1, 1, 2),
        (1, 2 * MINUTES_PER_WEEK, 5),
        (2, MINUTES_PER_WEEK, 1),
        (2, 2 * MINUTES_PER_WEEK, 8),
        (3, 0, 7),
        (3, 2 * MINUTES_PER_WEEK, 6),
    ]
    log = [
        answer(seq, "movie", key, {"popularity": x}, minute)
        for seq, (key, minute, x) in enumerate(readings)
    ]
    week_start = START.date() + timedelta(weeks=2)
    assert collect_sorted_rows(
        changes.rank_popularity_gains(build_responses(spark, log))
    ) == [
        (week_start, 1, 2, 8.0, 1.0, 7.0),
        (week_start, 2, 1, 5.0, 2.0, 3.0),
    ]


def test_keyword_name_conflicts_prefer_existing_id_then_lowest_new_id(spark):
    names = {1: "heist", 2: "spy", 3: "spy", 4: "Spy", 9: "spy"}
    log = [answer(key, "keyword", key, {"name": name}) for key, name in names.items()]
    conflicts = integrity.find_keyword_name_conflicts(
        build_responses(spark, log), frame(spark, KEYWORDS, [(9, "heist")])
    )
    assert collect_sorted_rows(conflicts) == [
        (1, "heist", 9, True),
        (3, "spy", 2, False),
    ]


def test_reconcile_compares_first_csv_record_per_key_with_table(spark, tmp_path):
    folder = make_csv_folder(spark, tmp_path, keywords="1,\n2,first\n2,stored\n3,new\n")
    table_df = frame(spark, KEYWORDS, [(1, ""), (2, "stored"), (4, "old")])
    assert collect_sorted_rows(integrity.reconcile(folder, table_df, KEYWORDS)) == [
        (1, "same", []),
        (2, "different", ["keyword_name"]),
        (3, "csv_only", []),
        (4, "table_only", []),
    ]


def test_csv_checks_report_duplicates_and_orphaned_references(spark, tmp_path):
    csv_contents = {
        "keywords": "1,a\n1.0,a\n1,b\n2,b\n",
        "movie_keywords": "7,1\n7,3\n",
        "movie_people": "8,5,4\n",
    }
    folder = make_csv_folder(spark, tmp_path, movies="7" + "," * 12, **csv_contents)
    assert collect_sorted_rows(
        integrity.find_csv_duplicates(folder).drop("source")
    ) == [
        ("keywords", "primary_key", "1", 3, 2, 0),
        ("keywords", "unique_name", "b", 2, 2, 2),
    ]
    assert collect_sorted_rows(integrity.find_csv_orphans(folder).drop("source")) == [
        (0, "movie_id", "movie_people", 8),
        (0, "person_id", "movie_people", 5),
        (1, "keyword_id", "movie_keywords", 3),
    ]


def test_completeness_counts_missing_data_per_release_year(spark, tmp_path):
    movies = [
        {"movie_id": 1, **TRAINABLE},
        {"movie_id": 2, **TRAINABLE, "revenue": 0.0},
        {"movie_id": 3},
    ]
    catalog = make_catalog(
        spark,
        tmp_path,
        movies=movies,
        movie_genres=[(1, 5), (2, 5)],
        movie_people=[(1, 9, 1)],
    )
    assert collect_sorted_rows(reports.compute_completeness(catalog.snapshot())) == [
        (0, 1, 1, 1, 1, 1, 1, 1, 0),
        (2015, 2, 1, 0, 0, 1, 2, 2, 1),
    ]


def test_crew_and_company_features_are_aggregated_per_training_movie(spark, tmp_path):
    catalog = make_catalog(
        spark,
        tmp_path,
        movies=[
            {"movie_id": 1, **TRAINABLE},
            {"movie_id": 2, **TRAINABLE},
            {"movie_id": 3},
        ],
        people=[(10, 0, "A", 2.0), (11, 0, "B", 6.0)],
        movie_people=[
            (1, 10, 1),
            (1, 11, 1),
            (1, 12, 1),
            (1, 10, 2),
            (1, 12, 4),
            (3, 11, 2),
        ],
        productions=[(20, "X", "US"), (21, "Y", "FR"), (22, "Z", ""), (23, "W", "US")],
        movie_productions=[(1, 20), (1, 21), (1, 22), (1, 23)],
    )
    assert collect_sorted_rows(
        talent.build_crew_and_company_features(catalog.snapshot())
    ) == [
        (1, 3, 1, 0, 1, 4.0, 2.0, ["FR", "US"]),
        (2, 0, 0, 0, 0, None, None, []),
    ]
