from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from reelworks import Catalog
from reelworks.plans.landing import BAD_RESPONSES
from reelworks.plans.tables import insert_absent
from reelworks.schema import MOVIE_GENRES, MOVIE_KEYWORDS, MOVIE_PEOPLE, MOVIES, PEOPLE
from reelworks.sources.logs import RESPONSE_LOG, stream_log
from reelworks.streaming import ingest, monitors, refresh
from reelworks.streaming.batches import commit_batches
from reelworks.streaming.replay import replay
from tests.builders import (
    START,
    TRAINABLE,
    Stopped,
    answer,
    make_catalog,
    frame,
    ids,
    write_rows,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that writes rows to one landing file and runs a streaming job on all available input.

    With ``crash``, the job first fails after the catalog commit but before Spark checkpoints the batch as complete,
    so the batch is replayed on restart.
    """
    landing_dir = tmp_path / "landing"
    original_commit = Catalog._commit

    def commit_then_fail(self, state):
        original_commit(self, state)
        raise Stopped

    def write_and_process(start, catalog, rows, crash=False):
        write_rows(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            RESPONSE_LOG,
            rows,
        )
        log = stream_log(spark, RESPONSE_LOG, str(landing_dir), files_per_batch=1)
        if crash:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                patch.setattr(Catalog, "_commit", commit_then_fail)
                start(log, catalog).awaitTermination()
        start(log, catalog).awaitTermination()

    return write_and_process


def test_replay_delivers_rows_exactly_once_in_order_across_batches(spark, tmp_path):
    batches = []

    def record_batch(_, batch):
        batches.append(sorted(row.seq for row in batch.collect()))

    df = frame(spark, RESPONSE_LOG, [(seq,) for seq in reversed(range(30))])
    replay(
        df,
        RESPONSE_LOG,
        lambda log: commit_batches(
            log, Catalog(spark, str(tmp_path)), "record", record_batch
        ),
    )
    assert len(batches) == 3 and sum(batches, []) == list(range(30))


def test_movie_ingest_inserts_first_response_above_budget_threshold_and_never_updates(
    spark, tmp_path, deliver
):
    catalog = make_catalog(spark, tmp_path / "catalog", movies=[(1,)])
    budgets = [(1, 9e6), (2, 10), (2, 6e4), (2, 7e4), (2, 8e4)]
    rows = [
        answer(seq, "movie", key, {"budget": budget})
        for seq, (key, budget) in enumerate(budgets)
    ]
    deliver(ingest.start_movie_ingest, catalog, rows[:2])
    deliver(ingest.start_movie_ingest, catalog, rows[2:4], crash=True)
    deliver(ingest.start_movie_ingest, catalog, rows[2:])
    assert collect_sorted_rows(catalog.read(MOVIES).select("movie_id", "budget")) == [
        (1, None),
        (2, 6e4),
    ]
    assert collect_sorted_rows(catalog.read(ingest.STREAMED_MOVIES)) == [(2, 2)]


@pytest.mark.parametrize(
    "start", [ingest.start_movie_ingest, ingest.start_catalog_ingest]
)
def test_out_of_order_responses_are_reported_as_late(spark, tmp_path, deliver, start):
    catalog = make_catalog(spark, tmp_path / "catalog")
    newer_rows = [answer(3, "movie", 7, {"budget": 7e4}), answer(4, "person", 30, {})]
    deliver(start, catalog, newer_rows)
    deliver(
        start,
        catalog,
        [
            answer(1, "movie", 7, {"budget": 6e4}),
            answer(2, "person", 30, {}),
            *newer_rows,
        ],
    )
    expected = [("movie", 7, 1, 3), ("person", 30, 2, 4)]
    assert (
        collect_sorted_rows(catalog.read(ingest.LATE_RESPONSES))
        == expected[: 1 + (start is ingest.start_catalog_ingest)]
    )
    assert spark.read.parquet(
        catalog.snapshot().paths(MOVIES.name)[-1]
    ).columns == list(MOVIES.columns)


def test_table_folder_count_stays_bounded_across_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reelworks.sources.catalog.MAX_FOLDERS", 3)
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    for seq in range(8):
        write_rows(tmp_path / "landing" / f"{seq}.parquet", RESPONSE_LOG, [(seq,)])
    log = stream_log(spark, RESPONSE_LOG, str(tmp_path / "landing"), files_per_batch=1)
    commit_batches(
        log, catalog, "copy", lambda txn, batch: txn.append(RESPONSE_LOG, batch)
    ).awaitTermination()
    assert (
        len(catalog.snapshot().paths(RESPONSE_LOG.name)) <= 3
        and catalog.read(RESPONSE_LOG).count() == 8
    )


def test_links_stay_pending_across_restarts_until_both_foreign_keys_resolve(
    spark, tmp_path, deliver
):
    catalog = make_catalog(spark, tmp_path / "catalog", movie_people=[(2, 33, 1)])
    first_batch = [
        answer(1, "credits", 2, {"cast": ids(30, 31, 32, 33)}),
        answer(2, "person", 30, {"name": "first"}),
        answer(3, "keyword", 40, {}),
        answer(4, "person", 31, {"success": False}),
    ]
    second_batch = [
        answer(5, "movie", 2, {"budget": 1e6, "genres": ids(20)}),
        answer(6, "person", 30, {"name": "second"}),
        answer(7, "credits", 2, {"cast": ids(39)}),
        first_batch[3],
    ]
    third_batch = [
        answer(8, "movie_keywords", 2, {"keywords": ids(40)}),
        answer(9, "genre_list", None, {"genres": ids(20)}),
        *(answer(key, "person", key, {}) for key in (31, 33, 39)),
    ]
    deliver(ingest.start_catalog_ingest, catalog, first_batch)
    deliver(ingest.start_catalog_ingest, catalog, second_batch, crash=True)
    assert collect_sorted_rows(
        ingest.get_pending_links(catalog.snapshot()).select("ref_id")
    ) == [(20,), (31,), (32,)]

    deliver(ingest.start_catalog_ingest, catalog, third_batch)

    assert collect_sorted_rows(
        catalog.read(PEOPLE).select("person_id", "person_name")
    ) == [(30, "first"), (31, None), (33, None)]
    assert collect_sorted_rows(catalog.read(MOVIE_PEOPLE)) == [
        (2, 30, 1),
        (2, 31, 1),
        (2, 33, 1),
    ]
    assert collect_sorted_rows(
        catalog.read(MOVIE_GENRES).union(catalog.read(MOVIE_KEYWORDS))
    ) == [(2, 20), (2, 40)]
    assert collect_sorted_rows(ingest.get_pending_links(catalog.snapshot())) == [
        ("person", 2, 32, 1)
    ]
    assert (
        catalog.read(BAD_RESPONSES).count() == 1
        and catalog.read(ingest.LATE_RESPONSES).isEmpty()
    )
    assert len(catalog.snapshot().paths(ingest.PENDING_LINKS.name)) == 1

    insert_absent(catalog, PEOPLE, {"person_id": 32})
    deliver(ingest.start_catalog_ingest, catalog, [answer(50, "keyword", 41, {})])
    assert collect_sorted_rows(catalog.read(MOVIE_PEOPLE)) == [
        (2, key, 1) for key in (30, 31, 32, 33)
    ]


def test_refresh_ignores_stale_responses_and_keeps_tracked_movies_eligible(
    spark, tmp_path, deliver
):
    movies = [
        {"movie_id": 1, **TRAINABLE},
        {"movie_id": 2, **TRAINABLE},
        {"movie_id": 3},
    ]
    catalog = make_catalog(spark, tmp_path / "catalog", movies=movies)
    deliver(
        refresh.start_movie_refresh,
        catalog,
        [answer(n, "movie", n, {"popularity": 10}, 50) for n in (1, 2, 3)],
    )
    second_batch = [
        answer(4, "movie", 1, {"popularity": 20}, minute=40),
        answer(5, "movie", 2, {"popularity": 20}, minute=50),
    ]
    deliver(refresh.start_movie_refresh, catalog, second_batch, crash=True)
    assert collect_sorted_rows(
        catalog.read(MOVIES).select("movie_id", "popularity")
    ) == [(1, 10.0), (2, 20.0), (3, None)]
    assert collect_sorted_rows(
        catalog.read(refresh.TRACKED_MOVIES).select("movie_id", "applied_seq")
    ) == [(1, 1), (2, 5)]


def test_health_monitor_deduplicates_across_batches_and_counts_late_rows_by_event_date(
    spark, tmp_path, deliver
):
    output = Catalog(spark, str(tmp_path / "output"))
    days = 200
    rows = [answer(1, "movie", 1, {}), answer(2, "movie", 1, {}, minute=days * 24 * 60)]
    deliver(monitors.start_health_monitor, output, rows)
    deliver(
        monitors.start_health_monitor,
        output,
        [rows[0], answer(3, "movie", 1, "")],
        crash=True,
    )
    deliver(monitors.start_health_monitor, output, [answer(3, "movie", 1, "")])
    assert collect_sorted_rows(output.read(monitors.FETCH_HEALTH)) == [
        ("movie", START.date(), 2, 1, 0.5),
        ("movie", START.date() + timedelta(days), 1, 0, 0.0),
    ]
    assert "RocksDB" in output.root.read_text("checkpoints/fetch_health/offsets/0")


def test_ready_at_is_earliest_time_all_three_response_types_were_fetched(
    spark, tmp_path, deliver
):
    output = Catalog(spark, str(tmp_path / "output"))
    deliver(
        monitors.start_readiness_monitor,
        output,
        [answer(1, "movie", 1, {}, 90), answer(2, "credits", 1, {}, 10)],
    )
    assert monitors.movie_readiness(output.snapshot()).first().ready_at is None
    late_rows = [
        answer(3, "movie_keywords", 1, {}, 20),
        answer(4, "movie", 1, {}, 30),
        answer(5, "movie", 1, "", 0),
    ]
    deliver(monitors.start_readiness_monitor, output, late_rows, crash=True)
    timestamps = [START + timedelta(minutes=minute) for minute in (30, 10, 20, 30)]
    assert collect_sorted_rows(monitors.movie_readiness(output.snapshot())) == [
        (1, *timestamps)
    ]
    assert output.read(monitors.READINESS_LOG).count() == 2
