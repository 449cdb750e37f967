import shutil
import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelworks import Catalog
from reelworks.plans.integrity import find_stored_orphans
from reelworks.plans.tables import (
    compact_table,
    create_catalog,
    insert_absent,
    update_rows,
)
from reelworks.schema import GENRES, KEYWORDS, MOVIES, PEOPLE, ROLES
from reelworks.scratch import (
    fits_broadcast,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from reelworks.sources.catalog import ConcurrentCommitError, MissingTableError
from reelworks.sources.folder import Folder
from reelworks.sources.lease import AlreadyRunningError, hold_lease
from tests.builders import Stopped, make_catalog, frame
from tests.support import collect_sorted_rows


@pytest.fixture
def catalog(spark, tmp_path):
    return make_catalog(
        spark, tmp_path / "a catalogue", genres=[(1, "stored"), (2, None)]
    )


def test_create_catalog_seeds_roles_and_is_idempotent(spark, tmp_path):
    catalog = Catalog(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        catalog.read(MOVIES)
    create_catalog(catalog)
    create_catalog(catalog)
    assert collect_sorted_rows(catalog.read(ROLES)) == [
        (1, "Actor"),
        (2, "Director"),
        (3, "Producer"),
        (4, "Writer"),
    ]
    assert (catalog.read(MOVIES).count(), catalog.snapshot().version) == (0, 1)


def test_aborted_transaction_leaves_tables_unchanged(spark, catalog):
    with pytest.raises(Stopped), catalog.transaction() as txn:
        txn.replace(GENRES, frame(spark, GENRES, [(9, "new")]))
        txn.append(KEYWORDS, frame(spark, KEYWORDS, [(9, "new")]))
        assert collect_sorted_rows(txn.read(GENRES)) == [(9, "new")]
        raise Stopped
    assert collect_sorted_rows(catalog.read(GENRES)) == [(1, "stored"), (2, None)]
    assert catalog.read(KEYWORDS).isEmpty()
    assert len(catalog.unused_folders()) == 2


def test_second_concurrent_commit_fails(spark, catalog):
    with pytest.raises(ConcurrentCommitError), catalog.transaction() as slow_txn:
        slow_txn.append(GENRES, frame(spark, GENRES, [(3, "slow")]))
        insert_absent(catalog, GENRES, {"genre_id": 3, "genre_name": "fast"})
    assert collect_sorted_rows(catalog.read(GENRES).filter("genre_id = 3")) == [
        (3, "fast")
    ]


def test_append_rejects_schema_mismatch(spark, catalog):
    with pytest.raises(ValueError, match="genre_id"), catalog.transaction() as txn:
        txn.append(GENRES, spark.sql("SELECT '3' AS genre_id, 'x' AS genre_name"))


def test_branch_writes_are_isolated_and_copied_catalog_is_self_contained(
    spark, catalog, tmp_path
):
    insert_absent(catalog, GENRES, {"genre_id": 3})
    branch = catalog.branch(str(tmp_path / "branch"))
    insert_absent(branch, GENRES, {"genre_id": 4})
    copy = Catalog(
        spark, str(shutil.copytree(tmp_path / "a catalogue", tmp_path / "copy"))
    )
    assert [cat.read(GENRES).count() for cat in (catalog, branch, copy)] == [3, 4, 3]
    assert all("/copy/" in file for file in copy.read(GENRES).inputFiles())


def test_insert_keeps_first_row_per_new_key_and_is_idempotent(catalog):
    batch = [
        {"genre_id": key, "genre_name": name}
        for key, name in [(2, "no fill"), (3, None), (3, "later"), (4, "")]
    ]
    assert collect_sorted_rows(insert_absent(catalog, GENRES, batch)) == [
        (3, None),
        (4, ""),
    ]
    version = catalog.snapshot().version
    insert_absent(catalog, GENRES, batch)
    insert_absent(catalog, GENRES, [])
    assert catalog.snapshot().version == version
    assert collect_sorted_rows(catalog.read(GENRES)) == [
        (1, "stored"),
        (2, None),
        (3, None),
        (4, ""),
    ]


def test_insert_casts_invalid_dates_to_null_and_rejects_missing_key(catalog):
    person = {
        "person_id": 2**40,
        "gender": 1.0,
        "birthday": date(1970, 1, 2),
        "deathday": "",
        "place_of_birth": " x",
    }
    assert collect_sorted_rows(insert_absent(catalog, PEOPLE, person)) == [
        (2**40, 1, None, None, date(1970, 1, 2), None, " x")
    ]
    with pytest.raises(Exception, match="has no person_id"):
        insert_absent(catalog, PEOPLE, {"person_name": "nobody"})


@pytest.mark.parametrize("batch", ["text", 5, None, [(1, "tuple")]])
def test_insert_rejects_unsupported_batch_types(catalog, batch):
    with pytest.raises(TypeError):
        insert_absent(catalog, GENRES, batch)


def test_update_applies_last_row_per_key_and_overwrites_with_nulls(catalog):
    batch = [
        {"genre_id": key, "genre_name": name}
        for key, name in [(1, None), (2, "a"), (2, "b"), (7, "unstored")]
    ]
    update_rows(catalog, GENRES, batch)
    update_rows(catalog, GENRES, [])
    assert collect_sorted_rows(catalog.read(GENRES)) == [(1, None), (2, "b")]
    assert catalog.snapshot().version == 1


def test_large_table_is_rewritten_only_after_updates_accumulate(spark, catalog):
    insert_absent(
        catalog,
        KEYWORDS,
        spark.range(20_000).selectExpr(
            "id AS keyword_id", "string(id) AS keyword_name"
        ),
    )
    original_paths = catalog.snapshot().paths(KEYWORDS.name)
    for key, name in [(1, "first"), (2, None), (1, "second")]:
        update_rows(catalog, KEYWORDS, {"keyword_id": key, "keyword_name": name})
    expected = [(0, "0"), (1, "second"), (2, None)]
    assert catalog.snapshot().paths(KEYWORDS.name) == original_paths
    assert (
        collect_sorted_rows(catalog.read(KEYWORDS).filter("keyword_id < 3")) == expected
    )

    update_rows(
        catalog,
        KEYWORDS,
        spark.range(3, 20_000).selectExpr(
            "id AS keyword_id", "string(-id) AS keyword_name"
        ),
    )

    assert (
        catalog.snapshot().paths(KEYWORDS.name) != original_paths
        and catalog.read(KEYWORDS).count() == 20_000
    )
    assert collect_sorted_rows(catalog.read(KEYWORDS).filter("keyword_id < 4")) == [
        *expected,
        (3, "-3"),
    ]


def test_merge_small_folders_caps_folder_count_and_skips_large_folder(
    spark, catalog, monkeypatch
):
    monkeypatch.setattr("reelworks.sources.catalog.MAX_FOLDERS", 3)
    with catalog.transaction() as txn:
        txn.replace(
            KEYWORDS,
            spark.range(100, 20_000).selectExpr(
                "id AS keyword_id", "'x' AS keyword_name"
            ),
        )
        (large_folder,) = txn.paths(KEYWORDS.name)
        for key in range(8):
            txn.append(KEYWORDS, frame(spark, KEYWORDS, [(key,)]))
            txn.merge_small_folders(KEYWORDS, lambda df: df.filter("keyword_id <> 0"))
            assert len(txn.paths(KEYWORDS.name)) <= 3 and large_folder in txn.paths(
                KEYWORDS.name
            )
    assert collect_sorted_rows(catalog.read(KEYWORDS).filter("keyword_id < 100")) == [
        (key, None) for key in range(1, 8)
    ]


def test_compaction_preserves_rows(catalog):
    insert_absent(catalog, GENRES, {"genre_id": 3})
    compact_table(catalog, GENRES)
    assert collect_sorted_rows(catalog.read(GENRES)) == [
        (1, "stored"),
        (2, None),
        (3, None),
    ]
    assert len(catalog.snapshot().paths(GENRES.name)) == 1


def test_orphan_detection_checks_every_foreign_key(spark, tmp_path):
    catalog = make_catalog(
        spark,
        tmp_path,
        movies=[(1,)],
        people=[(5,)],
        movie_people=[(1, 5, 1), (2, 5, 9)],
        movie_genres=[(1, 5)],
    )
    assert collect_sorted_rows(find_stored_orphans(catalog.snapshot())) == [
        ("movie_genres", "1/5", "genre_id", 5),
        ("movie_people", "2/5/9", "movie_id", 2),
        ("movie_people", "2/5/9", "role_id", 9),
    ]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_fits_broadcast_respects_auto_broadcast_join_threshold(spark, configure):
    df = materialize(spark.range(10_000))
    results = []
    for threshold in ("10MB", "10485760b", "1k", "-1"):
        configure("spark.sql.autoBroadcastJoinThreshold", threshold)
        results.append(fits_broadcast(df))
    assert results == [True, True, False, False]


def test_lease_is_exclusive_while_renewed_and_released_on_exit(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with hold_lease(folder, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(AlreadyRunningError), hold_lease(folder):
            pass
    with hold_lease(folder):
        pass


def test_lease_of_killed_run_expires(spark, tmp_path):
    (tmp_path / "000000001").write_text(str(time.time() - 1))
    with hold_lease(Folder(spark, str(tmp_path))):
        assert (tmp_path / "000000002").exists()
