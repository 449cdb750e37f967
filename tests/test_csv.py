"""Tests for CSV I/O and the CSV load, export and backfill jobs. The malformed records are synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import pytest

from reelworks import Catalog, CsvArchive, CsvFolder
from reelworks.plans import backfill, csv_export, csv_load
from reelworks.schema import (
    GENRES,
    KEYWORDS,
    MOVIE_GENRES,
    MOVIE_KEYWORDS,
    MOVIES,
    PEOPLE,
    ROLES,
    TABLES,
    Table,
)
from reelworks.sources.catalog import Transaction
from reelworks.sources.frames import create_local_df
from tests.builders import (
    Stopped,
    answer,
    make_csv_folder,
    frame,
    ids,
    make_discover_page,
    build_responses,
    fail_on_append,
)
from tests.support import collect_sorted_rows

NOTES_TABLE = Table(
    "notes", {"id": "bigint", "first": "string", "second": "string"}, key=("id",)
)


def generate_special_character_rows(count):
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "é",
        "😀",
        "a",
        "null",
        "\ufeff",
    ]
    return [
        (key, *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2)))
        for key in range(count)
    ]


def record(row):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row)
    return buffer.getvalue().removesuffix("\r\n")


def movie_record(movie_id):
    return str(movie_id) + "," * 12


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rows = [*generate_special_character_rows(600), (600, "long " * 50_000, None)]
    folder = CsvFolder(spark, str(tmp_path))
    folder.append(NOTES_TABLE, frame(spark, NOTES_TABLE, rows))
    assert collect_sorted_rows(folder.read(NOTES_TABLE)) == rows


def test_round_trip_preserves_numbers_and_dates(spark, tmp_path):
    values = [
        (2**63 - 1, 0.1 + 0.2, date(1, 1, 1)),
        (-5, 1e-300, date(1582, 10, 10)),
        (0, 1.2e22, date(9999, 12, 31)),
    ]
    people = frame(
        spark,
        PEOPLE,
        [
            {"person_id": key, "popularity": popularity, "birthday": birthday}
            for key, popularity, birthday in values
        ],
    )
    assert (
        CsvFolder(spark, str(tmp_path))
        .replace(PEOPLE, people)
        .intersect(people)
        .count()
        == 3
    )


def test_archive_matches_extracted_files_and_preserves_order(
    spark, tmp_path, configure
):
    rows = [*generate_special_character_rows(600), (600, 'a "long", ' * 50_000, None)]
    records = [(3 * row[0], "notes", record(row)) for row in rows]
    records += [
        (3 * n + 1, "notes", text)
        for n, text in enumerate(["", "1,2", '1,"never closed', "1\n2"])
    ]
    random.Random(1).shuffle(records)
    archive = CsvArchive(
        create_local_df(
            spark, records, "record_no bigint, file_name string, record_text string"
        )
    )
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for source in (archive, archive.extract(str(tmp_path))):
        ordered_df = (
            source.well_formed(NOTES_TABLE)
            .orderBy("source", "record_no")
            .select(*NOTES_TABLE.columns)
        )
        assert list(map(tuple, ordered_df.collect())) == rows
        assert source.malformed(NOTES_TABLE).count() == 4


def test_read_handles_bom_repeated_headers_and_crlf(spark, tmp_path):
    header = "person_id,gender,person_name,popularity,birthday,deathday,place_of_birth"
    lines = [
        "\ufeff" + header,
        '1.0,2.0," A, B",1e2,1970-01-02,1970-02-30,x',
        header,
        "2,x,,NaN,1970,unknown,",
    ]
    malformed = ["3,1,too few", "4,,,,,,,too many", ",1,no key,,,,", "1.5,,,,,,"]
    folder = make_csv_folder(
        spark, tmp_path, people="\r\n".join(lines + malformed) + "\r\n", genres=""
    )
    assert collect_sorted_rows(folder.read(PEOPLE)) == [
        (1, 2, " A, B", 100.0, date(1970, 1, 2), None, "x"),
        (2, *[None] * 6),
    ]
    assert {row.record_text for row in folder.malformed(PEOPLE).collect()} == set(
        malformed
    )
    assert folder.keys(GENRES).isEmpty() and folder.keys(MOVIES).isEmpty()


def test_large_link_file_is_split_into_partitions_and_preserves_order(
    spark, tmp_path, configure
):
    links = [(n, n % 7) for n in range(3000)]
    lines = [
        "\ufeffmovie_id,genre_id",
        *(f"{movie_id},{genre_id}" for movie_id, genre_id in links),
        "1",
        "1,2,3",
    ]
    folder = make_csv_folder(spark, tmp_path, movie_genres="\r\n".join(lines))
    configure("spark.sql.files.maxPartitionBytes", "2k")
    records = folder.well_formed(MOVIE_GENRES)
    assert records.rdd.getNumPartitions() > 5
    assert [
        row[2:] for row in records.orderBy("source", "record_no").collect()
    ] == links
    assert folder.read(MOVIE_GENRES).select("movie_id").count() == len(links)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_multiline_records_are_reassembled_across_partitions(
    spark, tmp_path, configure, line_end
):
    rows = generate_special_character_rows(600)
    rows[300] = (300, "many\n\nlines\n" * 2000, 'and\n"more"')
    folder = make_csv_folder(
        spark,
        tmp_path,
        notes=line_end.join(["\ufeffid,first,second", *map(record, rows), ""]),
    )
    configure("spark.sql.files.maxPartitionBytes", "2k")
    assert [
        row[2:]
        for row in folder.well_formed(NOTES_TABLE)
        .orderBy("source", "record_no")
        .collect()
    ] == rows


@pytest.mark.parametrize("line_end", ["\r", "\n", "\r\n"], ids=["CR", "LF", "CRLF"])
def test_parsed_and_malformed_records_are_independent_of_split_size(
    spark, tmp_path, configure, line_end
):
    rows = generate_special_character_rows(200)
    rows_by_raw_line = {
        '200,a 12" single,x': (200, 'a 12" single', "x"),
        "201,\uffff,\0": (201, "\uffff", "\0"),
    }
    malformed = [
        "202" + "," * 21_000,
        '203,"stray,x',
        '205,"closed"early,x',
        '206,"never closed',
    ]
    lines = [
        "id,first,second",
        *map(record, rows),
        *rows_by_raw_line,
        *malformed[:2],
        "204,a,b",
        *malformed[2:],
        "207,c,d",
    ]
    folder = make_csv_folder(spark, tmp_path, notes=line_end.join(lines))
    for split_size in ("512", "1g"):
        configure("spark.sql.files.maxPartitionBytes", split_size)
        records = folder.records(NOTES_TABLE).orderBy("source", "record_no").collect()
        well_formed = [row[2:5] for row in records if row.malformed_text is None]
        assert well_formed == [
            *rows,
            *rows_by_raw_line.values(),
            (204, "a", "b"),
            (207, "c", "d"),
        ]
        assert [
            row.malformed_text for row in records if row.malformed_text
        ] == malformed


def test_load_files_maps_columns_by_header_and_prefers_first_listed_file(
    spark, tmp_path
):
    files = {
        "z.csv": "tagline,title,movie_id\ndropped,Early,550\nshort,1\n",
        "a.csv.gz": '\ufeff"movie_id","title","budget"\n550,Late,9\n551,Only,7\n',
        "kinds.txt": "genre_name,genre_id\nDrama,28\n",
        "links.csv": "genre_id,movie_id\n28,550\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    paths = [str(tmp_path / name) for name in files]
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    for _ in range(2):
        csv_load.load_files(
            {MOVIES: paths[:2], GENRES: paths[2:3], MOVIE_GENRES: paths[3:]}, catalog
        )
        movies = catalog.read(MOVIES).select("movie_id", "title", "budget")
        assert collect_sorted_rows(movies) == [(550, "Early", None), (551, "Only", 7.0)]
        assert collect_sorted_rows(catalog.read(MOVIE_GENRES)) == [(550, 28)]
    (rejected,) = catalog.read(csv_load.REJECTED_RECORDS).collect()
    assert "z.csv" in rejected.source and (rejected.record_text, rejected.reason) == (
        "short,1",
        "malformed",
    )


def test_missing_file_or_key_column_raises_before_any_write(spark, tmp_path):
    make_csv_folder(spark, tmp_path, keyless="title,budget\nx,1\n")
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    for name, error in (("absent.csv", FileNotFoundError), ("keyless.csv", ValueError)):
        with pytest.raises(error, match=name):
            csv_load.load_files({MOVIES: [str(tmp_path / name)]}, catalog)
    assert not catalog.root.exists()


def test_deduplication_prefers_original_record_over_appended(spark, tmp_path):
    make_csv_folder(
        spark,
        tmp_path / "csv" / "keywords",
        part1="keyword_id,keyword_name\n1,original\n",
    )
    folder = CsvFolder(spark, str(tmp_path / "csv"))
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    folder.append(KEYWORDS, frame(spark, KEYWORDS, [(1, "appended")]))
    csv_load.load_csv(folder, catalog, [KEYWORDS])
    assert collect_sorted_rows(catalog.read(KEYWORDS)) == [(1, "original")]


def test_append_by_name_evolves_schema_without_data_loss_after_failure(
    spark, tmp_path, monkeypatch
):
    folder = make_csv_folder(spark, tmp_path, notes="\ufeffid,first\n1,a\n2,b,misfit\n")
    folder.append_by_name("notes", [{"first": "c", "id": 3}])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CsvFolder, "publish", lambda *_: 1 / 0)
        folder.append_by_name("notes", {"second": "d", "id": 4})
    assert folder.header("notes") == ["id", "first"]

    folder.append_by_name("notes", {"second": "d", "id": 4})

    assert folder.header("notes") == ["id", "first", "second"]
    assert collect_sorted_rows(folder.read(NOTES_TABLE)) == [
        (1, "a", None),
        (3, "c", None),
        (4, None, "d"),
    ]
    malformed_df = folder.read(
        Table("notes_malformed", {"source": "string", "record_text": "string"})
    )
    assert collect_sorted_rows(malformed_df.select("record_text")) == [("2,b,misfit",)]


def test_load_enforces_keys_and_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    folder = make_csv_folder(
        spark,
        tmp_path / "csv",
        movies=movie_record(1),
        genres="genre_id,genre_name\n5,first\n5.0,second\n?,keyless\n",
        roles="4, Screenwriter\n5,Composer\n",
        movie_genres="1,5\n1,5\n1,6\n",
    )
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_on_append(patch, Transaction, MOVIE_GENRES)
        csv_load.load_csv(folder, catalog)
    assert not catalog.snapshot().has(MOVIES)

    for _ in range(2):
        csv_load.load_csv(folder, catalog)
        assert collect_sorted_rows(catalog.read(GENRES)) == [(5, "first")]
        assert collect_sorted_rows(catalog.read(ROLES))[3:] == [
            (4, "Writer"),
            (5, "Composer"),
        ]
        assert collect_sorted_rows(catalog.read(MOVIE_GENRES)) == [(1, 5)]
        rejected = catalog.read(csv_load.REJECTED_RECORDS).select(
            "table_name", "record_text", "reason"
        )
        assert collect_sorted_rows(rejected) == [
            ("genres", "?,keyless", "malformed"),
            ("movie_genres", "1,6", "orphan"),
        ]


def test_catalog_export_and_load_round_trip(spark, data_root, tmp_path):
    original = Catalog(spark, str(data_root / "sf0.001")).snapshot()
    folder = CsvFolder(spark, str(tmp_path / "csv"))
    loaded = Catalog(spark, str(tmp_path / "catalog"))
    counts = csv_export.export_catalog(original, folder)
    csv_load.load_csv(folder, loaded)
    for table in filter(original.has, TABLES):
        expected = collect_sorted_rows(original.read(table).replace("", None))
        assert collect_sorted_rows(loaded.read(table)) == expected and counts[
            table.name
        ] == len(expected)


def test_window_export_overwrites_existing_datasets(spark, tmp_path):
    folder = make_csv_folder(
        spark, tmp_path, movies=movie_record(99), actors="99,1,earlier,1.0"
    )
    response_rows = [
        make_discover_page(1, date(2025, 10, 1), 1, 2),
        answer(2, "movie", 1, {"budget": 1}),
        answer(3, "credits", 1, {"cast": ids(7, 8)}),
        answer(4, "credits", 2, {"cast": ids(9)}),
        answer(5, "person", 7, {"name": "Lead", "gender": 2, "popularity": 1.5}),
    ]
    csv_export.export_window(
        build_responses(spark, response_rows),
        date(2025, 10, 1),
        date(2025, 10, 31),
        folder,
    )
    assert collect_sorted_rows(folder.keys(MOVIES)) == [(1,)]
    assert collect_sorted_rows(folder.read(csv_export.MOVIE_ACTORS)) == [(1, 7), (1, 8)]
    assert collect_sorted_rows(folder.read(csv_export.ACTORS)) == [(7, 2, "Lead", 1.5)]


def test_backfill_resumes_without_duplicates_after_failure_between_appends(
    spark, tmp_path, monkeypatch
):
    folder = make_csv_folder(
        spark, tmp_path, movies=movie_record(1), movie_keywords="1,10\n"
    )
    response_rows = [
        answer(1, "movie_keywords", 1, {"keywords": ids(10, 11, 11, 12)}),
        answer(2, "movie_keywords", 2, {"keywords": ids(13)}),
        *(answer(key, "keyword", key, {"name": f"k{key}"}) for key in (10, 11, 13)),
    ]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        fail_on_append(patch, CsvFolder, KEYWORDS)
        backfill.backfill_keywords(build_responses(spark, response_rows), folder)

    result = backfill.backfill_keywords(build_responses(spark, response_rows), folder)

    assert collect_sorted_rows(folder.read(MOVIE_KEYWORDS)) == [
        (1, 10),
        (1, 11),
        (1, 12),
    ]
    assert collect_sorted_rows(folder.read(KEYWORDS)) == [(10, "k10"), (11, "k11")]
    assert collect_sorted_rows(result.unresolved) == [(12,)]
