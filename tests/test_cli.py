"""End-to-end tests that run every CLI command in typical workflow order."""

from datetime import date

import pytest

from reelworks import Catalog, CsvFolder
from reelworks.cli import main, parse_years
from reelworks.plans.serving import build_movie_records
from reelworks.schema import MOVIE_PEOPLE, MOVIES
from reelworks.sources.logs import CALL_LOG, RESPONSE_LOG
from tests.builders import answer, make_catalog, make_discover_page, write_rows
from tests.support import collect_sorted_rows
from tests.test_ingest import RESPONSE_ROWS
from tests.test_models import RELEASED_MOVIES, UPCOMING_MOVIE


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands each ``@name`` to ``--name=<tmp_path>/name`` and returns captured stdout."""
    write_rows(tmp_path / "landing" / "log.parquet", RESPONSE_LOG, RESPONSE_ROWS)

    def run(command, *extra_args):
        args = (
            f"--{arg[1:]}={tmp_path / arg[1:]}" if arg.startswith("@") else arg
            for arg in command.split()
        )
        main([*args, *extra_args])
        return capsys.readouterr().out

    return run


def test_parse_years_accepts_lists_and_inclusive_ranges():
    assert parse_years("2030,2005,2026-2028") == [2005, 2026, 2027, 2028, 2030]
    with pytest.raises(ValueError, match="empty"):
        parse_years("2028-2026")


def test_catalog_create_maintain_and_query_commands(spark, run, tmp_path):
    run("create @catalog")
    assert "movie_keywords" in run("worklist @landing @catalog")
    assert "quarantined" in run("ingest @landing @catalog --years 2027")
    assert "waiting" in run("release-links @landing @catalog")
    run("refresh @landing @catalog --stages genres movies people")
    run("stream movies @landing @catalog --files-per-batch 1")
    assert "unchanged" in run("recover @landing @catalog") and "inserted" not in run(
        "upsert @landing @catalog"
    )
    run("compact-table movies @catalog")
    assert "data/movies/" in run("unused-folders @catalog") and "New" in run(
        "search new @catalog"
    )
    run(
        "sql @catalog @output",
        "SELECT movie_id FROM movies JOIN quarantined_links USING (movie_id)",
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "output"))) == [
        (2,),
        (2,),
    ]


def test_csv_export_backfill_and_load_commands(spark, run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("load-csv @csv @catalog")
    run("export-window @landing @csv --first-day 2027-05-01 --last-day 2027-05-31")
    with pytest.raises(FileNotFoundError, match="movie_people"):
        run("load-csv @csv @catalog")
    run("backfill people @landing @csv")
    run("ingest-csv @landing @csv --years 2026")
    assert "orphan" in run("load-csv @csv @catalog")
    (tmp_path / "tags.txt").write_text("keyword_name,keyword_id\nheist,40\n")
    run("load-files @catalog", f"keywords={tmp_path / 'tags.txt'}")
    assert "heist" in run(
        "sql @catalog", "SELECT * FROM keywords WHERE keyword_id = 40"
    )
    run("export-csv @catalog @csv")
    run("compact-log @landing @to")
    assert collect_sorted_rows(
        Catalog(spark, str(tmp_path / "catalog")).snapshot().keys(MOVIES)
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        CsvFolder(spark, str(tmp_path / "csv")).read(MOVIE_PEOPLE)
    ) == [(2, 30, 1), (2, 31, 1)]


def test_model_training_and_inference_commands(spark, run, tmp_path, few_trees):
    make_catalog(spark, tmp_path / "catalog", movies=[*RELEASED_MOVIES, UPCOMING_MOVIE])
    write_rows(
        tmp_path / "calls" / "log.parquet",
        CALL_LOG,
        [(1, None, "predict", "sequel", "revenue")],
    )
    assert (
        run("train @catalog @registry --models lr --targets revenue").count("true") == 1
    )
    assert (
        run("weekly @landing @catalog @registry").count("true")
        == run("models @registry").count("true")
        == 9
    )
    assert " / 10" in run("predict sequel @catalog @registry --targets vote_average")
    assert "is_training" in run("score @catalog @registry --model lr --scaling fitted")
    assert "Sequel" in run(
        "answer-calls @calls @catalog @registry"
    ) and "Sequel" in run("in-production @catalog")
    run("stream-answers @calls @catalog @registry")
    assert run("sql @catalog", "SELECT * FROM prediction_answers").count("Sequel") == 1
    new_responses = [
        make_discover_page(50, date(2026, 1, 1), 200),
        answer(51, "movie", 200, {"title": "New", "budget": 9e6}),
    ]
    write_rows(tmp_path / "landing" / "more.parquet", RESPONSE_LOG, new_responses)
    assert "New" in run("forecast-new @landing @catalog @registry @to --model lr")
    assert "test_rmse" in run(
        "verify @landing @catalog @registry", f"--to={tmp_path / 'verified'}"
    )
    build_movie_records(
        Catalog(spark, str(tmp_path / "catalog")).snapshot()
    ).write.parquet(str(tmp_path / "records"))
    assert "Sequel" in run("forecast @records @catalog @registry --targets revenue")
