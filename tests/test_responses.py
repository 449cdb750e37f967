"""Test API response parsing. The malformed bodies are synthetic test data."""

import json
import random
from datetime import date, datetime

from reelworks import Responses
from reelworks.operators.keyed import union_all
from reelworks.plans import extract, landing
from reelworks.schema import MOVIES, PEOPLE
from reelworks.sources.responses import PAYLOAD_SCHEMAS, ParsedResponses
from tests.builders import answer, ids, build_responses
from tests.support import collect_sorted_rows


def test_invalid_responses_are_labelled_with_rejection_reason(spark):
    reasons = {
        None: "empty",
        " \t\r\n": "empty",
        "<html></html>": "malformed",
        "null": "malformed",
        "[]": "malformed",
        '[{"title":"x"}]': "malformed",
        '{"title":"cut': "malformed",
        '{"title":"x"} trailing': "malformed",
        '{"title":"x"}]': "malformed",
        '{"title":"x","budget":90000},null]} <html>': "malformed",
        '{"title":"x"},{"title":"y"}': "malformed",
        "{'title':'x'}": "malformed",
        '{"budget":NaN}': "malformed",
        '{"success":false}': "error",
        '{"success":"false"}': None,
        '{"success":0}': None,
        '{"nested":{"success":false}}': None,
        ' {"title":"x","title":"y"}\n': None,
        "{}": None,
    }
    rows = [answer(seq, "movie", 1, body) for seq, body in enumerate(reasons)]
    rows += [
        rows[0],
        answer(100, "person", None, "{ }"),
        answer(101, "discover", None, "{}"),
    ]
    rejected = build_responses(spark, rows).bad().select("body", "reason").collect()
    expected = {body: reason for body, reason in reasons.items() if reason} | {
        "{ }": "no_id"
    }
    assert len(rejected) == len(expected) and dict(rejected) == expected


def test_type_mismatch_nulls_only_the_affected_field(spark):
    columns = ["title", "budget", "vote_count", "release_date", "status"]
    cases = [
        (
            ["1917", 60000, 7, "2024-02-29", ""],
            ("1917", 60000.0, 7, date(2024, 2, 29), ""),
        ),
        ([1917, "60000", "7", "2023-02-29", "ok"], (None, None, None, None, "ok")),
        ([["x"], True, 7.5, "2024-2-1", "ok"], (None, None, None, None, "ok")),
        (
            ["[REC]", {"usd": 1}, 2**40, 20240101, False],
            ("[REC]", None, None, None, None),
        ),
        (
            ['a\n"😀"', 1.5e300, -1, "2024-01-01T00:00", "true"],
            ('a\n"😀"', 1.5e300, -1, None, "true"),
        ),
        ([False, 1, 1, "0000-01-01", {"a": 1}], (None, 1.0, 1, None, None)),
    ]
    rows = [
        answer(seq, "movie", 1, dict(zip(columns, body, strict=True)))
        for seq, (body, _) in enumerate(cases)
    ]
    parsed_df = (
        extract.extract_fetched_rows(build_responses(spark, rows), MOVIES)
        .orderBy("seq")
        .select(*columns)
    )
    assert list(map(tuple, parsed_df.collect())) == [expected for _, expected in cases]


def test_validity_of_corrupted_bodies_matches_python_json_parser(spark):
    rng = random.Random(7)
    valid_body = json.dumps(
        {
            "title": 'A "b" é',
            "budget": 1e5,
            "genres": ids(1, 2),
            "extra": {"a": [1, None, "x"]},
        }
    )
    bodies = [valid_body[:length] for length in range(len(valid_body) + 1)]
    for _ in range(1500):
        position = rng.randrange(len(valid_body))
        replacement = rng.choice([*'"\\,]}{[:0\n', ""])
        bodies.append(valid_body[:position] + replacement + valid_body[position + 1 :])

    def is_json_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    responses = build_responses(
        spark, [answer(seq, "movie", 1, body) for seq, body in enumerate(bodies)]
    )
    expected = [(seq,) for seq, body in enumerate(bodies) if is_json_object(body)]
    assert collect_sorted_rows(responses.good("movie").select("seq")) == expected
    assert (
        collect_sorted_rows(
            responses.good("movie", "title", "budget", "genres").select("seq")
        )
        == expected
    )


def test_duplicate_json_keys_do_not_drop_response_or_fields(spark):
    body = '{"title":"1984","status":{"a":1,"a":2},"budget":90000,"genres":[{"id":1,"id":1},7,{"id":"2"},{"id":3}]}'
    parsed_df = build_responses(spark, [answer(1, "movie", 1, body)]).good(
        "movie", "title", "status", "budget", "genres"
    )
    assert collect_sorted_rows(
        parsed_df.select("title", "status", "budget", "genres.id")
    ) == [("1984", None, 90000.0, [1, 3])]


def test_response_validity_is_independent_of_selected_fields(spark):
    values = [
        '"1"',
        '{"id":1,"id":2}',
        '[{"id":1,"id":1,"name":"2"}]',
        "1e999",
        '"x"},null]}',
        '"x"}],"items":[{"a":1',
    ]
    rows = []
    for entity, fields in PAYLOAD_SCHEMAS.items():
        for value in values:
            body = (
                "{"
                + ",".join(f'"{field}":{value}' for field in ("success", *fields))
                + "}"
            )
            rows.append(answer(len(rows), entity, 1, body))
    unparsed = build_responses(spark, rows)
    valid_seqs = [(row["seq"],) for row in rows if '"x"' not in row["body"]]
    for responses, all_fields in (
        (unparsed, False),
        (unparsed, True),
        (ParsedResponses.of(unparsed.log), True),
    ):
        valid_dfs = (
            responses.good(
                entity, *(PAYLOAD_SCHEMAS[entity] if all_fields else ())
            ).select("seq")
            for entity in PAYLOAD_SCHEMAS
        )
        assert collect_sorted_rows(union_all(valid_dfs)) == valid_seqs
        assert sorted(
            valid_seqs + collect_sorted_rows(responses.bad().select("seq"))
        ) == [(row["seq"],) for row in rows]


def test_current_row_uses_latest_valid_response_without_forward_filling(spark):
    rows = [
        answer(1, "person", 5, {"name": "older", "gender": 1}, minute=10),
        answer(2, "person", 5, {"name": "tied"}, minute=20),
        answer(3, "person", 5, {"name": "current"}, minute=20),
        answer(4, "person", 5, {"name": "late"}, minute=15),
        answer(5, "person", 5, {"success": False}, minute=30),
        answer(6, "keyword", 5, {"name": "another entity"}, minute=40),
    ]
    current = extract.extract_current_rows(
        build_responses(spark, rows), PEOPLE, ["person_name", "gender"]
    )
    assert collect_sorted_rows(current) == [(5, "current", None)]


def test_credits_keep_lead_cast_and_three_crew_jobs_and_skip_invalid_entries(spark):
    cast = [
        {"id": 1, "order": 9},
        {"id": 2, "order": 10},
        {"id": 3},
        {"id": 4, "order": "12"},
        {"id": 1, "order": 2},
    ]
    invalid = [7, None, [], "x", {"id": "5"}, {"id": 6.5}, {"order": 0}]
    jobs = ["Director", "Producer", "Screenplay", "director", "Director ", None]
    crew = [{"id": 2**40, "job": job} for job in jobs]
    rows = [
        answer(1, "credits", 9, {"cast": invalid + cast, "crew": crew}),
        answer(2, "credits", 8, {"cast": {"id": 1}}),
    ]
    links = extract.extract_current_links(
        build_responses(spark, rows), "credits"
    ).select("movie_id", "ref_id", "role_id")
    assert collect_sorted_rows(links) == [
        (9, 1, 1),
        (9, 3, 1),
        (9, 4, 1),
        (9, 2**40, 2),
        (9, 2**40, 3),
        (9, 2**40, 4),
    ]


def test_json_lines_log_is_readable_after_compaction(spark, tmp_path):
    rows = [
        answer(1, "keyword", 3, {"name": "old"}),
        answer(2, "keyword", 3, {"name": "new"}),
    ]
    lines = [json.dumps(row, default=datetime.isoformat) for row in rows * 2]
    (tmp_path / "log.json").write_text("\n".join(lines))
    responses = Responses.read(spark, str(tmp_path / "log.json"), "json")

    compacted = landing.compact_log(responses, str(tmp_path / "compact"))

    assert collect_sorted_rows(compacted.select("seq", "good_responses")) == [(2, 2)]
    assert (tmp_path / "compact" / "entity=keyword").is_dir()
    assert collect_sorted_rows(
        Responses.read(spark, str(tmp_path / "compact")).current("keyword", "name")
    ) == [(3, "new")]
