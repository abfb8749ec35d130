"""Tests for response body parsing and validation. All invalid bodies are synthetic."""

import json
import random
import re
from decimal import Decimal

from tests.building import (
    body,
    create_dataframe,
    build_response,
    record,
    response,
    values,
)
from touchline.feeds.parsing import parse_responses, extract_valid_records
from touchline.feeds.payloads import (
    FIXTURE_FEED,
    HISTORY_FEED,
    PLAYER_FEED,
    TEAM_FEED,
    Feed,
)
from touchline.quality.responses import (
    field_profile,
    key_violations,
    quarantine,
    verdicts,
)


def assert_verdicts(spark, feed: Feed, expected: dict[str | None, str]) -> None:
    responses_df = create_dataframe(spark, feed.responses, map(response, expected))
    assert dict(values(parse_responses(responses_df, feed), "body verdict")) == expected


def history(*overrides: dict) -> str:
    return body(HISTORY_FEED, [record(HISTORY_FEED, **fields) for fields in overrides])


def test_detects_empty_body_malformed_json_and_missing_array(spark):
    expected = {
        None: "empty_body",
        "": "empty_body",
        " \t\r\n": "empty_body",
        "<html>busy</html>": "malformed_json",
        '{"history": [': "malformed_json",
        '{"history": []} and more': "malformed_json",
        '{"history": []}{"history": []}': "malformed_json",
        '{"history": []}, {"history": []}': "malformed_json",
        '{"history": []}]': "malformed_json",
        '{"history": []}}': "malformed_json",
        '{"history": []}],"x":[1': "malformed_json",
        '{"history": []},0],"x":[1': "malformed_json",
        '{"history": [7]}],"x":[1': "malformed_json",
        '{}],"values":[{"history": []}': "malformed_json",
        '{"history": []}],"closed":true}': "malformed_json",
        '{"history": []},"closed":true}': "malformed_json",
        '{"history": [], "other": [1,]}': "malformed_json",
        '{"history": [], "other": NaN}': "malformed_json",
        "{'history': []}": "malformed_json",
        '{"detail": "busy"}': "missing_array",
        '{"History": []}': "missing_array",
        '{"history": null}': "missing_array",
        '{"history": {}}': "missing_array",
        '{"history": "[]"}': "missing_array",
        '{"history": ""}': "missing_array",
        '[{"history": []}]': "missing_array",
        "null": "missing_array",
        "12": "missing_array",
        ' {"history": [], "other": {"deep": [1]}}\n': "sound",
    }
    assert_verdicts(spark, HISTORY_FEED, expected)


def test_fixture_feed_requires_top_level_array_of_objects(spark):
    record_json = json.dumps(record(FIXTURE_FEED))
    expected = {
        record_json: "missing_array",
        f"[{record_json}]": "sound",
        "[]": "sound",
    }
    assert_verdicts(
        spark, FIXTURE_FEED, {**expected, f"[[{record_json}]]": "missing_field"}
    )


def test_first_failing_record_check_determines_verdict(spark):
    expected = {
        history({"without": "minutes"}): "missing_field",
        history({"minutes": None}): "missing_field",
        history({"without": "minutes", "Minutes": 3}): "missing_field",
        body(HISTORY_FEED, [None]): "missing_field",
        body(HISTORY_FEED, [record(HISTORY_FEED), 7]): "missing_field",
        body(HISTORY_FEED, [json.dumps(record(HISTORY_FEED))]): "missing_field",
        history({"minutes": "n/a"}, {"fixture": 2, "bps": None}): "missing_field",
        history({"ict_index": "1,5"}): "bad_value",
        history({"ict_index": "NaN"}): "bad_value",
        history({"ict_index": 1e9}): "bad_value",
        history({"minutes": 1.5}): "bad_value",
        history({"minutes": ""}): "bad_value",
        history({"minutes": True}): "bad_value",
        history({"minutes": [90]}): "bad_value",
        history({"minutes": 2**31}): "bad_value",
        history({"was_home": 1}): "bad_value",
        history({}, {"minutes": "n/a"}): "bad_value",
        history({}, {}): "repeated_key",
        history({"fixture": 5}, {"fixture": "5"}): "repeated_key",
        history({"element": 1, "fixture": 11}, {"element": 11, "fixture": 1}): "sound",
        history(
            {"minutes": "90", "ict_index": 2, "element": 2**40, "new": [1]}
        ): "sound",
    }
    assert_verdicts(spark, HISTORY_FEED, expected)


def test_optional_fields_may_be_missing_but_not_invalid(spark):
    def build_fixture_body(**fields) -> str:
        return body(FIXTURE_FEED, [record(FIXTURE_FEED, **fields)])

    expected = {
        build_fixture_body(team_h_score=None, without="team_a_score"): "sound",
        build_fixture_body(team_h_score="tbc"): "bad_value",
    }
    assert_verdicts(spark, FIXTURE_FEED, expected)


def test_string_fields_reject_objects_and_arrays(spark):
    cases = [
        ({"a": 1}, "bad_value"),
        ([1, 2], "bad_value"),
        ('{"a":1}', "sound"),
        (1860, "sound"),
    ]
    expected = {
        body(
            TEAM_FEED, [record(TEAM_FEED, strength=strength, **{field: name})]
        ): verdict
        for name, verdict in cases
        for field, strength in (("name", 3), ("short_name", "3"))
    }
    assert_verdicts(spark, TEAM_FEED, expected)


def test_snapshot_team_and_player_arrays_are_validated_independently(spark):
    snapshot = json.dumps({"teams": [record(TEAM_FEED)], "elements": [{}]})
    assert_verdicts(spark, TEAM_FEED, {snapshot: "sound"})
    assert_verdicts(spark, PLAYER_FEED, {snapshot: "missing_field"})


def reference_verdict(payload: str) -> str:
    """Return the expected verdict for a teams payload using the standard library JSON parser."""
    try:
        document = json.loads(payload)
    except ValueError:
        return "malformed_json" if payload.strip() else "empty_body"
    clubs = document.get("teams") if isinstance(document, dict) else None
    if not isinstance(clubs, list):
        return "missing_array"
    if not all(
        isinstance(c, dict) and None not in map(c.get, TEAM_FEED.fields) for c in clubs
    ):
        return "missing_field"
    numeric_values = [
        club[name] for club in clubs for name in TEAM_FEED.fields if "name" not in name
    ]
    if not all(re.fullmatch(r" *-?\d+ *", str(value)) for value in numeric_values):
        return "bad_value"
    if any(
        isinstance(club[name], dict | list)
        for club in clubs
        for name in TEAM_FEED.fields
    ):
        return "bad_value"
    return (
        "sound"
        if len({int(club["id"]) for club in clubs}) == len(clubs)
        else "repeated_key"
    )


def test_fuzzed_body_verdicts_match_reference_parser(spark):
    clubs = [record(TEAM_FEED), record(TEAM_FEED, id=12, strength="3")]
    original = json.dumps(
        {"before": [{"a": None}], "teams": clubs, "after": {"b": [1.5]}}
    )
    rng, payloads = random.Random(2), set()
    while len(payloads) < 5000:
        start = rng.randint(0, len(original))
        end = start + rng.choice([0, 1, 1, 2, 3, rng.randrange(len(original))])
        replacement = rng.choice(
            ["", "", *'{}[]",: -.01', "null", "[]", "{}", "7,", '"x",']
        )
        payloads.add(original[:start] + replacement + original[end:])
    assert_verdicts(
        spark, TEAM_FEED, {payload: reference_verdict(payload) for payload in payloads}
    )


def test_valid_records_are_typed_ordered_and_deduplicated(spark):
    valid = build_response(
        HISTORY_FEED, 1, {"fixture": "9", "ict_index": "2.45"}, {"fixture": 4}
    )
    invalid = build_response(
        HISTORY_FEED, 1, {"fixture": 1}, {"fixture": 2, "bps": None}
    )
    responses_df = create_dataframe(
        spark, HISTORY_FEED.responses, [valid, invalid, valid]
    )
    records_df = extract_valid_records(
        responses_df, HISTORY_FEED, ["fixture", "ict_index"]
    )
    expected = [(0, 9, Decimal("2.45")), (1, 4, Decimal("1.5"))]
    assert values(records_df, "position fixture ict_index") == expected


def test_quarantine_preserves_invalid_response_bodies(spark, tmp_path):
    responses_df = create_dataframe(
        spark, TEAM_FEED.responses, [build_response(TEAM_FEED, 1, {}), response("oops")]
    )
    written_df = quarantine(verdicts(responses_df, TEAM_FEED), str(tmp_path))
    assert values(written_df, "verdict records") == [
        ("malformed_json", None),
        ("sound", 1),
    ]
    quarantined_df = spark.read.parquet(
        *map(str, tmp_path.glob("*/status=quarantined"))
    )
    assert values(quarantined_df, "table_name verdict body") == [
        ("teams", "malformed_json", "oops")
    ]


def test_key_violations_are_scoped_per_pull_and_ignore_duplicate_responses(spark):
    first = build_response(
        TEAM_FEED, 1, {"id": 1}, {"id": 2, "name": None}, {"id": "x"}, pull_id=7
    )
    second = build_response(TEAM_FEED, 1, {"id": "2"}, {"without": "id"}, pull_id=7)
    other_pull = build_response(TEAM_FEED, 2, {"id": 1})
    responses_df = create_dataframe(
        spark, TEAM_FEED.responses, [first, first, second, other_pull]
    )
    assert values(key_violations(responses_df, TEAM_FEED)) == [
        ("teams", 7, "2", "repeated_key", 2),
        ("teams", 7, "null", "null_key", 2),
    ]


def test_field_profile_distinguishes_json_types_and_is_case_sensitive(spark):
    records = [
        {"a": 1, "A": "1", "b, c": [1]},
        {"a": 1.5, "b, c": {}},
        {"a": None},
        3,
        {"d": True},
    ]
    responses = [response(json.dumps(records))] * 3 + [response('[{"e": 1}]],"x":[1')]
    responses_df = create_dataframe(spark, FIXTURE_FEED.responses, responses)
    assert values(
        field_profile(responses_df, FIXTURE_FEED), "field json_type records"
    ) == [
        ("A", "string", 1),
        ("a", "null", 1),
        ("a", "number", 2),
        ("b, c", "array", 1),
        ("b, c", "object", 1),
        ("d", "boolean", 1),
    ]
