"""Tests for parsing feed lines and requests. All malformed JSON here is synthetic."""

import json

from pitchlab.operators.feed import (
    EVENT_FIELDS,
    parse_events,
    parse_matches,
    route_feed,
)
from pitchlab.operators.matches import match_store
from pitchlab.operators.requests import read_requests, explode_request_squads
from tests.builders import (
    feed,
    make_df,
    make_player,
    make_match_record,
    requests,
    make_team,
)
from tests.compare import assert_rows_equal


def route_feed_items(spark, items):
    return route_feed(make_df(spark, "feed_lines", feed(items)))


def test_lines_are_routed_by_top_level_keys(spark):
    cases = {
        '{"status": null}': "match",
        '{"eventId": 1, "status": {}}': "match",
        '{"eventId": 1, "status": null}': "match",
        '{"eventId": 1, "st\\u0061tus": 1}': "match",
        '{"eventId": null}': "event",
        ' {"event\\u0049d": 1, "note": "status", "inner": {"status": 1}}': "event",
        None: "empty",
        "   ": "empty",
        "\t": "not_object",
        "null": "not_object",
        '"eventId"': "not_object",
        '[{"eventId": 1}]': "not_object",
        '{"eventId": 1': "not_object",
        '{"eventId": 1,}': "not_object",
        '{"eventId": 1, "tags": [{"id": 05}]}': "not_object",
        '{"eventId": 1, "tags": [{"id": 5},]}': "not_object",
        '{"eventId": 1, "note": "a\tb"}': "not_object",
        "{}": "unknown_record",
        '{"id": "x"}': "unknown_record",
        '{"Status": 1, "eventid": 1}': "unknown_record",
    }
    rows = route_feed_items(spark, list(cases)).orderBy("line_id").collect()
    assert {row["line"]: row["reason"] or row["kind"] for row in rows} == cases
    assert all((row["kind"] == "reject") == bool(row["reason"]) for row in rows)


def test_invalid_field_does_not_affect_other_fields(spark):
    cases = {
        '"eventId": 8, "id": 8589934592': {"event_type": 8, "event_no": 2**33},
        '"eventId": "8", "matchId": 1.0, "subEventId": ""': {},
        '"eventId": 8.0, "id": true, "tags": "null"': {},
        '"eventId": 8589934592, "teamId": 99999999999999999999': {},
        '"eventId": {"matchId": 4}, "tags": {"id": 1}': {},
        '"eventId": [1], "tags": [{"id": 1}, {"id": 1}, null, {}]': {
            "tags": [1, 1, None, None]
        },
        '"eventId": null, "tags": [3, {"id": "4"}, {"id": 5}]': {
            "tags": [None, None, 5]
        },
    }
    lines = [f'{{{fields}, "playerId": -3}}' for fields in cases]
    rows = (
        parse_events(route_feed_items(spark, lines))
        .orderBy("line_id")
        .select(*EVENT_FIELDS)
        .collect()
    )
    defaults = dict.fromkeys(EVENT_FIELDS) | {"player_id": -3, "tags": []}
    assert [row.asDict() for row in rows] == [
        defaults | expected for expected in cases.values()
    ]


def test_first_feed_line_per_match_parses_to_same_row_as_match_record(spark):
    record = make_match_record(
        1,
        make_team(2, [1], [2], [(2, 1, 60)], "away", 3),
        make_team(1, [3]),
        winner="2",
    )
    lines = [record, record | {"label": "Amended"}, '{"status": "maintenance"}']
    expected_df = match_store(make_df(spark, "match_records", [record]))
    assert_rows_equal(parse_matches(route_feed_items(spark, lines)), expected_df)


def test_array_type_mismatch_preserves_other_team_fields(spark):
    formation = {"substitutions": "null", "lineup": [{"playerId": 5, "goals": 1}]}
    teams = {"4": {"formation": formation}}
    line = json.dumps({"status": 1, "wyId": 9, "winner": 4, "teamsData": teams})
    match = parse_matches(route_feed_items(spark, [line])).first()
    assert match["winner"] == "4"
    assert match["teams_data"][0]["formation"]["lineup"][0][:2] == (5, "1")


def test_requests_are_classified_by_kind(spark):
    cases = {
        '{\n\t"req_type": 1,\n\t"team1": {"a": "x",\n},\n}': "win",
        '{"req_type": 2}': "profile",
        '{"date": null, "more": [1,]}': "match",
        '{"req_type": null, "date": "2024-01-01"}': "unsupported",
        '{"req_type": "2"}': "unsupported",
        '{"req_type": 1.0}': "unsupported",
        '{"Date": "2024-01-01"}': "unsupported",
        '{"date": "2024-01-01", "label": ': "malformed",
        '{"req_type": 2, }': "malformed",
        "[]": "malformed",
        "": "malformed",
        None: "malformed",
    }
    parsed_df = read_requests(
        make_df(spark, "requests", requests(list(cases)))
    ).orderBy("request_id")
    assert [row["kind"] for row in parsed_df.collect()] == list(cases.values())
    assert parsed_df.filter("kind = 'malformed' AND date IS NOT NULL").isEmpty()


def test_duplicate_player_names_and_json_keys_do_not_duplicate_slots(spark):
    body = '{"req_type": 1, "team1": {"name": "A", "x": "Jo", "x": "Jo", "y": "jo", "z": null}}'
    names = {9: "Jo", 4: "Jo", 1: None}
    players_df = make_df(
        spark, "players", [make_player(id_, name=name) for id_, name in names.items()]
    )
    slots_df = explode_request_squads(
        read_requests(make_df(spark, "requests", requests([body]))), players_df
    )
    actual = (
        slots_df.filter("side = 1")
        .orderBy("slot")
        .select("slot", "player_id")
        .collect()
    )
    assert actual == [("x", 4), ("y", None), ("z", None)]


def test_type_mismatch_in_match_line_nulls_only_that_entry(spark):
    line = """{"status": "Played", "wyId": 1, "teamsData": {"1": "null", "2": {"teamId": 2,
        "score": "?", "formation": {"lineup": [{"playerId": 5}, "n/a", {"playerId": 6}],
        "bench": "null", "substitutions": [7, {"playerIn": 7, "playerOut": 5, "minute": 60}]}}},
        "label": "L"}"""
    match = parse_matches(route_feed_items(spark, [line])).first()
    invalid_team, valid_team = match["teams_data"]
    assert (
        match["label"],
        invalid_team,
        valid_team["team_id"],
        valid_team["score"],
    ) == ("L", None, 2, None)
    lineup, bench, substitutions = valid_team["formation"]
    assert [entry and entry["player_id"] for entry in lineup] == [5, None, 6]
    assert (bench, substitutions) == (None, [None, (7, 5, 60)])
