"""Example-based tests for the register, standings, career and audit operators."""

from datetime import date, datetime, timedelta

import pytest

from pitchlab.operators import audits, careers, play, registers, standings
from pitchlab.operators.matches import match_store, explode_squads, time_on_pitch
from pitchlab.operators.names import find_ambiguous_names, suggest_names
from pitchlab.operators.ratings import ratings_as_of
from pitchlab.operators.requests import read_requests
from pitchlab.plans.skew import compute_skew_stats
from pitchlab.sources.tables import with_tag_ids
from tests.builders import (
    FEED_START,
    PASS,
    SHOT,
    make_event,
    make_df,
    listed,
    make_player,
    make_match_record,
    requests,
    make_team,
)


def matches(spark, *records):
    return match_store(make_df(spark, "match_records", list(records)))


def make_register_lines_df(spark, kind, *files):
    rows = [
        (file_id, line_no, kind, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(spark, "register_lines", rows)


def test_player_upsert_uses_first_valid_line_of_latest_file(spark):
    existing_df = make_df(
        spark, "players", [make_player(id_, foot="left") for id_ in (1, 2, 3)]
    )
    older = [
        "Id,name,birthDate,foot",
        "1,Old,2000-01-01,right",
        "4,Newcomer,2001-02-03,",
    ]
    newer = [
        "birthDate,name,Id",
        "soon,Invalid,1",
        "2000-01-01,New,1",
        "2000-01-01,Later,1",
    ]
    updates_df = registers.read_players(
        make_register_lines_df(
            spark, "players", older, [*newer, "2000-01-01,Player 2,2"]
        )
    )
    merged_df = registers.merge_players(existing_df, updates_df).orderBy("player_id")
    assert merged_df.select("name", "foot", "action").collect() == [
        ("New", "left", "updated"),
        ("Player 2", "left", "unchanged"),
        ("Player 3", "left", "unchanged"),
        ("Newcomer", None, "inserted"),
    ]


def test_name_normalization_preserves_accents(spark):
    names = ["René Roe", "Rene\u0301 Roe", " RENÉ  roe", "René Roe", "Rene Roe"]
    players_df = make_df(
        spark, "players", [make_player(n, name=name) for n, name in enumerate(names)]
    )
    result_df = find_ambiguous_names(players_df).orderBy("player_id")
    assert result_df.select("group_size", "resolves_to").collect() == [
        (4, 0),
        (4, 1),
        (4, 2),
        (4, 0),
    ]


def test_fuzzy_match_tolerates_one_typo_at_any_position_and_name_length(spark):
    # The names are synthetic and intentionally misspelt.
    padding = "na" * 20_000
    players = [
        make_player(1, name=f"{padding}Zoë{padding}"),
        make_player(2, name="𠮷田 Io"),
    ]
    cases = {
        f"{padding}ZOË{padding}": (1, 0),
        f"{padding}Zëo{padding}": (1, 1),
        f"{padding}Zo{padding}": (1, 1),
        f"{padding}Z{padding}": (None, None),
        "吉田 Io": (2, 1),
        "𠮷𠮷田 Io": (2, 1),
        "𠮷田": (2, 3),
        "𠮷": (None, None),
    }
    requests_df = make_df(
        spark, "requests", requests([{"req_type": 2, "name": name} for name in cases])
    )
    suggestions = suggest_names(
        read_requests(requests_df), make_df(spark, "players", players)
    ).collect()
    assert {
        row["name"]: (row["player_id"], row["slips"]) for row in suggestions
    } == cases


def test_goal_is_attributed_to_players_on_pitch_at_that_minute(spark):
    sheets = make_team(1, [1], [2, 3], [(2, 1, 45)]), make_team(2, [4], side="away")
    matches_df = match_store(
        make_df(spark, "match_records", [make_match_record(1, *sheets)])
    )
    goals = [
        make_event(1, 1, SHOT, [101], team_id=1, match_period="1H", event_sec=47 * 60),
        make_event(1, 2, PASS, [102], team_id=1, match_period="2H", event_sec=0),
        make_event(1, 4, SHOT, [101], team_id=2, match_period="2H", event_sec=None),
    ]
    result_df = play.goals_on_pitch(
        matches_df, with_tag_ids(make_df(spark, "match_events", goals))
    )
    goal_counts_df = result_df.orderBy("player_id").select(
        "player_id", "goals_for", "goals_against"
    )
    assert goal_counts_df.collect() == [(1, 1, 0), (2, 0, 1), (4, 1, 1)]


def test_league_table_ranks_by_points_then_goal_difference_then_goals(spark):
    def make_result(match_id, home, away, score, **kwargs):
        sides = make_team(home, [], score=score[0]), make_team(away, [], score=score[1])
        return make_match_record(match_id, *sides, **kwargs)

    matches_df = matches(
        spark,
        make_result(1, 1, 4, (1, 0)),
        make_result(2, 2, 5, (3, 2)),
        make_result(3, 3, 6, (2, 0)),
        make_result(4, 7, 8, (0, 0)),
        make_result(5, 6, 1, (9, 0), status="Cancelled"),
        make_result(6, 6, 1, (9, None)),
        make_result(7, 6, 6, (9, 0)),
    )
    table = (
        standings.league_table(matches_df, make_df(spark, "teams", []))
        .orderBy("place")
        .collect()
    )
    assert [row["team_id"] for row in table] == [3, 2, 1, 7, 8, 5, 4, 6]
    assert [row["points"] for row in table] == [3, 3, 3, 1, 1, 0, 0, 0]


def test_top_scorers_ranks_ties_equally_and_deduplicates_listings(spark):
    goals = [(1, "3"), (1, "1"), (2, "2"), (3, "2"), (4, "1"), (5, "n/a")]
    sheet = make_team(1, [listed(id_, goals=count) for id_, count in goals])
    squads_df = explode_squads(matches(spark, make_match_record(1, sheet)))
    scorers_df = standings.top_scorers(
        squads_df, make_df(spark, "players", []), places=2
    ).orderBy("player_id")
    assert scorers_df.select("goals", "place").collect() == [(3, 1), (2, 2), (2, 2)]


def test_returning_to_a_club_starts_a_new_spell(spark):
    records = [
        make_match_record(n, make_team(club, [9]))
        for n, club in enumerate([1, None, 1, 2, 1], 1)
    ]
    appearances_df = time_on_pitch(matches(spark, *records))
    skew_stats = compute_skew_stats(appearances_df, ["player_id"])
    spells = (
        careers.player_team_spells(appearances_df, skew_stats)
        .orderBy("spell")
        .collect()
    )
    assert [(row["team_id"], row["minutes"]) for row in spells] == [
        (1, 180),
        (2, 90),
        (1, 90),
    ]
    assert [row["valid_to"] for row in spells] == [
        row["valid_from"] for row in spells[1:]
    ] + [None]


def compute_ratings_on_days(spark, appearances, lookups):
    """Return the as-of rating for each (player_id, day of March 2024) lookup.

    Appearances are (match_id, kickoff, match_date, minutes, contribution) tuples for player 1.
    """
    scored_df = make_df(
        spark,
        "match_id bigint, kickoff timestamp_ntz, match_date date, minutes bigint, given double",
        appearances,
    ).selectExpr(
        "*",
        "1L AS player_id",
        "minutes > 0 AS played",
        "given IS NOT NULL AS has_events",
        "coalesce(given, 0) AS contribution",
        *(f"0L AS {name}" for name in ("fouls", "goals", "own_goals")),
    )
    lookup_rows = [(player_id, date(2024, 3, day)) for player_id, day in lookups]
    ratings_df = ratings_as_of(
        make_df(spark, "player_id bigint, day date", lookup_rows), scored_df
    )
    return ratings_df.orderBy("player_id", "day").drop("player_id", "day").collect()


def test_match_affects_rating_from_day_after_kickoff(spark):
    appearances = [
        (11, None, None, 2, 1.5),
        (12, datetime(2024, 3, 8, 23, 59), date(2024, 3, 8), -2, -3.0),
        (13, datetime(2024, 3, 9), date(2024, 3, 9), 2, 4.0),
    ]
    actual = compute_ratings_on_days(
        spark, appearances, [(1, 8), (1, 9), (1, 10), (2, 10)]
    )
    assert actual == [(11, 1, 1), (12, 2, 1), (13, 3, 2), (None, 0.5, 0)]


def test_match_with_null_kickoff_is_included_by_date_and_sorted_first(spark):
    appearances = [
        (1, datetime(2024, 3, 1, 15), date(2024, 3, 1), 2, None),
        (2, datetime(2024, 3, 2, 15), date(2024, 3, 2), 2, 1.5),
        (3, None, date(2024, 3, 7), 2, 7.5),
        (4, None, date(2024, 3, 5), 2, 3.5),
    ]
    actual = compute_ratings_on_days(
        spark, appearances, [(1, 2), (1, 5), (1, 6), (1, 8)]
    )
    assert actual == [(None, 0.5, 0), (2, 1, 1), (2, 1.25, 3), (2, 1.6875, 4)]


def test_feed_lateness_ignores_dst_and_keeps_fractional_seconds(strained):
    seconds = [0, 7200, 7140, 3599.5, 7200]
    lines = [
        (n, 1, FEED_START + timedelta(seconds=s), None) for n, s in enumerate(seconds)
    ]
    actual = (
        audits.feed_lateness(make_df(strained, "feed_lines", lines))
        .drop("feed_id")
        .first()
    )
    assert tuple(actual) == pytest.approx((5, 2, 1, 1, 0, 3600.5))


def test_team_sheet_audit_counts_each_inconsistency(spark):
    home, away = list(range(11)), list(range(20, 31))
    valid = make_match_record(
        1, make_team(1, home, [11], [(11, 0, 60)]), make_team(2, away)
    )
    invalid_subs = [(0, 1, 60), (11, 21, 60), (11, 1, None)]
    invalid = make_match_record(
        2, make_team(1, home, [11, 20], invalid_subs), make_team(2, away[:10] + [None])
    )
    records = [
        valid,
        valid | {"record_no": 8},
        invalid,
        valid | {"match_id": 2, "record_no": 9},
    ]
    audit_df = audits.audit_team_sheets(
        make_df(spark, "match_records", records)
    ).orderBy("match_id")
    assert audit_df.collect() == [
        (1, 2, 1, 2, 0, 0, 0, True),
        (2, 2, 2, 2, 1, 1, 3, False),
    ]
