"""Tests for store restatement, possession chains, extra register columns and request directories."""

import pytest

from pitchlab.cli import main
from pitchlab.jobs import league
from pitchlab.jobs.answers import read_answers
from pitchlab.jobs.restatement import restate
from pitchlab.operators.play import possession_chains
from pitchlab.operators.registers import merge_players, read_players
from pitchlab.sources.league import (
    APPEARANCES,
    CHEMISTRY,
    MATCHES,
    PAIR_CHANGES,
    PROFILES,
    TABLES,
)
from pitchlab.sources.store import Store
from pitchlab.sources.tables import with_tag_ids
from tests.builders import (
    DUEL,
    PASS,
    SHOT,
    make_event,
    feed,
    make_df,
    make_player,
    make_match_record,
    make_team,
    write_tables,
)
from tests.compare import assert_rows_equal

TOUCH = 7


def test_restated_store_matches_backfill_of_corrected_data(spark, tmp_path):
    original = make_match_record(1, make_team(1, [1, 2]), make_team(2, [3, 6]))
    duplicate = original | {
        "match_id": 2,
        "record_no": 2,
        "teams_data": [make_team(2, [3]), make_team(1, [1, 5])],
    }
    superseded = make_match_record(3, make_team(1, [1, 2]), make_team(3, [4]))
    amended = make_match_record(3, make_team(1, [1]), make_team(3, [4, 7]), record_no=4)
    actions = [
        (1, 1),
        (1, 2),
        (2, 3),
        (2, 5),
        (2, 6, TOUCH),
        (3, 1, PASS, []),
        (3, 1),
        (3, 7),
    ]
    events = [make_event(*action, event_no=n) for n, action in enumerate(actions)]
    live_event = make_event(2, 1, DUEL, [701], event_no=20)
    data_dir = write_tables(
        tmp_path / "data",
        match_records=[original, duplicate, superseded, amended],
        match_events=[*events, events[6]],
        feed_lines=feed([live_event, events[6]]),
    )
    remapped_events = [
        row | {"match_id": 1} if row["match_id"] == 2 else row
        for row in [*events, live_event]
    ]
    clean_dir = write_tables(
        tmp_path / "clean",
        match_records=[original, amended],
        match_events=remapped_events,
    )
    location = f"{tmp_path}/store"
    for command in "backfill", "merge", "restate":
        main([command, f"--data={data_dir}", f"--store={location}"])

    restated_once = Store(spark, location)
    expected = league.backfill(spark, clean_dir, f"{tmp_path}/wanted")
    for table in MATCHES, APPEARANCES, PROFILES, CHEMISTRY:
        assert_rows_equal(restated_once.read(table), expected.read(table))
    restated_twice = restate(spark, data_dir, location)
    for table in set(TABLES) - {PAIR_CHANGES}:
        assert restated_twice.current.changes_since(
            restated_once.current, table
        ).isEmpty()


def test_possession_ends_on_goal_shot_turnover_or_period_end(spark):
    actions = [
        (1, 1, PASS, [], 1.0),
        (2, 9, DUEL, [], 2.0),
        (1, 0, TOUCH, None, 3.0),
        (1, 2, SHOT, [], 3.0),
        (1, 2, PASS, [], 4.0),
        (2, 9, PASS, [], float("nan")),
        (2, 9, SHOT, [101], 5.0),
        (2, 9, TOUCH, [101, 102], 6.0),
        (2, None, PASS, [], 7.0),
        (1, 1, PASS, [], float("inf")),
    ]
    events = [
        make_event(
            1,
            *action,
            team_id=team_id,
            event_sec=event_sec,
            event_no=n,
            match_period="1H",
        )
        for n, (team_id, *action, event_sec) in enumerate(actions)
    ]
    actual = possession_chains(
        with_tag_ids(make_df(spark, "match_events", events + events[:4]))
    )
    assert sorted(actual.drop("match_id", "match_period").collect()) == [
        (1, 1, 1, 3, 3, 1, 2, "shot"),
        (2, 1, 4, 4, 1, 1, 1, "lost"),
        (3, 2, 5, 5, 1, 0, 1, "goal"),
        (4, 2, 6, 6, 1, 0, 1, "own_goal"),
        (5, 2, 7, 7, 1, 1, 0, "period_end"),
    ]


@pytest.mark.parametrize("merges", [1, 2])
def test_merge_preserves_extra_column_order_and_nulls(spark, merges):
    lines = "note,Id,name,shirt,birthDate,note", "captain,1,Player 1,,2000-01-01,"
    rows = [(1, line_no, "players", line) for line_no, line in enumerate(lines, 1)]
    players = make_df(spark, "players", [make_player(1), make_player(2)])
    for _ in range(merges):
        players = merge_players(
            players, read_players(make_df(spark, "register_lines", rows))
        )
    actual = dict(players.select("player_id", "other_fields").collect())
    assert actual == {1: [("note", "captain"), ("shirt", None), ("note", None)], 2: []}


def test_answers_every_file_in_directory_regardless_of_name_or_content(spark, tmp_path):
    request_body = b'{\n\t"req_type": 2,\n\t"name": "Player 1"\n}'
    valid_files = dict.fromkeys(
        ["a.json", "_b", ".c", "12:30 [é] 100%25*.json", "plain.gz"], request_body
    )
    # Synthetic malformed files: empty, truncated and invalid UTF-8.
    malformed_files = {
        "empty.json": b"",
        "cut.json": request_body[:9],
        "binary": b"\xff\xfe\x00",
    }
    inbox = tmp_path / "in box"
    (inbox / "archive").mkdir(parents=True)
    for name, content in (valid_files | malformed_files).items():
        (inbox / name).write_bytes(content)
    data_dir = write_tables(tmp_path / "data", players=[make_player(1)])
    path_args = [f"--data={data_dir}", f"--store={tmp_path}/store"]
    main(["backfill", *path_args])
    main(["answer", *path_args, f"--request-files={inbox}", f"--output={tmp_path}/out"])
    responses = (
        read_answers(spark, f"{tmp_path}/out", with_file=True).drop("answer").collect()
    )
    assert sorted(responses) == sorted(
        [(f"file:{inbox}/{name}", "profile", "ok") for name in valid_files]
        + [
            (f"file:{inbox}/{name}", "malformed", "unsupported")
            for name in malformed_files
        ]
    )
