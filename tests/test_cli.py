"""End-to-end CLI tests, from input files to JSON responses."""

import json

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from pitchlab.cli import main
from pitchlab.jobs.feeds import read_exported_feeds
from pitchlab.jobs.monthly import load_chemistry
from pitchlab.jobs.registers import update_players
from pitchlab.sources.league import PROFILES
from pitchlab.sources.store import Store
from pitchlab.sources.tables import Tables
from pitchlab.streaming.monitors import FEED_HEALTH
from pitchlab.streaming.reports import ANSWERS
from tests.builders import (
    DUEL,
    make_event,
    feed,
    make_df,
    listed,
    make_player,
    make_match_record,
    make_team,
    make_win_request,
    write_tables,
)
from tests.compare import assert_rows_equal, run_reference_sql

ROLES = ["GK", "DF", "DF", "DF", "MD", "MD", "FW", "FW", "FW", "FW", "FW"]


def run(command, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*command.split(), *flags])


def read_text_lines(directory):
    contents = (
        pa.input_stream(part_file).read().decode()
        for part_file in directory.glob("part-*")
    )
    return [line for text in contents for line in text.splitlines()]


def read_json_lines(directory):
    return [json.loads(line) for line in read_text_lines(directory)]


def test_answers_request_files_from_backfilled_store(spark, tmp_path):
    home, away = list(range(11)), list(range(11, 22))
    teams = make_team(1, [listed(0, goals="2"), *home[1:]]), make_team(
        2, away, [listed(50, red_cards="80")]
    )
    data_dir = write_tables(
        tmp_path / "data",
        match_events=[make_event(1, player_id) for player_id in home + away],
        match_records=[make_match_record(1, *teams, winner="1")],
    )
    player_lines = [
        f"Player {n},{ROLES[n % 11]},1995-05-05,{n},{n + 1}" for n in home + away
    ]
    (tmp_path / "players.csv").write_text(
        "\n".join(["name,role,birthDate,Id,shirt no.", *player_lines])
    )
    (tmp_path / "teams.csv").write_text('name,Id\n"Docks & Mills, ""A""",1\n')
    bodies = {
        "win": json.dumps(make_win_request(home, away), indent="\t"),
        "profile": '{\n\t"req_type": 2,\n\t"name": "Player 0",\n}',
        "match": '{"date": "2023-08-02", "label": "Match 1"}',
        "unanswered": '{"date": "2023-08-03", "label": "Match 1"}',
    }
    for name, body in bodies.items():
        (tmp_path / f"{name}.json").write_text(body)

    run("backfill", data=data_dir, store=tmp_path / "store")
    run(
        "answer",
        store=tmp_path / "store",
        output=tmp_path / "out",
        request_files=tmp_path / "*.json",
        players_csv=tmp_path / "players.csv",
        teams_csv=tmp_path / "teams.csv",
    )

    (win,), (profile,), (match,), (unanswered,) = (
        read_json_lines(tmp_path / "out" / n) for n in bodies
    )
    assert win["answer"]["team1"] == {"name": "A", "winning chance": 50}
    expected = {"shirt no.": "1", "foot": None, "percent_pass_accuracy": 100}
    assert expected.items() <= profile["answer"].items()
    team_name = 'Docks & Mills, "A"'
    assert match["answer"] == {
        "date": "2023-08-02",
        "duration": None,
        "winner": team_name,
        "venue": None,
        "gameweek": 1,
        "goals": [{"name": "Player 0", "team": team_name, "number_of_goals": 2}],
        "own_goals": [],
        "yellow_cards": [],
        "red_cards": [None],
    }
    assert unanswered["status"] == "not_found"
    file_names = [
        response["file"].rpartition("/")[2]
        for response in (win, profile, match, unanswered)
    ]
    assert file_names == [f"{name}.json" for name in bodies]


def test_extra_register_columns_survive_updates_and_appear_in_profile(spark, tmp_path):
    def make_register_lines(*lines):
        rows = [(1, line_no, "players", line) for line_no, line in enumerate(lines, 1)]
        return make_df(spark, "register_lines", rows)

    players = make_df(spark, "players", [make_player(1)])
    for output, extra_values in {"first": "7,Tiny", "second": "9,"}.items():
        lines = make_register_lines(
            "Id,name,birthDate,shirt,nickname", f"1,Player 1,2000-01-01,{extra_values}"
        )
        players = update_players(players, lines, f"{tmp_path}/{output}")
    make_df(spark, "teams", []).write.parquet(f"{tmp_path}/second/teams.parquet")
    (tmp_path / "ask.json").write_text('{"req_type": 2, "name": "Player 1"}')
    paths = {"store": tmp_path / "store", "output": tmp_path / "out"}
    run("backfill", data=write_tables(tmp_path / "data"), store=paths["store"])
    run(
        "answer", data=tmp_path / "second", request_files=tmp_path / "ask.json", **paths
    )
    (profile,) = read_json_lines(tmp_path / "out" / "profile")
    other_fields = {
        field["name"]: field["value"] for field in profile["answer"]["other_fields"]
    }
    assert other_fields == {"shirt": "9", "nickname": "Tiny"}


def test_each_request_is_answered_once_from_current_store_version(spark, tmp_path):
    lines = feed(
        [
            make_match_record(1, make_team(1, [1])),
            make_event(1, 1),
            make_event(1, 1, tags=[]),
        ]
    )
    inbox = tmp_path / "inbox"
    store_dir = tmp_path / "league"
    inbox.mkdir()
    for line_count in 2, 3:
        data_dir = write_tables(
            tmp_path / str(line_count),
            feed_lines=lines[:line_count],
            players=[make_player(1)],
        )
        run("merge", data=data_dir, store=store_dir)
        (inbox / f"{line_count}.json").write_text('{"req_type": 2, "name": "Player 1"}')
        paths = {name: tmp_path / name for name in ("output", "checkpoint")}
        run(
            "respond --once",
            data=data_dir,
            store=store_dir,
            request_files=inbox,
            **paths,
        )
    rows = (
        Store(spark, str(tmp_path / "output"))
        .read(ANSWERS)
        .orderBy("league_version")
        .collect()
    )
    assert [json.loads(row["answer"])["percent_pass_accuracy"] for row in rows] == [
        100,
        50,
    ]


def test_store_persists_rules_from_file_and_reports_status(spark, tmp_path, capsys):
    (tmp_path / "rules.json").write_text(
        '{"codes": {"won_tag": 703}, "distinct_pairs": true}'
    )
    lines = feed([make_event(1, 1, DUEL, [703]), "", "[]", "[]"])
    data_dir = write_tables(
        tmp_path / "in",
        match_records=[make_match_record(1, make_team(1, [1]))],
        feed_lines=lines,
    )
    store_dir = f"{tmp_path}/store"
    run("backfill", data=data_dir, store=store_dir, rules=tmp_path / "rules.json")
    run("merge", data=data_dir, store=store_dir)
    assert Store(spark, store_dir).read(PROFILES).select(
        "duel_effectiveness"
    ).collect() == [(1,)]

    run("status", store=store_dir)
    status = json.loads(capsys.readouterr().out)
    assert (status["version"], status["last_line_id"], status["matches"]) == (2, 4, 1)
    assert status["rejected_lines"] == {"empty": 1, "not_object": 2}
    assert status["rules"]["distinct_pairs"] and not status["rules"]["clamp_chances"]


def test_rejects_unknown_rule_key(tmp_path, capsys):
    (tmp_path / "rules.json").write_text('{"distinct_pair": true}')
    with pytest.raises(SystemExit):
        run("backfill", data=tmp_path, store=tmp_path, rules=tmp_path / "rules.json")
    assert "distinct_pair" in capsys.readouterr().err


def test_answer_requires_existing_store(spark, data_root, tmp_path):
    with pytest.raises(FileNotFoundError):
        run(
            "answer",
            data=f"{data_root}/sf0.001",
            store=tmp_path / "none",
            output=tmp_path / "out",
        )


def test_update_registers_is_idempotent(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    first_output = tmp_path / "first"
    second_output = tmp_path / "second"
    run("update-registers", data=data_dir, output=first_output)
    Tables(spark, data_dir).register_lines.write.parquet(
        f"{first_output}/register_lines.parquet"
    )
    run("update-registers", data=first_output, output=second_output)
    for name in "players", "teams":
        actions = (
            spark.read.parquet(f"{second_output}/{name}.parquet")
            .select("action")
            .distinct()
        )
        assert actions.collect() == [("unchanged",)]
    assert not spark.read.parquet(f"{first_output}/invalid_players.parquet").isEmpty()


def test_split_feed_preserves_all_lines_and_refuses_to_overwrite(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.001"
    output = tmp_path / "routed"
    run("split-feed", data=data_dir, output=output)
    assert all(
        (output / f"kind={kind}").is_dir() for kind in ("match", "event", "reject")
    )
    lines = Tables(spark, data_dir).feed_lines
    assert lines.exceptAll(
        spark.read.parquet(str(output)).select(*lines.columns)
    ).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        run("split-feed", data=data_dir, output=output)


def test_query_writes_parquet(spark, data_root, tmp_path):
    run("query match_store", data=f"{data_root}/sf0.001", output=tmp_path / "matches")
    assert not spark.read.parquet(str(tmp_path / "matches")).isEmpty()


def test_watch_updates_streaming_view(spark, tmp_path):
    make_df(
        spark, "feed_lines", feed([make_event(1, 0), "", make_event(1, 2)])
    ).write.save(f"{tmp_path}/feed")
    paths = {name: tmp_path / name for name in ("feed", "store", "checkpoint")}
    run("watch health --once", **paths)
    health = Store(spark, str(paths["store"])).read(FEED_HEALTH)
    assert health.select("line_count", "rejects", "unidentified").collect() == [
        (3, 1, 1)
    ]


def test_backlog_is_processed_in_micro_batches(spark, tmp_path):
    for line in feed([make_event(1, 1), make_event(1, 2), make_event(1, 3)]):
        line_df = make_df(spark, "feed_lines", [line]).coalesce(1)
        line_df.write.mode("append").save(f"{tmp_path}/feed")
    paths = {name: tmp_path / name for name in ("feed", "store", "checkpoint")}
    run("watch health --once", batch_bytes=1, **paths)
    store = Store(spark, str(paths["store"]))
    assert store.current.number == 3
    assert store.read(FEED_HEALTH).select("line_count").collect() == [(3,)]


def test_empty_history_produces_empty_export(spark, tmp_path):
    run("export-feeds", data=write_tables(tmp_path / "data"), output=tmp_path / "feeds")
    assert read_exported_feeds(spark, f"{tmp_path}/feeds").isEmpty()


def test_exported_history_can_be_merged_and_snapshotted(spark, tmp_path):
    events = [
        make_event(1, 1, event_no=1),
        make_event(40, 1, event_no=2),
        make_event(1, 2, event_no=3),
    ]
    records = [
        make_match_record(match_id, make_team(1, [1, 2])) for match_id in (1, 40)
    ]
    data_dir = write_tables(
        tmp_path / "data", match_events=events, match_records=records
    )
    run("export-feeds", data=data_dir, output=tmp_path / "feeds")
    export_dir = tmp_path / "feeds" / "feed_id=1"
    origins = sorted(document["origin"] for document in read_json_lines(export_dir))
    assert [kind for _, kind, *_ in origins] == ["match", "event"] * 3

    received_dir = write_tables(
        tmp_path / "received", feed_lines=feed(read_text_lines(export_dir))
    )
    run("merge", data=received_dir, store=tmp_path / "store")
    paths = {"store": tmp_path / "live", "checkpoint": tmp_path / "checkpoint"}
    run("ingest --once", feed=export_dir, format="text", **paths)
    assert_rows_equal(
        *(
            Store(spark, f"{tmp_path}/{name}").read(PROFILES)
            for name in ("live", "store")
        )
    )

    run("snapshot", store=tmp_path / "store", output=tmp_path / "monthly")
    months = sorted(path.name for path in tmp_path.glob("monthly/profiles/*/batch=*"))
    assert months == ["batch=2023-08", "batch=2023-09"]
    saved_chemistry = load_chemistry(spark, f"{tmp_path}/monthly/chemistry")
    assert_rows_equal(saved_chemistry, run_reference_sql(data_dir, "chemistry_store"))
