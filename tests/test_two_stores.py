"""Test that answers match whether chemistry is in the league store or a separate store."""

import json

import pytest

from pitchlab.cli import main
from pitchlab.jobs import answers, league
from pitchlab.sources.store import Store
from pitchlab.sources.tables import Tables
from pitchlab.streaming.chemistry import stream_chemistry
from pitchlab.streaming.reports import ANSWERS
from pitchlab.streaming.sink import Sink
from tests import builders
from tests.builders import (
    DUEL,
    SHOT,
    make_event,
    feed,
    make_df,
    make_player,
    make_match_record,
    make_team,
)

ROLES = ["GK", "DF", "DF", "DF", "MD", "MD", "FW", "FW", "FW", "FW", "FW"]
OLD, YOUNG = range(1, 12), range(12, 23)


def make_match_feed(spark, match_ids, low_chemistry_ids):
    """Build a feed that lowers one team's chemistry by boosting alternate halves each match."""
    items = []
    for match_id in match_ids:
        items.append(
            make_match_record(match_id, make_team(1, OLD), make_team(2, YOUNG))
        )
        items += [make_event(match_id, n) for n in [*OLD, *YOUNG]]
        for event_args in (DUEL, [701]), (SHOT, [1801, 101]):
            items += [
                make_event(match_id, n, *event_args)
                for n in low_chemistry_ids[match_id % 2 :: 2]
            ]
    return make_df(spark, "feed_lines", feed(items, 100 * match_ids[0]))


def get_win_probability(answers_df):
    return json.loads(answers_df.first()["answer"])["team1"]["winning chance"]


def write_notes(spark, location, **notes):
    with Store(spark, str(location)).update() as transaction:
        transaction.notes.update(notes)
    return transaction.location


def test_answers_use_ratings_version_processed_by_chemistry_stream(spark, tmp_path):
    players = [
        make_player(n, ROLES[n % 11], birth_date=f"{1980 + n}-01-01")
        for n in [*OLD, *YOUNG]
    ]
    request_rows = builders.requests([builders.make_win_request(OLD, YOUNG)])
    data_dir = builders.write_tables(
        tmp_path / "data", players=players, teams=[], requests=request_rows
    )
    ratings_store = Store(spark, f"{tmp_path}/ratings")
    chemistry_sink = Sink(
        Store(spark, f"{tmp_path}/pairs"), f"{tmp_path}/summed", batch_seconds=None
    )
    cli_args = (
        f"--data={data_dir}",
        f"--store={ratings_store.location}",
        f"--chemistry={chemistry_sink.store.location}",
    )

    def merge_and_predict(match_ids, low_chemistry_ids):
        """Merge matches into both store layouts and return the single-store win probability."""
        lines_df = make_match_feed(spark, match_ids, low_chemistry_ids)
        output_dir = f"{tmp_path}/after {match_ids[-1]}"
        with ratings_store.update() as transaction:
            league.merge_lines(transaction, lines_df, chemistry_apart=True)
        single_store = league.merge_feed(lines_df, f"{tmp_path}/single")
        tables = Tables(spark, data_dir)
        dimension_dfs = tables.players_in_full, tables.teams
        answers.answer_requests(
            tables.requests, *dimension_dfs, single_store.location, output_dir
        )
        return get_win_probability(answers.read_answers(spark, output_dir))

    first_probability = merge_and_predict(range(1, 6), low_chemistry_ids=OLD)
    stream_chemistry(ratings_store.location, chemistry_sink).awaitTermination()
    second_probability = merge_and_predict(range(6, 14), low_chemistry_ids=YOUNG)
    assert first_probability != second_probability
    main(["answer", *cli_args, f"--output={tmp_path}/lagging"])
    assert (
        get_win_probability(answers.read_answers(spark, f"{tmp_path}/lagging"))
        == first_probability
    )

    stream_chemistry(ratings_store.location, chemistry_sink).awaitTermination()
    main(
        [
            "respond",
            "--once",
            *cli_args,
            f"--output={tmp_path}/live",
            f"--checkpoint={tmp_path}/c",
        ]
    )
    streamed_df = Store(spark, f"{tmp_path}/live").read(ANSWERS)
    assert (
        get_win_probability(streamed_df.filter("league_version = 2"))
        == second_probability
    )

    other_league_store = Store(
        spark, write_notes(spark, tmp_path / "foreign", league="file:/another")
    )
    with pytest.raises(ValueError, match="another league"):
        stream_chemistry(
            ratings_store.location, Sink(other_league_store, f"{tmp_path}/unused")
        )
    with pytest.raises(ValueError, match="keeps no chemistry"):
        answers.AnswerStores(spark, ratings_store.location)


def test_rejects_chemistry_store_from_another_league(spark, tmp_path):
    other_league_dir = write_notes(
        spark, tmp_path / "pairs", league="file:/another", league_version=1
    )
    with pytest.raises(ValueError, match="does not hold the chemistry"):
        answers.AnswerStores(
            spark, write_notes(spark, tmp_path / "ratings"), other_league_dir
        )
