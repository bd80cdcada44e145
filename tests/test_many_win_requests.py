"""Tests for win requests that cover most players in a bucketed store."""

from pitchlab.jobs import answers, league
from pitchlab.operators.requests import read_requests
from pitchlab.plans import narrowing
from pitchlab.sources.tables import Tables
from tests.builders import make_player, requests, make_win_request, write_tables
from tests.compare import assert_rows_equal, collect_rows
from tests.costs import bucketing_session, make_repeated_matches, shuffled

ROLES = ["GK", *["DF"] * 4, *["MD"] * 4, *["FW"] * 2]


def test_stored_pairs_are_not_shuffled(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(narrowing, "MAX_FILTER_IDS", 2)
    players = [
        make_player(n, ROLES[n % 11], birth_date=f"{1990 + n % 9}-01-01")
        for n in range(220)
    ]
    win_requests = [
        make_win_request(range(n, n + 11), range(n + 11, n + 22))
        for n in range(0, 220, 22)
    ]
    tables = {
        "players": players,
        "requests": requests(win_requests),
        **make_repeated_matches(1, 110),
    }
    data_dir = write_tables(tmp_path / "data", **tables)

    def run_win_requests(session, store_name):
        inputs = Tables(session, data_dir)
        store = league.backfill(session, data_dir, f"{tmp_path}/{store_name}")
        handler = answers.RequestHandler(store.current, inputs.players, inputs.teams)
        with shuffled(session) as shuffle_metrics:
            responses = collect_rows(
                handler.answer_kind(read_requests(inputs.requests), "win")[0]
            )
        return responses, shuffle_metrics["rows"]

    session = bucketing_session(spark, 4000)
    # Make these small files behave like large ones, which are not coalesced into a single task.
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    responses, shuffled_rows = run_win_requests(session, "bucketed")
    assert len(responses) == len(win_requests) and shuffled_rows < 220 * 221 // 2
    assert_rows_equal(responses, run_win_requests(spark, "plain")[0])
