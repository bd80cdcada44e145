"""Example-based tests for computing ratings and chemistry from events and team sheets."""

from dataclasses import replace

import pytest

from pitchlab import CLASSIC, CORRECTED, Codes
from pitchlab.functions.events import COUNTERS
from pitchlab.history import History
from pitchlab.operators.chemistry import (
    PAIR_KEY,
    PLAYERS_PER_TILE,
    chemistry_deltas,
    pair_chemistry,
)
from pitchlab.operators.matches import match_store, time_on_pitch
from pitchlab.operators.metrics import METRICS
from pitchlab.operators.reports import PROFILE_FIGURES, player_profile
from pitchlab.operators.requests import read_requests
from tests.builders import (
    DUEL,
    FOUL,
    FREE_KICK,
    PASS,
    SHOT,
    make_event,
    make_df,
    make_player,
    make_match_record,
    requests,
    make_team,
    write_tables,
)
from tests.compare import index_by_key, close, collect_rows


def make_match_with_varied_events(match_id):
    """Return events for player 1, including passes, duels, free kicks, shots and fouls."""
    tags_by_kind = {
        PASS: [[1801], [1801, 302], [302], [102]],
        DUEL: [[701], [701, None], [701, 702], [703]],
        SHOT: [[1801, 101], [1801, 1801], [], None],
        FOUL: [[], [], []],
        9: [[101]],
        None: [[102]],
    }
    return [
        *(
            make_event(match_id, 1, kind, tags)
            for kind, tag_lists in tags_by_kind.items()
            for tags in tag_lists
        ),
        make_event(match_id, 1, FREE_KICK, [101, 1801], sub_type=35),
        make_event(match_id, 1, FREE_KICK, [1801], sub_type=31),
    ]


@pytest.fixture(scope="module")
def career(spark, tmp_path_factory):
    """Write the input tables for a four-match career.

    Player 1 is listed without an event, plays 90 minutes, then 60, then stays on the bench.
    """
    records = [
        make_match_record(1, make_team(1, [1])),
        make_match_record(2, make_team(1, [1])),
        make_match_record(3, make_team(1, [1], [2], [(2, 1, 60)])),
        make_match_record(4, make_team(1, [2], [1])),
    ]
    return write_tables(
        tmp_path_factory.mktemp("career"),
        match_events=make_match_with_varied_events(2)
        + make_match_with_varied_events(3),
        match_records=records[::-1],
        players=[make_player(1)],
        requests=requests([{"req_type": 2, "name": "Player 1"}]),
    )


def test_counters_and_metrics_for_single_match(spark, career):
    history = History(spark, career)
    counters = history.counters.filter("match_id = 2").select(*COUNTERS).first()
    assert list(counters) == [4, 1, 2, 2, 4, 1, 2, 2, 2, 1, 4, 1, 2, 3, 1, 2]
    metrics = history.metrics.filter("match_id = 2").select(*METRICS).first()
    assert list(metrics) == [0.5, 0.625, 1.5, 0.375, 0.75, 3, 1, 2]


def test_supports_custom_provider_codes(spark, career):
    history = History(spark, career, replace(CLASSIC, codes=Codes(won_tag=703)))
    assert history.counters.first()["won_duels"] == 1


@pytest.mark.parametrize(
    ("rules", "performances", "ratings"),
    [
        (CLASSIC, [0.7048125, 20.1375, 0], [0.60240625, 10.369953125, 5.1849765625]),
        (CORRECTED, [0.7363125, 0.4675], [0.61815625, 0.542828125]),
    ],
)
def test_ratings_start_at_first_match_with_events(
    spark, career, rules, performances, ratings
):
    rows = History(spark, career, rules).profiles.orderBy("seq").collect()
    assert [row["match_id"] for row in rows] == [2, 3, 4][: len(ratings)]
    assert [row["performance"] for row in rows] == pytest.approx(performances)
    assert [row["rating"] for row in rows] == pytest.approx(ratings)


@pytest.mark.parametrize(
    ("rules", "figures"),
    [(CLASSIC, [1, 0.75, 2, 50, 300]), (CORRECTED, [3, 2, 1, 50, 37.5])],
)
def test_profile_reports_latest_match_stats(spark, career, rules, figures):
    history = History(spark, career, rules)
    requests_df = read_requests(history.tables.requests)
    players_df = history.tables.players
    profile_df = player_profile(
        requests_df, players_df, history.profiles.filter("seq = 1"), rules
    )
    assert list(profile_df.select(*PROFILE_FIGURES).first()) == figures


@pytest.mark.parametrize(
    ("rules", "minutes"),
    [(CLASSIC, [90, 60, 93, 30, 0, 10, -3]), (CORRECTED, [90, 60, 93, 30, 0, 50, 0])],
)
def test_minutes_on_the_pitch(spark, rules, minutes):
    substitutions = [(6, None, 30), (4, 2, 60), (0, 6, 80), (7, 3, 93), (5, 1, None)]
    home = make_team(1, [1, 2, 3], [4, 5, 6, 7, 1], substitutions)
    away = make_team(2, [5], [], [(9, 5, 10)])
    matches_df = match_store(
        make_df(spark, "match_records", [make_match_record(1, None, home, away)])
    )
    rows = time_on_pitch(matches_df, rules).orderBy("player_id").collect()
    assert [row["minutes"] for row in rows] == minutes
    assert {row["team_id"] for row in rows} == {1}


def test_converged_rating_is_stable_and_inactive_rating_keeps_decaying(spark, tmp_path):
    match_ids = range(1, 701)
    data = write_tables(
        tmp_path,
        match_events=[make_event(match_id, 1) for match_id in match_ids]
        + [make_event(1, 2)],
        match_records=[
            make_match_record(match_id, make_team(1, [1], [2]))
            for match_id in match_ids
        ],
    )
    latest = index_by_key(
        collect_rows(History(spark, data).profiles.filter("seq = 700")), "player_id"
    )
    assert (latest[1]["rating"], latest[1]["change"]) == (pytest.approx(0.2625), 0)
    assert (latest[2]["rating"], latest[2]["change"]) == (2.0**-701, -(2.0**-701))


def make_ratings_df(spark, num_players):
    schema = "match_id bigint, player_id bigint, team_id bigint, sheet_size int, change double"
    rows = [(1, n, n % 2, num_players, n % 7 - 3.0) for n in range(num_players)]
    return make_df(spark, schema, rows).selectExpr("*", "1L AS competition_id")


@pytest.mark.parametrize("players", [1, 36, 4 * PLAYERS_PER_TILE + 1])
def test_each_pair_appears_once_for_any_player_count(spark, players):
    pairs = collect_rows(
        chemistry_deltas(make_ratings_df(spark, players)).select(*PAIR_KEY)
    )
    assert index_by_key(pairs, *PAIR_KEY).keys() == {
        (a, b) for b in range(players) for a in range(b + 1)
    }


def test_filtered_chemistry_keeps_all_pairs_within_a_group(spark):
    profiles_df = make_ratings_df(spark, 36)
    groups_df = make_df(
        spark, "player_id bigint, circle int", [(n, n % 5 or None) for n in range(30)]
    )
    all_pairs = index_by_key(collect_rows(pair_chemistry(profiles_df)), *PAIR_KEY)
    filtered_pairs = index_by_key(
        collect_rows(pair_chemistry(profiles_df, among=groups_df)), *PAIR_KEY
    )
    assert {
        (a, b) for a, b in all_pairs if b < 30 and a % 5 == b % 5
    } <= filtered_pairs.keys()
    assert len(filtered_pairs) < len(all_pairs) / 3
    assert all(close(row, all_pairs[pair]) for pair, row in filtered_pairs.items())
