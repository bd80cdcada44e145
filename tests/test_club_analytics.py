"""Tests of Elo ratings, action values and starting units against Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations, groupby, pairwise
from operator import itemgetter
from statistics import fmean

import numpy as np
import pytest

from pitchlab.cli import main
from pitchlab.history import History
from pitchlab.operators.action_values import (
    TOLERANCE,
    count_transitions,
    compute_state_values,
)
from pitchlab.operators.elo import elo_history
from pitchlab.operators.units import starting_units
from pitchlab.queries.catalog import QUERIES
from pitchlab.sources.tables import Tables
from tests.builders import (
    PASS,
    SHOT,
    make_event,
    make_match_record,
    make_team,
    write_tables,
)
from tests.compare import assert_rows_equal, index_by_key, run_duckdb, run_reference_sql

BALL_ACTIONS_SQL = """
    SELECT DISTINCT * REPLACE (coalesce([tag.id FOR tag IN tags], []) AS tags) FROM match_events
    WHERE event_type IN (3, 7, 8, 10) AND isfinite(event_sec)
        AND match_id IS NOT NULL AND team_id IS NOT NULL AND match_period IS NOT NULL
    ORDER BY match_id, match_period, event_sec, event_no"""


def compute_reference_elo(data_dir):
    ratings = defaultdict(lambda: 1500.0)
    match_counts = Counter()
    decided_matches = run_reference_sql(data_dir, "decided_matches")
    for match in sorted(
        decided_matches, key=lambda m: (m["kickoff"] or datetime.min, m["match_id"])
    ):
        teams_by_side = {team["side"]: team for team in match["teams_data"]}
        if teams_by_side.keys() != {"home", "away"}:
            continue
        home = teams_by_side["home"]
        away = teams_by_side["away"]
        home_rating_diff = ratings[home["team_id"]] + 50 - ratings[away["team_id"]]
        for team, opponent, rating_diff in (home, away, home_rating_diff), (
            away,
            home,
            -home_rating_diff,
        ):
            team_id = team["team_id"]
            expected_score = 1 / (1 + 10 ** (-rating_diff / 400))
            result = (
                0.5
                if team["score"] == opponent["score"]
                else float(team["score"] > opponent["score"])
            )
            rating_before, match_counts[team_id] = (
                ratings[team_id],
                match_counts[team_id] + 1,
            )
            ratings[team_id] += 20 * (result - expected_score)
            yield {
                "team_id": team_id,
                "match_id": match["match_id"],
                "seq": match_counts[team_id],
                "opponent_id": opponent["team_id"],
                "rating_before": rating_before,
                "expected": expected_score,
                "result": result,
                "rating": ratings[team_id],
            }


def compute_reference_units(data_dir):
    starters = defaultdict(set)
    lineups = defaultdict(list)
    for row in run_reference_sql(data_dir, "time_on_pitch"):
        starters[row["match_id"], row["team_id"]] |= (
            {row["player_id"]} if row["starter"] else set()
        )
    for match in run_reference_sql(data_dir, "decided_matches"):
        for team, opponent in match["teams_data"], match["teams_data"][::-1]:
            lineup = frozenset(starters[match["match_id"], team["team_id"]])
            lineups[team["team_id"]].append((lineup, team["score"] - opponent["score"]))
    for team_id, team_lineups in lineups.items():
        closed_itemsets = set()
        for lineup, _ in team_lineups:
            closed_itemsets |= {
                unit
                for unit in (lineup, *(lineup & c for c in closed_itemsets))
                if len(unit) >= 3
            }
        for unit in closed_itemsets:
            if (
                len(
                    margins := [
                        margin for lineup, margin in team_lineups if unit <= lineup
                    ]
                )
                >= 5
            ):
                yield {
                    "team_id": team_id,
                    "player_ids": sorted(unit),
                    "matches": len(margins),
                    "points": sum(
                        3 * (margin > 0) + (margin == 0) for margin in margins
                    ),
                    "goal_difference": sum(margins),
                }


def compute_reference_possessions(data_dir):
    for _, period_actions in groupby(
        run_duckdb(data_dir, BALL_ACTIONS_SQL), itemgetter("match_id", "match_period")
    ):
        for _, team_actions in groupby(period_actions, itemgetter("team_id")):
            possession = []
            for row in team_actions:
                state = row["event_type"], row["sub_type"], 1801 in row["tags"]
                possession.append(row | {"state": state})
                if row["event_type"] == SHOT or {101, 102} & set(row["tags"]):
                    yield possession
                    possession = []
            if possession:
                yield possession


@pytest.fixture(scope="module")
def cups(tmp_path_factory):
    """Write matches for five teams in three concurrent competitions, with lineups sampled from small squads."""
    rng = random.Random(1)

    def make_random_team(team_id, side):
        starters = rng.sample(range(10 * team_id, 10 * team_id + 6), rng.randint(4, 6))
        return make_team(team_id, starters, side=side, score=rng.randint(0, 2))

    records = [
        make_match_record(
            n,
            *map(
                make_random_team,
                rng.sample(range(5), 2),
                rng.sample(["home", "away"], 2),
            ),
        )
        | {"competition_id": n // 4 % 3}
        | ({"date_utc": "TBD"} if n % 17 == 0 else {})
        for n in range(1, 37)
    ]
    return write_tables(tmp_path_factory.mktemp("cups"), match_records=records)


@pytest.mark.parametrize("query", ["club_elo_history"])
def test_elo_ratings_match_sequential_reference(league, query):
    assert_rows_equal(league.result(query), list(compute_reference_elo(league.data)))


def test_elo_ratings_converge_to_reference_across_blocks(spark, cups):
    assert_rows_equal(
        elo_history(History(spark, cups).rosters, block_matches=9),
        list(compute_reference_elo(cups)),
    )


@pytest.mark.parametrize("query", ["starting_units"])
def test_starting_units_are_closed_frequent_itemsets_of_lineups(league, query):
    pairs = index_by_key(league.sql("pair_chemistry_corrected"), "player_a", "player_b")
    expected = list(compute_reference_units(league.data))
    for unit in expected:
        unit_pairs = (
            pairs.get(pair, {}) for pair in combinations(unit["player_ids"], 2)
        )
        unit["mean_chemistry"] = fmean(
            pair.get("chemistry", 0.5) for pair in unit_pairs
        )
    assert expected
    assert_rows_equal(league.result(query), expected)


def test_splitting_large_searches_preserves_all_units(spark, cups):
    expected = list(compute_reference_units(cups))
    assert len(expected) > 50
    assert_rows_equal(
        starting_units(History(spark, cups).rosters, task_lineups=3), expected
    )


@pytest.mark.parametrize("query", ["action_values"])
def test_action_values_match_markov_chain_reference(league, query):
    possessions = list(compute_reference_possessions(league.data))
    transition_counts = defaultdict(Counter)
    for possession in possessions:
        tags = possession[-1]["tags"]
        terminal_state = -1 if 102 in tags else int(101 in tags)
        for state, next_state in pairwise(
            [*(row["state"] for row in possession), terminal_state]
        ):
            transition_counts[state][next_state] += 1
    state_values = defaultdict(float, {-1: -1.0, 1: 1.0})
    for _ in range(2000):
        for state, counts in transition_counts.items():
            state_values[state] = (
                sum(n * state_values[target] for target, n in counts.items())
                / counts.total()
            )
    gains_by_player = defaultdict(list)
    for possession in possessions:
        gains = np.diff([0, *(state_values[row["state"]] for row in possession)])
        for row, gain in zip(possession, gains, strict=True):
            gains_by_player[row["player_id"]].append((row["match_id"], gain))
    expected = [
        {
            "player_id": player_id,
            "matches": len(dict(gains)),
            "actions": len(gains),
            "value_added": float(sum(gain for _, gain in gains)),
        }
        for player_id, gains in gains_by_player.items()
        if player_id is not None
    ]
    assert_rows_equal(league.result(query), expected)


def test_state_values_are_written_and_match_iterative_solver(spark, tmp_path):
    # Three passes lead to a goal, then one pass leads to a missed shot.
    actions = [(PASS, [1801])] * 3 + [(SHOT, [101, 1801]), (PASS, [1801]), (SHOT, [])]
    events = [
        make_event(
            1, 1, *action, team_id=1, event_sec=float(n), event_no=n, match_period="1H"
        )
        for n, action in enumerate(actions)
    ]
    data_dir = write_tables(tmp_path / "data", match_events=events)
    main(["value-actions", f"--data={data_dir}", f"--output={tmp_path}/out"])
    expected = [
        (PASS, None, True, 4, 0.5),
        (SHOT, None, False, 1, 0.0),
        (SHOT, None, True, 1, 1.0),
    ]
    assert sorted(spark.read.parquet(f"{tmp_path}/out/states").collect()) == expected
    iterative_df = compute_state_values(
        count_transitions(Tables(spark, data_dir).events), dense_states=0
    )
    actual = [row["value"] for row in iterative_df.orderBy("state").collect()]
    assert actual == pytest.approx([0.5, 0, 1], abs=TOLERANCE)


@pytest.mark.parametrize(
    "name", ["club_elo_history", "action_values", "starting_units"]
)
def test_empty_history_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).isEmpty()
