"""Check season projections, outcome probabilities and player impacts against exact solutions."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitchlab.cli import main
from pitchlab.operators import impact, outcomes, projection
from pitchlab.operators.matches import match_store
from pitchlab.queries.catalog import QUERIES
from tests.builders import make_df, make_match_record, make_team, write_tables
from tests.compare import assert_rows_equal, index_by_key, collect_rows

STANDINGS_SCHEMA = "competition_id bigint, season int, team_id bigint, points bigint"
FIXTURES_SCHEMA = """competition_id bigint, season int, match_id bigint, home_id bigint, away_id bigint,
    home_chance bigint"""


def get_matches_with_sides(matches):
    """Yield (match, home, away) for each match with two distinct teams, one home and one away."""
    for match in matches:
        teams = [
            team or defaultdict(lambda: None) for team in match["teams_data"] or []
        ]
        teams_by_side = {team["side"]: team for team in teams}
        team_ids = {team["team_id"] for team in teams} - {None}
        if len(teams) == len(team_ids) == 2 and teams_by_side.keys() == {
            "home",
            "away",
        }:
            yield match, teams_by_side["home"], teams_by_side["away"]


def assert_ridge_solution(actual, margins, shares):
    """Assert that the player impacts match a dense ridge regression solution.

    `margins` is keyed by match ID and `shares` by (match ID, player ID).
    """
    player_ids = sorted({player_id for _, player_id in shares})
    design = np.array(
        [
            [shares.get((match_id, id_), 0) for id_ in player_ids] + [1]
            for match_id in margins
        ]
    )
    normal_matrix = design.T @ design + np.diag([10] * len(player_ids) + [0])
    *impacts, home_edge = np.linalg.solve(
        normal_matrix, design.T @ list(margins.values())
    )
    assert sorted(actual) == player_ids
    assert [actual[id_]["impact"] for id_ in player_ids] == pytest.approx(
        impacts, abs=2e-4
    )
    assert list({row["home_edge"] for row in actual.values()}) == pytest.approx(
        [home_edge], abs=2e-4
    )


@pytest.mark.parametrize("query", ["player_impact"])
def test_player_impacts_match_ridge_solution(league, query):
    results = {
        m["match_id"]: teams
        for m, *teams in get_matches_with_sides(league.sql("decided_matches"))
    }
    margins = {
        match_id: home["score"] - away["score"]
        for match_id, (home, away) in results.items()
    }
    shares, minutes = {}, defaultdict(list)
    for row in league.sql("time_on_pitch_corrected"):
        if row["match_id"] in results and row["minutes"] > 0:
            sign = 1 if row["team_id"] == results[row["match_id"]][0]["team_id"] else -1
            shares[row["match_id"], row["player_id"]] = sign * row["minutes"] / 90
            minutes[row["player_id"]].append(row["minutes"])
    actual = index_by_key(league.result(query), "player_id")
    assert_ridge_solution(actual, margins, shares)
    for player_id, row in actual.items():
        assert (row["matches"], row["minutes"]) == (
            len(minutes[player_id]),
            sum(minutes[player_id]),
        )


def test_impacts_are_correct_when_player_exceeds_block_size(spark):
    games = [
        ([1, 2], [3], 2),
        ([3], [1, 4], 0),
        ([1], [2, 4], 1),
        ([4], [1], 3),
        ([], [], 1),
    ]
    records = [
        make_match_record(
            n, make_team(1, home, score=margin), make_team(2, away, side="away")
        )
        for n, (home, away, margin) in enumerate(games)
    ]
    shares = {
        (n, player_id): 1 if player_id in home else -1
        for n, (home, away, _) in enumerate(games)
        for player_id in home + away
    }
    impact_df = impact.player_impact(
        match_store(make_df(spark, "match_records", records)), block_rows=3
    )
    margins = {n: game[2] for n, game in enumerate(games)}
    assert_ridge_solution(
        index_by_key(collect_rows(impact_df), "player_id"), margins, shares
    )


def compute_reference_softmax_probabilities(rows):
    """Fit an L2-regularized softmax model by gradient descent and return each row's probabilities."""
    is_train = np.array([row["split"] == "train" for row in rows])
    gaps = np.array(
        [[row[gap] for gap in outcomes.GAP_FEATURES] for row in rows], float
    )
    labels = np.array(
        [[row["outcome"] == name for name in outcomes.OUTCOMES] for row in rows]
    )
    stddev = np.where(
        np.ptp(gaps[is_train], axis=0), gaps[is_train].std(axis=0, ddof=1), np.inf
    )
    scaled = (gaps - gaps[is_train].mean(axis=0)) / stddev
    features = np.c_[scaled, np.ones(len(rows))]
    weights = np.zeros((4, 3))
    for _ in range(20_000):
        exp_logits = np.exp(features @ weights)
        probabilities = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        gradient = (
            features[is_train].T @ (probabilities - labels)[is_train] / is_train.sum()
        )
        weights -= 0.5 * (gradient + 0.01 * weights * [[1], [1], [1], [0]])
    return probabilities


def to_probability_matrix(rows):
    return np.array(
        [[row[name] for name in outcomes.PROBABILITY_COLUMNS] for row in rows]
    )


@pytest.mark.parametrize("query", ["learn_match_outcomes"])
def test_outcome_probabilities_minimize_training_loss(league, query):
    lineups = index_by_key(
        league.sql("lineup_strength_before_match"), "match_id", "team_id"
    )
    expected = []
    for match, *teams in get_matches_with_sides(league.sql("decided_matches")):
        home, away = (lineups.get((match["match_id"], t["team_id"]), {}) for t in teams)
        if None not in (home.get("mean_chemistry"), away.get("mean_chemistry")):
            outcome = outcomes.OUTCOMES[
                1 - np.sign(teams[0]["score"] - teams[1]["score"])
            ]
            gaps = {
                gap: home[column] - away[column]
                for gap, column in outcomes.GAP_FEATURES.items()
            }
            expected.append(
                {
                    "match_id": match["match_id"],
                    "split": match["season"],
                    "outcome": outcome,
                }
                | gaps
            )
    latest_season = max(row["split"] for row in expected)
    expected = [
        row | {"split": "test" if row["split"] == latest_season else "train"}
        for row in expected
    ]
    actual = league.result(query)
    assert_rows_equal(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert to_probability_matrix(actual) == pytest.approx(
        compute_reference_softmax_probabilities(actual), abs=1e-4
    )


def test_constant_training_feature_is_ignored(spark):
    schema = "split string, rating_gap double, chemistry_gap double, cold_gap long, outcome string"
    rows = [("train", n / 2, 0.1, 3, outcomes.OUTCOMES[n // 2 % 3]) for n in range(7)]
    examples_df = make_df(spark, schema, [*rows, ("test", 1.0, 50.0, -8, "away")])
    actual = collect_rows(
        outcomes.predict_outcomes(examples_df, outcomes.fit_outcome_model(examples_df))
    )
    assert to_probability_matrix(actual) == pytest.approx(
        compute_reference_softmax_probabilities(actual), abs=1e-4
    )


def test_each_split_is_scored_by_log_loss_and_accuracy(spark):
    schema = "split string, outcome string, p_home double, p_draw double, p_away double"
    rows = [("test", "home", 0.5, 0.25, 0.25), ("test", "away", 0.25, 0.625, 0.125)]
    (metrics,) = outcomes.evaluate_outcomes(make_df(spark, schema, rows)).collect()
    assert tuple(metrics) == ("test", 2, pytest.approx(2 * np.log(2)), 0.5)


def test_model_is_not_saved_when_training_data_lacks_an_outcome(spark, tmp_path):
    teams = make_team(1, [1, 2]), make_team(2, [3, 4], side="away")
    records = [make_match_record(1, *teams, season=2022), make_match_record(2, *teams)]
    data_dir = write_tables(tmp_path / "data", match_records=records)
    output_dir = tmp_path / "out"
    main(["learn-outcomes", f"--data={data_dir}", f"--output={output_dir}"])
    assert not (output_dir / "model").exists()
    predictions_df = spark.read.parquet(f"{output_dir}/predictions").select(
        "split", "outcome", "p_draw"
    )
    assert sorted(predictions_df.collect()) == [
        ("test", "draw", None),
        ("train", "draw", None),
    ]
    assert (
        spark.read.json(f"{output_dir}/evaluation").filter("log_loss IS NULL").count()
        == 2
    )


def test_finishing_probabilities_match_exhaustive_enumeration(strained):
    points = {1: 6, 2: 3, 3: 3, 4: 0}
    games = [(1, 2, 30), (3, 1, None), (4, 3, 100), (2, 4, 65), (4, 1, 0), (2, 3, 50)]
    expected = defaultdict(lambda: np.zeros(3))
    for home_wins in itertools.product((True, False), repeat=len(games)):
        totals, scenario_prob = dict(points), 1
        for (home, away, home_chance), home_won in zip(games, home_wins, strict=True):
            home_chance = 0.5 if home_chance is None else home_chance / 100
            totals[home if home_won else away] += 3
            scenario_prob *= home_chance if home_won else 1 - home_chance
        tie_counts = Counter(totals.values())
        for team_id, total in totals.items():
            place_shares = [
                (total == extremum(tie_counts)) / tie_counts[total]
                for extremum in (max, min)
            ]
            expected[team_id] += scenario_prob * np.array([total, *place_shares])
    expected |= {5: (4, 0.5, 0), 6: (4, 0.5, 0), 7: (1, 0, 1)}
    final_standings = [
        (2, 2023, team_id, expected[team_id][0]) for team_id in (5, 6, 7)
    ]
    standings_df = make_df(
        strained,
        STANDINGS_SCHEMA,
        [(1, 2023, *entry) for entry in points.items()] + final_standings,
    )
    fixtures_df = make_df(
        strained, FIXTURES_SCHEMA, [(1, 2023, n, *game) for n, game in enumerate(games)]
    )
    actual = collect_rows(projection.project_season(standings_df, fixtures_df))
    assert index_by_key(actual, "team_id").keys() == expected.keys()
    for row in actual:
        expected_points, *chances = expected[row["team_id"]]
        assert row["expected_points"] == pytest.approx(expected_points)
        assert [row["first_chance"], row["last_chance"]] == pytest.approx(
            chances, abs=0.015
        )
    assert_rows_equal(
        projection.project_season(standings_df, fixtures_df.repartition(5)), actual
    )


@pytest.mark.parametrize("query", ["project_season"])
def test_all_standings_are_projected_over_remaining_fixtures(league, query):
    standings = index_by_key(league.sql("league_table"), *projection.TEAM_SEASON_KEY)
    recorded_ids = {row["match_id"] for row in league.sql("match_store")}
    records_desc = sorted(league.sql("feed_records"), key=lambda row: -row["record_no"])
    remaining = Counter()
    for match, *teams in get_matches_with_sides(
        {row["match_id"]: row for row in records_desc}.values()
    ):
        keys = {
            (match["competition_id"], match["season"], team["team_id"])
            for team in teams
        }
        if match["match_id"] not in recorded_ids and keys <= standings.keys():
            remaining.update(keys)
    actual = index_by_key(league.result(query), *projection.TEAM_SEASON_KEY)
    assert actual.keys() == standings.keys()
    season_totals = defaultdict(lambda: np.zeros(3))
    for key, row in actual.items():
        assert (row["points"], row["remaining"]) == (
            standings[key]["points"],
            remaining[key],
        )
        surplus = row["expected_points"] - row["points"] - 1.5 * row["remaining"]
        season_totals[key[:2]] += row["first_chance"], row["last_chance"], surplus
    for totals in season_totals.values():
        assert totals == pytest.approx([1, 1, 0], abs=1e-9)


@pytest.mark.parametrize(
    "name", ["project_season", "learn_match_outcomes", "player_impact"]
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path)).collect() == []
