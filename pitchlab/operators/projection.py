"""How unfinished league tables may end, given the winning chances of their open fixtures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.operators.backtest import to_win_requests, validate_fixture_lineups
from pitchlab.operators.matches import home_and_away
from pitchlab.operators.prediction import predict_win
from pitchlab.operators.standings import POINTS_FOR_WIN, SEASON_KEY
from pitchlab.plans.groups import with_group_totals
from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import get_shuffle_partitions
from pitchlab.plans.skew import lookup_join
from pitchlab.rules import CORRECTED, Rules

TEAM_SEASON_KEY = [*SEASON_KEY, "team_id"]
EVEN_CHANCE = 50
# With this many trials, an estimated probability has a standard error of at most 0.005.
TRIALS = 10_000
# Each season's trials are partitioned into blocks of about this many simulated results.
RESULTS_PER_BLOCK = 100_000


def predict_fixtures(
    matches: DataFrame,
    standings: DataFrame,
    players: DataFrame,
    profiles: DataFrame,
    rules: Rules = CORRECTED,
) -> DataFrame:
    """Predict ``home_chance`` for each match between teams in the standings; null if unavailable.

    Args:
        matches: The remaining matches. Their scores and status are ignored.
        standings: A materialized ``team_totals``.
        profiles: A stored or materialized ``rating_history``.
    """
    team_id_exprs = "home.team_id AS home_id", "away.team_id AS away_id"
    fixtures = to_win_requests(home_and_away(matches), *SEASON_KEY, *team_id_exprs)
    for id_column in "home_id", "away_id":
        season_teams = standings.selectExpr(*SEASON_KEY, f"team_id AS {id_column}")
        fixtures = lookup_join(
            fixtures, season_teams, [*SEASON_KEY, id_column], "left_semi", costly=True
        )
    fixtures = materialize(fixtures)
    predictions = predict_win(
        validate_fixture_lineups(fixtures, players), players, profiles, rules
    )
    return fixtures.join(predictions, "request_id").selectExpr(
        *SEASON_KEY,
        "request_id AS match_id",
        "home_id",
        "away_id",
        "chance1 AS home_chance",
    )


def _simulate_seasons(entries: DataFrame, num_trials: int) -> DataFrame:
    """Estimate first- and last-place probabilities by Monte Carlo simulation, splitting ties evenly.

    Entries are shuffled once per block and only then exploded into trials, so trial rows are never
    shuffled and larger seasons are spread over more tasks. A completed season needs one trial.
    """
    entries_with_counts = with_group_totals(
        entries,
        SEASON_KEY,
        entries="count(*)",
        trials=f"if(count(match_id) = 0, 1, {num_trials})",
    )
    # A deterministic hash gives the same outcome for both sides of a match and across reruns.
    home_wins = "pmod(xxhash64(match_id, trial), 100) < home_chance"
    block_key = [*SEASON_KEY, "block"]
    trial_totals = (
        entries_with_counts.selectExpr(
            "*", f"least(trials, entries * trials div {RESULTS_PER_BLOCK} + 1) blocks"
        )
        .selectExpr("*", "explode(sequence(0L, blocks - 1)) AS block")
        .repartition(get_shuffle_partitions(entries.sparkSession), *block_key)
        .selectExpr("*", "explode(sequence(block, trials - 1L, blocks)) AS trial")
        .groupBy(*block_key, "trial", "team_id")
        .agg(
            *alias_columns(
                total=f"sum(points) + {POINTS_FOR_WIN} * count_if(at_home = ({home_wins}))"
            )
        )
    )
    trial_window = Window.partitionBy(*block_key, "trial")
    place_aggs = {"first_chance": F.max, "last_chance": F.min}
    place_flags = {
        name: F.col("total") == agg("total").over(trial_window)
        for name, agg in place_aggs.items()
    }
    place_shares = {
        name: F.col(name).cast("int") / F.count_if(name).over(trial_window)
        for name in place_aggs
    }
    return (
        trial_totals.withColumns(place_flags)
        .withColumns(place_shares)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*(F.avg(name).alias(name) for name in place_aggs))
    )


def project_season(
    standings: DataFrame, fixtures: DataFrame, num_trials: int = TRIALS
) -> DataFrame:
    """Compute each team's exact ``expected_points`` and estimated first- and last-place probabilities.

    Fixtures are treated as independent, with no draws. Those without a prediction default to 50/50.

    Args:
        standings: The result of ``team_totals``.
        fixtures: The result of ``predict_fixtures``.
    """
    sides = fixtures.selectExpr(
        *SEASON_KEY,
        "match_id",
        "home_chance IS NOT NULL AS predicted",
        f"coalesce(home_chance, {EVEN_CHANCE}) AS home_chance",
        "stack(2, home_id, true, away_id, false) AS (team_id, at_home)",
    )
    current_points = standings.select(*TEAM_SEASON_KEY, "points")
    entries = materialize(current_points.unionByName(sides, allowMissingColumns=True))
    win_percent_sum_sql = (
        "coalesce(sum(if(at_home, home_chance, 100 - home_chance)), 0)"
    )
    projected_points = entries.groupBy(*TEAM_SEASON_KEY).agg(
        *alias_columns(
            points="sum(points)",
            remaining="count(match_id)",
            predicted="count_if(predicted)",
            expected_points=f"sum(points) + {POINTS_FOR_WIN} * {win_percent_sum_sql} / 100",
        )
    )
    return projected_points.join(
        _simulate_seasons(entries, num_trials), TEAM_SEASON_KEY
    )
