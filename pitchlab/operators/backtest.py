"""Backtest the win predictor against historical match results."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.operators.matches import decided_matches, home_and_away
from pitchlab.operators.prediction import predict_win
from pitchlab.operators.ratings import rating_history
from pitchlab.operators.requests import (
    SIDE_KEY,
    player_validation_fields,
    validate_squads,
)
from pitchlab.plans.actions import run_concurrently
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import lookup_join, compute_skew_stats
from pitchlab.rules import CORRECTED, Rules


def to_win_requests(fixtures: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert ``home_and_away`` matches to win requests for their starters, with home as side 1.

    Args:
        extra_exprs: SQL expressions for additional columns.
    """

    def build_side_sql(side: int, team: str) -> str:
        starters = f"array_compact({team}.formation.lineup.player_id)"
        return f"struct({side} AS side, string({team}.team_id) AS team, {starters} AS starters)"

    sides = f"array({build_side_sql(1, 'home')}, {build_side_sql(2, 'away')}) AS sides"
    return fixtures.selectExpr(
        "match_id AS request_id", "match_date AS day", sides, *extra_exprs
    )


def validate_fixture_lineups(fixtures: DataFrame, players: DataFrame) -> DataFrame:
    """Run ``validate_squads`` on the line-ups from ``to_win_requests``."""
    slots = fixtures.selectExpr("request_id", "day", "inline(sides)").selectExpr(
        *SIDE_KEY, "day", "team", "posexplode_outer(starters) AS (slot, listed_id)"
    )
    player_lookup = player_validation_fields(players).selectExpr(
        "*", "player_id AS listed_id"
    )
    return validate_squads(lookup_join(slots, player_lookup, ["listed_id"]))


def backtest_win_chances(
    matches: DataFrame, metrics: DataFrame, players: DataFrame, rules: Rules = CORRECTED
) -> DataFrame:
    """Predict each decided match from earlier seasons only, and score the home win probability.

    Each season is one fold, with its own ratings, chemistry and age model.

    Args:
        metrics: The result of ``metrics_with_minutes``.
    """
    outcome = "(signum(bigint(home.score) - away.score) + 1) / 2 AS outcome"
    fixtures = materialize(
        to_win_requests(home_and_away(decided_matches(matches)), "season", outcome)
    )
    # Safe to collect: one value per year. Without fixtures, a dummy season gives an empty result.
    seasons = fixtures.agg(F.collect_set("season")).first()[0] or [0]
    metrics = materialize(metrics.filter(f"season < {max(seasons)}"))
    skew_stats = compute_skew_stats(metrics, ["player_id"])

    def predict_season(season: int) -> DataFrame:
        sides = validate_fixture_lineups(fixtures.filter(f"season = {season}"), players)
        profiles = materialize(
            rating_history(metrics.filter(f"season < {season}"), skew_stats, rules)
        )
        return predict_win(sides, players, profiles, rules)

    folds = (partial(predict_season, season) for season in seasons)
    predictions = reduce(
        DataFrame.unionByName, run_concurrently(matches.sparkSession, *folds)
    )
    return fixtures.join(predictions, "request_id").selectExpr(
        "request_id AS match_id",
        "season",
        "status",
        "chance1 AS home_chance",
        "outcome",
        "pow(chance1 / 100 - outcome, 2) AS squared_error",
    )


def evaluate_calibration(backtest: DataFrame, bin_width: int = 5) -> DataFrame:
    """Compare ``backtest_win_chances`` with actual outcomes, per probability bin and overall.

    ``brier`` is the Brier score (mean squared error). ``skill`` is the Brier skill score: the
    relative improvement over a baseline that always predicts 50 percent.
    """
    return (
        backtest.filter("status = 'ok'")
        .withColumn("band", F.expr(f"home_chance - pmod(home_chance, {bin_width})"))
        .rollup("band")
        .agg(
            *alias_columns(
                matches="count(*)",
                mean_chance="avg(home_chance)",
                mean_outcome="100 * avg(outcome)",
                brier="avg(squared_error)",
                skill="1 - try_divide(sum(squared_error), sum(pow(0.5D - outcome, 2)))",
            )
        )
    )
