"""Queries on players over time: performance, ratings, form and careers."""

from pyspark.sql import DataFrame, SparkSession

from pitchlab.history import History
from pitchlab.operators import careers, ratings, similarity
from pitchlab.operators.matches import time_on_pitch
from pitchlab.operators.metrics import COUNT_METRICS, career_counters
from pitchlab.plans.scratch import materialize
from pitchlab.rules import CLASSIC, CORRECTED, Rules
from pitchlab.sources.tables import Tables


def match_performance(spark: SparkSession, data: str) -> DataFrame:
    """Combine each squad member's match metrics and minutes into a performance score.

    This score drives rating updates. Players are included from their first listed match with an
    event onwards, including later matches spent on the bench.
    """
    return History(spark, data).performances.select(
        "match_id",
        "player_id",
        "team_id",
        "minutes",
        "played",
        "contribution",
        *COUNT_METRICS,
        "performance",
    )


def rating_history(spark: SparkSession, data: str) -> DataFrame:
    """Return each player's rating after every match.

    A rating is an exponential moving average of performance (initial value 0.5, alpha 0.5), in
    kickoff order across clubs and seasons, so recent matches carry the most weight.
    """
    return History(spark, data).profiles.select(
        "player_id",
        "match_id",
        "seq",
        "kickoff",
        "team_id",
        "played",
        "rating",
        "change",
    )


def rating_history_corrected(spark: SparkSession, data: str) -> DataFrame:
    """Return each player's rating after every match they played, under the corrected rules.

    Ratings stay on the same scale as their initial value and are unaffected by matches spent
    on the bench.
    """
    return History(spark, data, CORRECTED).profiles.select(
        "player_id",
        "match_id",
        "seq",
        "team_id",
        "minutes",
        "performance",
        "rating",
        "change",
    )


def career_form(spark: SparkSession, data: str) -> DataFrame:
    """Compute each player's form and running totals after every match.

    Smooths each ratio with the same moving average as ratings. No team sheet is required, so it
    covers every player with an event.
    """
    history = History(spark, data)
    return ratings.career_form(materialize(history.metrics), history.matches)


def player_state(spark: SparkSession, data: str) -> DataFrame:
    """Return each registered player's current rating, match counts and latest match metrics.

    This is the source for profiles and cold-start features. New players get rating 0.5 and zeros.
    """
    history = History(spark, data)
    return ratings.player_state(history.tables.players, history.profiles).select(
        "player_id",
        "matches_rated",
        "matches_played",
        "last_match_id",
        "team_id",
        "rating",
        "pass_accuracy",
        "shot_effectiveness",
        "contribution",
        *COUNT_METRICS,
    )


def rule_change_impact(spark: SparkSession, data: str) -> DataFrame:
    """Compare each player's rating and rank under the classic and corrected rules.

    Use it to see who would gain or lose before switching a store to the other rules. Tied
    players share a rank.
    """
    history = History(spark, data)
    metrics = materialize(history.metrics)

    def build_profiles(rules: Rules) -> DataFrame:
        scored = ratings.metrics_with_minutes(
            time_on_pitch(history.rosters, rules), metrics
        )
        return ratings.rating_history(scored, history.census, rules)

    return careers.rule_change_impact(
        build_profiles(CLASSIC), build_profiles(CORRECTED)
    )


def player_team_spells(spark: SparkSession, data: str) -> DataFrame:
    """Return each player's club history.

    One row per continuous spell at a club, valid from its first kickoff until the first kickoff
    of the next spell.
    """
    history = History(spark, data)
    return careers.player_team_spells(history.appearances, history.census)


def metric_percentiles_by_role(spark: SparkSession, data: str) -> DataFrame:
    """Compute percentile ranks of each player's career ratios within their role.

    For example, a goalkeeper's passing is ranked against other goalkeepers. Players with no
    attempts are excluded.
    """
    tables = Tables(spark, data)
    return careers.metric_percentiles_by_role(
        career_counters(tables.events), tables.players
    )


def similar_players(spark: SparkSession, data: str) -> DataFrame:
    """Find the five established players closest in form to each cold-start player.

    Gives scouts known players to compare a newcomer with. Uses exact nearest-neighbour search
    within the same role.
    """
    history = History(spark, data)
    metrics = materialize(history.metrics)
    scored = ratings.metrics_with_minutes(history.appearances, metrics)
    profiles = ratings.rating_history(scored, history.census)
    forms = ratings.current_form(ratings.career_form(metrics, history.matches))
    return similarity.find_similar_players(
        ratings.player_state(history.tables.players, profiles), forms
    )
