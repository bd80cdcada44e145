"""Aggregation of events into per-match counters and metrics."""

from pyspark.sql import Column, DataFrame

from pitchlab.functions import alias_columns
from pitchlab.functions.events import COUNTERS, event_flags
from pitchlab.functions.scores import RATIOS, contribution, ratio_columns
from pitchlab.plans.groups import with_group_totals
from pitchlab.plans.scratch import materialize
from pitchlab.rules import CLASSIC, Rules

PLAYER_MATCH_KEY = ["match_id", "player_id"]
SCORES = (*RATIOS, "contribution")
COUNT_METRICS = ("fouls", "own_goals", "goals")
METRICS = (*SCORES, *COUNT_METRICS)


def counter_aggregates(rules: Rules) -> list[Column]:
    """Build the aggregate expressions for the sixteen event counters."""
    return alias_columns(
        **{name: f"count_if({flag})" for name, flag in event_flags(rules.codes).items()}
    )


def flag_events(events: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Add one boolean column per counter, so a counter can be traced back to its events."""
    flags = {
        name: f"coalesce({flag}, false)"
        for name, flag in event_flags(rules.codes).items()
    }
    return events.select("*", *alias_columns(**flags))


def player_match_counters(events: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Count each player's actions in each match. Supports batch and streaming DataFrames.

    Events are not deduplicated. Any event produces a row for its player and match.
    """
    valid_events = events.filter("match_id IS NOT NULL AND player_id IS NOT NULL")
    return valid_events.groupBy(*PLAYER_MATCH_KEY).agg(*counter_aggregates(rules))


def sum_counters(counters: DataFrame, keys: list[str]) -> DataFrame:
    """Sum each counter, grouped by ``keys``."""
    return counters.groupBy(*keys).agg(
        *alias_columns(**{name: f"sum({name})" for name in COUNTERS})
    )


def career_counters(events: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Count each player's actions over all matches."""
    valid_events = events.filter("match_id IS NOT NULL AND player_id IS NOT NULL")
    return valid_events.groupBy("player_id").agg(*counter_aggregates(rules))


def player_match_metrics(counters: DataFrame) -> DataFrame:
    """Score passing, duels, free kicks and shooting; ``contribution`` is their mean."""
    scored = counters.withColumns(ratio_columns()).withColumn(
        "contribution", contribution()
    )
    return scored.select(*PLAYER_MATCH_KEY, *METRICS)


def team_match_metrics(events: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Aggregate events into metrics per team and match, including the team's share of passes."""
    team_metrics = materialize(
        events.filter("match_id IS NOT NULL AND team_id IS NOT NULL")
        .groupBy("match_id", "team_id")
        .agg(*alias_columns(event_count="count(*)"), *counter_aggregates(rules))
        .withColumns(ratio_columns())
        .select(
            "match_id", "team_id", "event_count", "passes", "fouls", "goals", *RATIOS
        )
    )
    return with_group_totals(
        team_metrics, ["match_id"], match_passes="sum(passes)"
    ).select(
        *team_metrics.columns,
        *alias_columns(pass_share="try_divide(passes, match_passes)"),
    )
