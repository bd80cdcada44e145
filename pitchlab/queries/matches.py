"""Match-level queries: events, metrics and team sheets."""

from pyspark.sql import DataFrame, SparkSession

from pitchlab.functions.events import COUNTERS
from pitchlab.history import History
from pitchlab.jobs.valuation import value_actions
from pitchlab.operators import matches, metrics, play, registers, reports
from pitchlab.plans.scratch import new_scratch_path
from pitchlab.rules import CORRECTED
from pitchlab.sources.tables import Tables

MATCH_COLUMNS = [
    "match_id",
    "record_no",
    "competition_id",
    "season",
    "gameweek",
    "status",
    "kickoff",
    "date_text",
    "match_date",
    "label",
    "duration",
    "winner",
    "venue",
]
_PLAYING_TIME_COLUMNS = [
    "match_id",
    "player_id",
    "team_id",
    "starter",
    "on_minute",
    "off_minute",
    "minutes",
]


def event_flags(spark: SparkSession, data: str) -> DataFrame:
    """Flag the counters that each event increments.

    Returns one row per event, including duplicates. Use it to trace an unexpected count back to
    its source events.
    """
    flagged = metrics.flag_events(Tables(spark, data).events)
    return flagged.select("event_no", "match_id", "player_id", *COUNTERS)


def named_events(spark: SparkSession, data: str) -> DataFrame:
    """Enrich every event with its player and club names.

    For export and inspection: no events are dropped or duplicated, and unknown ids get null names.
    """
    tables = Tables(spark, data)
    events = tables.events.select(
        "event_no", "match_id", "team_id", "player_id", "event_type"
    )
    return registers.named_events(events, tables.players, tables.teams)


def player_match_counters(spark: SparkSession, data: str) -> DataFrame:
    """Count passes, duels, free kicks, shots, fouls and goals per player and match.

    All scores derive from these counts. Duplicate events are counted, events without a match or
    player id are skipped, and no match record is required.
    """
    return History(spark, data).counters


def player_match_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute performance metrics per player and match.

    Returns four ratios, each 0 if there were no attempts, and their mean as the contribution.
    """
    return History(spark, data).metrics


def team_match_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Compute performance metrics and pass share per team and match.

    Ratios are aggregated over all of the team's events, including those of unidentified players.
    """
    return metrics.team_match_metrics(Tables(spark, data).events)


def match_store(spark: SparkSession, data: str) -> DataFrame:
    """Return the first delivered record of each match, with its date parsed.

    Later records of a match are ignored throughout, so redelivery does not change results.
    Matches are ordered by kickoff and match id.
    """
    return History(spark, data).matches.select(MATCH_COLUMNS)


def squad_rows(spark: SparkSession, data: str) -> DataFrame:
    """Explode team sheets into one row per listed player.

    A player listed twice gets two rows. Unparseable goal and card counts default to 0.
    """
    squads = matches.explode_squads(History(spark, data).matches)
    return squads.drop("competition_id", "season")


def substitution_minutes(spark: SparkSession, data: str) -> DataFrame:
    """Return the minutes at which listed players were substituted on or off.

    Shows which substitution determined each player's playing time.
    """
    return (
        matches.substitution_minutes(History(spark, data).matches)
        .filter("last_minute IS NOT NULL")
        .select(
            "match_id", "player_id", "team_id", "minute_in", "minute_out", "last_minute"
        )
    )


def time_on_pitch(spark: SparkSession, data: str) -> DataFrame:
    """Compute minutes played for each listed player.

    Performance is weighted by minutes. Values can exceed 90 or be negative because substitution
    minutes in added time are not clamped.
    """
    return History(spark, data).appearances.select(_PLAYING_TIME_COLUMNS)


def time_on_pitch_corrected(spark: SparkSession, data: str) -> DataFrame:
    """Compute minutes played for each listed player, under the corrected rules.

    A substitute who is later replaced is timed from entry to exit, and minutes are never negative.
    """
    return History(spark, data, CORRECTED).appearances.select(_PLAYING_TIME_COLUMNS)


def match_incidents(spark: SparkSession, data: str) -> DataFrame:
    """List the scorers, own-goal scorers and carded players of every match.

    Derived from team sheets rather than events. These rows populate the lists in a match report.
    """
    history = History(spark, data)
    return reports.match_incidents(
        history.matches, history.tables.players, history.tables.teams
    )


def possession_chains(spark: SparkSession, data: str) -> DataFrame:
    """Group each match's events into possession chains with their team, duration and outcome.

    Duels and fouls do not break a chain. Chains are numbered from 1 in each period.
    """
    return play.possession_chains(Tables(spark, data).events)


def action_values(spark: SparkSession, data: str) -> DataFrame:
    """Estimate the value, in goals, of each player's on-ball actions.

    An action type's value is the expected goals from the rest of the possession, and players are
    credited with each change in value. This rewards build-up play that the match metrics miss.
    """
    return value_actions(spark, data, new_scratch_path(spark, "values"))
