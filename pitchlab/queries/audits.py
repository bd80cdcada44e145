"""Data quality queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from pitchlab.history import History
from pitchlab.operators import audits, estimates, names
from pitchlab.operators.feed import route_feed
from pitchlab.operators.matches import explode_squads
from pitchlab.operators.requests import read_requests
from pitchlab.sources.tables import Tables


def reconcile_goals(spark: SparkSession, data: str) -> DataFrame:
    """Find players whose goal counts differ between the team sheet and the events.

    Reports use team sheets and ratings use events, so each row is a discrepancy between
    the two.
    """
    history = History(spark, data)
    return audits.reconcile_goals(explode_squads(history.matches), history.counters)


def audit_events(spark: SparkSession, data: str) -> DataFrame:
    """Count each feed's events that are duplicated, incomplete or unusable for ratings.

    Every event belongs to exactly one category, so the columns sum to the feed's row count.
    """
    history = History(spark, data)
    tables = history.tables
    return audits.audit_events(
        tables.events, history.matches, history.appearances, tables.players
    )


def audit_team_sheets(spark: SparkSession, data: str) -> DataFrame:
    """Report which match records were amended or are internally inconsistent.

    Only the first record of a match is used, so amended or invalid records should be reviewed.
    """
    return audits.audit_team_sheets(Tables(spark, data).records)


def ambiguous_names(spark: SparkSession, data: str) -> DataFrame:
    """Find players who cannot be resolved unambiguously by name.

    Includes identical names and names that differ only in case, whitespace or Unicode form.
    """
    return names.find_ambiguous_names(Tables(spark, data).players)


def suggest_names(spark: SparkSession, data: str) -> DataFrame:
    """Suggest the closest player for each requested name that is missing from the register.

    One unknown name fails a whole request, and ``requests`` counts those failures. Candidates are
    ranked by edit distance (``slips``), then lowest id. The suggestion is null if none is close.
    """
    tables = Tables(spark, data)
    return names.suggest_names(read_requests(tables.requests), tables.players)


def duplicate_matches(spark: SparkSession, data: str) -> DataFrame:
    """Find matches recorded under more than one id.

    Each id is rated as a separate match, so a duplicate without events halves the rating of every
    listed player. ``original_id`` is the first id delivered; others are flagged ``is_duplicate``.
    """
    history = History(spark, data)
    return audits.audit_duplicate_matches(history.scores, history.tables.events)


def audit_feed_matches(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each match in the live feed and the effect of merging it.

    This is a dry run. ``effect`` is ``new_match``, ``revises_history``, ``ignored`` (redelivered
    record), ``no_events`` or ``stranded_events`` (events without a match record).
    """
    tables = Tables(spark, data)
    return audits.audit_feed_matches(route_feed(tables.feed_lines), tables.records)


def feed_lateness(spark: SparkSession, data: str) -> DataFrame:
    """Measure how far out of order each feed's lines arrive.

    Shows how long live ratings stay provisional and how much late data a watermark would drop.
    """
    return audits.feed_lateness(Tables(spark, data).feed_lines)


def approx_busiest_players(spark: SparkSession, data: str) -> DataFrame:
    """Find players who account for at least 0.5 percent of their feed's events.

    Helps detect placeholder ids and stuck producers early. The reported counts are exact.
    """
    return estimates.most_active_players(Tables(spark, data).events)
