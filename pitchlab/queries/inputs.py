"""Queries that read or write the provider's raw formats: the feed and the CSV registers."""

from pyspark.sql import DataFrame, SparkSession

from pitchlab.history import History
from pitchlab.jobs.feeds import export_feeds, read_exported_feeds, split_feed
from pitchlab.jobs.registers import update_players, update_teams
from pitchlab.operators import feed, registers
from pitchlab.plans.scratch import new_scratch_path
from pitchlab.queries.matches import MATCH_COLUMNS
from pitchlab.sources.tables import Tables


def route_feed(spark: SparkSession, data: str) -> DataFrame:
    """Split the feed into match lines, event lines and rejected lines.

    Each kind is written to its own directory with the raw text, and every rejected line
    includes a reason.
    """
    routed = split_feed(
        Tables(spark, data).feed_lines, new_scratch_path(spark, "routed")
    )
    return routed.select("line_id", "feed_id", "kind", "reason")


def parse_events(spark: SparkSession, data: str) -> DataFrame:
    """Parse the feed's event lines into typed rows.

    Duplicates are kept. Missing or wrongly typed fields become null without affecting the others.
    """
    return feed.parse_events(feed.route_feed(Tables(spark, data).feed_lines))


def parse_matches(spark: SparkSession, data: str) -> DataFrame:
    """Parse the feed's first line for each match into a typed row.

    Returns the same columns as the ``match_store`` query, with the line id as the record number.
    """
    lines = feed.prefilter_match_lines(Tables(spark, data).feed_lines)
    return feed.parse_matches(feed.route_feed(lines)).select(MATCH_COLUMNS)


def sequence_feed(spark: SparkSession, data: str) -> DataFrame:
    """Export the recorded history as ordered feeds.

    As in the live feed, each consecutive run of a match's events follows that match's record,
    so historical data can be replayed through feed consumers.
    """
    history = History(spark, data)
    output_path = new_scratch_path(spark, "feeds")
    export_feeds(history.tables.recorded_events, history.matches, output_path)
    return read_exported_feeds(spark, output_path)


def read_players(spark: SparkSession, data: str) -> DataFrame:
    """Parse and validate the incoming player CSV lines.

    Each file is parsed using its own header, unknown columns are preserved, and ``problem``
    gives the reason a line cannot be merged.
    """
    return registers.read_players(Tables(spark, data).register_lines).drop("line")


def merge_player_register(spark: SparkSession, data: str) -> DataFrame:
    """Upsert the incoming CSV files into the player register and return the result.

    The latest file takes precedence, empty fields keep their stored values, and no players are
    deleted. ``action`` records the change applied to each player.
    """
    tables = Tables(spark, data)
    output_path = new_scratch_path(spark, "registers")
    return update_players(tables.players, tables.register_lines, output_path).drop(
        "other_fields"
    )


def read_teams(spark: SparkSession, data: str) -> DataFrame:
    """Upsert the incoming CSV files into the club register and return the result.

    The latest file takes precedence. ``action`` and ``old_name`` record the change to each club.
    """
    tables = Tables(spark, data)
    return update_teams(
        tables.teams, tables.register_lines, new_scratch_path(spark, "registers")
    )
