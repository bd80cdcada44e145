"""Queries that run a batch job on a fresh store and return its output."""

from pyspark.sql import DataFrame, SparkSession

from pitchlab.functions import alias_columns
from pitchlab.functions.scores import RATIOS
from pitchlab.history import History
from pitchlab.jobs import answers, league, monthly, registers, restatement
from pitchlab.operators.chemistry import PAIR_KEY
from pitchlab.operators.ratings import latest_state
from pitchlab.plans.scratch import new_scratch_path
from pitchlab.plans.skew import lookup_join
from pitchlab.sources.league import MATCHES, PROFILES
from pitchlab.sources.store import Store
from pitchlab.sources.tables import Tables


def rated_players(store: Store) -> DataFrame:
    """Return the latest state and mean chemistry of each rated player in a league store."""
    partner_stats = league.summarize_stored_partners(store)
    state = latest_state(store.read(PROFILES))
    return state.join(partner_stats, "player_id", "left").fillna({"partners": 0})


def backfill_stores(spark: SparkSession, data: str) -> DataFrame:
    """Backfill a store from the recorded history and return its profiles.

    A backfill initializes a new store or rebuilds one under different rules.
    """
    store = league.backfill(spark, data, new_scratch_path(spark, "league"))
    profiles = store.read(PROFILES)
    labelled_profiles = lookup_join(
        profiles, store.read(MATCHES).select("match_id", "label"), ["match_id"]
    )
    partner_stats = league.summarize_stored_partners(store)
    return lookup_join(
        labelled_profiles, partner_stats, ["player_id"], count_on=profiles
    ).select(
        "player_id",
        "match_id",
        "label",
        "team_id",
        "minutes",
        *RATIOS,
        "contribution",
        "performance",
        "rating",
        "mean_chemistry",
    )


def merge_feed_into_stores(spark: SparkSession, data: str) -> DataFrame:
    """Compare each player's state before and after merging the live feed into a backfilled store.

    Feed events for a past match update all subsequent ratings and chemistry of its players.
    """
    location = new_scratch_path(spark, "league")
    before = latest_state(
        league.backfill(spark, data, location).read(PROFILES)
    ).selectExpr(
        "player_id", "matches_rated AS matches_before", "rating AS rating_before"
    )
    return (
        rated_players(league.merge_feed(Tables(spark, data).feed_lines, location))
        .join(before, "player_id", "left")
        .fillna({"matches_before": 0})
        .select(
            *before.columns, "matches_rated", "rating", "partners", "mean_chemistry"
        )
    )


def restate_stores(spark: SparkSession, data: str) -> DataFrame:
    """Compare each rating before and after restating a backfilled store.

    The restatement applies amended records, deduplicates events and removes duplicate matches.
    ``action`` indicates whether the rating was ``inserted``, ``deleted`` or ``kept``.
    """
    location = new_scratch_path(spark, "league")
    join_keys = ["player_id", "match_id"]
    backfilled_profiles = league.backfill(spark, data, location).read(PROFILES)
    store = restatement.restate(spark, data, location)
    before = backfilled_profiles.selectExpr(
        *join_keys, "minutes AS minutes_before", "rating AS rating_before"
    )
    after = store.read(PROFILES).select(*join_keys, "minutes", "rating")
    action_expr = """CASE
        WHEN rating_before IS NULL THEN 'inserted'
        WHEN rating IS NULL THEN 'deleted'
        ELSE 'kept' END"""
    diff = before.join(after, join_keys, "full").select(
        *join_keys,
        *alias_columns(action=action_expr),
        "minutes_before",
        "rating_before",
        "minutes",
        "rating",
    )
    partner_stats = league.summarize_stored_partners(store)
    return lookup_join(diff, partner_stats, ["player_id"], count_on=before).fillna(
        {"partners": 0}
    )


def answer_requests(spark: SparkSession, data: str) -> DataFrame:
    """Return the JSON answer to each request, or the reason it could not be answered.

    Runs the service end to end: backfills a store, then answers all three request types from
    it.
    """
    tables = Tables(spark, data)
    location = new_scratch_path(spark, "league")
    output_path = new_scratch_path(spark, "answers")
    league.backfill(spark, data, location)
    answers.answer_requests(
        tables.requests, tables.players, tables.teams, location, output_path
    )
    return answers.read_answers(spark, output_path)


def profiles_from_merged_register(spark: SparkSession, data: str) -> DataFrame:
    """Return each requested player's profile from the updated register, with all CSV columns.

    New players are included, and renamed players match only by their new name. ``other_fields``
    holds the extra columns of the CSV line that takes precedence for the player, in header order,
    with empty values as null.
    """
    history = History(spark, data)
    registers_path = new_scratch_path(spark, "registers")
    tables = history.tables
    output_path = new_scratch_path(spark, "profiles")
    registers.update_players(tables.players, tables.register_lines, registers_path)
    players = Tables(spark, registers_path).players_in_full
    return answers.answer_profiles(
        tables.requests, players, history.profiles, output_path
    )


def profile_store(spark: SparkSession, data: str) -> DataFrame:
    """Return each player's latest profile after saving and reloading all monthly snapshots.

    A snapshot contains only the players rated in that month, each with their history to date.
    """
    location = new_scratch_path(spark, "profiles")
    monthly.save_profiles(History(spark, data).profiles, location)
    return monthly.load_profiles(spark, location).select(
        "player_id",
        "batch",
        "versions",
        "match_id",
        "team_id",
        "minutes",
        "contribution",
        "rating",
        "match_ids",
        "played",
    )


def chemistry_store(spark: SparkSession, data: str) -> DataFrame:
    """Return each pair's latest chemistry after saving and reloading all monthly snapshots.

    A snapshot contains only the pairs that shared a match in that month. Compare with
    ``previous`` to see the latest change.
    """
    location = new_scratch_path(spark, "chemistry")
    monthly.save_chemistry(History(spark, data).saved_profiles("kickoff"), location)
    latest_chemistry = monthly.load_chemistry(spark, location)
    return latest_chemistry.select(
        *PAIR_KEY, "batch", "versions", "chemistry", "previous"
    )
