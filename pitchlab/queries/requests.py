"""Queries that answer user requests, and the steps on the way to a winning chance."""

from pyspark.sql import DataFrame, SparkSession

from pitchlab.functions import alias_columns
from pitchlab.history import History
from pitchlab.operators import (
    age_model,
    clustering,
    prediction,
    ratings,
    reports,
    requests,
)
from pitchlab.operators.chemistry import PAIR_KEY
from pitchlab.operators.registers import PLAYER_COLUMNS
from pitchlab.operators.requests import ROLE_COUNTS, SIDE_KEY
from pitchlab.plans.actions import run_concurrently
from pitchlab.plans.scratch import materialize
from pitchlab.queries.models import feature_columns
from pitchlab.rules import CLASSIC, CORRECTED, Rules
from pitchlab.sources.tables import Tables


def _parse_requests(spark: SparkSession, data: str) -> DataFrame:
    return requests.read_requests(Tables(spark, data).requests)


def _resolve_squad_slots(spark: SparkSession, data: str) -> DataFrame:
    return requests.explode_request_squads(
        _parse_requests(spark, data), Tables(spark, data).players
    )


def _validate_sides(spark: SparkSession, data: str) -> DataFrame:
    return requests.validate_squads(_resolve_squad_slots(spark, data))


def _materialize_valid_sides(spark: SparkSession, data: str) -> DataFrame:
    return materialize(_validate_sides(spark, data).filter("valid"))


def _materialize_sides_and_profiles(history: History, *columns: str) -> list[DataFrame]:
    """Materialize the validated line-ups and ``saved_profiles`` concurrently."""
    spark = history.tables.spark
    data = history.tables.folder
    return run_concurrently(
        spark,
        lambda: materialize(_validate_sides(spark, data)),
        lambda: history.saved_profiles(*columns),
    )


def read_requests(spark: SparkSession, data: str) -> DataFrame:
    """Parse each request body into columns.

    Bodies are often written by hand, so tabs, line feeds and trailing commas are tolerated.
    """
    size_columns = alias_columns(size1="size(squad1)", size2="size(squad2)")
    return (
        _parse_requests(spark, data).select("*", *size_columns).drop("squad1", "squad2")
    )


def request_squads(spark: SparkSession, data: str) -> DataFrame:
    """Resolve each name in a win request to a registered player.

    Names must match exactly. If several players share a name, the lowest id is used.
    """
    slots = _resolve_squad_slots(spark, data).filter("slot IS NOT NULL")
    return slots.select(*SIDE_KEY, "slot", "name", "player_id", "role", "birth_date")


def validate_squad(spark: SparkSession, data: str) -> DataFrame:
    """Check that each requested line-up has eleven known players and meets the role minimums.

    Reports why a line-up was rejected. Always returns two rows per win request.
    """
    return _validate_sides(spark, data).select(
        *SIDE_KEY,
        "slots",
        "unknown",
        "distinct_players",
        *ROLE_COUNTS.values(),
        "status",
    )


def ratings_as_of_request(spark: SparkSession, data: str) -> DataFrame:
    """Return each requested player's latest rating before the request date.

    This is a point-in-time lookup, whereas predictions use the full history regardless of date.
    A match without a kickoff time falls back to its date; one without a date is always included.
    """
    lookup_keys = (
        _resolve_squad_slots(spark, data)
        .select(*SIDE_KEY, "slot", "player_id", "day")
        .dropna()
    )
    return ratings.ratings_as_of(lookup_keys, History(spark, data).scored).drop("day")


def _member_features(spark: SparkSession, data: str) -> DataFrame:
    members = requests.valid_members(_materialize_valid_sides(spark, data))
    return clustering.build_member_features(members, History(spark, data).profiles)


def cold_start_players(spark: SparkSession, data: str) -> DataFrame:
    """Return the requested players with fewer than five matches and their clustering features.

    They have too little history for individual chemistry. Only valid requests are included.
    """
    cold_start_members = _member_features(spark, data).filter("cold_start")
    return cold_start_members.select(
        *SIDE_KEY, "player_id", "matches_played", *feature_columns(), "clustered"
    )


def request_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Cluster the cold-start players of each win request.

    Each request gets its own k-means model with up to five clusters, each labelled by its lowest
    player id. The assignment is deterministic for a given set of players.
    """
    members = _member_features(spark, data).filter("clustered")
    return clustering.cluster_request_players(members).drop("cold_start")


def squad_pairs(spark: SparkSession, data: str) -> DataFrame:
    """Return the chemistry of every player pair in each valid requested line-up.

    Shows which pairs raise or lower a line-up's chemistry. Pairs with no history default to 0.5.
    """
    sides, profiles = _materialize_sides_and_profiles(History(spark, data))
    chemistry = prediction.requested_chemistry(sides, profiles)
    return prediction.squad_pairs(sides, chemistry).select(
        *SIDE_KEY, *PAIR_KEY, "known", "chemistry"
    )


def squad_chemistry(spark: SparkSession, data: str) -> DataFrame:
    """Compute the mean chemistry of each valid requested line-up.

    This is one of the two terms of a side's chemistry coefficient: the mean of its 66
    ``squad_pairs``.
    """
    return prediction.squad_chemistry(squad_pairs(spark, data))


def cluster_chemistry(spark: SparkSession, data: str) -> DataFrame:
    """Compute each side's chemistry within its clusters of cold-start players.

    This is the other term of a side's chemistry coefficient. It is 0 for a side without
    cold-start players.
    """
    sides, profiles = _materialize_sides_and_profiles(
        History(spark, data), *ratings.STATE_INPUTS
    )
    chemistry = prediction.requested_chemistry(sides, profiles)
    terms = prediction.chemistry_terms(sides, profiles, chemistry)
    return terms.select(*SIDE_KEY, "members", "clusters", "cluster_chemistry")


def predict_ratings(spark: SparkSession, data: str) -> DataFrame:
    """Predict each requested player's rating on the request date with the age model.

    The player's own rating is not a feature, so players of the same age get the same prediction.
    """
    model = age_model.train_age_model(History(spark, data).age_points)
    predictions = age_model.predict_ratings(
        requests.valid_members(_validate_sides(spark, data)), model
    )
    return predictions.select(*SIDE_KEY, "player_id", "age", "predicted_rating")


def retired_players(spark: SparkSession, data: str) -> DataFrame:
    """Return the requested players that the age model classifies as retired.

    A predicted rating below 0.2 rejects the request, so this shows which players cause rejections.
    """
    return age_model.retired_players(
        predict_ratings(spark, data), Tables(spark, data).players
    )


def _predictions(spark: SparkSession, data: str, rules: Rules) -> DataFrame:
    history = History(spark, data, rules)
    sides, profiles = _materialize_sides_and_profiles(
        history, "match_date", *ratings.STATE_INPUTS
    )
    players = history.tables.players
    model = age_model.train_age_model(
        age_model.rating_by_age(profiles, players, history.census)
    )
    return prediction.predict_win(sides, players, profiles, rules, line=model)


def predict_win(spark: SparkSession, data: str) -> DataFrame:
    """The winning chances of each two requested line-ups.

    One row per win request. A side's strength is a chemistry coefficient times its mean
    predicted rating, and the chance is 50 percent plus half the difference. Numbers are null
    unless the status is ``ok``.
    """
    return _predictions(spark, data, CLASSIC).selectExpr(
        "request_id",
        "team1",
        "team2",
        "status",
        "rating1",
        "rating2",
        "coefficient1 AS coefficient",
        "strength1",
        "strength2",
        "chance1",
        "chance2",
    )


def predict_win_corrected(spark: SparkSession, data: str) -> DataFrame:
    """The winning chances of each two requested line-ups, under the corrected rules.

    Each side uses its own chemistry, so swapping the sides swaps the answer.
    """
    return _predictions(spark, data, CORRECTED).select(
        "request_id",
        "status",
        "rating1",
        "rating2",
        "core1",
        "core2",
        "strength1",
        "strength2",
        "chance1",
        "chance2",
    )


def _profile_answers(spark: SparkSession, data: str, rules: Rules) -> DataFrame:
    players = Tables(spark, data).players
    profile_requests = materialize(
        _parse_requests(spark, data)
        .filter("kind = 'profile'")
        .select("request_id", "kind", "name")
    )
    requested_player_ids = players.join(
        profile_requests.select("name").distinct(), "name"
    ).select("player_id")
    history = History(spark, data, rules, only=materialize(requested_player_ids))
    return reports.player_profile(profile_requests, players, history.profiles, rules)


def player_profile(spark: SparkSession, data: str) -> DataFrame:
    """Return the register entry and last-match metrics of each requested player.

    Under the classic rules ``fouls`` holds own goals, ``goals`` the contribution, ``own_goals``
    goals and ``percent_shots_on_target`` 100 times the fouls.
    """
    answers = _profile_answers(spark, data, CLASSIC)
    return answers.select(
        "request_id", "status", *PLAYER_COLUMNS, *reports.PROFILE_FIGURES
    )


def player_profile_corrected(spark: SparkSession, data: str) -> DataFrame:
    """Return each requested player's last-match metrics and career totals under the corrected rules.

    Every column holds the metric it is named after, taken from matches in which the player played.
    """
    return _profile_answers(spark, data, CORRECTED).select(
        "request_id",
        "status",
        "player_id",
        "name",
        "matches_played",
        *reports.PROFILE_FIGURES,
        "rating",
        "career_fouls",
        "career_goals",
        "career_own_goals",
    )


def career_profile(spark: SparkSession, data: str) -> DataFrame:
    """Return each requested player's profile metrics as career totals and running form.

    These are less noisy than last-match metrics and cover every match in which the player had an
    event.
    """
    history = History(spark, data)
    current_form = ratings.current_form(
        ratings.career_form(materialize(history.metrics), history.matches)
    )
    return reports.career_profile(
        _parse_requests(spark, data), history.tables.players, current_form
    ).select(
        "request_id", "status", "player_id", "name", "matches", *reports.PROFILE_FIGURES
    )


def match_report(spark: SparkSession, data: str) -> DataFrame:
    """Return the result, venue, scorers and carded players of each requested match.

    Matches are looked up by exact date and label. Arrays with no incidents are empty, not
    null.
    """
    history = History(spark, data)
    tables = history.tables
    return reports.match_report(
        _parse_requests(spark, data), history.matches, tables.players, tables.teams
    )
