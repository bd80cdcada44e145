"""Parse and classify user requests, and resolve and validate their line-ups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab import schemas
from pitchlab.functions import evaluate_once, alias_columns
from pitchlab.functions.text import (
    CORRUPT_RECORD_FIELD,
    json_keys,
    parse_strict_json,
    to_day,
)
from pitchlab.operators.registers import players_by_name
from pitchlab.plans.sizes import repartition_for_parsing
from pitchlab.plans.skew import lookup_join
from pitchlab.rules import LINEUP_SIZE, ROLE_MINIMUMS

# Values of ``req_type``; match requests omit the field.
WIN_REQUEST = 1
PROFILE_REQUEST = 2

# Applied in this order to every request body before it is parsed.
_JSON_REPLACEMENTS = {"\t": "", "\n": "", ",}": "}", ",]": "]"}

SIDE_KEY = ["request_id", "side"]
ROLE_COUNTS = {
    "GK": "goalkeepers",
    "DF": "defenders",
    "MD": "midfielders",
    "FW": "forwards",
}


def _clean_request_body(body_col: str) -> Column:
    """Strip tabs, line feeds and trailing commas from a hand-written JSON body."""
    text = F.col(body_col)
    for substring, replacement in _JSON_REPLACEMENTS.items():
        text = F.replace(text, F.lit(substring), F.lit(replacement))
    return text


def read_requests(requests: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse request bodies and classify them by ``kind``.

    The kinds are ``win``, ``profile``, ``match``, ``unsupported`` and ``malformed``.
    ``squad1`` and ``squad2`` hold each team's key-value entries, excluding ``name``.

    Args:
        passthrough_cols: Additional input columns to include in the output.
    """
    # Re-parse a body for its keys only if it is corrupt or has no usable ``req_type``.
    is_valid_typed = F.expr(
        f"json.{CORRUPT_RECORD_FIELD} IS NULL AND json.req_type IS NOT NULL"
    )
    keys = F.when(is_valid_typed, F.array(F.lit("req_type"))).otherwise(
        json_keys("text")
    )
    parsed = (
        repartition_for_parsing(requests, F.col("request_id"))
        .select(
            "request_id",
            *passthrough_cols,
            *alias_columns(text=_clean_request_body("body")),
        )
        .withColumn(
            "json", evaluate_once(parse_strict_json("text", schemas.REQUEST_BODY))
        )
        .withColumn("keys", evaluate_once(keys))
        .withColumn("json", F.expr("if(keys IS NULL, NULL, json)"))
    )

    def squad_entries_sql(team_col: str) -> str:
        return f"""filter(
            coalesce(map_entries({team_col}), array()),
            (entry, index) -> entry.key <> 'name'
                AND array_position(map_keys({team_col}), entry.key) = index + 1)"""

    return parsed.select(
        "request_id",
        *passthrough_cols,
        *alias_columns(
            kind=f"""CASE
                WHEN keys IS NULL THEN 'malformed'
                WHEN json.req_type = {WIN_REQUEST} THEN 'win'
                WHEN json.req_type = {PROFILE_REQUEST} THEN 'profile'
                WHEN array_contains(keys, 'date') AND NOT array_contains(keys, 'req_type')
                    THEN 'match'
                ELSE 'unsupported' END""",
            date="json.date",
            label="json.label",
            name="json.name",
            team1="json.team1['name']",
            team2="json.team2['name']",
            squad1=squad_entries_sql("json.team1"),
            squad2=squad_entries_sql("json.team2"),
        ),
    )


def player_validation_fields(players: DataFrame) -> DataFrame:
    """Select the player columns used to validate a line-up; ``born`` is the parsed birth date."""
    return players.select(
        "player_id",
        "name",
        "role",
        "birth_date",
        *alias_columns(born=to_day("birth_date")),
    )


def resolve_players(rows: DataFrame, players: DataFrame) -> DataFrame:
    """Left join ``player_validation_fields`` on exact ``name``; unmatched rows get nulls."""
    return lookup_join(
        rows, players_by_name(player_validation_fields(players)), ["name"], costly=True
    )


def explode_request_squads(requests: DataFrame, players: DataFrame) -> DataFrame:
    """Explode win requests into one row per ``slot``, joined to the named player.

    A side with no slots keeps one row with a null ``slot``, so that it is still validated.

    Args:
        requests: The result of ``read_requests``.
    """
    slots = (
        requests.filter("kind = 'win'")
        .withColumn("day", to_day("date"))
        .selectExpr(
            "request_id",
            "day",
            "stack(2, 1, team1, squad1, 2, team2, squad2) AS (side, team, squad)",
        )
        .selectExpr(*SIDE_KEY, "day", "team", "inline_outer(squad) AS (slot, name)")
    )
    return resolve_players(slots, players)


def validate_squads(slots: DataFrame) -> DataFrame:
    """Validate each side in the output of ``explode_request_squads``.

    ``status`` is ``ok``, ``unknown_player`` or ``invalid_team``. ``members`` lists the side's
    distinct resolved players, sorted by id, with their birth date as ``born``. ``valid`` is true
    when both sides of the request are ok.
    """
    meets_role_minimums = " AND ".join(
        f"{ROLE_COUNTS[role]} >= {n}" for role, n in ROLE_MINIMUMS.items()
    )
    members_sql = (
        "collect_set(struct(player_id, born)) FILTER (WHERE player_id IS NOT NULL)"
    )
    sides = (
        slots.repartition("request_id")
        .groupBy(*SIDE_KEY, "day", "team")
        .agg(
            *alias_columns(
                slots="count(slot)",
                unknown="count(slot) - count(player_id)",
                members=f"sort_array({members_sql})",
                **{
                    name: f"count_if(role = '{role}')"
                    for role, name in ROLE_COUNTS.items()
                },
            )
        )
        .withColumn("distinct_players", F.expr("bigint(size(members))"))
    )
    status_sql = f"""CASE
        WHEN unknown > 0 THEN 'unknown_player'
        WHEN slots = {LINEUP_SIZE} AND distinct_players = {LINEUP_SIZE} AND {meets_role_minimums} THEN 'ok'
        ELSE 'invalid_team' END"""
    both_sides_ok = F.expr("bool_and(status = 'ok')").over(
        Window.partitionBy("request_id")
    )
    return sides.withColumn("status", F.expr(status_sql)).withColumn(
        "valid", both_sides_ok
    )


def valid_members(sides: DataFrame) -> DataFrame:
    """Explode the valid requests from ``validate_squads`` into one row per side and player."""
    return sides.filter("valid").selectExpr(*SIDE_KEY, "day", "inline(members)")
