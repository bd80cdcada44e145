"""Match records and their team sheets.

Each team sheet is nested in a single record, so after ``match_store`` team
sheets are processed row by row, without a join or a shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.text import to_count, to_day, to_moment
from pitchlab.plans.groups import first_per_key
from pitchlab.rules import CLASSIC, FULL_TIME, Rules

# Matches are ordered by kickoff, nulls first.
MATCH_ORDER = ("kickoff", "match_id")
# Match columns denormalized onto derived rows to avoid downstream joins.
MATCH_CONTEXT_COLUMNS = (
    "match_id",
    "competition_id",
    "season",
    "gameweek",
    "kickoff",
    "match_date",
)


def match_store(records: DataFrame) -> DataFrame:
    """Keep the first ingested record of each match and parse its date.

    ``date_text`` is ``date_utc`` up to its first space, and ``match_date`` is the parsed
    date, if valid. ``kickoff`` also requires a valid time.
    """
    date_text = F.substring_index("date_utc", " ", 1)
    return first_per_key(records, ["match_id"], ["record_no"]).withColumns(
        {
            "kickoff": to_moment("date_utc"),
            "date_text": date_text,
            "match_date": to_day(date_text),
        }
    )


def listed_ids_sql(team: str, *fields: str) -> str:
    """Build SQL for the player ids in a team's formation fields, treating null arrays as empty."""
    id_arrays = (
        f"coalesce({team}.formation.{field}.player_id, array())" for field in fields
    )
    return f"concat({', '.join(id_arrays)})"


def sheet_ids_sql(teams: str = "teams_data") -> str:
    """Build SQL for the player ids of an array of teams, with each line-up before its bench."""
    return f"flatten(transform({teams}, t -> {listed_ids_sql('t', 'lineup', 'bench')}))"


def listed_players(records: DataFrame) -> DataFrame:
    """Return one ``player_id`` per team sheet entry, as a cheap upper bound on appearances."""
    return records.selectExpr(f"explode({sheet_ids_sql()}) AS player_id").dropna()


def explode_squads(matches: DataFrame) -> DataFrame:
    """Return one row per listed player, numbered team by team with the bench before the line-up."""

    def entries_sql(field: str) -> str:
        return f"""transform(
            filter(coalesce(t.formation.{field}, array()), p -> p.player_id IS NOT NULL),
            p -> struct(t.team_id, t.side, {field == "lineup"} AS starter, p AS player))"""

    sheet_sql = f"flatten(transform(teams_data, t -> concat({entries_sql('bench')}, {entries_sql('lineup')})))"
    return matches.selectExpr("*", f"posexplode({sheet_sql}) AS (index, entry)").select(
        "competition_id",
        "season",
        "match_id",
        *alias_columns(
            position="index + 1",
            team_id="entry.team_id",
            side="entry.side",
            player_id="entry.player.player_id",
            starter="entry.starter",
            goals=to_count("entry.player.goals"),
            own_goals=to_count("entry.player.own_goals"),
            yellow_card=to_count("entry.player.yellow_cards") > 0,
            red_card=to_count("entry.player.red_cards") > 0,
        ),
    )


def substitution_minutes(matches: DataFrame) -> DataFrame:
    """Return one row per match and listed player, with their substitution minutes.

    ``minute_in``, ``minute_out`` and ``last_minute`` come from the team's last substitution with
    a non-null minute that brings the player on, takes them off, or does either. Duplicate players
    keep their first entry. ``sheet_size`` counts all of the match's team sheet entries.
    """
    previous_player_ids = sheet_ids_sql("slice(teams_data, 1, team_index)")
    teams = matches.selectExpr(
        *MATCH_CONTEXT_COLUMNS,
        "teams_data",
        "posexplode(teams_data) AS (team_index, team)",
    ).select(
        *MATCH_CONTEXT_COLUMNS,
        *alias_columns(
            sheet_size=f"size({sheet_ids_sql()})",
            team_id="team.team_id",
            starters=f"size(array_except({listed_ids_sql('team', 'lineup')}, {previous_player_ids}))",
            listed=f"array_except({listed_ids_sql('team', 'lineup', 'bench')}, {previous_player_ids})",
            newest_first="reverse(filter(team.formation.substitutions, s -> s.minute IS NOT NULL))",
        ),
    )
    players = (
        teams.select(
            "*",
            *alias_columns(
                ins="newest_first.player_in", outs="newest_first.player_out"
            ),
        )
        .selectExpr("*", "posexplode_outer(listed) AS (index, player_id)")
        .filter("player_id IS NOT NULL")
    )
    sub_in_index = "nullif(array_position(ins, player_id), 0)"
    sub_out_index = "nullif(array_position(outs, player_id), 0)"
    return players.select(
        *MATCH_CONTEXT_COLUMNS,
        "sheet_size",
        "player_id",
        "team_id",
        *alias_columns(
            starter="index < starters",
            minute_in=f"element_at(newest_first, int({sub_in_index})).minute",
            minute_out=f"element_at(newest_first, int({sub_out_index})).minute",
            last_minute=f"element_at(newest_first, int(least({sub_in_index}, {sub_out_index}))).minute",
        ),
    )


def time_on_pitch(matches: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Build appearances with the minutes at which each listed player came on and went off.

    Unused substitutes get 0 for both. Cards and extra time are ignored.
    """
    substitute_on, starter_off, substitute_off = (
        ("minute_in", "minute_out", "minute_out")
        if rules.exact_substitutions
        else ("last_minute", "last_minute", "NULL")
    )
    minutes_sql = "bigint(off_minute) - on_minute"
    appearances = substitution_minutes(matches).select(
        "*",
        *alias_columns(
            on_minute=f"if(starter, 0, coalesce({substitute_on}, 0))",
            off_minute=f"""CASE
                WHEN starter THEN coalesce({starter_off}, {FULL_TIME})
                WHEN {substitute_on} IS NOT NULL THEN coalesce({substitute_off}, {FULL_TIME})
                ELSE 0 END""",
        ),
    )
    return appearances.drop("minute_in", "minute_out", "last_minute").withColumn(
        "minutes",
        F.expr(
            f"greatest({minutes_sql}, 0)" if rules.no_negative_minutes else minutes_sql
        ),
    )


def sendings_off(matches: DataFrame) -> DataFrame:
    """Return the ``sent_off`` minute of each red-carded player in each match."""
    red_card_minute = to_count("player.red_cards")
    return (
        matches.selectExpr("match_id", "explode(teams_data.formation) AS formation")
        .selectExpr(
            "match_id", "explode(array(formation.lineup, formation.bench)) AS players"
        )
        .selectExpr("match_id", "explode(players) AS player")
        .filter(red_card_minute > 0)
        .groupBy("match_id", "player.player_id")
        .agg(*alias_columns(sent_off=F.min(red_card_minute)))
    )


def decided_matches(matches: DataFrame) -> DataFrame:
    """Filter to played matches with exactly two distinct teams, both with a score."""
    return matches.filter(
        """status = 'Played' AND size(teams_data) = 2
        AND get(teams_data, 0).team_id <> get(teams_data, 1).team_id
        AND get(teams_data, 0).score IS NOT NULL AND get(teams_data, 1).score IS NOT NULL"""
    )


def home_and_away(matches: DataFrame) -> DataFrame:
    """Add ``home`` and ``away`` structs, keeping only matches with exactly two distinct teams."""

    def team_sql(side: str) -> str:
        return f"get(filter(teams_data, team -> team.side = '{side}'), 0)"

    with_sides = matches.select(
        "*", *alias_columns(home=team_sql("home"), away=team_sql("away"))
    )
    return with_sides.filter("size(teams_data) = 2 AND home.team_id <> away.team_id")


def goal_margins(matches: DataFrame) -> DataFrame:
    """Compute the goal margin (home score minus away score) of each decided match."""
    return home_and_away(decided_matches(matches)).selectExpr(
        "match_id",
        "season",
        "home.team_id AS home_id",
        "away.team_id AS away_id",
        "bigint(home.score) - away.score AS margin",
    )
