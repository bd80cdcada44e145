"""Player and team registers: CSV parsing, upserts and name lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import evaluate_once, alias_columns
from pitchlab.functions.text import split_csv_line, to_day, to_number
from pitchlab.plans.groups import first_per_key
from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import fits_broadcast
from pitchlab.plans.skew import lookup_join
from pitchlab.schemas import OTHER_FIELDS

# Maps each register column to its CSV header.
PLAYER_HEADERS = {
    "player_id": "Id",
    "name": "name",
    "role": "role",
    "birth_date": "birthDate",
    "birth_area": "birthArea",
    "foot": "foot",
    "height": "height",
    "weight": "weight",
}
TEAM_HEADERS = {"team_id": "Id", "name": "name"}

PLAYER_COLUMNS = tuple(PLAYER_HEADERS)
_PLAYER_DETAILS = PLAYER_COLUMNS[1:]


def _parse_csv_rows(lines: DataFrame, kind: str, headers: dict[str, str]) -> DataFrame:
    """Parse files of the given kind into string columns, using each file's first line as its header."""
    lines = lines.filter(F.col("kind") == kind)
    file_headers = first_per_key(lines, ["file_id"], ["line_no"]).select(
        "file_id", *alias_columns(header_line="line", header=split_csv_line("line"))
    )
    column_exprs = {
        name: f"nullif(get(fields, int(array_position(header, '{header_name}')) - 1), '')"
        for name, header_name in headers.items()
    }
    return (
        lookup_join(lines, file_headers, ["file_id"])
        .filter("line <> '' AND line IS DISTINCT FROM header_line")
        .withColumn("fields", evaluate_once(split_csv_line("line")))
        .select(
            "file_id",
            "line_no",
            "line",
            "header",
            "fields",
            *alias_columns(**column_exprs),
        )
    )


def read_players(lines: DataFrame) -> DataFrame:
    """Parse player CSV lines into typed rows, keeping unknown columns and flagging errors in ``problem``."""
    known_headers = tuple(PLAYER_HEADERS.values())
    typed = _parse_csv_rows(lines, "players", PLAYER_HEADERS).withColumns(
        {
            "player_id": to_number("player_id"),
            "birth_date": to_day("birth_date"),
            "height": to_number("height", "int"),
            "weight": to_number("weight", "int"),
        }
    )
    return typed.select(
        "file_id",
        "line_no",
        "line",
        *PLAYER_COLUMNS,
        *alias_columns(
            other_fields=f"""filter(
                transform(
                    coalesce(header, array()),
                    (title, i) -> struct(title AS name, nullif(get(fields, i), '') AS value)),
                field -> field.name NOT IN {known_headers})""",
            problem="""CASE
                WHEN player_id IS NULL THEN 'bad_id'
                WHEN name IS NULL THEN 'no_name'
                WHEN birth_date IS NULL THEN 'bad_birth_date' END""",
        ),
    )


def read_teams(lines: DataFrame) -> DataFrame:
    """Parse team CSV lines into typed rows, flagging validation errors in ``problem``."""
    typed = _parse_csv_rows(lines, "teams", TEAM_HEADERS).withColumn(
        "team_id", to_number("team_id")
    )
    problem_sql = (
        "CASE WHEN team_id IS NULL THEN 'bad_id' WHEN name IS NULL THEN 'no_name' END"
    )
    return typed.select(
        "file_id", "line_no", "line", *TEAM_HEADERS, *alias_columns(problem=problem_sql)
    )


def _upsert_action(has_changed: str) -> Column:
    return F.expr(f"""CASE
            WHEN stored IS NULL THEN 'inserted'
            WHEN {has_changed} THEN 'updated'
            ELSE 'unchanged' END""")


def _merge_other_fields_sql() -> str:
    """Build SQL listing incoming fields in header order, then stored fields missing from the header.

    Fields with duplicate header names are matched by order of occurrence.
    """
    incoming = "coalesce(other_fields, array())"
    stored = "coalesce(stored.other_fields, array())"
    occurrence_index = (
        f"size(filter(slice({incoming}, 1, i), earlier -> earlier.name = new.name))"
    )
    stored_field = (
        f"get(filter({stored}, old -> old.name = new.name), {occurrence_index})"
    )
    merged_field = f"named_struct('name', new.name, 'value', coalesce(new.value, {stored_field}.value))"
    stored_only_fields = (
        f"filter({stored}, old -> NOT array_contains({incoming}.name, old.name))"
    )
    return f"transform({incoming}, (new, i) -> {merged_field}) || {stored_only_fields}"


def merge_players(players: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert the valid rows of ``read_players`` into the register.

    Rows are deduplicated to each player's first line in the newest file. Empty fields keep their
    stored values, including in ``other_fields``, whose changes alone do not count as an update.
    """
    if "other_fields" not in players.columns:
        players = players.withColumn("other_fields", F.lit(None).cast(OTHER_FIELDS))
    updates = first_per_key(
        delivered.filter("problem IS NULL"),
        ["player_id"],
        [F.desc("file_id"), "line_no"],
    ).withColumn("birth_date", F.expr("string(birth_date)"))
    stored = players.select(
        "player_id", *alias_columns(stored=F.struct(*_PLAYER_DETAILS, "other_fields"))
    )
    merge_exprs = {name: f"coalesce({name}, stored.{name})" for name in _PLAYER_DETAILS}
    has_changed = " OR ".join(
        f"{expr} IS DISTINCT FROM stored.{name}" for name, expr in merge_exprs.items()
    )
    return stored.join(updates, "player_id", "full").select(
        "player_id",
        *alias_columns(
            **merge_exprs,
            other_fields=_merge_other_fields_sql(),
            action=_upsert_action(has_changed),
        ),
    )


def merge_teams(teams: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert the valid rows of ``read_teams``, using each team's first line in the newest file."""
    updates = (
        delivered.filter("problem IS NULL")
        .groupBy("team_id")
        .agg(
            *alias_columns(
                new_name="max_by(name, struct(file_id, ~line_no))", lines="count(*)"
            )
        )
    )
    name_sql = "coalesce(new_name, stored.name)"
    return (
        teams.selectExpr("team_id", "struct(name) AS stored")
        .join(updates, "team_id", "full")
        .select(
            "team_id",
            *alias_columns(
                name=name_sql,
                old_name="stored.name",
                valid_lines="coalesce(lines, 0)",
                action=_upsert_action(f"{name_sql} IS DISTINCT FROM stored.name"),
            ),
        )
    )


def players_by_name(players: DataFrame) -> DataFrame:
    """Deduplicate players by exact name, keeping the lowest ``player_id``."""
    return first_per_key(players.filter("name IS NOT NULL"), ["name"], ["player_id"])


def with_player_name(
    df: DataFrame, players: DataFrame, output_column: str = "name"
) -> DataFrame:
    """Add the player name for each row's ``player_id``; null if it is not in the register."""
    player_names = players.selectExpr("player_id", f"name AS {output_column}")
    return lookup_join(df, player_names, ["player_id"], costly=True)


def with_team_name(
    df: DataFrame, teams: DataFrame, output_column: str = "team_name"
) -> DataFrame:
    """Add the team name for each row's ``team_id``; null if it is not in the register."""
    return lookup_join(
        df,
        teams.selectExpr("team_id", f"name AS {output_column}"),
        ["team_id"],
        costly=True,
    )


def _with_names(
    df: DataFrame, player_names: DataFrame, team_names: DataFrame
) -> DataFrame:
    return lookup_join(
        lookup_join(df, player_names, ["player_id"]),
        team_names,
        ["team_id"],
        count_on=df,
    )


def named_events(events: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``player_name``, ``role`` and ``team_name`` to events, shuffling them at most once.

    When neither register can be broadcast, both are first joined to the distinct
    (player, team) pairs in the events to build a single lookup table.
    """
    player_names = players.selectExpr("player_id", "name AS player_name", "role")
    team_names = teams.selectExpr("team_id", "name AS team_name")
    if fits_broadcast(player_names) or fits_broadcast(team_names):
        joined = _with_names(events, player_names, team_names)
    else:
        id_columns = "player_id", "team_id"
        lookup = _with_names(
            materialize(events.select(*id_columns).distinct()), player_names, team_names
        )
        join_key = {"_ids": F.struct(*id_columns)}
        joined = lookup_join(
            events.withColumns(join_key),
            lookup.withColumns(join_key).drop(*id_columns),
            ["_ids"],
        )
    return joined.select(*events.columns, "player_name", "role", "team_name")
