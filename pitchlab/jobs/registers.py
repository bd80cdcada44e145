"""Merge incoming CSV lines into the player and team registers and write the result."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from pitchlab.operators.registers import (
    merge_players,
    merge_teams,
    read_players,
    read_teams,
)
from pitchlab.plans.scratch import materialize


def _update_register(
    table_name: str,
    updates: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> DataFrame:
    updates = materialize(updates)
    invalid = updates.filter("problem IS NOT NULL").select(
        "file_id", "line_no", "line", "problem"
    )
    invalid.write.parquet(f"{output_dir}/invalid_{table_name}.parquet")
    merged = merge_fn(updates)
    merged.write.parquet(f"{output_dir}/{table_name}.parquet")
    return merged.sparkSession.read.schema(merged.schema).parquet(
        f"{output_dir}/{table_name}.parquet"
    )


def update_players(players: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``players.parquet`` and ``invalid_players.parquet``, and return the former."""
    return _update_register(
        "players", read_players(lines), partial(merge_players, players), output_dir
    )


def update_teams(teams: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``teams.parquet`` and ``invalid_teams.parquet``, and return the merged teams."""
    return _update_register(
        "teams", read_teams(lines), partial(merge_teams, teams), output_dir
    )
