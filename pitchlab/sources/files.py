"""Readers for raw files, for use when the input tables are not available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.text import to_number
from pitchlab.operators.registers import PLAYER_HEADERS, TEAM_HEADERS
from pitchlab.plans.scratch import materialize
from pitchlab.sources.manifest import list_files, read_files


def _read_csv(spark: SparkSession, path: str, headers: dict[str, str]) -> DataFrame:
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    mapped_columns = {
        name: raw_df[header] if header in raw_df.columns else F.lit(None).cast("string")
        for name, header in headers.items()
    }
    extra_columns = [
        f"`{header}`" for header in raw_df.columns if header not in headers.values()
    ]
    return raw_df.select(*alias_columns(**mapped_columns), *extra_columns)


def read_players_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the player register from CSV files that share a schema. Unknown columns pass through."""
    numeric_types = {"player_id": "bigint", "height": "int", "weight": "int"}
    raw_df = _read_csv(spark, path, PLAYER_HEADERS)
    typed_df = raw_df.withColumns(
        {name: to_number(name, dtype) for name, dtype in numeric_types.items()}
    )
    return typed_df.filter("player_id IS NOT NULL")


def read_teams_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the club register from CSV files that share a schema."""
    typed_df = _read_csv(spark, path, TEAM_HEADERS).withColumn(
        "team_id", to_number("team_id")
    )
    return typed_df.filter("team_id IS NOT NULL")


def read_request_files(
    spark: SparkSession, path: str, known: DataFrame | None = None
) -> DataFrame:
    """Read one request per ``file``, including empty, hidden and unusually named files.

    The ``request_id`` is a hash of the file path, so it is stable across runs.

    Args:
        path: A file, folder or glob pattern, as accepted by ``list_files``.
        known: The ``request_id`` values of already processed files, which are skipped.
    """
    request_id = F.xxhash64("path").alias("request_id")
    manifest = list_files(spark, path).select(request_id, "path")
    if known is not None:
        manifest = manifest.join(known.select("request_id"), "request_id", "left_anti")
    return materialize(
        read_files(manifest).select(request_id, *alias_columns(body="content"), "file")
    )
