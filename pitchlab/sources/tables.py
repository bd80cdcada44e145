"""Readers for the input tables, stored as ``<table>.parquet`` files or folders under one root."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.schemas import (
    INPUT_TABLES,
    MATCH_ROSTERS,
    MATCH_SCORES,
    OTHER_FIELDS,
    PLAYERS,
)
from pitchlab.sources.folders import Folder
from pitchlab.sources.streams import file_stream


def with_tag_ids(raw_events: DataFrame) -> DataFrame:
    """Flatten ``tags`` to an array of ids, the format that the operators expect."""
    return raw_events.withColumn("tags", F.col("tags.id"))


@dataclass(frozen=True)
class Tables:
    """Reads input tables on demand, using their predefined schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table by name, optionally pruning columns with a narrower schema."""
        reader = self.spark.read.schema(schema or INPUT_TABLES[name])
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def stream(self, name: str) -> DataFrame:
        """Stream a table's existing files, followed by any that are added to its folder."""
        subpath = f"{name}.parquet"
        if Folder(self.spark, self.folder).is_file(subpath):
            # The file stream source only accepts a single file as a glob pattern.
            subpath = "{" + subpath + "}"
        return (
            file_stream(self.spark)
            .schema(INPUT_TABLES[name])
            .parquet(f"{self.folder}/{subpath}")
        )

    @property
    def recorded_events(self) -> DataFrame:
        """Raw events from the provider, one row per action on the pitch."""
        return self.read("match_events")

    @property
    def events(self) -> DataFrame:
        """Events with ``tags`` flattened to ids."""
        return with_tag_ids(self.recorded_events)

    @property
    def records(self) -> DataFrame:
        """Match records, one row per delivery."""
        return self.read("match_records")

    @property
    def rosters(self) -> DataFrame:
        """Match records without player goals and cards, which account for most of their size."""
        return self.read("match_records", MATCH_ROSTERS)

    @property
    def scores(self) -> DataFrame:
        """Match records with each team pruned to its id and score."""
        return self.read("match_records", MATCH_SCORES)

    @property
    def feed_lines(self) -> DataFrame:
        """One row per text line received from the live feed."""
        return self.read("feed_lines")

    @property
    def players(self) -> DataFrame:
        """The player register."""
        return self.read("players")

    @property
    def players_in_full(self) -> DataFrame:
        """The player register, including ``other_fields`` if an update has added that column."""
        stored_players = self.spark.read.parquet(f"{self.folder}/players.parquet")
        if "other_fields" not in stored_players.columns:
            return self.players
        return self.read("players", f"{PLAYERS}, other_fields {OTHER_FIELDS}")

    @property
    def teams(self) -> DataFrame:
        """The club register."""
        return self.read("teams")

    @property
    def register_lines(self) -> DataFrame:
        """One row per line of the CSV files that update the registers."""
        return self.read("register_lines")

    @property
    def requests(self) -> DataFrame:
        """One JSON body per user request."""
        return self.read("requests")
