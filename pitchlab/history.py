"""Shared pipeline that derives ratings from historical events and match records."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitchlab.operators.age_model import rating_by_age
from pitchlab.operators.chemistry import TEAM_SHEET_COLUMNS
from pitchlab.operators.lineups import lineup_strength_before_match
from pitchlab.operators.matches import listed_players, match_store, time_on_pitch
from pitchlab.operators.metrics import player_match_counters, player_match_metrics
from pitchlab.operators.ratings import (
    match_performance,
    metrics_with_minutes,
    rating_history,
)
from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import fits_broadcast
from pitchlab.plans.skew import SkewStats, lookup_join, compute_skew_stats
from pitchlab.rules import CLASSIC, Rules
from pitchlab.sources.tables import Tables


class History:
    """Lazy DataFrames for each stage of the historical pipeline under one set of rules.

    Args:
        only: Optional materialized table of distinct ``player_id`` values to restrict ratings to.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        rules: Rules = CLASSIC,
        only: DataFrame | None = None,
    ):
        self._only = only
        self.tables = Tables(spark, data_dir)
        self.rules = rules

    @cached_property
    def matches(self) -> DataFrame:
        """Deduplicated match records, one row per match."""
        return match_store(self.tables.records)

    @cached_property
    def rosters(self) -> DataFrame:
        """Deduplicated matches without per-player goals and cards."""
        return match_store(self.tables.rosters)

    @cached_property
    def scores(self) -> DataFrame:
        """Deduplicated matches without team sheets."""
        return match_store(self.tables.scores)

    @cached_property
    def appearances(self) -> DataFrame:
        """One row per match and listed player, with their playing time."""
        appearances = time_on_pitch(self.rosters, self.rules)
        if self._only is None:
            return appearances
        return lookup_join(
            appearances, self._only, ["player_id"], "left_semi", count_on=self.census
        )

    @cached_property
    def counters(self) -> DataFrame:
        """Event counts per match and player, for players with at least one event."""
        events = self.tables.events
        if self._only is not None and fits_broadcast(self._only):
            events = lookup_join(events, self._only, ["player_id"], "left_semi")
        return player_match_counters(events, self.rules)

    @cached_property
    def metrics(self) -> DataFrame:
        """Ratio metrics derived from the counters."""
        return player_match_metrics(self.counters)

    @cached_property
    def scored(self) -> DataFrame:
        """Appearances joined with their metrics."""
        # Hot and regular player keys are rated separately; materialize to scan events only once.
        metrics = materialize(self.metrics) if self.census.hot_hashes else self.metrics
        return metrics_with_minutes(self.appearances, metrics)

    @cached_property
    def census(self) -> SkewStats:
        """Skew statistics on roster entries per player, computed without scanning events."""
        return compute_skew_stats(listed_players(self.tables.rosters), ["player_id"])

    @cached_property
    def performances(self) -> DataFrame:
        """Appearances that count towards a rating, with their performance scores."""
        return match_performance(self.scored, self.census, self.rules)

    @cached_property
    def profiles(self) -> DataFrame:
        """Performances with the player's post-match rating."""
        return rating_history(self.scored, self.census, self.rules)

    @cached_property
    def age_points(self) -> DataFrame:
        """Profiles for which the player's age on the match date is known."""
        return rating_by_age(self.profiles, self.tables.players, self.census)

    @cached_property
    def lineup_strengths(self) -> DataFrame:
        """Pre-match strength, one row per match and starting lineup."""
        profiles = self.saved_profiles("seq", "starter", "played", "previous_rating")
        return lineup_strength_before_match(self.appearances, profiles, self.rules)

    def saved_profiles(self, *columns: str) -> DataFrame:
        """Materialize profiles for reuse, selecting ``columns`` and those needed to pair players."""
        return materialize(
            self.profiles.select(
                *dict.fromkeys([*TEAM_SHEET_COLUMNS, "change", *columns])
            )
        )
