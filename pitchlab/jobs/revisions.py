"""Incrementally update stored ratings and chemistry, processing only what has changed.

A rating is a fold over a career. It resumes from the stored state just before the player's
first changed match, so a new match reads no earlier one, and a late event only those after it.
Revised ratings are converted to signed deltas per pair, which are added to the stored values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.operators.chemistry import (
    apply_corrections,
    chemistry_corrections,
    pair_chemistry,
)
from pitchlab.operators.matches import MATCH_ORDER, sheet_ids_sql
from pitchlab.operators.metrics import (
    PLAYER_MATCH_KEY,
    player_match_metrics,
    sum_counters,
)
from pitchlab.operators.ratings import (
    metrics_with_minutes,
    rating_history,
    resumed_history,
)
from pitchlab.plans.actions import run_concurrently
from pitchlab.plans.narrowing import KeyFilter, KeyHistoryFilter
from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import repartition_by_hash
from pitchlab.plans.skew import lookup_join, compute_skew_stats
from pitchlab.rules import START_RATING, Rules
from pitchlab.session import COPARTITIONED_JOIN_SETTINGS, settings_for_now
from pitchlab.sources.league import (
    APPEARANCES,
    CAREERS,
    CHEMISTRY,
    COUNTERS,
    PAIR_CHANGES,
    PROFILES,
    ROSTERS,
)
from pitchlab.sources.store import RETRACTED, Draft, Table, Version

# Orders matches within a career. Structs compare field by field, with nulls first and equal.
_MATCH_SORT_KEY = f"struct({', '.join(MATCH_ORDER)})"


class _CareerSuffixes:
    """The career suffixes to recompute, each from the player's first changed match (``start``)."""

    def __init__(self, changed: DataFrame):
        starts = changed.groupBy("player_id").agg(
            *alias_columns(start=f"min({_MATCH_SORT_KEY})")
        )
        self.starts = materialize(starts)
        self.players = KeyHistoryFilter(self.starts, "player_id", "date(start.kickoff)")

    def read(
        self, version: Version, table: Table, starts: DataFrame | None = None
    ) -> DataFrame:
        """Read a table's rows within these suffixes, joined with the columns of ``starts``."""
        recent = version.read(table, self.players).filter(
            self.players.is_recent("match_date")
        )
        joined = lookup_join(
            recent, self.starts if starts is None else starts, ["player_id"], "inner"
        )
        return joined.filter(f"{_MATCH_SORT_KEY} >= start")


def _explode_team_sheets(sheets: DataFrame) -> DataFrame:
    return sheets.selectExpr(*MATCH_ORDER, f"explode({sheet_ids_sql()}) AS player_id")


def _find_changed_appearances(
    sheets: DataFrame, listed: DataFrame, counted: DataFrame
) -> DataFrame:
    """Find inserted, deleted or recounted appearances, ignoring events of unlisted players."""
    recounted = _explode_team_sheets(sheets).join(
        counted, PLAYER_MATCH_KEY, "left_semi"
    )
    return recounted.unionByName(listed.select(recounted.columns))


def _get_initial_career_states(
    before: Version, suffixes: _CareerSuffixes, stored: DataFrame
) -> DataFrame:
    """Return each career's state just before its ``start``, as the struct ``opening``.

    The state comes from the suffix's first stored rating, falling back to the stored career row.
    """
    prior_states = stored.groupBy("player_id").agg(
        *alias_columns(
            seq_before="min(seq) - 1", rating_before="min_by(previous_rating, seq)"
        )
    )
    state_columns = alias_columns(
        debut="if(debut < start, debut, NULL)",
        seq="coalesce(seq_before, seq, 0)",
        rating=f"coalesce(rating_before, rating, {START_RATING}D)",
    )
    return (
        suffixes.starts.join(
            before.read(CAREERS, suffixes.players), "player_id", "left"
        )
        .join(prior_states, "player_id", "left")
        .select("player_id", "start", *alias_columns(opening=F.struct(*state_columns)))
    )


def _build_careers(
    ratings: DataFrame,
    scored: DataFrame,
    rules: Rules,
    initial_states: DataFrame | None = None,
) -> DataFrame:
    """Build the ``CAREERS`` rows from ``ratings``, which were computed from ``scored``."""
    states = ratings.selectExpr(
        "player_id", f"{_MATCH_SORT_KEY} AS debut", "seq", "rating"
    )
    if rules.skip_unused_players:
        unrated = scored.filter("has_events AND NOT played")
        states = states.union(
            unrated.selectExpr("player_id", _MATCH_SORT_KEY, "0", f"{START_RATING}D")
        )
    if initial_states is not None:
        states = states.unionByName(initial_states.select("player_id", "opening.*"))
    aggregates = alias_columns(
        debut="min(debut)", seq="max(seq)", rating="max_by(rating, seq)"
    )
    return (
        states.groupBy("player_id")
        .agg(*aggregates)
        .withColumn(RETRACTED, F.isnull("debut"))
    )


def _diff_profiles(stored: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return new and changed profiles, plus a retraction for each deleted one."""
    key = F.struct(*PROFILES.key)
    values = F.struct(*(name for name in stored.columns if name not in PROFILES.key))
    # Including player_id lets rows already partitioned by player join without a shuffle.
    join_keys = ["player_id", "key"]
    return (
        ratings.select("player_id", *alias_columns(key=key, new=values))
        .join(
            stored.select("player_id", *alias_columns(key=key, old=values)),
            join_keys,
            "full",
        )
        .filter("new IS DISTINCT FROM old")
        .selectExpr("key.*", "new.*", f"new IS NULL AS {RETRACTED}")
    )


def _publish_pair_changes(draft: Draft, corrections: DataFrame) -> None:
    draft.write(
        PAIR_CHANGES, corrections.selectExpr("*", f"{draft.number}L AS version")
    )


def apply_pair_corrections(
    draft: Draft, corrections: DataFrame, players: KeyFilter, shares: int | None = None
) -> None:
    """Add ``chemistry_corrections`` to the stored pairs, retracting pairs with no matches left.

    Args:
        players: Must cover the players of all corrected pairs. Their other pairs are not read.
        shares: The bucket count of the stored pairs, if the corrections are co-partitioned.
    """
    pairs = apply_corrections(
        corrections, read_pairs_among(draft, players, in_place=bool(shares))
    )
    has_no_matches = F.expr("matches_together + matches_against = 0")
    draft.write(CHEMISTRY, pairs.withColumn(RETRACTED, has_no_matches), shares)


def read_pairs_among(
    version: Version, players: KeyFilter, in_place: bool = False
) -> DataFrame:
    """Read the stored chemistry of pairs whose players are both in ``players``.

    Args:
        in_place: Skip the filter on the second player, since it requires a shuffle.
    """
    pairs = version.read(CHEMISTRY, players)
    if in_place or CHEMISTRY.name not in version.folders:
        return pairs
    return players(pairs, "player_b")


def _read_match_profiles(
    before: Version, matches: KeyFilter, suffixes: _CareerSuffixes
) -> tuple[DataFrame, KeyFilter]:
    """Return all stored profiles for ``matches``, and their current and former listed players."""
    changed = suffixes.starts.select("player_id", "start.*")
    listed = _explode_team_sheets(before.read(ROSTERS, matches)).unionByName(changed)
    players = KeyHistoryFilter(listed, "player_id", "date(kickoff)")
    return (
        matches(before.read(PROFILES, players).filter(players.is_recent("match_date"))),
        players,
    )


def _revise_pairs(
    draft: Draft,
    revised: DataFrame,
    old: DataFrame,
    players: KeyFilter,
    rules: Rules,
    hot: bool,
) -> None:
    """Replace the chemistry contributions of matches whose profiles were revised."""
    upserts = revised.filter(f"NOT {RETRACTED}").drop(RETRACTED)
    new = upserts.unionByName(old.join(revised, PLAYER_MATCH_KEY, "left_anti"))
    num_buckets = None if hot else draft.shares_of(CHEMISTRY, players)
    with settings_for_now(
        draft.spark, COPARTITIONED_JOIN_SETTINGS if num_buckets else {}
    ):
        corrections = chemistry_corrections(old, new, rules, num_buckets)
    if PAIR_CHANGES.name in draft.folders:
        _publish_pair_changes(draft, corrections)
    else:
        apply_pair_corrections(draft, corrections, players, num_buckets)


def _score_appearances(
    appearances: DataFrame, counters: DataFrame, shares: int | None
) -> DataFrame:
    """Join metrics to appearances, preserving their partitioning for the fold and the write."""
    metrics = repartition_by_hash(player_match_metrics(counters), shares, "player_id")
    return metrics_with_minutes(appearances, metrics)


def rate_all(
    draft: Draft,
    listed: DataFrame,
    counted: DataFrame,
    rules: Rules,
    chemistry_apart: bool,
) -> None:
    """Write a store's initial ratings and pairs from all its appearances and counters."""
    skew_stats = compute_skew_stats(listed, ["player_id"])
    num_buckets = None if skew_stats.hot_hashes else draft.shares
    scored = _score_appearances(
        repartition_by_hash(listed.drop(RETRACTED), num_buckets, "player_id"),
        counted,
        num_buckets,
    )
    ratings = draft.write(
        PROFILES, rating_history(scored, skew_stats, rules), num_buckets
    )

    def write_chemistry() -> None:
        if chemistry_apart:
            _publish_pair_changes(
                draft, chemistry_corrections(ratings.limit(0), ratings, rules)
            )
        else:
            draft.write(
                CHEMISTRY,
                pair_chemistry(ratings, rules, shares=num_buckets),
                num_buckets,
            )

    run_concurrently(
        draft.spark,
        write_chemistry,
        lambda: draft.write(CAREERS, _build_careers(ratings, scored, rules)),
    )


def rate_changes(
    draft: Draft, listed: DataFrame, counted: DataFrame, rules: Rules, among: KeyFilter
) -> None:
    """Update ratings and pairs for the appearances and counters written in this transaction.

    Args:
        among: Must cover all matches in ``counted``.
    """
    before = draft.so_far()
    suffixes = _CareerSuffixes(
        _find_changed_appearances(before.read(ROSTERS, among), listed, counted)
    )
    if suffixes.players.listed == []:
        return
    stored = suffixes.read(before, PROFILES).drop("start")
    # Several steps read the appearances, so with many players, materialize to filter only once.
    has_many_players = suffixes.players.are_many()
    suffix_appearances = suffixes.read(before, APPEARANCES)
    if has_many_players:
        suffix_appearances = materialize(suffix_appearances.drop("start"))
    matches = KeyFilter(
        suffix_appearances.select("match_id").union(listed.select("match_id")),
        "match_id",
    )
    initial_states, counters = run_concurrently(
        draft.spark,
        lambda: materialize(_get_initial_career_states(before, suffixes, stored)),
        lambda: sum_counters(before.read(COUNTERS, matches), PLAYER_MATCH_KEY),
    )
    skew_stats = compute_skew_stats(suffix_appearances, ["player_id"])
    has_hot_keys = bool(skew_stats.hot_hashes)
    num_buckets = None if has_hot_keys else before.shares_of(PROFILES, suffixes.players)
    if has_many_players:
        suffix_appearances = repartition_by_hash(
            suffix_appearances, num_buckets, "player_id"
        )
        appearances = lookup_join(
            suffix_appearances,
            initial_states,
            ["player_id"],
            "inner",
            count_on=skew_stats,
        )
    else:
        appearances = suffixes.read(before, APPEARANCES, initial_states)
    scored = _score_appearances(appearances, counters, num_buckets)
    ratings = resumed_history(scored, skew_stats, rules)
    revised, (old, players) = run_concurrently(
        draft.spark,
        lambda: draft.write(PROFILES, _diff_profiles(stored, ratings), num_buckets),
        lambda: _read_match_profiles(before, matches, suffixes),
    )

    def write_careers() -> None:
        careers = _build_careers(
            suffixes.read(draft, PROFILES), scored, rules, initial_states
        )
        draft.write(
            CAREERS, repartition_by_hash(careers, num_buckets, "player_id"), num_buckets
        )

    run_concurrently(
        draft.spark,
        lambda: _revise_pairs(draft, revised, old, players, rules, has_hot_keys),
        write_careers,
    )
