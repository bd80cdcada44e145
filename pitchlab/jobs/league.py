"""Load and maintain the league store of matches, player profiles and pair chemistry."""

from dataclasses import asdict
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchlab.history import History
from pitchlab.jobs.revisions import rate_all, rate_changes
from pitchlab.operators.chemistry import summarize_partners
from pitchlab.operators.feed import (
    REJECT_REASONS,
    parse_events,
    parse_matches,
    route_feed,
)
from pitchlab.operators.matches import sheet_ids_sql, time_on_pitch
from pitchlab.operators.metrics import player_match_counters
from pitchlab.plans.actions import run_concurrently
from pitchlab.plans.narrowing import KeyFilter
from pitchlab.plans.scratch import materialize
from pitchlab.rules import CLASSIC, Rules
from pitchlab.session import COPARTITIONED_JOIN_SETTINGS, settings_for_now
from pitchlab.sources.league import (
    APPEARANCES,
    CAREERS,
    CHEMISTRY,
    COUNTERS,
    FIXTURES,
    LINE_SOURCE_TYPES,
    LINES,
    MATCHES,
    ROSTERS,
    TABLES,
)
from pitchlab.sources.store import RETRACTED, Draft, Store, Version


def fixture_key(date_column: str) -> Column:
    """Hash a match's date string and label into the key that requests look it up by."""
    return F.xxhash64(date_column, "label").alias("fixture_key")


def open_existing_store(spark: SparkSession, location: str) -> Store:
    """Open a store, raising if it is missing so a mistyped path is not read as an empty league."""
    store = Store(spark, location)
    if not store.current.number:
        raise FileNotFoundError(f"there is no store at {location}")
    return store


def resolve_rules(version: Version, requested_rules: Rules | None = None) -> Rules:
    """Return the rules a store was built with; ``requested_rules`` sets them for a new store."""
    stored_rules = version.notes.get("rules")
    if stored_rules is None:
        return requested_rules or CLASSIC
    if CAREERS.name not in version.folders:
        raise ValueError(f"{version.location} has an older layout; backfill it again")
    rules = Rules.from_dict(stored_rules)
    if requested_rules not in (None, rules):
        raise ValueError(
            f"{version.location} was built with other rules; backfill it to switch"
        )
    return rules


def rejected_lines(store: Store) -> DataFrame:
    """Return merged feed lines that are neither matches nor events, with the rejection reason."""
    rejects = store.read(LINES).filter("kind = 'reject'")
    return rejects.select("line_id", "feed_id", "sent_at", "line", "reason")


def summarize_stored_partners(store: Store) -> DataFrame:
    """Materialize ``summarize_partners`` over the stored pairs, reusing their partitioning."""
    with settings_for_now(store.spark, COPARTITIONED_JOIN_SETTINGS):
        return materialize(summarize_partners(store.read(CHEMISTRY)))


def get_store_status(store: Store) -> dict[str, Any]:
    """Return a store's ingestion progress, rejected line counts and table fragmentation."""
    version = store.current
    reject_counts = rejected_lines(store).groupBy("reason").count()
    match_count, last_match_date = (
        store.read(MATCHES).selectExpr("count(*)", "string(max(match_date))").first()
    )
    return {
        "version": version.number,
        "matches": match_count,
        "last_match_day": last_match_date,
        "last_line_id": version.notes.get("last_line_id"),
        "rejected_lines": dict(reject_counts.take(len(REJECT_REASONS))),
        "folders": {name: len(folders) for name, folders in version.folders.items()},
        "rules": asdict(resolve_rules(version)),
    }


def _build_appearance_changes(
    matches: DataFrame, superseded: DataFrame | None, rules: Rules
) -> DataFrame:
    """Return appearance upserts, plus retractions for those found only in superseded records."""
    upserts = time_on_pitch(matches, rules).withColumn(RETRACTED, F.lit(False))
    if superseded is None:
        return upserts
    removed_keys = (
        superseded.withColumn("player_id", F.expr(f"explode({sheet_ids_sql()})"))
        .select(*APPEARANCES.key)
        .dropna(subset="player_id")
        .subtract(upserts.select(*APPEARANCES.key))
    )
    return upserts.unionByName(
        removed_keys.withColumn(RETRACTED, F.lit(True)), allowMissingColumns=True
    )


def apply_changes(
    txn: Draft,
    matches: DataFrame,
    counters: DataFrame,
    rules: Rules,
    late: bool,
    among: KeyFilter | None = None,
    chemistry_apart: bool = False,
) -> None:
    """Upsert or retract matches, increment the counters, and update ratings and chemistry.

    Args:
        late: Whether any of the matches may replace a stored record.
        among: An optional precomputed filter covering at least the matches in ``counters``.
        chemistry_apart: Whether a new store publishes ``PAIR_CHANGES`` instead of ``CHEMISTRY``.
    """
    base_version = txn.so_far()
    txn.notes["rules"] = asdict(rules)

    def write_matches_and_appearances() -> tuple[DataFrame, DataFrame]:
        written = txn.write(MATCHES, matches)
        superseded = (
            base_version.read(ROSTERS, KeyFilter(written, "match_id")) if late else None
        )
        return written, txn.write(
            APPEARANCES, _build_appearance_changes(written, superseded, rules)
        )

    (match_changes, appearance_changes), counter_deltas = run_concurrently(
        txn.spark, write_matches_and_appearances, lambda: txn.write(COUNTERS, counters)
    )
    if CAREERS.name in base_version.folders:
        update_ratings = partial(
            rate_changes, among=among or KeyFilter(counter_deltas, "match_id")
        )
    else:
        update_ratings = partial(rate_all, chemistry_apart=chemistry_apart)
    run_concurrently(
        txn.spark,
        lambda: update_ratings(txn, appearance_changes, counter_deltas, rules),
        lambda: txn.write(
            FIXTURES, match_changes.select(fixture_key("date_text"), "match_id")
        ),
    )


def _drop_already_merged_lines(
    txn: Draft, base_version: Version, routed: DataFrame, id_filter: Column
) -> DataFrame:
    """Deduplicate the lines just written against the store, rewriting them only if needed."""
    existing_lines = base_version.read(LINES).filter(id_filter)
    if routed.join(existing_lines, "line_id", "left_semi").isEmpty():
        return routed
    txn.folders[LINES.name] = base_version.folders[LINES.name]
    return txn.write(LINES, routed.join(existing_lines, "line_id", "left_anti"))


def merge_lines(
    txn: Draft,
    lines: DataFrame,
    rules: Rules | None = None,
    chemistry_apart: bool = False,
) -> None:
    """Merge feed lines whose ``line_id`` is not yet in the store, regardless of arrival order.

    Backfilled match records take precedence. For other matches, the line with the lowest ID wins.
    The min and max IDs are observed during the write. They usually exceed the store's high-water
    mark, in which case no stored lines are read.
    """
    base_version = txn.so_far()
    rules = resolve_rules(txn, rules)
    id_bounds = Observation()
    missing_columns = (name for name in LINE_SOURCE_TYPES if name not in lines.columns)
    lines = lines.withColumns(
        {name: F.lit(None).cast(LINE_SOURCE_TYPES[name]) for name in missing_columns}
    )
    routed = txn.write(
        LINES,
        route_feed(lines)
        .withColumn("line", F.expr("if(kind = 'event', NULL, line)"))
        .observe(id_bounds, F.min("line_id"), F.max("line_id")),
    )
    min_id, max_id = id_bounds.get.values()
    if min_id is None:
        return
    high_water_mark = base_version.notes.get("last_line_id", min_id - 1)
    txn.notes["last_line_id"] = max(high_water_mark, max_id)
    if min_id <= high_water_mark:
        routed = _drop_already_merged_lines(
            txn, base_version, routed, F.col("line_id").between(min_id, max_id)
        )

    match_filter = KeyFilter(routed, "match_id")
    existing_matches = txn.read(MATCHES, match_filter).selectExpr(
        "match_id AS known_id", "if(from_feed, record_no, NULL) AS known_line"
    )
    existing_has_priority = F.expr(
        "match_id = known_id AND (known_line IS NULL OR known_line < record_no)"
    )
    matches = parse_matches(routed).join(
        existing_matches, existing_has_priority, "left_anti"
    )
    matches = matches.withColumn("from_feed", F.lit(True))
    counters = player_match_counters(parse_events(routed), rules)
    apply_changes(
        txn,
        matches,
        counters,
        rules,
        min_id <= high_water_mark,
        match_filter,
        chemistry_apart,
    )


def backfill(
    spark: SparkSession, data_dir: str, location: str, rules: Rules = CLASSIC
) -> Store:
    """Build the store from the historical tables in ``data_dir``, overwriting its contents."""
    history = History(spark, data_dir, rules)
    store = Store(spark, location)
    with store.update(replace=True) as txn:
        txn.size_like(history.tables.recorded_events, history.tables.records)
        matches = history.matches.withColumn("from_feed", F.lit(False))
        apply_changes(txn, matches, history.counters, rules, late=False)
    return store


def merge_feed(lines: DataFrame, location: str) -> Store:
    """Merge a DataFrame of feed lines into the store. The merge is idempotent."""
    store = Store(lines.sparkSession, location)
    with store.update() as txn:
        txn.size_like(lines)
        merge_lines(txn, lines)
    return store


def compact(spark: SparkSession, location: str) -> Store:
    """Compact each table into one directory, dropping superseded and retracted rows."""
    store = open_existing_store(spark, location)
    with store.update() as txn:
        for table in TABLES:
            txn.compact(table)
    return store
