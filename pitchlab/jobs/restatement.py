"""Restate a league store to apply amended records and deduplicate events and matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.events import COUNTERS as COUNTER_NAMES
from pitchlab.jobs.league import apply_changes, open_existing_store, resolve_rules
from pitchlab.operators.audits import find_duplicate_fixtures
from pitchlab.operators.matches import match_store
from pitchlab.operators.metrics import PLAYER_MATCH_KEY, player_match_counters
from pitchlab.plans.groups import first_per_key
from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import get_bucket_count, input_bytes, get_shuffle_partitions
from pitchlab.plans.skew import lookup_join, compute_skew_stats
from pitchlab.rules import Rules
from pitchlab.sources.league import COUNTERS, LINES, MATCHES
from pitchlab.sources.store import RETRACTED, Store, Version
from pitchlab.sources.tables import Tables

_COUNTED_FIELDS = ("event_no", *PLAYER_MATCH_KEY, "event_type", "sub_type", "tags")
# Events are much larger in memory than on disk, so scale their size up when sizing partitions.
_EXPANSION_FACTOR = 8


def _find_changed_matches(
    version: Version, records: DataFrame, duplicate_id_map: DataFrame
) -> DataFrame:
    """Return the latest records missing from the store, plus retractions for duplicate matches."""
    existing_matches = version.read(MATCHES)
    upserts = (
        match_store(first_per_key(records, ["match_id"], [F.desc("record_no")]))
        .join(duplicate_id_map, "match_id", "left_anti")
        .join(
            existing_matches.filter("NOT from_feed"),
            ["match_id", "record_no"],
            "left_anti",
        )
        .selectExpr("*", "false AS from_feed", f"false AS {RETRACTED}")
    )
    retractions = existing_matches.join(duplicate_id_map, "match_id").selectExpr(
        "match_id", f"true AS {RETRACTED}"
    )
    return upserts.unionByName(retractions, allowMissingColumns=True)


def _recompute_counters(
    version: Version,
    recorded_events: DataFrame,
    duplicate_id_map: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Recompute additive counters from deduplicated recorded and feed events.

    Counters for duplicate matches are remapped to the original match. Feed events with a null
    ``event_no`` cannot be identified as duplicates, so ``line_id`` keeps them distinct.
    """
    feed_events = version.read(LINES).filter("kind = 'event'")
    events = recorded_events.select(*_COUNTED_FIELDS).unionByName(
        feed_events.selectExpr(
            *_COUNTED_FIELDS, "if(event_no IS NULL, line_id, NULL) AS line_id"
        ),
        allowMissingColumns=True,
    )
    skew_stats = compute_skew_stats(events, ["match_id"])
    # Deduplication and aggregation share one shuffle on match_id. Hot keys need two shuffles.
    non_skewed_events = (
        events.filter(~skew_stats.is_hot()) if skew_stats.hot_hashes else events
    )
    min_partitions = get_bucket_count(
        version.spark, input_bytes(events) * _EXPANSION_FACTOR
    )
    num_partitions = max(get_shuffle_partitions(version.spark), min_partitions)
    counters = player_match_counters(
        non_skewed_events.repartition(num_partitions, "match_id").distinct(), rules
    )
    if skew_stats.hot_hashes:
        skewed_counters = player_match_counters(
            events.filter(skew_stats.is_hot()).distinct(), rules
        )
        counters = counters.unionByName(skewed_counters)
    joined = lookup_join(counters, duplicate_id_map, ["match_id"], count_on=skew_stats)
    return joined.withColumn("match_id", F.coalesce("original_id", "match_id"))


def _compute_counter_deltas(version: Version, target_counters: DataFrame) -> DataFrame:
    """Return the deltas that bring the stored counters to the totals in ``target_counters``.

    A missing row is added even if it is all zeros, since any event initializes a player's rating.
    """
    negated_counters = version.read(COUNTERS).selectExpr(
        *PLAYER_MATCH_KEY,
        *(f"-{name} AS {name}" for name in COUNTER_NAMES),
        "true AS held",
    )
    return (
        target_counters.unionByName(negated_counters, allowMissingColumns=True)
        .groupBy(*PLAYER_MATCH_KEY)
        .agg(
            *alias_columns(
                held="max(held)", **{name: f"sum({name})" for name in COUNTER_NAMES}
            )
        )
        .filter(
            " OR ".join(["held IS NULL", *(f"{name} <> 0" for name in COUNTER_NAMES)])
        )
    )


def restate(spark: SparkSession, data_dir: str, location: str) -> Store:
    """Commit one corrected version of a store, writing only the changed rows.

    Each recorded match is updated to its latest record, and events are deduplicated. A match whose
    first record duplicates an earlier fixture is retracted, and its events are reassigned to the
    original. Ratings and pairs are updated accordingly, or deleted if no source rows remain.
    Merged feed lines are retained, and their events get the same corrections. Rerunning is a no-op
    unless more data has been merged.

    Args:
        data_dir: The directory of tables from which the store was backfilled.
    """
    tables = Tables(spark, data_dir)
    store = open_existing_store(spark, location)
    version = store.current
    rules = resolve_rules(store.current)
    duplicates = find_duplicate_fixtures(match_store(tables.scores)).filter(
        "is_duplicate"
    )
    duplicate_id_map = materialize(duplicates.select("match_id", "original_id"))
    matches = _find_changed_matches(version, tables.records, duplicate_id_map)
    counters = _recompute_counters(version, tables.events, duplicate_id_map, rules)
    with store.update() as txn:
        apply_changes(
            txn, matches, _compute_counter_deltas(version, counters), rules, late=True
        )
    return store
