"""Streaming queries that count feed events, deduplicate them and join them to match records."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlab.functions import alias_columns
from pitchlab.operators.feed import parse_events, parse_matches, route_feed
from pitchlab.operators.matches import sheet_ids_sql
from pitchlab.operators.metrics import (
    PLAYER_MATCH_KEY,
    counter_aggregates,
    sum_counters,
)
from pitchlab.plans.narrowing import KeyFilter
from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import repartition_by_hash
from pitchlab.plans.skew import lookup_join, compute_skew_stats
from pitchlab.rules import CLASSIC, Rules
from pitchlab.sources.league import COUNTERS
from pitchlab.sources.store import Draft, Table
from pitchlab.streaming.expiry import aggregate_by_period, upsert_and_read_periods
from pitchlab.streaming.sink import Sink

LIVE_COUNTERS = replace(COUNTERS, name="live_counters", key=tuple(PLAYER_MATCH_KEY))
PERIOD_COUNTERS = Table(
    "period_counters",
    f"{COUNTERS.schema}, period bigint",
    key=(*PLAYER_MATCH_KEY, "period"),
    sought_by="match_id",
)
UNIQUE_EVENTS = Table(
    "unique_events",
    """event_no bigint, feed_id bigint, sent_at timestamp_ntz, match_id bigint, player_id bigint,
    event_type int, sub_type int, tags array<int>""",
)
# Duplicates have the same ``sent_at`` as the original, so only that minute needs to be searched.
_EVENTS_BY_MINUTE = replace(
    UNIQUE_EVENTS,
    schema=f"{UNIQUE_EVENTS.schema}, sent_minute bigint",
    sought_by="sent_minute",
    bucketed=False,
)
_EVENT_DEDUP_KEY = (
    "event_no",
    "feed_id",
    "sent_at",
    *PLAYER_MATCH_KEY,
    "event_type",
    "sub_type",
    "tags",
)
WAITING_EVENTS = Table(
    "waiting_events",
    "line_id bigint, match_id bigint, player_id bigint, event_type int",
    sought_by="match_id",
)
KNOWN_MATCHES = Table(
    "known_matches",
    "match_id bigint, record_no bigint, label string, kickoff timestamp_ntz, squad array<bigint>",
    key=("match_id",),
    sought_by="match_id",
)
EVENTS_WITH_MATCH = Table(
    "events_with_match",
    f"""{WAITING_EVENTS.schema}, label string, kickoff timestamp_ntz, waited boolean,
    in_squad boolean""",
    key=("line_id",),
    sought_by="match_id",
)


def period_counters(events: DataFrame, period_seconds: int, rules: Rules) -> DataFrame:
    """Aggregate an event stream into counters per player, match and processing-time period."""
    valid_events = events.filter("match_id IS NOT NULL AND player_id IS NOT NULL")
    return aggregate_by_period(
        valid_events, PLAYER_MATCH_KEY, period_seconds, *counter_aggregates(rules)
    )


def upsert_and_sum_counters(draft: Draft, updates: DataFrame) -> DataFrame:
    """Upsert a batch of ``period_counters`` and return its keys' totals across all periods."""
    return sum_counters(
        upsert_and_read_periods(draft, PERIOD_COUNTERS, updates), PLAYER_MATCH_KEY
    )


def stream_counters(
    lines: DataFrame, sink: Sink, rules: Rules = CLASSIC
) -> StreamingQuery:
    """Upsert each player's match counters as they change.

    Streaming state only holds matches with recent events. Late events are always
    added to the stored counters for their match, regardless of the delay.
    """

    def upsert(draft: Draft, updates: DataFrame) -> None:
        draft.write(LIVE_COUNTERS, upsert_and_sum_counters(draft, updates))

    events = parse_events(route_feed(lines))
    return sink.start(period_counters(events, sink.state_seconds, rules), upsert)


def _append_deduplicated_events(draft: Draft, events: DataFrame) -> None:
    minute_sql = "timestampdiff(MINUTE, TIMESTAMP_NTZ'1970-01-01 00:00:00', sent_at)"
    events = events.selectExpr(
        *_EVENT_DEDUP_KEY, f"coalesce({minute_sql}, 0) AS sent_minute"
    )
    if UNIQUE_EVENTS.name in draft.folders:
        events = materialize(events)
        existing = draft.read(_EVENTS_BY_MINUTE, KeyFilter(events, "sent_minute"))
        conditions = [
            events[name].eqNullSafe(existing[name]) for name in _EVENT_DEDUP_KEY
        ]
        events = events.join(
            existing.filter("event_no IS NOT NULL"), conditions, "left_anti"
        )
    draft.write(_EVENTS_BY_MINUTE, events)


def stream_unique_events(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Append deduplicated events, with no lateness limit. Events without ``event_no`` are all kept.

    Streaming state removes duplicates within a period, and the store removes them across periods.
    An aggregation is used because ``dropDuplicates`` would shuffle all duplicates of an event to
    one task. An event is new to a period if it was first seen in the current batch.
    """
    fallback_id = F.expr("if(event_no IS NULL, line_id, NULL)")
    events = parse_events(route_feed(lines)).withColumn("own_line", fallback_id)
    batch_times = alias_columns(
        first_batch="min(batch_time)", last_batch="max(batch_time)"
    )
    aggregated = aggregate_by_period(
        events, [*_EVENT_DEDUP_KEY, "own_line"], sink.state_seconds, *batch_times
    )
    return sink.start(
        aggregated.filter("first_batch = last_batch"), _append_deduplicated_events
    )


def _join_events_to_matches(draft: Draft, lines: DataFrame) -> None:
    match_line = F.expr("if(kind = 'match', line, NULL)")
    routed = materialize(route_feed(lines).withColumn("line", match_line))
    batch_filter = KeyFilter(routed, "match_id")
    existing_matches = draft.read(KNOWN_MATCHES, batch_filter).selectExpr(
        "match_id AS id", "record_no AS first"
    )
    upserted_matches = draft.write(
        KNOWN_MATCHES,
        parse_matches(routed)
        .withColumn("squad", F.expr(sheet_ids_sql()))
        .join(
            existing_matches, F.expr("match_id = id AND first < record_no"), "left_anti"
        ),
    )
    # For each upserted match, reprocess buffered events and those joined to a superseded record.
    upserted_filter = KeyFilter(upserted_matches, "match_id")
    buffered = draft.read(WAITING_EVENTS, upserted_filter)
    to_reprocess = buffered.union(
        draft.read(EVENTS_WITH_MATCH, upserted_filter).select(buffered.columns)
    ).distinct()
    events = (
        parse_events(routed).filter("match_id IS NOT NULL").select(to_reprocess.columns)
    )
    events_to_join = to_reprocess.union(events)
    matches = draft.read(KNOWN_MATCHES, batch_filter)
    # Large batches are joined and written in shards; the shard count scales with the batch size.
    skew_stats = compute_skew_stats(events_to_join, ["match_id"])
    num_shards = None if skew_stats.hot_hashes else draft.shares

    def join_matches(df: DataFrame, how: str) -> DataFrame:
        repartitioned = repartition_by_hash(df, num_shards, "match_id")
        return lookup_join(
            repartitioned, matches, ["match_id"], how, count_on=skew_stats
        )

    flags = alias_columns(
        waited="record_no > line_id",
        in_squad="array_contains(squad, player_id) IS TRUE",
    )
    draft.write(
        EVENTS_WITH_MATCH,
        join_matches(events_to_join, "inner").select("*", *flags),
        num_shards,
    )
    draft.write(WAITING_EVENTS, join_matches(events, "left_anti"), num_shards)


def stream_events_with_match(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Join each event to its match record once one arrives, preferring the lowest line id.

    Only unmatched events are buffered, whereas a stream-stream join without a
    watermark would keep every event in state.
    """
    return sink.start(lines, _join_events_to_matches)
