"""Feed monitoring: hourly volume and per-match activity sessions (bursts)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlab.functions import alias_columns
from pitchlab.functions.events import goal_flags
from pitchlab.operators.feed import parse_events, route_feed
from pitchlab.plans.narrowing import KeyFilter
from pitchlab.rules import CLASSIC, UNIDENTIFIED_PLAYER, Rules
from pitchlab.sources.store import Draft, Table
from pitchlab.streaming.expiry import aggregate_by_period, upsert_and_read_periods
from pitchlab.streaming.sink import Sink

# An inactivity gap longer than this ends a burst. Must divide 60 evenly.
SESSION_GAP_MINUTES = 10

FEED_HEALTH = Table(
    "feed_health",
    """feed_id bigint, hour_start timestamp_ntz, line_count bigint, match_lines bigint,
    event_lines bigint, rejects bigint, unidentified bigint""",
    key=("feed_id", "hour_start"),
)
PERIOD_HEALTH = Table(
    "period_health",
    f"{FEED_HEALTH.schema}, hour bigint, period bigint",
    key=("hour", "feed_id", "period"),
    sought_by="hour",
    bucketed=False,
)
# All bursts of a match are replaced together, since a late event can merge two of them.
BURSTS = Table(
    "bursts",
    """match_id bigint, first_sent timestamp_ntz, last_sent timestamp_ntz, event_count bigint,
    goals bigint""",
    key=("match_id",),
)
SLOTS = Table(
    "burst_slots",
    f"{BURSTS.schema}, slot timestamp_ntz, period bigint",
    key=("match_id", "slot", "period"),
    sought_by="match_id",
)


def _slot_start(minutes: int) -> Column:
    """Truncate ``sent_at`` to a multiple of ``minutes``, independent of the session time zone."""
    hour_args = "year(sent_at), month(sent_at), day(sent_at), hour(sent_at)"
    return F.expr(
        f"make_timestamp_ntz({hour_args}, minute(sent_at) - minute(sent_at) % {minutes}, 0)"
    )


def stream_feed_health(lines: DataFrame, sink: Sink) -> StreamingQuery:
    """Count each feed's lines by kind and ``sent_at`` hour, and upsert the hours that change."""
    count_exprs = {
        "line_count": "count(*)",
        "match_lines": "count_if(kind = 'match')",
        "event_lines": "count_if(kind = 'event')",
        "rejects": "count_if(kind = 'reject')",
        "unidentified": f"count_if(kind = 'event' AND player_id = {UNIDENTIFIED_PLAYER})",
    }

    def upsert_counts(draft: Draft, updates: DataFrame) -> None:
        epoch_hour = F.expr(
            "coalesce(24L * unix_date(date(hour_start)) + hour(hour_start), 0)"
        )
        periods = upsert_and_read_periods(
            draft, PERIOD_HEALTH, updates.withColumn("hour", epoch_hour)
        )
        sum_exprs = alias_columns(**{name: f"sum({name})" for name in count_exprs})
        draft.write(FEED_HEALTH, periods.groupBy(*FEED_HEALTH.key).agg(*sum_exprs))

    routed = route_feed(lines).withColumn("hour_start", _slot_start(60))
    hourly_counts = aggregate_by_period(
        routed, FEED_HEALTH.key, sink.state_seconds, *alias_columns(**count_exprs)
    )
    return sink.start(hourly_counts, upsert_counts)


def _merge_slots(slots: DataFrame) -> DataFrame:
    """Sessionize adjacent slots into bursts. A match has at most six slots per hour."""
    match_window = Window.partitionBy("match_id").orderBy("slot")
    gap = F.col("first_sent") - F.lag("last_sent").over(match_window)
    agg_exprs = alias_columns(
        first_sent="min(first_sent)",
        last_sent="max(last_sent)",
        event_count="sum(event_count)",
        goals="sum(goals)",
    )
    return (
        slots.groupBy("match_id", "slot")
        .agg(*agg_exprs)
        .withColumn(
            "after_silence", gap > F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
        )
        .withColumn("burst", F.count_if("after_silence").over(match_window))
        .groupBy("match_id", "burst")
        .agg(*agg_exprs)
    )


def _update_bursts(draft: Draft, changed_slots: DataFrame) -> None:
    match_filter = KeyFilter(draft.write(SLOTS, changed_slots), "match_id")
    draft.write(BURSTS, _merge_slots(draft.read(SLOTS, match_filter)))


def stream_match_bursts(
    lines: DataFrame, sink: Sink, rules: Rules = CLASSIC
) -> StreamingQuery:
    """Upsert each match's event bursts, including those that are still open.

    A session window would need a watermark on ``sent_at``, which drops late events. Instead, state
    holds tumbling windows (slots) the size of the session gap, so a slot never spans two bursts.
    """
    events = parse_events(route_feed(lines)).filter("match_id IS NOT NULL")
    agg_exprs = alias_columns(
        first_sent="min(sent_at)",
        last_sent="max(sent_at)",
        event_count="count(*)",
        goals=f"count_if({goal_flags(rules.codes)['goals']})",
    )
    slotted_events = events.withColumn("slot", _slot_start(SESSION_GAP_MINUTES))
    slots = aggregate_by_period(
        slotted_events, ["match_id", "slot"], sink.state_seconds, *agg_exprs
    )
    return sink.start(slots, _update_bursts)
