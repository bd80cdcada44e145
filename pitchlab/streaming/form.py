"""Incrementally update each player's current form from an event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlab import schemas
from pitchlab.functions import alias_columns
from pitchlab.operators.matches import MATCH_ORDER
from pitchlab.operators.metrics import (
    PLAYER_MATCH_KEY,
    SCORES,
    COUNT_METRICS,
    player_match_metrics,
)
from pitchlab.operators.ratings import EPSILON
from pitchlab.plans.groups import top_per_key
from pitchlab.plans.narrowing import KeyFilter
from pitchlab.plans.skew import lookup_join
from pitchlab.rules import CLASSIC, Rules
from pitchlab.sources.store import Draft, Table, Version
from pitchlab.streaming.events import period_counters, upsert_and_sum_counters
from pitchlab.streaming.sink import Sink

# A match's weight in the form halves with each later match, and scores never exceed 2. Matches
# beyond the lookback add at most 2**-127, far below the precision of any form above ``EPSILON``.
FORM_LOOKBACK_MATCHES = 128

LIVE_METRICS = Table(
    "live_metrics",
    f"match_id bigint, player_id bigint, {schemas.METRICS}",
    key=tuple(PLAYER_MATCH_KEY),
    sought_by="match_id",
)
# Each player's most recent matches. An upsert replaces all rows for the player.
RECENT_METRICS = Table(
    "recent_metrics",
    f"{LIVE_METRICS.schema}, kickoff timestamp_ntz",
    key=("player_id",),
    sought_by="player_id",
)
CURRENT_FORM = Table(
    "current_form",
    f"player_id bigint, matches bigint, last_match_id bigint, {schemas.METRICS}",
    key=("player_id",),
    sought_by="player_id",
)


def _compute_updated_totals(
    snapshot: Version, updates: DataFrame, player_filter: KeyFilter
) -> DataFrame:
    """Add the updated metrics to each player's stored totals and subtract the rows they replace."""
    stored = snapshot.read(LIVE_METRICS, KeyFilter(updates, "match_id"))
    replaced = stored.join(updates, PLAYER_MATCH_KEY, "left_semi")
    return (
        snapshot.read(CURRENT_FORM, player_filter)
        .select("player_id", "matches", *COUNT_METRICS)
        .union(updates.selectExpr("player_id", "1", *COUNT_METRICS))
        .union(
            replaced.selectExpr(
                "player_id", "-1", *(f"-{name}" for name in COUNT_METRICS)
            )
        )
        .groupBy("player_id")
        .agg(
            *alias_columns(
                **{name: f"sum({name})" for name in ("matches", *COUNT_METRICS)}
            )
        )
    )


def _compute_current_form(recent_metrics: DataFrame) -> DataFrame:
    """Compute each player's form as an exponential moving average over their recent matches."""
    ema_args = f"0D, (form, score) -> (form + score) / 2, form -> if(form < {EPSILON}, 0D, form)"
    sorted_matches = F.sort_array(F.collect_list(F.struct(*MATCH_ORDER, *SCORES)))
    return (
        recent_metrics.groupBy("player_id")
        .agg(*alias_columns(recent=sorted_matches))
        .selectExpr(
            "player_id",
            "element_at(recent, -1).match_id AS last_match_id",
            *(f"aggregate(recent.{name}, {ema_args}) AS {name}" for name in SCORES),
        )
    )


def stream_career_form(
    events: DataFrame, sink: Sink, matches: DataFrame, rules: Rules = CLASSIC
) -> StreamingQuery:
    """Upsert the form of every player with a new event.

    Counters accumulate across batches, so a match that spans several batches counts once in
    the moving average, and a late event updates the form from its match onwards. Each batch reads
    at most ``FORM_LOOKBACK_MATCHES`` earlier matches per player, regardless of career length.

    Args:
        matches: A stored or materialized table with each match's ``kickoff``.
    """
    newest_first = [F.desc(name) for name in MATCH_ORDER]

    def upsert_form(txn: Draft, counters: DataFrame) -> None:
        snapshot = txn.so_far()
        updates = txn.write(
            LIVE_METRICS, player_match_metrics(upsert_and_sum_counters(txn, counters))
        )
        player_filter = KeyFilter(updates, "player_id")
        kickoffs = KeyFilter(updates, "match_id")(matches.select(*MATCH_ORDER))
        unchanged = snapshot.read(RECENT_METRICS, player_filter).join(
            updates, PLAYER_MATCH_KEY, "left_anti"
        )
        merged = unchanged.unionByName(lookup_join(updates, kickoffs, ["match_id"]))
        recent_metrics = top_per_key(
            merged, ["player_id"], newest_first, FORM_LOOKBACK_MATCHES
        )
        forms = _compute_current_form(txn.write(RECENT_METRICS, recent_metrics))
        txn.write(
            CURRENT_FORM,
            forms.join(
                _compute_updated_totals(snapshot, updates, player_filter), "player_id"
            ),
        )

    return sink.start(period_counters(events, sink.state_seconds, rules), upsert_form)
