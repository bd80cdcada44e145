"""Tests that streaming state stays bounded as matches finish and that expiry neither loses nor duplicates data."""

import time
from collections import Counter

import pytest

from pitchlab.sources.store import Store
from pitchlab.streaming import events, monitors
from pitchlab.streaming.ingest import read_feed
from pitchlab.streaming.replay import replay
from pitchlab.streaming.sink import Sink
from tests.builders import FEED_START, make_event, feed, make_df
from tests.compare import assert_rows_equal

MATCHES, PLAYERS = 6, 10


def match_lines(match_id):
    match_events = [
        make_event(match_id, n, event_no=100 * match_id + n) for n in range(PLAYERS)
    ]
    return feed(match_events, first_id=100 * match_id)


@pytest.mark.parametrize(
    ("job", "table", "keys_per_match"),
    [
        (events.stream_counters, events.LIVE_COUNTERS, PLAYERS),
        (events.stream_unique_events, events.UNIQUE_EVENTS, PLAYERS),
        (monitors.stream_match_bursts, monitors.BURSTS, 1),
    ],
)
def test_state_expires_without_dropping_late_data(
    strained, tmp_path, job, table, keys_per_match
):
    duplicate_line = match_lines(1)[0] | {"line_id": 900}
    (late_line,) = feed([make_event(1, 1, event_no=199)], first_id=901)
    input_batches = [
        *map(match_lines, range(1, MATCHES + 1)),
        [duplicate_line, late_line | {"sent_at": FEED_START}],
    ]
    (landing_dir := tmp_path / "feed").mkdir()
    sink = Sink(
        Store(strained, f"{tmp_path}/store"),
        f"{tmp_path}/checkpoint",
        0,
        state_seconds=1,
    )
    query = job(read_feed(strained, str(landing_dir)), sink)
    try:
        for lines in input_batches:
            make_df(strained, "feed_lines", lines).coalesce(1).write.parquet(
                str(landing_dir), "append"
            )
            query.processAllAvailable()
            time.sleep(sink.state_seconds)
    finally:
        query.stop()

    state_metrics = [
        progress.stateOperators[0]
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert len(state_metrics) == len(input_batches)
    assert max(metrics.numRowsTotal for metrics in state_metrics) <= 3 * keys_per_match
    assert not any(metrics.numRowsDroppedByWatermark for metrics in state_metrics)
    single_batch_store = replay(
        [make_df(strained, "feed_lines", sum(input_batches, []))], job
    )
    assert_rows_equal(sink.store.read(table), single_batch_store.read(table))


def test_batch_emits_cumulative_counters_for_updated_players(spark):
    batches = (
        match_lines(1),
        feed([make_event(1, 3)], 200),
        feed([make_event(1, 3), make_event(2, 4)], 300),
    )
    store = replay(
        [make_df(spark, "feed_lines", lines) for lines in batches],
        events.stream_counters,
    )
    emitted = store.current.changes_since(store.version(2), events.LIVE_COUNTERS)
    assert Counter(emitted.select("match_id", "player_id", "passes").collect()) == {
        (1, 3, 3): 1,
        (2, 4, 1): 1,
    }
