"""Tests for joining a large event backlog to match records."""

import pyarrow.parquet as pq

from pitchlab.sources.store import Store
from pitchlab.sources.tables import Tables
from pitchlab.streaming import events
from pitchlab.streaming.sink import Sink
from tests.builders import feed, write_tables
from tests.costs import bucketing_session, make_repeated_matches


def test_event_bucket_writes_are_split_across_tasks(spark, tmp_path):
    season = make_repeated_matches(200, 2)
    lines = feed(season["match_events"] + season["match_records"][1:])
    data_dir = write_tables(tmp_path / "data", feed_lines=lines)
    session = bucketing_session(
        spark, (tmp_path / "data/feed_lines.parquet").stat().st_size // 2
    )
    sink = Sink(
        Store(session, f"{tmp_path}/store"),
        f"{tmp_path}/checkpoint",
        batch_seconds=None,
    )
    stream = Tables(session, data_dir).stream("feed_lines")
    events.stream_events_with_match(stream, sink).awaitTermination()

    joined_events = sink.store.read(events.EVENTS_WITH_MATCH).filter(
        "waited AND in_squad"
    )
    assert (joined_events.count(), sink.store.read(events.WAITING_EVENTS).count()) == (
        796,
        4,
    )
    files = (tmp_path / "store/events_with_match").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 796 / 6
