"""Tests that incremental batches scale with the changed data and match a full backfill."""

import random
from datetime import datetime, timedelta
from functools import partial

import pytest

from pitchlab import CLASSIC, CORRECTED
from pitchlab.cli import main
from pitchlab.jobs import answers, league, revisions
from pitchlab.operators.ratings import resumed_history
from pitchlab.plans.narrowing import KeyFilter
from pitchlab.sources.league import (
    APPEARANCES,
    CAREERS,
    CHEMISTRY,
    PAIR_CHANGES,
    PROFILES,
)
from pitchlab.sources.store import Store
from pitchlab.streaming.chemistry import stream_chemistry
from pitchlab.streaming.ingest import ingest
from pitchlab.streaming.replay import Replay, replay
from pitchlab.streaming.sink import Sink
from tests.builders import (
    DUEL,
    PASS,
    SHOT,
    make_event,
    feed,
    make_df,
    make_match_record,
    make_team,
    write_tables,
)
from tests.compare import assert_rows_equal, rows_scanned

TEAM_SHEETS = make_team(1, [1, 2]), make_team(2, [3, 4], side="away")


def daily(match_id):
    return make_match_record(
        match_id, *TEAM_SHEETS, date_utc=str(datetime(1990, 1, 1) + timedelta(match_id))
    )


@pytest.fixture
def session(spark):
    """Return a session with AQE disabled and a low file open cost to simulate large files."""
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.enabled", "false")
    new_session.conf.set("spark.sql.files.openCostInBytes", "1000")
    return new_session


@pytest.mark.parametrize("earlier", [10, 10_000])
def test_career_is_recomputed_from_first_changed_match(
    session, tmp_path, monkeypatch, earlier
):
    match_ids = range(1, earlier + 1)
    events = [
        make_event(n, player, tags=[1801] * ((n + player) % 3))
        for n in match_ids
        for player in range(1, 5)
    ]
    records = list(map(daily, match_ids))
    data = write_tables(tmp_path / "data", match_records=records, match_events=events)
    location = league.backfill(session, data, f"{tmp_path}/store").location
    calls = []

    def spy_resumed_history(scored_df, *args):
        calls.append(
            (
                sorted(row["match_id"] for row in scored_df.collect()),
                rows_scanned(scored_df),
            )
        )
        return resumed_history(scored_df, *args)

    monkeypatch.setattr(revisions, "resumed_history", spy_resumed_history)
    new_items = [daily(earlier + 1), make_event(earlier + 1, 1)]
    late_items = [make_event(earlier - 2, 3, DUEL, [701])]
    for first_id, items in (1, new_items), (3, late_items):
        store = league.merge_feed(
            make_df(session, "feed_lines", feed(items, first_id)), location
        )

    recomputed_ids, scan_counts = zip(*calls, strict=True)
    assert recomputed_ids == ([earlier + 1] * 4, [*range(earlier - 2, earlier + 2)])
    # Expect two 1,000-row pages per player, out of 80,000 appearance and counter rows.
    assert max(scan_counts) < 13_000
    full_data = write_tables(
        tmp_path / "whole",
        match_records=records + new_items[:1],
        match_events=events + new_items[1:] + late_items,
    )
    backfilled = league.backfill(session, full_data, f"{tmp_path}/backfilled")
    for table in PROFILES, CAREERS, CHEMISTRY:
        assert_rows_equal(store.read(table), backfilled.read(table))


def test_very_late_event_does_not_scan_unrelated_careers(
    session, tmp_path, monkeypatch
):
    match_ids = range(1, 10_001)
    other_team = make_team(3, [5, 6])
    records = [
        *map(daily, match_ids),
        make_match_record(20_000, other_team, date_utc="1989-01-01 15:00:00"),
    ]
    events = [make_event(n, player) for n in match_ids for player in range(1, 5)] + [
        make_event(20_000, 5)
    ]
    data = write_tables(tmp_path / "data", match_records=records, match_events=events)
    location = league.backfill(session, data, f"{tmp_path}/store").location
    scan_counts = []
    original_revise_pairs = revisions._revise_pairs

    def record_rows_scanned(df):
        df.collect()
        scan_counts.append(rows_scanned(df))

    def spy_resumed_history(scored_df, *args):
        record_rows_scanned(scored_df)
        return resumed_history(scored_df, *args)

    def spy_revise_pairs(draft, revised, previous, *args):
        record_rows_scanned(previous)
        original_revise_pairs(draft, revised, previous, *args)

    monkeypatch.setattr(revisions, "resumed_history", spy_resumed_history)
    monkeypatch.setattr(revisions, "_revise_pairs", spy_revise_pairs)
    new_records = [
        daily(10_001),
        make_match_record(20_001, make_team(4, [7, 8]), date_utc="TBD"),
    ]
    new_events = [
        make_event(10_001, 1),
        make_event(20_000, 5, DUEL, [701]),
        make_event(20_001, 7),
    ]
    lines_df = make_df(session, "feed_lines", feed(new_records + new_events))
    store = league.merge_feed(lines_df, location)

    # Expect only a few pages of the four long careers' 40,000 appearance or profile rows.
    assert len(scan_counts) == 2 and 0 < min(scan_counts) and max(scan_counts) < 5_000
    full_data = write_tables(
        tmp_path / "whole",
        match_records=records + new_records,
        match_events=events + new_events,
    )
    backfilled = league.backfill(session, full_data, f"{tmp_path}/backfilled")
    for table in PROFILES, CAREERS, CHEMISTRY:
        assert_rows_equal(store.read(table), backfilled.read(table))


def make_out_of_order_feed(seed):
    """Return feed lines in random order.

    Includes rescheduled and undated matches, and events for benched and unlisted players.
    """
    rng = random.Random(seed)

    def make_random_record(match_id):
        players = rng.sample(range(1, 8), 5)
        kickoff = rng.choice(
            ["TBD", *(f"2023-08-0{day} 15:00:00" for day in range(1, 7))]
        )
        sheets = make_team(1, players[:2], players[2:4]), make_team(2, players[4:])
        return make_match_record(match_id, *sheets, date_utc=kickoff)

    def make_random_event():
        action = rng.choice(
            [(PASS, [1801]), (PASS, []), (DUEL, [701]), (SHOT, [1801, 101])]
        )
        return make_event(rng.randint(1, 8), rng.randint(1, 8), *action)

    items = [make_random_record(n % 8 + 1) for n in range(14)] + [
        make_random_event() for _ in range(24)
    ]
    return rng.sample(feed(rng.sample(items, len(items))), len(items))


@pytest.mark.parametrize(
    ("seed", "rules"), [(1, CLASSIC), (2, CORRECTED), (3, CORRECTED)]
)
def test_out_of_order_micro_batches_match_single_batch(spark, seed, rules):
    lines = make_out_of_order_feed(seed)
    job = partial(ingest, rules=rules)
    incremental_store = replay(
        [make_df(spark, "feed_lines", lines[n::5]) for n in range(5)], job
    )
    batch_store = replay([make_df(spark, "feed_lines", lines)], job)
    for table in APPEARANCES, PROFILES, CAREERS, CHEMISTRY:
        assert_rows_equal(incremental_store.read(table), batch_store.read(table))


def test_reads_only_pairs_among_changed_players(session, tmp_path):
    pairs_df = session.range(200_000).selectExpr(
        "id % 2 AS player_a",
        "id div 2 AS player_b",
        *(f"1L AS matches_{kind}" for kind in ("together", "against")),
        "0.5D AS chemistry",
    )
    with Store(session, str(tmp_path)).update() as draft:
        draft.write(CHEMISTRY, pairs_df)
    player_filter = KeyFilter(make_df(session, "id bigint", [(1,), (70_000,)]), "id")
    result_df = revisions.read_pairs_among(draft, player_filter).select(
        "player_a", "player_b"
    )
    assert sorted(result_df.collect()) == [(1, 1), (1, 70_000)]
    assert rows_scanned(result_df) <= 6_000


def test_chemistry_stream_sums_signed_deltas_to_match_batch_result(spark, tmp_path):
    # Line 1 arrives late and removes player 9 from the team sheet, retracting all their pairs.
    lines = feed(
        [
            daily(1),
            make_match_record(1, make_team(1, [1, 9]), TEAM_SHEETS[1]),
            *(make_event(1, n) for n in (1, 2, 3, 4, 9)),
        ]
        + [
            make_match_record(2, make_team(3, [5, 6])),
            make_event(2, 5),
            make_event(2, 6),
            make_event(2, 6, DUEL, [701]),
        ]
    )
    batches = [
        make_df(spark, "feed_lines", batch)
        for batch in (lines[1:7], lines[:1], lines[7:10])
    ]
    run = Replay(like=batches[0])
    job = partial(ingest, chemistry_apart=True)

    def ingest_batch(batch_df):
        run.deliver(batch_df)
        return run.catch_up(job)

    ingest_batch(batches[0])
    sink = Sink(
        Store(spark, f"{tmp_path}/pairs"), f"{tmp_path}/checkpoint", batch_seconds=None
    )
    stream_chemistry(run.store_location, sink).awaitTermination()
    assert not sink.store.read(CHEMISTRY).filter("player_b = 9").isEmpty()
    ingest_batch(batches[1])
    ratings_store = ingest_batch(batches[2])
    assert (
        ratings_store.read(PAIR_CHANGES)
        .filter("more_together + more_against < 0")
        .count()
        == 4
    )
    stream_chemistry(run.store_location, sink).awaitTermination()
    assert (sink.store.current.number, sink.store.current.notes["league_version"]) == (
        2,
        3,
    )

    previous_version = sink.store.current
    ingest_batch(make_df(spark, "feed_lines", lines[10:]))
    paths = {
        "store": run.store_location,
        "output": previous_version.location,
        "checkpoint": sink.checkpoint,
    }
    main(
        [
            "sum-chemistry",
            "--once",
            *(f"--{name}={path}" for name, path in paths.items()),
        ]
    )
    upserted_df = sink.store.refresh().changes_since(previous_version, CHEMISTRY)
    assert sorted(upserted_df.select("player_a", "player_b").collect()) == [
        (5, 6),
        (6, 6),
    ]
    batch_store = league.merge_feed(
        make_df(spark, "feed_lines", lines), f"{tmp_path}/league"
    )
    assert_rows_equal(sink.store.read(CHEMISTRY), batch_store.read(CHEMISTRY))

    with pytest.raises(ValueError, match="does not publish"):
        stream_chemistry(batch_store.location, sink)
    with pytest.raises(ValueError, match="no chemistry"):
        answers.RequestHandler(
            ratings_store.current,
            make_df(spark, "players", []),
            make_df(spark, "teams", []),
        )
