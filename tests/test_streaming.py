"""Test that streaming results match batch results across batch boundaries and restarts."""

import os
from datetime import timedelta

import pytest

from pitchlab import CORRECTED
from pitchlab.jobs import answers, league
from pitchlab.operators.age_model import rating_by_age, train_age_model
from pitchlab.operators.metrics import player_match_counters, player_match_metrics
from pitchlab.operators.ratings import career_form, current_form
from pitchlab.sources.league import APPEARANCES, CHEMISTRY, LINES, MATCHES, PROFILES
from pitchlab.sources.store import Store
from pitchlab.sources.tables import with_tag_ids
from pitchlab.streaming import form
from pitchlab.streaming.events import (
    EVENTS_WITH_MATCH,
    UNIQUE_EVENTS,
    stream_events_with_match,
    stream_unique_events,
)
from pitchlab.streaming.ingest import ingest, ingest_feed, read_feed
from pitchlab.streaming.monitors import BURSTS, stream_match_bursts
from pitchlab.streaming.recovery import ingest_with_interruption
from pitchlab.streaming.replay import replay
from pitchlab.streaming.reports import ANSWERS, stream_answers
from pitchlab.streaming.sink import Sink
from tests.builders import (
    DUEL,
    FEED_START,
    FOUL,
    SHOT,
    make_event,
    feed,
    make_df,
    make_player,
    make_match_record,
    requests,
    make_team,
    make_win_request,
    write_tables,
)
from tests.compare import assert_rows_equal

OLD, MIDDLE, NEW = (
    make_match_record(
        match_id,
        make_team(1, [1, 2], [3], [(3, 2, 70)]),
        make_team(2, [4, 5], side="away"),
    )
    for match_id in (1, 2, 3)
)
UNRELATED_MATCH_RECORD = make_match_record(4, make_team(3, [8, 9]))
# Some events arrive before their match record, the oldest match is last, and one line is not JSON.
FEED = [
    *[
        NEW,
        make_event(3, 1),
        make_event(3, 4, DUEL, [701]),
        UNRELATED_MATCH_RECORD,
        make_event(4, 8),
        make_event(2, 2),
    ],
    *[
        make_event(2, 1, SHOT, [1801, 101]),
        "made-up noise",
        MIDDLE,
        make_event(3, 3),
        make_event(99, 1),
    ],
    *[
        NEW | {"teams_data": []},
        make_event(1, 3),
        make_event(1, 5),
        make_event(3, 1, tags=[]),
        OLD,
    ],
]


def parts(spark, *boundaries):
    lines = feed(FEED)
    return [
        make_df(spark, "feed_lines", lines[start:end])
        for start, end in zip((0, *boundaries), (*boundaries, None))
    ]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    events = [item for item in FEED if "event_no" in item]
    records = [OLD, MIDDLE, NEW, UNRELATED_MATCH_RECORD]
    history_dir = tmp_path_factory.mktemp("history")
    return write_tables(history_dir, match_events=events, match_records=records)


@pytest.fixture(scope="module")
def backfilled(spark, history, tmp_path_factory):
    return league.backfill(spark, history, str(tmp_path_factory.mktemp("backfilled")))


def assert_same_league(actual, expected):
    assert actual.read(MATCHES).count() == expected.read(MATCHES).count()
    for table in PROFILES, CHEMISTRY:
        assert_rows_equal(actual.read(table), expected.read(table))


def test_interrupted_ingest_matches_backfill(spark, backfilled):
    store = ingest_with_interruption(parts(spark, 6, 11))
    assert_same_league(store, backfilled)
    assert any("/matches/" in folder for folder in store.unused_folders())
    assert store.current.number == 3
    assert store.read(LINES).count() == len(FEED)
    rejected_df = league.rejected_lines(store).select("line", "reason")
    assert rejected_df.collect() == [("made-up noise", "not_object")]


def test_stream_applies_and_persists_store_rules(spark, history, tmp_path):
    store = replay(
        parts(spark, 1, 15), lambda lines_df, sink: ingest(lines_df, sink, CORRECTED)
    )
    assert_same_league(store, league.backfill(spark, history, str(tmp_path), CORRECTED))
    assert league.resolve_rules(Store(spark, store.location).current) == CORRECTED


def test_store_rejects_mismatched_rules(backfilled):
    with pytest.raises(ValueError, match="other rules"):
        league.resolve_rules(backfilled.current, CORRECTED)


def test_merge_skips_previously_merged_lines(spark, backfilled, tmp_path):
    lines_df = make_df(spark, "feed_lines", feed(FEED))
    league.merge_feed(lines_df.filter("line_id % 2 = 1"), str(tmp_path))
    league.merge_feed(lines_df, str(tmp_path))
    assert_same_league(league.compact(spark, str(tmp_path)), backfilled)


def test_backfill_overwrites_existing_data(spark, history, backfilled, tmp_path):
    existing_items = [make_match_record(7, make_team(1, [1, 2])), make_event(7, 1)]
    league.merge_feed(make_df(spark, "feed_lines", feed(existing_items)), str(tmp_path))
    assert_same_league(league.backfill(spark, history, str(tmp_path)), backfilled)


def test_processing_time_stream_reads_text_files_in_arrival_order(
    spark, backfilled, tmp_path
):
    landing_dir, store_dir, checkpoint_dir = (
        tmp_path / name for name in ("feed", "store", "checkpoint")
    )
    landing_dir.mkdir()
    lines = [row["line"] for row in feed(FEED)]
    for arrival_index, (name, file_lines) in enumerate(
        {"z": lines[:4], "a": lines[4:13]}.items()
    ):
        (landing_dir / name).write_text("\n".join(file_lines))
        os.utime(
            landing_dir / name,
            (0, (landing_dir / name).stat().st_mtime - 60 + arrival_index),
        )
    query = ingest_feed(
        spark, str(landing_dir), str(store_dir), str(checkpoint_dir), "text"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "m").write_text("\n".join(lines[13:]))
        (tmp_path / "m").rename(landing_dir / "m")
        query.processAllAvailable()
    finally:
        query.stop()
    store = Store(spark, str(store_dir))
    assert_same_league(store, backfilled)

    restarted_query = ingest_feed(
        spark, str(landing_dir), str(store_dir), str(checkpoint_dir), "text", None
    )
    restarted_query.awaitTermination()
    assert Store(spark, str(store_dir)).current == store.current


def test_retrying_published_batch_is_idempotent(spark, tmp_path):
    landing_dir = str(tmp_path / "feed")
    checkpoint_dir = tmp_path / "checkpoint"
    first, second, unnumbered = feed(
        [make_event(1, 1, event_no=number) for number in (1, 2, None)]
    )

    def ingest_lines(*lines):
        make_df(spark, "feed_lines", list(lines)).write.mode("append").parquet(
            landing_dir
        )
        sink = Sink(
            Store(spark, str(tmp_path / "store")),
            str(checkpoint_dir),
            batch_seconds=None,
        )
        stream_unique_events(read_feed(spark, landing_dir), sink).awaitTermination()
        return sorted(
            row["event_no"] or 0 for row in sink.store.read(UNIQUE_EVENTS).collect()
        )

    assert ingest_lines(first, first | {"line_id": 7}, unnumbered) == [0, 1]
    # Simulate a crash between publishing the batch and writing the checkpoint commit log.
    for commit_file in (checkpoint_dir / "commits").iterdir():
        commit_file.unlink()
    assert ingest_lines(
        first | {"line_id": 8}, second, unnumbered | {"line_id": 9}
    ) == [0, 0, 1, 2]
    assert "RocksDB" in (checkpoint_dir / "offsets" / "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_event_merges_two_bursts(strained):
    def make_goal_batch(*minute_offsets):
        lines = feed([make_event(1, 1, SHOT, [101])] * len(minute_offsets))
        for line, offset in zip(lines, minute_offsets, strict=True):
            line["sent_at"] = FEED_START + timedelta(minutes=offset)
        return make_df(strained, "feed_lines", lines)

    store = replay(
        [make_goal_batch(5, 25, 35.001), make_goal_batch(15, 15)], stream_match_bursts
    )
    bursts = store.read(BURSTS).orderBy("first_sent").collect()
    actual = [(row["last_sent"] - row["first_sent"], row["goals"]) for row in bursts]
    assert actual == [(timedelta(minutes=20), 4), (timedelta(0), 1)]


@pytest.mark.parametrize("order", [(2, 1, 0), (1, 0, 2)])
@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (ingest, [MATCHES, APPEARANCES, PROFILES, CHEMISTRY]),
        (stream_events_with_match, [EVENTS_WITH_MATCH]),
    ],
)
def test_keeps_record_with_lowest_line_id_regardless_of_arrival_order(
    spark, job, tables, order
):
    # The amendment drops player 2, adds 6, moves 3 to the other team and makes the match the latest.
    amended_record = make_match_record(
        1,
        make_team(1, [1, 6]),
        make_team(2, [3, 4, 5]),
        label="New",
        date_utc=NEW["date_utc"],
    )
    lines = feed(
        [OLD, make_event(1, 2), make_event(2, 1)]
        + [amended_record, make_event(1, 6), make_event(1, 3)]
        + [
            make_match_record(2, make_team(1, [1, 2, 6])),
            make_event(1, 1, DUEL, [701]),
            make_event(1, 4),
        ]
    )
    batches = [make_df(spark, "feed_lines", lines[3 * n : 3 * n + 3]) for n in order]
    out_of_order_store = replay(batches, job)
    single_batch_store = replay([make_df(spark, "feed_lines", lines)], job)
    for table in tables:
        assert_rows_equal(
            out_of_order_store.read(table), single_batch_store.read(table)
        )


def test_backfilled_record_takes_precedence_over_feed_lines(
    spark, history, backfilled, tmp_path
):
    league.backfill(spark, history, str(tmp_path))
    amended_df = make_df(
        spark, "feed_lines", feed([NEW | {"teams_data": []}], first_id=-5)
    )
    assert_same_league(league.merge_feed(amended_df, str(tmp_path)), backfilled)


def test_text_ingest_preserves_feed_ids(spark, tmp_path):
    for feed_id in 7, 8:
        (tmp_path / "feed" / f"feed_id={feed_id}").mkdir(parents=True)
        (tmp_path / "feed" / f"feed_id={feed_id}" / "lines").write_text("a\nb")
    paths = [str(tmp_path / name) for name in ("feed", "store", "checkpoint")]
    ingest_feed(spark, *paths, "text", None).awaitTermination()
    lines_df = Store(spark, paths[1]).read(LINES).select("line_id", "feed_id", "line")
    assert sorted(lines_df.collect()) == [
        (1, 7, "a"),
        (2, 7, "b"),
        (3, 8, "a"),
        (4, 8, "b"),
    ]


def test_streaming_form_matches_batch_with_bounded_lookback(spark):
    career_events = [make_event(n, 0, tags=[1801] * (n % 3)) for n in range(2, 400)]
    late_events = [
        make_event(1, 0, FOUL),
        make_event(5, 0, FOUL),
        make_event(398, 0, tags=[]),
        make_event(400, 0, DUEL, [701]),
    ]
    kickoffs_df = make_df(
        spark, "match_id bigint, kickoff timestamp_ntz", [(3, FEED_START)]
    )
    batches = [
        make_df(spark, "match_events", events)
        for events in (career_events, late_events)
    ]
    store = replay(
        batches,
        lambda events_df, sink: form.stream_career_form(
            with_tag_ids(events_df), sink, kickoffs_df
        ),
    )
    metrics_df = player_match_metrics(
        player_match_counters(with_tag_ids(batches[0].union(batches[1])))
    )
    assert_rows_equal(
        store.read(form.CURRENT_FORM),
        current_form(career_form(metrics_df, kickoffs_df)),
    )
    assert store.read(form.RECENT_METRICS).count() == form.FORM_LOOKBACK_MATCHES


def test_streaming_answers_match_batch_after_league_update(spark, tmp_path):
    roles = ["GK", "DF", "DF", "DF", "MD", "MD", "FW", "FW", "FW", "FW", "FW"]
    older_ids = range(1, 12)
    younger_ids = range(12, 23)
    players = [
        make_player(n, roles[n % 11], birth_date=f"{1980 + n}-01-01")
        for n in [*older_ids, *younger_ids]
    ]
    dimension_dfs = make_df(spark, "players", players), make_df(spark, "teams", [])
    league_dir = f"{tmp_path}/league"
    requests_dir = tmp_path / "inbox"
    requests_dir.mkdir()

    def merge_match(match_id, duel_player_ids):
        events = [make_event(match_id, n) for n in [*older_ids, *younger_ids]]
        events += [make_event(match_id, n, DUEL, [701]) for n in duel_player_ids]
        lines = feed(
            [
                make_match_record(
                    match_id, make_team(1, older_ids), make_team(2, younger_ids)
                ),
                *events,
            ],
            100 * match_id,
        )
        return league.merge_feed(make_df(spark, "feed_lines", lines), league_dir)

    handler = answers.RequestHandler(
        merge_match(1, duel_player_ids=older_ids).current, *dimension_dfs
    )
    requests_df = make_df(
        spark, "requests", requests([make_win_request(older_ids, younger_ids)])
    )
    sink = Sink(
        Store(spark, f"{tmp_path}/answers"), f"{tmp_path}/checkpoint", batch_seconds=0
    )
    requests_stream = spark.readStream.schema(requests_df.schema).parquet(
        str(requests_dir)
    )
    query = stream_answers(requests_stream, sink, league_dir, *dimension_dfs)
    try:
        initial_model = handler.age_line()
        requests_df.write.mode("append").parquet(str(requests_dir))
        query.processAllAvailable()
        handler.league = merge_match(2, duel_player_ids=younger_ids).current
        requests_df.write.mode("append").parquet(str(requests_dir))
        query.processAllAvailable()
    finally:
        query.stop()

    answers.answer_requests(
        requests_df, *dimension_dfs, league_dir, f"{tmp_path}/fresh"
    )
    answers_by_version = dict(
        sink.store.read(ANSWERS).select("league_version", "answer").collect()
    )
    assert (
        answers_by_version[1]
        != answers_by_version[2]
        == answers.read_answers(spark, f"{tmp_path}/fresh").first().answer
    )
    retrained_model = train_age_model(
        rating_by_age(handler.league.read(PROFILES), dimension_dfs[0])
    )
    assert vars(handler.age_line()) == pytest.approx(vars(retrained_model))
    assert retrained_model.slope < initial_model.slope / 2
