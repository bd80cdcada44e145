"""Queries that replay a whole table through a streaming job and return its final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchlab.functions import alias_columns
from pitchlab.history import History
from pitchlab.operators.chemistry import (
    TEAM_SHEET_COLUMNS,
    PAIR_KEY,
    build_player_pairs,
)
from pitchlab.operators.metrics import PLAYER_MATCH_KEY
from pitchlab.operators.reports import build_reports, find_matches
from pitchlab.plans.scratch import materialize, new_scratch_path
from pitchlab.plans.skew import SkewStats, salted_join, compute_skew_stats
from pitchlab.queries.stores import rated_players
from pitchlab.sources.league import CHEMISTRY, COUNTERS, MATCHES, PROFILES
from pitchlab.sources.store import Store
from pitchlab.sources.tables import Tables, with_tag_ids
from pitchlab.streaming import chemistry, events, form, monitors, reports
from pitchlab.streaming.ingest import ingest
from pitchlab.streaming.recovery import ingest_with_interruption
from pitchlab.streaming.replay import StreamJob, split_by_arrival_order, replay_table
from pitchlab.streaming.sink import Sink


def _replay_feed(spark: SparkSession, data: str, job: StreamJob) -> Store:
    return replay_table(Tables(spark, data), "feed_lines", job)


def ingest_feed(spark: SparkSession, data: str) -> DataFrame:
    """Ingest the live feed and return each player's rating and chemistry.

    Late data is never dropped, and the result matches a single batch run over the feed.
    """
    return rated_players(_replay_feed(spark, data, ingest)).select(
        "player_id",
        "matches_rated",
        "matches_played",
        "last_match_id",
        "team_id",
        "contribution",
        "rating",
        "partners",
        "mean_chemistry",
    )


def _summarize_stored_matches(store: Store) -> DataFrame:
    """Aggregate every table of a league store per match, so that duplicate writes are detectable."""
    profiles = materialize(store.read(PROFILES).select(*TEAM_SHEET_COLUMNS, "rating"))
    pairs = build_player_pairs(profiles, [], distinct=True)

    def aggregate_by_match(df: DataFrame, **aggregations: str) -> DataFrame:
        return df.groupBy("match_id").agg(*alias_columns(**aggregations))

    counters = store.read(COUNTERS).join(profiles, PLAYER_MATCH_KEY, "left_semi")
    # A pair can only be a hot key if its players are, and checking players avoids generating pairs.
    has_hot_players = compute_skew_stats(profiles, ["player_id"]).hot_hashes
    skew_stats = (
        compute_skew_stats(pairs, PAIR_KEY)
        if has_hot_players
        else SkewStats(tuple(PAIR_KEY))
    )
    chemistry = salted_join(pairs, store.read(CHEMISTRY), skew_stats)
    ratings = aggregate_by_match(
        profiles, rated_players="count(*)", mean_rating="avg(rating)"
    )
    return (
        aggregate_by_match(store.read(MATCHES), copies="count(*)", label="max(label)")
        .join(ratings, "match_id", "left")
        .join(aggregate_by_match(counters, passes="sum(passes)"), "match_id", "left")
        .join(
            aggregate_by_match(chemistry, mean_chemistry="avg(chemistry)"),
            "match_id",
            "left",
        )
        .fillna({"rated_players": 0, "passes": 0})
    )


def resume_ingest(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each stored match after interrupting the ingest mid-batch and restarting it.

    Tests recovery with three micro-batches: one completed, one interrupted and one pending. A lost
    or duplicated line would show up in ``copies``, ``passes`` or the means.
    """
    batches = split_by_arrival_order(Tables(spark, data), "feed_lines", 3)
    return _summarize_stored_matches(ingest_with_interruption(batches)).select(
        "match_id",
        "copies",
        "label",
        "rated_players",
        "passes",
        "mean_rating",
        "mean_chemistry",
    )


def stream_ratings(spark: SparkSession, data: str) -> DataFrame:
    """Return the rating history maintained by the ingest job.

    Contains only the final version of each row, after all late data has been applied. Each
    micro-batch updates the affected players incrementally from their stored state.
    """
    profiles = _replay_feed(spark, data, ingest).read(PROFILES)
    return profiles.select(
        "player_id", "match_id", "seq", "team_id", "played", "rating", "change"
    )


def stream_chemistry(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate pair chemistry in a second stream that consumes the ingest job's change feed.

    A revised rating retracts its earlier deltas, so each match is counted once per
    pair.
    """
    league_store = _replay_feed(spark, data, partial(ingest, chemistry_apart=True))
    root = new_scratch_path(spark, "chemistry")
    sink = Sink(Store(spark, f"{root}/store"), f"{root}/checkpoint", batch_seconds=None)
    if PROFILES.name in league_store.current.folders:
        chemistry.stream_chemistry(league_store.location, sink).awaitTermination()
    return sink.store.read(CHEMISTRY)


def stream_counters(spark: SparkSession, data: str) -> DataFrame:
    """Return each player's match counters, updated incrementally from the feed.

    Counters are available immediately, even if the match record is late or never arrives.
    """
    return _replay_feed(spark, data, events.stream_counters).read(events.LIVE_COUNTERS)


def stream_unique_events(spark: SparkSession, data: str) -> DataFrame:
    """Deduplicate the feed's events.

    Intended for consumers that must not double-count an event, however late a duplicate arrives.
    """
    return _replay_feed(spark, data, events.stream_unique_events).read(
        events.UNIQUE_EVENTS
    )


def stream_events_with_match(spark: SparkSession, data: str) -> DataFrame:
    """Join the feed's events to their match records.

    Events are buffered until their match line arrives; ``waited`` flags those that had to wait.
    """
    store = _replay_feed(spark, data, events.stream_events_with_match)
    return store.read(events.EVENTS_WITH_MATCH)


def stream_match_bursts(spark: SparkSession, data: str) -> DataFrame:
    """Sessionize each match's events into bursts using a ten-minute inactivity gap.

    The feed has no end-of-match signal, so the end of a burst is the best available proxy.
    """
    return _replay_feed(spark, data, monitors.stream_match_bursts).read(monitors.BURSTS)


def stream_feed_health(spark: SparkSession, data: str) -> DataFrame:
    """Return each feed's hourly volume and rejected line count.

    Lines are bucketed by the hour they were sent (event time), however late they arrive.
    """
    return _replay_feed(spark, data, monitors.stream_feed_health).read(
        monitors.FEED_HEALTH
    )


def stream_career_form(spark: SparkSession, data: str) -> DataFrame:
    """Return each player's current form, updated incrementally by streaming the recorded events.

    The final result equals each player's last ``career_form`` row, regardless of arrival order.
    """
    history = History(spark, data)
    kickoffs = materialize(
        history.matches.select("match_id", "kickoff").orderBy("match_id")
    )
    store = replay_table(
        history.tables,
        "match_events",
        lambda stream, sink: form.stream_career_form(
            with_tag_ids(stream), sink, kickoffs
        ),
    )
    return store.read(form.CURRENT_FORM)


def stream_match_reports(spark: SparkSession, data: str) -> DataFrame:
    """Summarize each match report written for the request stream.

    Every match request is answered exactly once, with the full report appended as JSON.
    """
    history = History(spark, data)
    tables = history.tables
    match_reports = materialize(
        build_reports(find_matches(history.matches), tables.players, tables.teams)
    )
    store = replay_table(
        tables,
        "requests",
        lambda stream, sink: reports.stream_match_reports(stream, sink, match_reports),
    )
    return store.read(reports.MATCH_REPORTS).select(
        "request_id",
        "status",
        "match_id",
        "winner",
        "venue",
        "gameweek",
        *alias_columns(
            scorers="array_size(goals)",
            own_goal_scorers="array_size(own_goals)",
            booked="array_size(yellow_cards)",
            sent_off="array_size(red_cards)",
        ),
    )


def stream_answers(spark: SparkSession, data: str) -> DataFrame:
    """Answer each streamed request from the store maintained by the ingest job.

    Runs the live service end to end. The store starts empty, so it holds only the feed's matches.
    """
    tables = Tables(spark, data)
    league_location = _replay_feed(spark, data, ingest).location
    registers = {"players": tables.players, "teams": tables.teams}
    job = partial(reports.stream_answers, location=league_location, **registers)
    answers = replay_table(tables, "requests", job).read(reports.ANSWERS)
    return answers.drop("file", "league_version")
