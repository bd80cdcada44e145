"""Streaming jobs that answer incoming requests."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlab.functions.text import KEEP_NULLS_OPTIONS
from pitchlab.jobs.answers import UNANSWERED, RequestHandler, AnswerStores
from pitchlab.operators.reports import filter_match_requests, serve_reports
from pitchlab.operators.requests import read_requests
from pitchlab.sources.files import read_request_files
from pitchlab.sources.store import Draft, Table, Version
from pitchlab.streaming.sink import Sink

_SCORERS = "array<struct<name: string, team: string, number_of_goals: int>>"
MATCH_REPORTS = Table(
    "match_reports",
    f"""request_id bigint, status string, match_id bigint, date string, duration string,
    winner string, venue string, gameweek int, goals {_SCORERS}, own_goals {_SCORERS},
    yellow_cards array<string>, red_cards array<string>""",
    format="json",
)
ANSWERS = Table(
    "answers",
    """request_id bigint, file string, kind string, status string, answer string,
    league_version bigint""",
)


def stream_match_reports(
    requests: DataFrame, sink: Sink, reports: DataFrame
) -> StreamingQuery:
    """Append one JSON report per match request, ignoring other request types.

    Args:
        reports: Stored or materialized ``build_reports`` output, so each batch is only a lookup.
    """

    def write_reports(txn: Draft, batch: DataFrame) -> None:
        txn.write(
            MATCH_REPORTS,
            serve_reports(filter_match_requests(read_requests(batch)), reports),
        )

    return sink.start(requests, write_reports)


def _make_answer_handler(
    stores: AnswerStores, players: DataFrame, teams: DataFrame
) -> Callable:
    """Build a callback that answers a batch of requests and appends the results to ``ANSWERS``."""
    pairs = stores.pairs.current
    handler = RequestHandler(stores.league_for(pairs), players, teams, pairs)

    def write_answers(txn: Draft, batch: DataFrame) -> None:
        handler.pairs = stores.pairs.refresh()
        handler.league = stores.league_for(handler.pairs)
        results = handler.answer(batch)
        unanswered = results.pop(UNANSWERED).withColumn(
            "answer", F.lit(None).cast("string")
        )
        answer_json = F.to_json("answer", KEEP_NULLS_OPTIONS)
        answered = (df.withColumn("answer", answer_json) for df in results.values())
        answers = reduce(DataFrame.unionByName, answered, unanswered)
        if "file" not in answers.columns:
            answers = answers.selectExpr("*", "string(NULL) AS file")
        txn.write(
            ANSWERS,
            answers.selectExpr("*", f"{handler.league.number}L AS league_version"),
        )

    return write_answers


def stream_answers(
    requests: DataFrame,
    sink: Sink,
    location: str,
    players: DataFrame,
    teams: DataFrame,
    chemistry: str | None = None,
) -> StreamingQuery:
    """Answer each request from the current snapshot of the league store and append the result.

    Ingestion may write to the store concurrently. Each batch reads a single ``league_version``,
    including the age model, so its results match ``answer_requests`` on that version.

    Args:
        location: Path to the league store.
        chemistry: Path to the ``stream_chemistry`` store, if the league store has no pair data.
            Answers then use the latest league version that the chemistry stream has processed.
    """
    stores = AnswerStores(players.sparkSession, location, chemistry)
    return sink.start(requests, _make_answer_handler(stores, players, teams))


def stream_file_answers(
    input_path: str,
    sink: Sink,
    location: str,
    players: DataFrame,
    teams: DataFrame,
    chemistry: str | None = None,
) -> StreamingQuery:
    """Like ``stream_answers``, but poll a directory or glob pattern with one file per request.

    Each batch lists ``input_path`` and reads all unanswered files, regardless of name or timestamp.
    A file is processed only once, when first seen, so move it into place after it is fully written.
    """

    def fetch_new_requests(snapshot: Version) -> DataFrame:
        return read_request_files(
            snapshot.spark, input_path, known=snapshot.read(ANSWERS)
        )

    stores = AnswerStores(players.sparkSession, location, chemistry)
    return sink.poll(fetch_new_requests, _make_answer_handler(stores, players, teams))
