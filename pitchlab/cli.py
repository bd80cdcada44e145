"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pitchlab.jobs import (
    answers,
    feeds,
    landing,
    league,
    monthly,
    outcomes,
    registers,
    restatement,
)
from pitchlab.jobs.valuation import value_actions
from pitchlab.operators.matches import match_store
from pitchlab.queries.catalog import QUERIES, summary
from pitchlab.rules import PRESETS, Rules
from pitchlab.session import get_session
from pitchlab.sources.files import read_players_csv, read_teams_csv
from pitchlab.sources.league import PROFILES
from pitchlab.sources.store import Store
from pitchlab.sources.tables import Tables
from pitchlab.streaming import chemistry, events, monitors, reports
from pitchlab.streaming.ingest import FEED_FORMATS, ingest_feed, read_feed
from pitchlab.streaming.sink import BATCH_SECONDS, Sink

_LOCATION_HELP = {
    "data": "folder of input tables",
    "store": "folder of the store",
    "output": "folder to write to; existing results are never overwritten",
    "feed": "folder that receives feed files, or host:port",
    "checkpoint": "folder for the stream's progress",
}
_RULES_HELP = f"{', '.join(PRESETS)} or a JSON file of switches and codes"
_VIEWS = {
    "counters": events.stream_counters,
    "unique-events": events.stream_unique_events,
    "events-with-match": events.stream_events_with_match,
    "bursts": monitors.stream_match_bursts,
    "health": monitors.stream_feed_health,
}


def _get_batch_seconds(args: argparse.Namespace) -> float | None:
    return None if args.once else args.batch_seconds


def _parse_rules(choice: str) -> Rules:
    if choice in PRESETS:
        return PRESETS[choice]
    try:
        return Rules.from_dict(json.loads(Path(choice).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"must be {_RULES_HELP}: {error}") from error


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the league store from historical data."""
    league.backfill(spark, args.data, args.store, args.rules)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the feed lines table into the league store."""
    league.merge_feed(Tables(spark, args.data).feed_lines, args.store)


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restate the league store for amended records, duplicate events and duplicate matches."""
    restatement.restate(spark, args.data, args.store)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the live feed into the league store."""
    query = ingest_feed(
        spark,
        args.feed,
        args.store,
        args.checkpoint,
        feed_format=args.format,
        batch_seconds=_get_batch_seconds(args),
        rules=args.rules,
        batch_bytes=args.batch_bytes,
        chemistry_apart=args.chemistry_apart,
    )
    query.awaitTermination()


def _aggregate_chemistry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally aggregate the changes published by ingest into a chemistry store."""
    sink = Sink(Store(spark, args.output), args.checkpoint, _get_batch_seconds(args))
    chemistry.stream_chemistry(args.store, sink).awaitTermination()


def _stream_view(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a streaming view of a Parquet feed in a dedicated store."""
    sink = Sink(Store(spark, args.store), args.checkpoint, _get_batch_seconds(args))
    lines = read_feed(spark, args.feed, batch_bytes=args.batch_bytes)
    _VIEWS[args.view](lines, sink).awaitTermination()


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save monthly snapshots of the league store's profiles and chemistry."""
    version = league.open_existing_store(spark, args.store).current
    profiles = version.read(PROFILES)
    monthly.save_profiles(profiles, f"{args.output}/profiles")
    monthly.save_chemistry(
        profiles, f"{args.output}/chemistry", league.resolve_rules(version)
    )


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the league store's progress, rejects and rules as JSON."""
    print(
        json.dumps(
            league.get_store_status(league.open_existing_store(spark, args.store)),
            indent=2,
        )
    )


def _list_merged_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a JSON listing of the feed files merged into the league store."""
    landing.get_merged_files(league.open_existing_store(spark, args.store)).write.json(
        args.output
    )


def _audit_landing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a JSON report of which landing files are safe to retire and which are unread."""
    store = league.open_existing_store(spark, args.store)
    landing.audit_landing(store, args.feed).write.json(args.output)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the league store for faster reads and list its unused folders."""
    for folder in league.compact(spark, args.store).unused_folders():
        print(folder)


def _load_registers(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    if not (args.data or (args.request_files and args.players_csv and args.teams_csv)):
        raise SystemExit(
            "give --data, or all of --request-files, --players-csv and --teams-csv"
        )
    tables = Tables(spark, args.data)
    return (
        (
            read_players_csv(spark, args.players_csv)
            if args.players_csv
            else tables.players_in_full
        ),
        read_teams_csv(spark, args.teams_csv) if args.teams_csv else tables.teams,
    )


def _answer_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer requests from the league store."""
    common_args = *_load_registers(spark, args), args.store, args.output, args.chemistry
    if args.request_files:
        answers.answer_request_files(args.request_files, *common_args)
    else:
        answers.answer_requests(Tables(spark, args.data).requests, *common_args)


def _stream_answers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer streaming requests from the league store and write them to an answer store."""
    register_dfs = _load_registers(spark, args)
    sink = Sink(Store(spark, args.output), args.checkpoint, _get_batch_seconds(args))
    common_args = sink, args.store, *register_dfs, args.chemistry
    if args.request_files:
        query = reports.stream_file_answers(args.request_files, *common_args)
    else:
        query = reports.stream_answers(
            Tables(spark, args.data).stream("requests"), *common_args
        )
    query.awaitTermination()


def _update_registers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge incoming CSV lines into the player and team registers."""
    tables = Tables(spark, args.data)
    registers.update_players(tables.players_in_full, tables.register_lines, args.output)
    registers.update_teams(tables.teams, tables.register_lines, args.output)


def _train_outcome_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the outcome model and save it with its predictions and per-split metrics."""
    outcomes.run_outcome_training(spark, args.data, args.output)


def _value_actions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Estimate the goal value of each action type and the value added by each player."""
    value_actions(spark, args.data, args.output)


def _split_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the feed lines table into matches, events and rejects."""
    feeds.split_feed(Tables(spark, args.data).feed_lines, args.output)


def _export_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export historical data as ordered feeds."""
    tables = Tables(spark, args.data)
    feeds.export_feeds(tables.recorded_events, match_store(tables.records), args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and write the result as Parquet or show its first rows."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pitchlab", description="Football match analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *locations: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        return subparser

    backfill = add_command("backfill", _backfill, "data", "store")
    backfill.add_argument(
        "--rules", type=_parse_rules, default="classic", help=_RULES_HELP
    )
    add_command("merge", _merge, "data", "store")
    add_command("restate", _restate, "data", "store")

    ingest = add_command("ingest", _ingest, "feed", "store", "checkpoint")
    ingest.add_argument("--format", choices=FEED_FORMATS, default="parquet")
    ingest.add_argument(
        "--rules", type=_parse_rules, help=f"for a new store: {_RULES_HELP}"
    )
    ingest.add_argument(
        "--chemistry-apart",
        action="store_true",
        help="leave a new store's pairs to sum-chemistry",
    )
    aggregate = add_command(
        "sum-chemistry", _aggregate_chemistry, "store", "output", "checkpoint"
    )
    watch = add_command("watch", _stream_view, "feed", "store", "checkpoint")
    watch.add_argument("view", choices=_VIEWS)
    respond = add_command("respond", _stream_answers, "store", "output", "checkpoint")
    for command in ingest, aggregate, watch, respond:
        command.add_argument("--batch-seconds", type=float, default=BATCH_SECONDS)
        command.add_argument(
            "--once", action="store_true", help="take what has arrived, then stop"
        )
    for command in ingest, watch:
        command.add_argument(
            "--batch-bytes", type=int, help="work off a backlog in such steps"
        )

    add_command("status", _status, "store")
    add_command("merged-files", _list_merged_files, "store", "output")
    add_command("audit-landing", _audit_landing, "feed", "store", "output")
    add_command("compact", _compact, "store")
    add_command("snapshot", _snapshot, "store", "output")

    for command in add_command("answer", _answer_requests, "store", "output"), respond:
        command.add_argument("--data", help=_LOCATION_HELP["data"])
        command.add_argument(
            "--chemistry", help="the store that sum-chemistry keeps, if any"
        )
        command.add_argument(
            "--request-files", help="JSON files, in place of the requests table"
        )
        command.add_argument(
            "--players-csv", help="a CSV file, in place of the players table"
        )
        command.add_argument(
            "--teams-csv", help="a CSV file, in place of the teams table"
        )

    add_command("update-registers", _update_registers, "data", "output")
    add_command("learn-outcomes", _train_outcome_model, "data", "output")
    add_command("value-actions", _value_actions, "data", "output")
    add_command("split-feed", _split_feed, "data", "output")
    add_command("export-feeds", _export_feeds, "data", "output")

    query = add_command("query", _run_query, "data")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )
    query.add_argument("--output", help=_LOCATION_HELP["output"])
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(f"{name:30}{summary(name)}" for name in sorted(QUERIES))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pitchlab").setLevel(logging.INFO)
    args.run(get_session(), args)
