"""A separate streaming query that aggregates the ratings job's pair deltas into chemistry.

A match has about eighteen times as many pairs as players. Using a separate query and store keeps
pairs from blocking rating updates, and lets one batch aggregate many versions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlab.jobs.league import open_existing_store
from pitchlab.jobs.revisions import apply_pair_corrections
from pitchlab.operators.chemistry import sum_corrections
from pitchlab.plans.narrowing import KeyFilter
from pitchlab.sources.folders import Folder
from pitchlab.sources.league import PAIR_CHANGES
from pitchlab.sources.store import VERSIONS_FOLDER, Draft, Version
from pitchlab.sources.streams import file_stream
from pitchlab.streaming.sink import Sink


def _read_published_changes(league: Version) -> DataFrame:
    if PAIR_CHANGES.name not in league.folders:
        raise ValueError(f"{league.location} does not publish the changes of its pairs")
    return league.read(PAIR_CHANGES)


def stream_chemistry(location: str, sink: Sink) -> StreamingQuery:
    """Incrementally update pair chemistry in the sink's store as league versions are committed.

    Each batch sums the signed deltas of unprocessed versions, then reads and upserts the affected
    pairs. The ``league_version`` note records the last processed version, and ``league`` records
    the source store. Resuming from a different source store raises an error.

    Args:
        location: The path of a league store initialized by an ingest with ``chemistry_apart``.
    """
    league = open_existing_store(sink.store.spark, location)
    _read_published_changes(league.current)
    source_path = Folder(league.spark, location).full_path
    if sink.store.current.notes.get("league", source_path) != source_path:
        raise ValueError(
            f"{sink.store.location} holds the chemistry of another league store"
        )

    def apply_changes(txn: Draft, versions: DataFrame) -> None:
        last_processed = txn.notes.get("league_version", 0)
        latest_version = max(
            versions.agg(F.max("number")).first()[0] or 0, last_processed
        )
        is_new = F.col("version").between(last_processed + 1, latest_version)
        changes = _read_published_changes(league.refresh()).filter(is_new)
        if not last_processed:
            txn.size_like(changes)
        player_ids = changes.selectExpr(
            "explode(array(player_a, player_b)) AS player_id"
        )
        apply_pair_corrections(
            txn, sum_corrections(changes), KeyFilter(player_ids, "player_id")
        )
        txn.notes.update(league=source_path, league_version=latest_version)

    version_stream = file_stream(league.spark).json(
        f"{location}/{VERSIONS_FOLDER}/*.json", "number bigint"
    )
    return sink.start(version_stream, apply_changes)
