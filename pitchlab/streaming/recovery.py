"""Check failure recovery by injecting a mid-batch fault into feed ingestion and restarting it."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from pitchlab.sources.league import PROFILES
from pitchlab.sources.store import Draft, Store, Table
from pitchlab.streaming.ingest import ingest
from pitchlab.streaming.replay import Replay


class PlannedStop(Exception):
    """Raised to deliberately fail a streaming query."""


class _StoppingDraft(Draft):
    def write(
        self, table: Table, df: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        if table == PROFILES:
            raise PlannedStop(
                "stopped with the matches written and the profiles still to come"
            )
        return super().write(table, df, num_partitions)


class _FailingStore(Store):
    draft_type = _StoppingDraft


def ingest_with_interruption(batches: list[DataFrame]) -> Store:
    """Ingest feed batches, failing partway through the middle batch and then restarting.

    The remaining batches land before the restart. The restarted query retries the failed batch,
    skips committed batches, and produces the same store as an uninterrupted run.
    """
    failure_index = len(batches) // 2
    runner = Replay(like=batches[0])
    for batch in batches[:failure_index]:
        runner.deliver(batch)
        runner.catch_up(ingest)
    runner.deliver(batches[failure_index])
    try:
        runner.catch_up(
            ingest, _FailingStore(batches[0].sparkSession, runner.store_location)
        )
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
    for batch in batches[failure_index + 1 :]:
        runner.deliver(batch)
    return runner.catch_up(ingest)
