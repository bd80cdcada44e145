"""A streaming sink that writes to a store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitchlab.plans.scratch import scratch_scope
from pitchlab.session import STATE_STORE_SETTINGS, settings_for_now
from pitchlab.sources.store import Draft, Store, Table, Version

BATCH_SECONDS = 5
STATE_SECONDS = 3600

_start_lock = Lock()


@dataclass(frozen=True)
class Sink:
    """The target store, checkpoint and trigger settings of a streaming query.

    Attributes:
        checkpoint: The checkpoint directory for the query's progress and state.
        batch_seconds: The trigger interval; ``None`` processes all available input and stops.
        state_seconds: The state expiry period. It must not change for an existing checkpoint.
    """

    store: Store
    checkpoint: str
    batch_seconds: float | None = BATCH_SECONDS
    state_seconds: int = STATE_SECONDS

    def start(
        self, stream: DataFrame, process_batch: Callable[[Draft, DataFrame], None]
    ) -> StreamingQuery:
        """Run ``process_batch`` on each batch of new or changed rows and commit one store version.

        Each version records its batch ID, so a batch that Spark retries after a failure
        is applied only if it was never committed. State is kept in RocksDB unless the
        session configures another state store provider.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            last_batch_key = f"last_batch_of_{query_id}"
            if batch_id <= self.store.current.notes.get(last_batch_key, -1):
                # Consume the batch anyway: Spark saves its streaming state only while its rows are read.
                batch.write.format("noop").mode("append").save()
                return
            with scratch_scope(self.store.spark), self.store.update() as txn:
                txn.size_like(batch)
                process_batch(txn, batch)
                txn.notes[last_batch_key] = batch_id

        return self._run(stream, write_batch)

    def poll(
        self,
        fetch: Callable[[Version], DataFrame],
        process_batch: Callable[[Draft, DataFrame], None],
    ) -> StreamingQuery:
        """Like ``start``, but poll for input that no built-in Spark source can read in full.

        Args:
            fetch: Returns the input that the given store version has not yet processed,
                which makes retries idempotent. If it is empty, no version is committed.
        """

        def write_batch(tick: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.store.spark):
                unprocessed = fetch(self.store.current)
                if not unprocessed.isEmpty():
                    with self.store.update() as txn:
                        process_batch(txn, unprocessed)

        rate_source = self.store.spark.readStream.format("rate-micro-batch")
        return self._run(rate_source.load(rowsPerBatch=1, numPartitions=1), write_batch)

    def _run(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
        if self.batch_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.batch_seconds} seconds")
        # A streaming query copies the session configuration when it starts.
        with _start_lock, settings_for_now(stream.sparkSession, STATE_STORE_SETTINGS):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def write(self, stream: DataFrame, table: Table) -> StreamingQuery:
        """Write each batch of new or changed rows to one table."""
        return self.start(stream, lambda txn, batch: txn.write(table, batch))
