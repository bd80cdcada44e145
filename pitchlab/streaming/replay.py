"""Replay a stored table through a streaming job to rebuild or validate its output."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlab.plans.scratch import new_scratch_path
from pitchlab.sources.store import Store
from pitchlab.sources.streams import file_stream
from pitchlab.sources.tables import Tables
from pitchlab.streaming.sink import Sink

StreamJob = Callable[[DataFrame, Sink], StreamingQuery]

PARTS_SETTING = "spark.pitchlab.replayParts"
# The column that defines each table's arrival order.
ARRIVAL_ORDER_COLUMNS = {
    "feed_lines": "line_id",
    "match_events": "event_no",
    "requests": "request_id",
}


def split_by_arrival_order(
    tables: Tables, table_name: str, num_batches: int
) -> list[DataFrame]:
    """Split a table into batches of roughly equal size, in arrival order."""
    df = tables.read(table_name)
    order_col = F.col(ARRIVAL_ORDER_COLUMNS[table_name])
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    if not bounds:
        return [df]
    middle_batches = [
        df.filter((order_col > low) & (order_col <= high))
        for low, high in pairwise(bounds)
    ]
    return [
        df.filter(order_col <= bounds[0]),
        *middle_batches,
        df.filter(order_col > bounds[-1]),
    ]


def _process_available(
    job: StreamJob, stream: DataFrame, store: Store, checkpoint: str
) -> Store:
    job(stream, Sink(store, checkpoint, batch_seconds=None)).awaitTermination()
    return store


class Replay:
    """Manages a replay's landing directory, store and checkpoint in the shared scratch directory."""

    def __init__(self, like: DataFrame):
        self._spark = like.sparkSession
        self._schema = like.schema
        self._root = new_scratch_path(self._spark, "replay")
        self.store_location = f"{self._root}/store"

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the landing directory."""
        df.write.mode("append").parquet(f"{self._root}/landing")

    def catch_up(self, job: StreamJob, store: Store | None = None) -> Store:
        """Resume the job from its checkpoint and process all available input."""
        store = store or Store(self._spark, self.store_location)
        stream = (
            file_stream(self._spark)
            .schema(self._schema)
            .parquet(f"{self._root}/landing")
        )
        return _process_available(job, stream, store, f"{self._root}/checkpoint")


def replay(batches: list[DataFrame], job: StreamJob) -> Store:
    """Stream each DataFrame as a separate micro-batch and return the job's store."""
    runner = Replay(like=batches[0])
    for batch in batches:
        runner.deliver(batch)
        store = runner.catch_up(job)
    return store


def replay_table(tables: Tables, table_name: str, job: StreamJob) -> Store:
    """Stream a whole table through a job and return the job's store.

    By default the table is read in place as a backlog, without copying. It is processed as a
    single batch because its files are not in arrival order. To simulate a live run, set
    ``PARTS_SETTING`` to replay a copy of the table in that many batches.
    """
    spark = tables.spark
    num_batches = int(spark.conf.get(PARTS_SETTING, "1"))
    if num_batches > 1:
        return replay(split_by_arrival_order(tables, table_name, num_batches), job)
    root = new_scratch_path(spark, "replay")
    return _process_available(
        job,
        tables.stream(table_name),
        Store(spark, f"{root}/store"),
        f"{root}/checkpoint",
    )
