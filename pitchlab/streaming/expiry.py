"""Streaming aggregations that expire their state without dropping late data.

State is kept per key and *processing-time* window (a period), so every row falls into an open
window. Spark evicts a period's state once another period has elapsed. By then its aggregates are
persisted in the store, and are reloaded when the key reappears. This only requires that the
driver's clock is never set back by more than one period.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.plans.narrowing import KeyFilter
from pitchlab.sources.store import Draft, Table


def aggregate_by_period(
    stream: DataFrame, keys: Sequence[str], period_seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by key and ``period``. The aggregates may reference ``batch_time``."""
    window_duration = f"{period_seconds} seconds"
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .withWatermark("batch_time", window_duration)
        .groupBy(*keys, F.window("batch_time", window_duration))
        .agg(*aggregates)
        .withColumn("period", F.unix_seconds("window.start"))
        .drop("window")
    )


def upsert_and_read_periods(txn: Draft, table: Table, updates: DataFrame) -> DataFrame:
    """Upsert a batch from ``aggregate_by_period`` and return its keys' rows across all periods.

    Args:
        table: The target table, keyed by the grouping keys and ``period``.
    """
    is_first_write = table.name not in txn.folders
    written_rows = txn.write(table, updates)
    if is_first_write:
        return written_rows
    join_keys = [name for name in table.key if name != "period"]
    return txn.read(table, KeyFilter(written_rows, table.sought_by)).join(
        written_rows, join_keys, "left_semi"
    )
