"""Skew-aware running aggregates over each key's ordered rows.

A non-hot key uses a single window partition. A hot key is split into ranges that are
scanned in parallel, and each range is then merged with the aggregate of the preceding ranges.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchlab.functions import Expr, to_column, alias_columns
from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import get_shuffle_partitions
from pitchlab.plans.skew import GROUPS_PER_TASK, SkewStats

# The exponential moving average (EMA) scales a chunk's rows by up to 2**CHUNK_SIZE, which fits
# in a double. After LOOKBACK_CHUNKS more chunks, a value's weight underflows to zero.
CHUNK_SIZE = 512
LOOKBACK_CHUNKS = 3
# Number of chunks per task for a hot key.
SPAN = 64

InitialValue = float | str


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows that can be computed per range and then merged.

    Attributes:
        value: The expression to aggregate.
        scan: The window function, applied to rows or to per-range partial aggregates.
        summarize: Computes a range's partial aggregate from its values and their sort keys.
        merge: Combines the result within a range with the result of the preceding ranges.
    """

    value: Column
    scan: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Expr) -> RunningAggregate:
    """Build a running sum over preceding rows."""
    return RunningAggregate(
        to_column(value),
        scan=F.sum,
        summarize=lambda values, _: F.sum(values),
        merge=lambda local, carry: F.coalesce(local + carry, local, carry),
    )


def running_max(value: Expr) -> RunningAggregate:
    """Build a running maximum over preceding rows."""
    return RunningAggregate(
        to_column(value),
        scan=F.max,
        summarize=lambda values, _: F.max(values),
        merge=F.greatest,
    )


def running_last(value: Expr) -> RunningAggregate:
    """Build an aggregate that returns the last non-null value among preceding rows."""
    return RunningAggregate(
        to_column(value),
        scan=lambda values: F.last(values, ignorenulls=True),
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
        merge=F.coalesce,
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


class Timeline:
    """Window computations for keys whose rows fit in one task. Nulls sort first."""

    def __init__(self, keys: Sequence[str], longest: float = math.inf):
        self._keys = list(keys)
        self._longest = longest

    def earlier(
        self, rows: DataFrame, order_by: Sequence[str], **running: RunningAggregate
    ) -> DataFrame:
        """Add aggregates over each key's strictly preceding rows; null if there are none."""
        window = _preceding_rows_window(self._keys, order_by)
        return rows.withColumns(
            {name: agg.scan(agg.value).over(window) for name, agg in running.items()}
        )

    def numbered(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        name: str = "seq",
        **running: RunningAggregate,
    ) -> DataFrame:
        """Add a 1-based row number per key and any running aggregates in a single pass."""
        with_counts = self.earlier(rows, order_by, **{name: total("1")}, **running)
        return with_counts.withColumn(name, F.expr(f"coalesce({name}, 0) + 1"))

    def halving_means(
        self, rows: DataFrame, columns: Mapping[str, str], initial: InitialValue
    ) -> DataFrame:
        """Add the EMA ``mean = (value + mean) / 2`` over preceding rows, excluding the current row.

        Args:
            rows: Rows with a ``seq`` column from ``numbered``.
            columns: Maps each output column to the input column it averages.
            initial: The mean before a key's first row, or a SQL expression evaluated on that row.
        """
        return _exponential_moving_averages(
            rows, self._keys, columns, initial, self._longest
        )


class _RangePartitionedTimeline(Timeline):
    """A ``Timeline`` that splits hot keys into ranges processed by separate tasks."""

    def earlier(
        self, rows: DataFrame, order_by: Sequence[str], **running: RunningAggregate
    ) -> DataFrame:
        ranged = _assign_range_ids(rows, [*self._keys, *order_by])
        ranged = ranged.withColumn("_key", F.struct(*self._keys))
        sort_key = F.struct(*order_by)
        partials = ranged.groupBy("_key", "_range").agg(
            *alias_columns(
                **{
                    name: agg.summarize(agg.value, sort_key)
                    for name, agg in running.items()
                }
            )
        )
        window = _preceding_rows_window(["_key"], ["_range"])
        carry_cols = {
            f"_far_{name}": agg.scan(F.col(name)).over(window)
            for name, agg in running.items()
        }
        # Only a range's first key can start in an earlier range, so this has at most one row per range.
        carries = (
            partials.withColumns(
                {**carry_cols, "_continues": F.count("*").over(window) > 0}
            )
            .filter("_continues")
            .select("_key", "_range", *carry_cols)
        )
        local_results = Timeline(["_key", "_range"]).earlier(
            ranged, order_by, **running
        )
        return (
            local_results.join(F.broadcast(carries), ["_key", "_range"], "left")
            .withColumns(
                {
                    name: agg.merge(F.col(name), F.col(f"_far_{name}"))
                    for name, agg in running.items()
                }
            )
            .drop("_key", "_range", *carry_cols)
        )

    def halving_means(
        self, rows: DataFrame, columns: Mapping[str, str], initial: InitialValue
    ) -> DataFrame:
        # Each span also reads the preceding chunks that still affect the EMA at double precision.
        own_span = f"(seq - 1) div {SPAN * CHUNK_SIZE}"
        last_span = (
            f"(seq - 1 + {LOOKBACK_CHUNKS * CHUNK_SIZE}) div {SPAN * CHUNK_SIZE}"
        )
        spans = rows.withColumn(
            "_span", F.expr(f"explode(sequence({own_span}, {last_span}))")
        )
        means = _exponential_moving_averages(
            spans, [*self._keys, "_span"], columns, initial, self._longest
        )
        return means.filter(f"_span = {own_span}").drop("_span")


def _assign_range_ids(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign ids to consecutive ranges of roughly equal size.

    The result is materialized because range boundaries vary between runs. A row's position in
    its input partition breaks ties, so even duplicate rows are spread across ranges. Sorting
    within partitions keeps those positions stable across task retries.
    """
    return materialize(
        rows.sortWithinPartitions(F.xxhash64(*rows.columns))
        .withColumn("_range", F.monotonically_increasing_id())
        .repartitionByRange(
            GROUPS_PER_TASK * get_shuffle_partitions(rows.sparkSession),
            *order_by,
            "_range",
        )
        .withColumn("_range", F.spark_partition_id())
    )


def _exponential_moving_averages(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    initial: InitialValue,
    longest: float,
) -> DataFrame:
    """Compute EMAs by unrolling the recurrence into running sums within each chunk.

    The mean before the j-th row of a chunk is (seed + sum of 2**i * value[i] for
    i < j) / 2**j. Scaling by powers of two is exact, so a chunk's result is bit-identical
    to applying the recurrence row by row. The first pass seeds later chunks with 0;
    the chunks' final values then provide the correct seeds for a second pass.
    """
    chunk_window = _preceding_rows_window([*keys, "_chunk"], ["seq"])
    key_window = Window.partitionBy(*keys).orderBy("_chunk", "seq")

    def compute_chunk_means(seeded: DataFrame) -> DataFrame:
        weighted_sums = {
            mean: F.sum(F.expr(f"if(_scale = 1, {mean} + {value}, _scale * {value})"))
            for mean, value in columns.items()
        }
        scale = F.col("_scale")
        return seeded.withColumns(
            {
                mean: F.coalesce(weighted_sums[mean].over(chunk_window) / scale, mean)
                for mean in columns
            }
        )

    def compute_seed(mean: str, value: str) -> Column:
        updated_mean = F.expr(f"({mean} + {value}) / 2")
        chunk_ends = (
            F.lag(updated_mean, 1 + lag * CHUNK_SIZE, 0.0).over(key_window)
            for lag in range(LOOKBACK_CHUNKS)
        )
        return sum(
            (end * 2.0 ** (-lag * CHUNK_SIZE) for lag, end in enumerate(chunk_ends)),
            F.col(mean),
        )

    chunk_expr = f"(seq - 1) div {CHUNK_SIZE}"
    if longest <= CHUNK_SIZE:
        chunk_expr = f"if(seq <= {CHUNK_SIZE}, 0L, raise_error('a key has more rows than its census says'))"
    means = compute_chunk_means(
        rows.select(
            "*",
            *alias_columns(
                _chunk=chunk_expr, _scale=f"pow(2, (seq - 1) % {CHUNK_SIZE})"
            ),
            *alias_columns(
                **dict.fromkeys(columns, f"if(seq = 1, double({initial}), 0D)")
            ),
        )
    )
    if longest > CHUNK_SIZE:
        means = compute_chunk_means(
            means.withColumns({m: compute_seed(m, v) for m, v in columns.items()})
        )
    return means.drop("_chunk", "_scale")


def apply_over_timelines(
    rows: DataFrame,
    skew_stats: SkewStats,
    transform: Callable[[DataFrame, Timeline], DataFrame],
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``transform(rows, timeline)`` to hot and non-hot keys separately and union the results.

    Args:
        skew_stats: Statistics whose per-key row counts are at least those of ``rows``.
        keys: The timeline's partition keys, if more granular than ``skew_stats.keys``.
    """
    keys = keys or skew_stats.keys
    if not skew_stats.hot_hashes:
        return transform(rows, Timeline(keys, skew_stats.largest_ordinary))
    non_hot = transform(
        rows.filter(~skew_stats.is_hot()), Timeline(keys, skew_stats.largest_ordinary)
    )
    hot = transform(rows.filter(skew_stats.is_hot()), _RangePartitionedTimeline(keys))
    return non_hot.unionByName(hot)
