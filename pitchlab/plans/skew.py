"""Hot key detection and salted joins for skewed data."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import fits_broadcast, fits_one_task, get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.pitchlab.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Hash partitioning balances the load when each task receives several groups.
GROUPS_PER_TASK = 4

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SkewStats:
    """A table's hot keys (too large for one task) and an upper bound on rows per non-hot key.

    Attributes:
        hot_hashes: Hot key hashes by descending row count. A hash collision is harmless:
            it only causes another key to be treated as hot.
    """

    keys: tuple[str, ...]
    largest_ordinary: float = math.inf
    hot_hashes: tuple[int, ...] = ()

    def _is_among(self, hashes: Sequence[int]) -> Column:
        return F.expr(
            f"xxhash64({', '.join(self.keys)}) IN ({', '.join(map(str, hashes))})"
        )

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self._is_among(self.hot_hashes)

    def parts(self, num_tasks: int) -> Column:
        """Return the number of salts a row's key needs to avoid overloading a task.

        The n-th largest group holds at most 1/n of the rows, so the salt count halves each time
        the rank doubles. This adds O(num_tasks * log(num_tasks)) salts across all groups.
        """
        num_salts = F.lit(1)
        for exponent in range(len(self.hot_hashes).bit_length()):
            rank = 2**exponent
            tier_salts = min(num_tasks, math.ceil(GROUPS_PER_TASK * num_tasks / rank))
            in_tier = self._is_among(self.hot_hashes[rank - 1 : 2 * rank - 1])
            num_salts = F.when(in_tier, tier_salts).otherwise(num_salts)
        return num_salts


def compute_skew_stats(rows: DataFrame, keys: Sequence[str]) -> SkewStats:
    """Eagerly count rows per key to detect hot keys, unless the input is too small to have any.

    A key is hot if it exceeds both the configured row threshold and a fraction of the average
    rows per task. Fewer than ``GROUPS_PER_TASK`` keys per task are therefore collected to the
    driver, regardless of table size.
    """
    if fits_one_task(rows):
        return SkewStats(tuple(keys))
    spark = rows.sparkSession
    min_threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    counts = rows.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    skew_threshold = counts.agg(
        F.sum("count") / (GROUPS_PER_TASK * get_shuffle_partitions(spark))
    ).scalar()
    max_non_hot_rows, hot_hashes = (
        counts.withColumn(
            "hot", F.col("count") > F.greatest(skew_threshold, F.lit(min_threshold))
        )
        .selectExpr(
            "coalesce(max(count) FILTER (WHERE NOT hot), 0)",
            "sort_array(collect_list(struct(count, key_hash)) FILTER (WHERE hot), false).key_hash",
        )
        .first()
    )
    if hot_hashes:
        log.info("splitting %d hot values of %s", len(hot_hashes), ", ".join(keys))
    return SkewStats(tuple(keys), max_non_hot_rows, tuple(hot_hashes))


def salted_join(
    rows: DataFrame, table: DataFrame, skew_stats: SkewStats, how: str = "left"
) -> DataFrame:
    """Shuffle-join ``rows`` to ``table`` on ``skew_stats.keys``, salting the hot keys of ``rows``.

    Rows of ``table`` with a hot key are replicated once per salt. Salts for ``rows`` are derived
    from the integer id columns and the input partition, so they are stable across task retries.
    """
    join_keys = list(skew_stats.keys)
    if not skew_stats.hot_hashes:
        return rows.join(table.hint("merge"), join_keys, how)
    id_cols = [
        name for name, data_type in rows.dtypes if data_type in ("int", "bigint")
    ]
    num_salts = skew_stats.parts(get_shuffle_partitions(rows.sparkSession))
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *id_cols), num_salts)
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    count_on: DataFrame | SkewStats | None = None,
    costly: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with unique keys: broadcast if it fits, otherwise salted.

    Plan statistics ignore the rows added by ``explode``, so materialize an exploded
    table first, or use ``salted_join``.

    Args:
        count_on: A DataFrame with the same keys as ``rows`` that is cheaper to scan for hot
            keys, or precomputed skew statistics.
        costly: Materialize ``rows`` to avoid recomputing them for hot key detection.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    if costly and not fits_one_task(rows):
        rows = materialize(rows)
    source = rows if count_on is None else count_on
    skew_stats = (
        source if isinstance(source, SkewStats) else compute_skew_stats(source, on)
    )
    return salted_join(rows, table, skew_stats, how)
