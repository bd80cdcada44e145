"""Filter large tables by id, using predicate pushdown and partition pruning to skip most data."""

import heapq
from collections import defaultdict
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import fits_one_task
from pitchlab.plans.skew import lookup_join

# Limits on the ids collected to the driver for scan pruning, and on those inlined in an IN filter.
MAX_LISTED_IDS = 100_000
MAX_FILTER_IDS = 1_000
# Parquet skips pages by range, and treats an IN list as a single min-max range.
MAX_RANGES = 32
# Ids whose start dates are within this many days of the latest share one date predicate.
COHORT_DAYS = 32
_NULL_DAY_SENTINEL = -(2**31)


def bucket_sql(id_sql: str, buckets: int) -> str:
    """Return SQL for an id's ``bucket`` in a table with ``buckets`` hash partitions."""
    return f"pmod(hash({id_sql}), {buckets})"


def covering_ranges(ids: list[int], max_ranges: int) -> list[tuple[int, int]]:
    """Cover the sorted ids with at most ``max_ranges`` ranges, splitting at the widest gaps."""
    gap_indices = (i for i in range(1, len(ids)) if ids[i] - ids[i - 1] > 1)
    split_points = sorted(
        heapq.nlargest(max_ranges - 1, gap_indices, key=lambda i: ids[i] - ids[i - 1])
    )
    return [
        (ids[start], ids[end - 1])
        for start, end in pairwise([0, *split_points, len(ids)])
    ]


def _range_predicate_sql(column: str, ids: list[int]) -> str:
    ranges = covering_ranges(ids, MAX_RANGES)
    return " OR ".join(
        f"{column} >= {lower}L AND {column} <= {upper}L" for lower, upper in ranges
    )


class KeyFilter:
    """A transform that keeps rows whose integer ``key`` is in ``keys_df``, for any number of ids.

    The ids are computed lazily on first use.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        self._key = key
        self._wanted = keys_df

    @cached_property
    def _ids(self) -> DataFrame:
        ids = self._wanted.select(self._key).dropna()
        return (ids.coalesce(1) if fits_one_task(ids) else ids).distinct()

    @cached_property
    def listed(self) -> list[int] | None:
        """The sorted ids, or ``None`` if there are too many to collect to the driver."""
        ids = sorted(row[0] for row in self._ids.take(MAX_LISTED_IDS + 1))
        return ids if len(ids) <= MAX_LISTED_IDS else None

    @cached_property
    def _table(self) -> DataFrame:
        return materialize(self._ids)

    def are_many(self, buckets: int = 1) -> bool:
        """Return whether there are too many ids per bucket for effective data skipping."""
        return self.listed is None or len(self.listed) > MAX_FILTER_IDS * buckets

    def in_buckets(self, rows: DataFrame, buckets: int) -> DataFrame:
        """Apply static partition pruning for a few ids, and dynamic partition pruning otherwise."""
        if self.listed and len(self.listed) <= MAX_FILTER_IDS:
            target_buckets = (bucket_sql(f"{id_}L", buckets) for id_ in self.listed)
            return rows.filter(f"bucket IN ({', '.join(target_buckets)})")
        # Dynamic partition pruning requires a filter on the other side of the join.
        target_buckets = self._table.selectExpr(
            f"{bucket_sql(self._key, buckets)} AS bucket"
        ).distinct()
        return rows.join(
            F.broadcast(target_buckets.filter("bucket >= 0")), "bucket", "left_semi"
        )

    def __call__(self, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Return the matching rows; ``by`` names their id column and defaults to ``key``."""
        by = by or self._key
        if self.listed == []:
            return rows.limit(0)
        # For a tiny input, the overhead of range predicates and shuffles exceeds the scan time.
        if fits_one_task(rows):
            rows = rows.coalesce(1)
        elif self.listed:
            rows = rows.filter(_range_predicate_sql(by, self.listed))
        if self.listed and len(self.listed) <= MAX_FILTER_IDS:
            return rows.filter(f"{by} IN ({', '.join(map(str, self.listed))})")
        return lookup_join(rows, self._table.toDF(by), [by], "left_semi").select(
            rows.columns
        )


class KeyHistoryFilter(KeyFilter):
    """A ``KeyFilter`` for history tables, where each id needs only rows since its earliest date.

    Args:
        date_sql: SQL expression for a start date in ``keys_df``. Null selects the full history.
    """

    def __init__(self, keys_df: DataFrame, key: str, date_sql: str):
        super().__init__(keys_df, key)
        days = keys_df.selectExpr(
            key, f"coalesce(unix_date({date_sql}), {_NULL_DAY_SENTINEL}) AS day"
        ).dropna()
        self._days = days.coalesce(1) if fits_one_task(days) else days

    @cached_property
    def _first_days(self) -> dict[int, int] | None:
        start_days = dict(
            self._days.groupBy(self._key).min("day").take(MAX_LISTED_IDS + 1)
        )
        return start_days if len(start_days) <= MAX_LISTED_IDS else None

    @cached_property
    def listed(self) -> list[int] | None:
        """The sorted ids, or ``None`` if there are too many to collect to the driver."""
        return None if self._first_days is None else sorted(self._first_days)

    @cached_property
    def _cohorts(self) -> list[tuple[int, str]]:
        """Each cohort's start day and SQL id predicate. The latest cohort matches every id."""
        if self._first_days is None:
            return [(self._days.groupBy().min("day").first()[0], "true")]
        latest_start = max(self._first_days.values(), default=0)
        cohorts = defaultdict(list)
        for id_ in self.listed:
            cohorts[
                ((latest_start - self._first_days[id_]) // COHORT_DAYS).bit_length()
            ].append(id_)
        return [
            (
                min(map(self._first_days.get, ids)),
                _range_predicate_sql(self._key, ids) if age_bucket else "true",
            )
            for age_bucket, ids in cohorts.items()
        ]

    def is_recent(self, date: str) -> Column:
        """Build a predicate for Parquet page skipping that keeps a superset of the required rows.

        Ids are grouped into cohorts by lookback period, each up to twice the previous one. This
        stops one id with a long lookback from forcing a scan of the other ids' older history.
        """
        predicates = (
            (
                id_predicate
                if start_day == _NULL_DAY_SENTINEL
                else f"{date} >= date_from_unix_date({start_day}) AND ({id_predicate})"
            )
            for start_day, id_predicate in self._cohorts
        )
        return F.expr(" OR ".join(predicates) or "false")
