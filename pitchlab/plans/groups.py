"""Per-group ranking, aggregation and pair generation without sending a large group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions import Expr, alias_columns
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import lookup_join, compute_skew_stats
from pitchlab.plans.timelines import apply_over_timelines, total


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    ties: bool = False,
    name: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked from 1; with ``ties``, tied rows share a rank.

    Spark applies the window group limit to each input partition before the shuffle, so a
    hot key shuffles only its top rows from each partition.
    """
    rank = (F.rank() if ties else F.row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return rows.withColumn(name, rank).filter(f"{name} <= {n}")


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    ties: bool = False,
) -> DataFrame:
    """Return the first row per key or, with ``ties``, all rows tied for first."""
    return top_per_key(rows, keys, order_by, 1, ties, name="_place").drop("_place")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Expr
) -> DataFrame:
    """Join each group's aggregates back onto its rows. Reads ``rows`` more than once."""
    return lookup_join(
        rows, rows.groupBy(*keys).agg(*alias_columns(**aggregates)), keys
    )


def count_rows_below(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows equal to (``tied``) and less than (``below``) each distinct value by group."""
    counts = materialize(
        rows.groupBy(*keys, value_col).agg(*alias_columns(tied="count(*)"))
    )
    return apply_over_timelines(
        counts,
        compute_skew_stats(counts, keys),
        lambda df, timeline: timeline.earlier(df, [value_col], below=total("tied")),
    ).fillna({"below": 0})


def split_by_cumulative_size(
    rows: DataFrame, key: str, order_by: Sequence[str], size: str, limit: int
) -> DataFrame:
    """Split each key's ordered rows into chunks of about ``limit`` total size, numbered ``part``.

    With each row's size capped at ``limit``, a chunk totals less than twice the limit.
    """
    cumulative_size = total(f"least({size}, {limit})")
    with_offsets = apply_over_timelines(
        rows,
        compute_skew_stats(rows, [key]),
        lambda df, timeline: timeline.earlier(df, order_by, part=cumulative_size),
    )
    return with_offsets.withColumn("part", F.expr(f"coalesce(part, 0) div {limit}"))


def explode_member_pairs(groups: DataFrame, distinct: bool) -> DataFrame:
    """Explode each short, sorted ``members`` array into pairs ``a`` and ``b``, with a <= b.

    Args:
        distinct: Exclude self-pairs.
    """
    second_indices_sql = f"sequence(_first + {int(distinct)}, size(members) - 1)"
    return (
        groups.selectExpr("*", "posexplode(members) AS (_first, a)")
        .filter(f"_first + {int(distinct)} < size(members)")
        .selectExpr("*", f"explode({second_indices_sql}) AS _second")
        .withColumn("b", F.expr("members[_second]"))
        .drop("members", "_first", "_second")
    )
