"""Summaries of very large groups: distinct counts, quantiles and heavy hitters."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.dates import month_of
from pitchlab.operators.metrics import PLAYER_MATCH_KEY
from pitchlab.plans.groups import top_per_key
from pitchlab.plans.skew import lookup_join

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_active_players(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate the number of distinct players with events per competition and month, with subtotals.

    Subtotals merge the finest-grained sketches instead of rescanning the events.
    """
    activity = (
        events.filter("match_id IS NOT NULL AND player_id IS NOT NULL")
        .groupBy(*PLAYER_MATCH_KEY)
        .agg(*alias_columns(events="count(*)"))
    )
    match_months = matches.filter("match_date IS NOT NULL").select(
        "match_id", "competition_id", *alias_columns(month=month_of("match_date"))
    )
    return (
        lookup_join(activity, match_months, ["match_id"], "inner", costly=True)
        .groupBy("competition_id", "month")
        .agg(
            *alias_columns(
                events="sum(events)", sketch=f"hll_sketch_agg(player_id, {SKETCH_BITS})"
            )
        )
        .cube("competition_id", "month")
        .agg(*alias_columns(event_count="sum(events)", sketch="hll_union_agg(sketch)"))
        # A self-union makes the estimate independent of input order, so reruns are deterministic.
        .withColumn(
            "active_players", F.expr("hll_sketch_estimate(hll_union(sketch, sketch))")
        )
        .drop("sketch")
    )


def approx_rating_quantiles(ratings: DataFrame) -> DataFrame:
    """Estimate ``rating_by_age`` quantiles per role and age; the minimum and maximum are exact."""
    quantiles = F.percentile_approx(
        "rating", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        ratings.groupBy("role", "age")
        .agg(
            *alias_columns(
                row_count="count(*)",
                lowest="min(rating)",
                highest="max(rating)",
                at=quantiles,
            )
        )
        .select(
            "role",
            "age",
            "row_count",
            "lowest",
            *alias_columns(
                **{name: f"at[{index}]" for index, name in enumerate(QUANTILES)}
            ),
            "highest",
        )
    )


def most_active_players(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the players with at least ``min_share`` of their feed's events, most active first.

    Counts are exact, since partial aggregation before the shuffle costs no more than a sketch.
    At most ``1 / min_share`` players per feed can qualify, so only those candidates are collected.
    """
    counts = (
        events.filter("player_id IS NOT NULL")
        .groupBy("feed_id", "player_id")
        .agg(*alias_columns(events="count(*)"))
    )
    candidates = top_per_key(
        counts, ["feed_id"], [F.desc("events")], math.ceil(1 / min_share)
    )
    totals = counts.groupBy("feed_id").agg(*alias_columns(feed_events="sum(events)"))
    return (
        candidates.groupBy("feed_id")
        .agg(
            *alias_columns(
                ranked="sort_array(collect_list(struct(-events, player_id, events)))"
            )
        )
        .join(totals, "feed_id")
        .withColumn(
            "busy",
            F.expr(f"filter(ranked, p -> p.events >= {min_share} * feed_events)"),
        )
        .selectExpr(
            "feed_id",
            "feed_events",
            "busy.player_id AS player_ids",
            "busy.events AS estimates",
        )
    )
