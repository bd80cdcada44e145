"""Player performance, ratings and form, computed over each player's match history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.scores import performance
from pitchlab.operators.matches import MATCH_ORDER
from pitchlab.operators.metrics import METRICS, PLAYER_MATCH_KEY, SCORES, COUNT_METRICS
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import SkewStats, lookup_join, salted_join, compute_skew_stats
from pitchlab.plans.timelines import (
    RunningAggregate,
    Timeline,
    apply_over_timelines,
    running_max,
    running_last,
    total,
)
from pitchlab.rules import CLASSIC, START_RATING, Rules

# Relative tolerance below which a floating-point result is treated as zero.
EPSILON = 1e-12
MIN_DAY_SENTINEL = -(2**31)

# The profile columns used to derive a player's state, and the default state for unrated players.
STATE_INPUTS = ("player_id", "match_id", "seq", "team_id", "played", "rating", *METRICS)
DEFAULT_PLAYER_STATE = {
    "matches_rated": 0,
    "matches_played": 0,
    "rating": START_RATING,
    **dict.fromkeys(METRICS, 0),
}


def metrics_with_minutes(appearances: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join metrics onto appearances, filling with zeros where ``has_events`` is false."""
    return (
        appearances.join(
            metrics.withColumn("has_events", F.lit(True)), PLAYER_MATCH_KEY, "left"
        )
        .fillna({"has_events": False} | dict.fromkeys(METRICS, 0))
        .withColumn("played", F.expr("minutes > 0"))
    )


def _add_performance(
    appearances: DataFrame, timeline: Timeline, rules: Rules
) -> DataFrame:
    flagged = timeline.earlier(
        appearances, MATCH_ORDER, had_events=running_max("has_events")
    )
    eligible = flagged.filter("has_events OR had_events").drop(
        "has_events", "had_events"
    )
    if rules.skip_unused_players:
        eligible = eligible.filter("played")
    return eligible.withColumn("performance", performance(rules))


def match_performance(
    appearances: DataFrame, skew_stats: SkewStats, rules: Rules = CLASSIC
) -> DataFrame:
    """Add ``performance`` to each player's appearances, starting from the first that has an event.

    Args:
        appearances: The result of ``metrics_with_minutes``.
        skew_stats: Skew statistics for the number of appearances per player.
    """
    return apply_over_timelines(
        appearances,
        skew_stats,
        lambda df, timeline: _add_performance(df, timeline, rules),
    )


def rating_history(
    appearances: DataFrame,
    skew_stats: SkewStats,
    rules: Rules = CLASSIC,
    initial_rating: float | str = START_RATING,
) -> DataFrame:
    """Build player profiles: ``match_performance`` rows with ``seq``, ``rating`` and ``change``.

    Each new rating is the mean of ``previous_rating`` and the match performance.
    Changes within floating-point tolerance are set to 0, because chemistry depends on their sign.

    Args:
        initial_rating: The rating before a player's first row, or the column that holds it.
    """

    def add_previous_rating(df: DataFrame, timeline: Timeline) -> DataFrame:
        numbered = timeline.numbered(_add_performance(df, timeline, rules), MATCH_ORDER)
        return timeline.halving_means(
            numbered, {"previous_rating": "performance"}, initial_rating
        )

    change_sql = "rating - previous_rating"
    return (
        apply_over_timelines(appearances, skew_stats, add_previous_rating)
        .withColumn("rating", F.expr("(performance + previous_rating) / 2"))
        .withColumn(
            "change",
            F.expr(
                f"if(abs({change_sql}) < {EPSILON} * abs(previous_rating), 0D, {change_sql})"
            ),
        )
    )


def resumed_history(
    appearances: DataFrame, skew_stats: SkewStats, rules: Rules = CLASSIC
) -> DataFrame:
    """Compute ``rating_history`` incrementally from a prior state, matching a full recomputation.

    Args:
        appearances: The appearances to rate, with the prior state in ``opening``: the player's
            last ``seq`` and ``rating``, and a ``debut`` that is null if they have had no event yet.
    """
    flagged = appearances.withColumn(
        "has_events", F.expr("has_events OR opening.debut IS NOT NULL")
    )
    history = rating_history(flagged, skew_stats, rules, "opening.rating")
    return history.withColumn("seq", F.expr("opening.seq + seq")).drop("opening")


def career_form(metrics: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each player's form and running totals after every match in which they had an event.

    Form is an exponential moving average of match scores (alpha = 0.5), favoring recent matches.

    Args:
        metrics: A stored or materialized ``player_match_metrics``; it is read several times.
    """
    dated_metrics = lookup_join(metrics, matches.select(*MATCH_ORDER), ["match_id"])

    def add_running_stats(df: DataFrame, timeline: Timeline) -> DataFrame:
        totals = {f"earlier_{name}": total(name) for name in COUNT_METRICS}
        numbered = timeline.numbered(df, MATCH_ORDER, **totals)
        return timeline.halving_means(
            numbered, {f"earlier_{name}": name for name in SCORES}, 0.0
        )

    form_exprs = {name: f"({name} + earlier_{name}) / 2" for name in SCORES}
    return apply_over_timelines(
        dated_metrics, compute_skew_stats(metrics, ["player_id"]), add_running_stats
    ).select(
        "player_id",
        "match_id",
        "seq",
        *alias_columns(
            **{
                name: f"if({expr} < {EPSILON}, 0D, {expr})"
                for name, expr in form_exprs.items()
            }
        ),
        *alias_columns(
            **{name: f"{name} + coalesce(earlier_{name}, 0)" for name in COUNT_METRICS}
        ),
    )


def _latest_value_aggregates(*columns: str) -> dict[str, str]:
    return {name: f"max_by({name}, seq)" for name in columns}


def current_form(form_history: DataFrame) -> DataFrame:
    """Return the latest ``career_form`` row for each player."""
    return form_history.groupBy("player_id").agg(
        *alias_columns(
            matches="count(*)",
            last_match_id="max_by(match_id, seq)",
            **_latest_value_aggregates(*METRICS),
        )
    )


def latest_state(profiles: DataFrame) -> DataFrame:
    """Return one row per rated player, with match counts, career totals and last-match metrics."""
    return profiles.groupBy("player_id").agg(
        *alias_columns(
            matches_rated="count(*)",
            matches_played="count_if(played)",
            last_match_id="max_by(match_id, seq)",
            **_latest_value_aggregates("team_id", "rating", *METRICS),
            **{f"career_{name}": f"sum({name})" for name in COUNT_METRICS},
        )
    )


def player_state(players: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join every registered player to their ``latest_state``, using defaults for unrated players."""
    career_defaults = {f"career_{name}": 0 for name in COUNT_METRICS}
    return players.join(latest_state(profiles), "player_id", "left").fillna(
        DEFAULT_PLAYER_STATE | career_defaults
    )


def _as_of_join(
    probes: DataFrame,
    history: DataFrame,
    join_keys: list[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """As-of join: aggregate, in ``seq`` order, the history rows dated before each probe's ``day``.

    Probes and history rows are unioned into one timeline per key, so the cost scales with the sum
    of their row counts rather than the product.
    """
    probe_rows = probes.selectExpr(
        *join_keys, "day AS match_date", "0L AS seq", "struct(*) AS probe"
    )
    combined = materialize(probe_rows.unionByName(history, allowMissingColumns=True))
    aggregated = apply_over_timelines(
        combined,
        compute_skew_stats(combined, join_keys),
        lambda df, timeline: timeline.earlier(df, ["match_date", "seq"], **aggregates),
    )
    return aggregated.filter("probe IS NOT NULL").select("probe.*", *aggregates)


def _add_initial_state(probes: DataFrame, untimed: DataFrame) -> DataFrame:
    """Add ``opening``, the state after earlier matches with no kickoff time; null if none is rated.

    These matches are ordered by id rather than date, so ratings are recomputed for each distinct
    cutoff: the latest of their dates that precedes a probe.
    """
    cutoff_key = ["player_id", "last_day"]
    match_dates = (
        untimed.selectExpr("player_id", "match_date", "1L AS seq").dropna().distinct()
    )
    with_cutoff = _as_of_join(
        probes,
        match_dates,
        ["player_id"],
        last_day=running_max("unix_date(match_date)"),
    )
    with_cutoff = materialize(with_cutoff.fillna({"last_day": MIN_DAY_SENTINEL}))
    prior_appearances = materialize(
        salted_join(
            untimed,
            with_cutoff.select(cutoff_key).distinct(),
            compute_skew_stats(untimed, ["player_id"]),
            "inner",
        ).filter("match_date IS NULL OR unix_date(match_date) <= last_day")
    )
    state = F.struct(
        *alias_columns(
            **_latest_value_aggregates("match_id", "rating"), played="count_if(played)"
        )
    )
    history = rating_history(
        prior_appearances, compute_skew_stats(prior_appearances, cutoff_key)
    )
    return lookup_join(
        with_cutoff,
        materialize(history.groupBy(cutoff_key).agg(*alias_columns(opening=state))),
        cutoff_key,
    )


def ratings_as_of(probes: DataFrame, appearances: DataFrame) -> DataFrame:
    """Rate each probe's ``player_id`` under the classic rules, using only matches before ``day``.

    Undated matches are always included. Matches with no kickoff time sort first in a career, so
    which of them are included affects all later ratings. Timed matches are therefore rated twice:
    on their own, and as ``resumed`` from an initial state whose weight halves with each match.

    Args:
        appearances: The result of ``metrics_with_minutes``.
    """
    rating_inputs = "has_events", "played", "minutes", "contribution", *COUNT_METRICS
    appearances = materialize(
        appearances.select("player_id", *MATCH_ORDER, "match_date", *rating_inputs)
    )
    career_key = ["player_id", "resumed"]
    timed = (
        appearances.filter("kickoff IS NOT NULL")
        .withColumn("resumed", F.expr("explode(array(false, true))"))
        .withColumn("has_events", F.expr("has_events OR resumed"))
    )
    history = rating_history(timed, compute_skew_stats(timed, career_key)).selectExpr(
        *career_key,
        "match_date",
        "seq",
        "played",
        "struct(match_id, seq, rating) AS state",
    )
    with_initial_state = _add_initial_state(
        probes, appearances.filter("kickoff IS NULL")
    )
    joined = _as_of_join(
        with_initial_state.withColumn("resumed", F.expr("opening IS NOT NULL")),
        history,
        career_key,
        timed=running_last("state"),
        timed_played=total("int(played)"),
    )
    decayed_offset_sql = (
        f"coalesce(opening.rating - {START_RATING}D, 0D) * pow(0.5D, timed.seq)"
    )
    return joined.select(
        *probes.columns,
        *alias_columns(
            match_id="coalesce(timed.match_id, opening.match_id)",
            rating=f"coalesce(timed.rating + {decayed_offset_sql}, opening.rating, {START_RATING}D)",
            matches_played="coalesce(opening.played, 0) + coalesce(timed_played, 0)",
        ),
    )
