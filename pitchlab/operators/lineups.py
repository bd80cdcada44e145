"""Line-up strength for historical starting line-ups, and line-up optimization for each club."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pitchlab.functions import alias_columns
from pitchlab.functions.exchanges import (
    LINEUP_SCHEMA,
    improve_eleven,
    min_swap_gain,
    lineup_strength,
)
from pitchlab.operators.chemistry import (
    PAIR_KEY,
    chemistry_deltas,
    pair_chemistry,
    team_pairing_groups,
)
from pitchlab.operators.ratings import latest_state
from pitchlab.plans.groups import first_per_key, top_per_key
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import lookup_join, compute_skew_stats
from pitchlab.plans.timelines import apply_over_timelines, total
from pitchlab.rules import (
    CLASSIC,
    CORRECTED,
    ESTABLISHED_MATCHES,
    ROLES,
    START_CHEMISTRY,
    START_RATING,
    Rules,
)

# Maximum candidates shortlisted per role, which bounds the memory used by one search.
SHORTLIST_PER_ROLE = 16


def lineup_strength_before_match(
    appearances: DataFrame, profiles: DataFrame, rules: Rules = CLASSIC
) -> DataFrame:
    """Compute the pre-match mean rating and mean chemistry of each starting line-up.

    Starters without a profile for the match are treated as new and get the initial values.
    """
    lineup_key = ["match_id", "team_id"]
    skew_stats = compute_skew_stats(profiles, ["player_id"])
    player_history = apply_over_timelines(
        profiles.select(
            *lineup_key, "player_id", "seq", "starter", "played", "previous_rating"
        ),
        skew_stats,
        lambda df, timeline: timeline.earlier(
            df, ["seq"], experience=total("int(played)")
        ),
    )
    deltas = chemistry_deltas(
        profiles, rules, team_pairing_groups(profiles), ["seq", "starter"]
    )
    pair_history = apply_over_timelines(
        deltas.where("player_a <> player_b").selectExpr(
            *PAIR_KEY,
            "match_id",
            "a.team_id",
            "a.seq",
            "delta",
            "same_team AND a.starter AND b.starter AS starter",
        ),
        # Reuse the player skew stats: a pair has no more matches than either of its players.
        replace(skew_stats, keys=("player_a",)),
        lambda df, timeline: timeline.earlier(df, ["seq"], gained=total("delta")),
        keys=PAIR_KEY,
    )
    starter_filter = "starter AND team_id IS NOT NULL"
    starter_dfs = (
        appearances.where(starter_filter).selectExpr(*lineup_key, "1 AS listed"),
        player_history.where(starter_filter).select(
            *lineup_key, "previous_rating", "experience"
        ),
        pair_history.where(starter_filter).select(*lineup_key, "gained"),
    )
    starter_count = "count(listed)"
    unrated_count = f"{starter_count} - count(previous_rating)"
    rating_sum = (
        f"coalesce(sum(previous_rating), 0D) + {START_RATING}D * ({unrated_count})"
    )
    mean_gain = f"try_divide(coalesce(sum(gained), 0D), {starter_count} * ({starter_count} - 1) / 2)"
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), starter_dfs
        )
        .groupBy(*lineup_key)
        .agg(
            *alias_columns(
                starters=starter_count,
                cold_starters=f"{starter_count} - count_if(experience >= {ESTABLISHED_MATCHES})",
                mean_rating=f"({rating_sum}) / {starter_count}",
                mean_chemistry=f"{START_CHEMISTRY}D + {mean_gain}",
            )
        )
    )


def _search_shortlists(shortlist: DataFrame, chemistry: DataFrame) -> DataFrame:
    """Run ``improve_eleven`` on every team's shortlist."""
    shortlist = materialize(shortlist)
    pairs = chemistry
    for player_col in PAIR_KEY:
        player_teams = shortlist.selectExpr(
            f"player_id AS {player_col}", f"team_id AS team_of_{player_col}"
        )
        pairs = lookup_join(
            pairs, player_teams, [player_col], "inner", count_on=chemistry
        )
    pairs_by_team = pairs.where("team_of_player_a = team_of_player_b").groupBy(
        "team_of_player_a"
    )
    cogrouped = shortlist.groupBy("team_id").cogroup(pairs_by_team)
    return materialize(
        cogrouped.applyInArrow(improve_eleven, from_arrow_schema(LINEUP_SCHEMA))
    )


def _find_improving_swaps(
    pool: DataFrame, lineups: DataFrame, chemistry: DataFrame
) -> DataFrame:
    """Return the players whose best swap would strengthen their team's line-up, with its ``gain``."""
    swaps = (
        lookup_join(pool, lineups, ["team_id"], "inner")
        .where("NOT array_contains(eleven.id, player_id)")
        .selectExpr(
            *pool.columns, "ratings", "chemistries", "explode(eleven) AS member"
        )
        .selectExpr(
            "*",
            "least(player_id, member.id) player_a",
            "greatest(player_id, member.id) player_b",
        )
        .join(chemistry, PAIR_KEY, "left")
        .fillna({"chemistry": START_CHEMISTRY})
        .withColumn("bonds", F.sum("chemistry").over(Window.partitionBy("player_id")))
    )
    current_strength = lineup_strength(F.col("ratings"), F.col("chemistries"))
    new_strength = lineup_strength(
        F.expr("ratings - member.rating + rating"),
        F.expr("chemistries - member.bonds + bonds - chemistry"),
    )
    # Require twice the local search's minimum gain, so it never rejects a swap found here.
    return (
        swaps.where("member.spare OR member.role = role")
        .where(
            new_strength - current_strength > 2 * min_swap_gain(F.abs(current_strength))
        )
        .groupBy(*pool.columns)
        .agg(*alias_columns(gain=F.max(new_strength - current_strength)))
    )


def search_lineups(pool: DataFrame, chemistry: DataFrame) -> DataFrame:
    """Find a valid line-up for each team that no single-player swap can improve.

    Strength is mean rating times mean chemistry. Each task runs a local search on a shortlist,
    which for any real club is the whole pool. For larger pools, a join scores every possible
    swap, and the search repeats with the best candidates until no improving swap remains.

    Args:
        pool: A table of ``team_id``, ``player_id``, ``role`` and ``rating``.
        chemistry: A table with the chemistry of the player pairs within each pool.
    """
    pool = pool.selectExpr(
        "team_id",
        "player_id",
        f"int(coalesce(array_position(array{ROLES}, role), 0)) AS role",
        "rating",
    )

    def build_shortlist(candidates: DataFrame, score_col: str) -> DataFrame:
        order = [F.desc(score_col), "player_id"]
        top_candidates = top_per_key(
            candidates, ["team_id", "role"], order, SHORTLIST_PER_ROLE
        )
        return top_candidates.selectExpr(*pool.columns, "false AS chosen")

    pool_sizes = (
        pool.groupBy("team_id", "role")
        .count()
        .groupBy("team_id")
        .agg(
            *alias_columns(
                pool_size="sum(count)", crowded=f"max(count) > {SHORTLIST_PER_ROLE}"
            )
        )
    )
    results = [_search_shortlists(build_shortlist(pool, "rating"), chemistry)]
    pending = results[0].join(pool_sizes.where("crowded"), "team_id", "left_semi")
    while not pending.isEmpty():
        swap_candidates = materialize(
            build_shortlist(_find_improving_swaps(pool, pending, chemistry), "gain")
        )
        current_starters = (
            pending.join(swap_candidates, "team_id", "left_semi")
            .selectExpr("team_id", "inline(eleven)")
            .selectExpr(
                "team_id", "id AS player_id", "role", "rating", "true AS chosen"
            )
        )
        pending = _search_shortlists(
            current_starters.unionByName(swap_candidates), chemistry
        )
        results.append(pending)

    lineups = reduce(DataFrame.unionByName, results).withColumn(
        "strength", lineup_strength(F.col("ratings"), F.col("chemistries"))
    )
    return (
        first_per_key(lineups, ["team_id"], [F.desc("strength")])
        .selectExpr("team_id", "sort_array(eleven.id) AS player_ids", "strength")
        .join(
            results[0].selectExpr("team_id", "first_rating AS best_mean_rating"),
            "team_id",
        )
        .join(pool_sizes, "team_id")
        .select("team_id", "pool_size", "best_mean_rating", "player_ids", "strength")
    )


def best_lineup(
    profiles: DataFrame, players: DataFrame, rules: Rules = CORRECTED
) -> DataFrame:
    """Run ``search_lineups`` on registered players, pooled by the club of their latest match."""
    latest_profiles = latest_state(profiles).where("team_id IS NOT NULL")
    pool = materialize(
        latest_profiles.join(players, "player_id").select(
            "team_id", "player_id", "role", "rating"
        )
    )
    chemistry = pair_chemistry(profiles, rules, team_pairing_groups(pool)).select(
        *PAIR_KEY, "chemistry"
    )
    return search_lineups(pool, materialize(chemistry))
