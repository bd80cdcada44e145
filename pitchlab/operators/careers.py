"""Career-level player views: team spells, best partners, percentiles and rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.scores import RATIOS, ratio_columns
from pitchlab.operators.chemistry import symmetrize_pairs
from pitchlab.operators.matches import MATCH_ORDER
from pitchlab.operators.ratings import latest_state
from pitchlab.plans.groups import count_rows_below, top_per_key
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import SkewStats, lookup_join
from pitchlab.plans.timelines import Timeline, apply_over_timelines, running_last, total
from pitchlab.rules import ROLES, START_RATING

ATTEMPTS = dict(zip(RATIOS, ("passes", "duels", "free_kicks", "shots"), strict=True))


def player_team_spells(appearances: DataFrame, skew_stats: SkewStats) -> DataFrame:
    """Return each player's spells (consecutive appearances for one club) with validity intervals.

    Args:
        skew_stats: Appearance counts per player.
    """

    def number_spells(df: DataFrame, timeline: Timeline) -> DataFrame:
        flagged = timeline.numbered(
            df, MATCH_ORDER, last_team=running_last("team_id")
        ).withColumn("moved", F.expr("int(team_id IS DISTINCT FROM last_team)"))
        return timeline.earlier(flagged, MATCH_ORDER, moves=total("moved"))

    team_appearances = appearances.filter("team_id IS NOT NULL").select(
        "player_id", "team_id", "minutes", *MATCH_ORDER
    )
    # Duplicate each spell's first match into the previous spell to provide its valid_to.
    spell_rows = apply_over_timelines(
        team_appearances, skew_stats, number_spells
    ).selectExpr(
        "*",
        "coalesce(moves, 0) + moved AS own_spell",
        "explode(sequence(coalesce(moves, 1), coalesce(moves, 0) + moved)) AS spell",
    )
    spell_filter = "FILTER (WHERE spell = own_spell)"
    return spell_rows.groupBy("player_id", "spell").agg(
        *alias_columns(
            team_id=f"max(team_id) {spell_filter}",
            first_match_id=f"min_by(match_id, seq) {spell_filter}",
            last_match_id=f"max_by(match_id, seq) {spell_filter}",
            listed=f"count(*) {spell_filter}",
            minutes=f"sum(greatest(minutes, 0)) {spell_filter}",
            valid_from=f"min_by(kickoff, seq) {spell_filter}",
            valid_to="max(kickoff) FILTER (WHERE spell < own_spell)",
            is_current="bool_and(spell = own_spell)",
        )
    )


def best_partners(
    team_mates: DataFrame, players: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each player's ``top_n`` partners by chemistry from ``team_mate_chemistry``."""
    order = [F.round("chemistry", 6).desc(), "partner_id"]
    top_partners = top_per_key(
        symmetrize_pairs(team_mates), ["player_id"], order, top_n
    )
    partner_names = players.selectExpr(
        "player_id AS partner_id", "name AS partner_name"
    )
    return lookup_join(top_partners, partner_names, ["partner_id"], costly=True).select(
        "player_id",
        "place",
        "partner_id",
        "partner_name",
        "matches_together",
        "chemistry",
    )


def metric_percentiles_by_role(careers: DataFrame, players: DataFrame) -> DataFrame:
    """Compute the percentile rank of each ``career_counters`` ratio within the player's role.

    Only players with at least one attempt at a metric are ranked on it.
    """
    peer_keys = ["role", "metric"]
    metrics = ", ".join(
        f"'{ratio}', {attempts}, {ratio}" for ratio, attempts in ATTEMPTS.items()
    )
    scores = materialize(
        careers.join(
            players.filter(f"role IN {ROLES}").select("player_id", "role"), "player_id"
        )
        .withColumns(ratio_columns())
        .selectExpr(
            "player_id",
            "role",
            f"stack({len(ATTEMPTS)}, {metrics}) AS (metric, attempts, score)",
        )
        .filter("attempts > 0")
    )
    ranked = lookup_join(
        scores, count_rows_below(scores, peer_keys, "score"), [*peer_keys, "score"]
    )
    # Small enough to broadcast: four roles times four metrics.
    peer_counts = F.broadcast(
        scores.groupBy(*peer_keys).agg(*alias_columns(peers="count(*)"))
    )
    return ranked.join(peer_counts, peer_keys).select(
        "player_id",
        "metric",
        "role",
        "attempts",
        "score",
        "peers",
        *alias_columns(percentile="coalesce(try_divide(below, peers - 1), 0D)"),
    )


def rule_change_impact(profiles: DataFrame, corrected_profiles: DataFrame) -> DataFrame:
    """Compare each player's latest rating and overall rank under two rule sets.

    Ranks are derived from counts per distinct rating to avoid a single-partition sort.
    """
    corrected = latest_state(corrected_profiles).selectExpr(
        "player_id", "rating AS other"
    )
    ratings = materialize(
        latest_state(profiles)
        .join(corrected, "player_id", "left")
        .fillna({"other": START_RATING})
        .selectExpr(
            "player_id", "stack(2, false, rating, true, other) AS (corrected, value)"
        )
        .withColumn("standing", F.expr("0D - round(value, 9)"))
    )
    ranked = lookup_join(
        ratings,
        count_rows_below(ratings, ["corrected"], "standing"),
        ["corrected", "standing"],
    )
    return (
        ranked.groupBy("player_id")
        .agg(
            *alias_columns(
                rating="max(value) FILTER (WHERE NOT corrected)",
                corrected_rating="max(value) FILTER (WHERE corrected)",
                place="max(below + 1) FILTER (WHERE NOT corrected)",
                corrected_place="max(below + 1) FILTER (WHERE corrected)",
            )
        )
        .withColumn("places_gained", F.expr("place - corrected_place"))
    )
