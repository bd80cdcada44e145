"""The scoring formulas, from counters to winning chances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlab.rules import (
    FULL_TIME,
    FULL_TIME_WEIGHT,
    MAJOR_DEDUCTION,
    MINOR_DEDUCTION,
    Rules,
)

RATIOS = (
    "pass_accuracy",
    "duel_effectiveness",
    "free_kick_effectiveness",
    "shot_effectiveness",
)


def _safe_ratio(successes: str, attempts: str) -> Column:
    return F.expr(f"coalesce(try_divide({successes}, {attempts}), 0D)")


def pass_accuracy() -> Column:
    """Return the pass completion rate, with key passes counting double."""
    return _safe_ratio("accurate_passes + accurate_key_passes", "passes + key_passes")


def duel_effectiveness() -> Column:
    """Return the duel win rate, with neutral duels counting half."""
    return _safe_ratio("won_duels + 0.5D * neutral_duels", "duels")


def free_kick_effectiveness() -> Column:
    """Return free kick accuracy with a bonus for each penalty scored; the maximum is 2."""
    return _safe_ratio("effective_free_kicks + penalties_scored", "free_kicks")


def shot_effectiveness() -> Column:
    """Return the shot conversion rate, with other shots on target counting half."""
    return _safe_ratio(
        "shots_scored + 0.5D * (shots_on_target - shots_scored)", "shots"
    )


def ratio_columns() -> dict[str, Column]:
    """Return the four ratios over the counter columns. Each is 0 if there were no attempts."""
    return {
        "pass_accuracy": pass_accuracy(),
        "duel_effectiveness": duel_effectiveness(),
        "free_kick_effectiveness": free_kick_effectiveness(),
        "shot_effectiveness": shot_effectiveness(),
    }


def contribution() -> Column:
    """Return the mean of the four ratio columns."""
    return F.expr(f"({' + '.join(RATIOS)}) / {len(RATIOS)}")


def weighted_contribution(rules: Rules) -> Column:
    """Return ``contribution`` weighted by ``minutes`` played."""
    if rules.pro_rata_weight:
        is_full_match = f"minutes >= {FULL_TIME}"
        partial_weight = f"minutes / {FULL_TIME}"
    else:
        is_full_match = f"minutes = {FULL_TIME}"
        partial_weight = "minutes / 2"
    return F.expr(
        f"contribution * if({is_full_match}, {FULL_TIME_WEIGHT}D, {partial_weight})"
    )


def performance(rules: Rules) -> Column:
    """Return the weighted contribution after deductions."""
    minor_col, major_col = (
        ("fouls", "own_goals") if rules.deduct_fouls else ("own_goals", "goals")
    )
    multiplier = F.expr(
        f"1 - {MINOR_DEDUCTION}D * {minor_col} - {MAJOR_DEDUCTION}D * {major_col}"
    )
    return weighted_contribution(rules) * multiplier


def is_same_direction(delta_a: str, delta_b: str) -> Column:
    """Return whether two rating changes have the same sign; false if either is zero."""
    return F.expr(f"signum({delta_a}) * signum({delta_b}) > 0")


def chemistry_delta(same_team: str, delta_a: str, delta_b: str) -> Column:
    """Return a pair's chemistry change for one match, given their rating changes.

    It increases for teammates whose ratings move together and for opponents whose ratings do not.
    """
    magnitude = F.expr(f"abs(({delta_a} + {delta_b}) / 2)")
    return F.when(
        F.expr(same_team) == is_same_direction(delta_a, delta_b), magnitude
    ).otherwise(0.0 - magnitude)


def win_chance(strength: str, opponent_strength: str, rules: Rules) -> Column:
    """A side's winning chance in whole percent, with halves going to the even neighbour."""
    chance = f"rint(100 * (0.5D + ({strength} - {opponent_strength}) / 2))"
    if rules.clamp_chances:
        chance = f"CASE WHEN {chance} < 0 THEN 0 WHEN {chance} > 100 THEN 100 ELSE {chance} END"
    return F.expr(f"try_cast({chance} AS bigint)")
