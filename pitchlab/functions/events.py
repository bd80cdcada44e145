"""Predicates that classify events for the counters.

Each function maps counter names to a SQL predicate over ``event_type``,
``sub_type`` and ``tags`` (an array of tag ids).
"""

from pitchlab.rules import Codes

COUNTERS = (
    "passes",
    "accurate_key_passes",
    "key_passes",
    "accurate_passes",
    "duels",
    "neutral_duels",
    "won_duels",
    "free_kicks",
    "effective_free_kicks",
    "penalties_scored",
    "shots",
    "shots_scored",
    "shots_on_target",
    "fouls",
    "own_goals",
    "goals",
)


def _has_tags_sql(*tags: int) -> str:
    return " AND ".join(f"coalesce(array_contains(tags, {tag}), false)" for tag in tags)


def pass_flags(codes: Codes) -> dict[str, str]:
    """Return predicates for all passes and for those that are key, accurate or both."""
    is_pass = f"event_type = {codes.pass_type}"
    return {
        "passes": is_pass,
        "accurate_key_passes": f"{is_pass} AND {_has_tags_sql(codes.key_pass_tag, codes.accurate_tag)}",
        "key_passes": f"{is_pass} AND {_has_tags_sql(codes.key_pass_tag)}",
        "accurate_passes": f"{is_pass} AND {_has_tags_sql(codes.accurate_tag)}",
    }


def duel_flags(codes: Codes) -> dict[str, str]:
    """Return predicates for duels by outcome; the neutral tag takes precedence over won."""
    is_duel = f"event_type = {codes.duel_type}"
    is_neutral = _has_tags_sql(codes.neutral_tag)
    return {
        "duels": is_duel,
        "neutral_duels": f"{is_duel} AND {is_neutral}",
        "won_duels": f"{is_duel} AND {_has_tags_sql(codes.won_tag)} AND NOT {is_neutral}",
    }


def free_kick_flags(codes: Codes) -> dict[str, str]:
    """Return predicates for free kicks, accurate free kicks and converted penalties."""
    is_free_kick = f"event_type = {codes.free_kick_type}"
    is_penalty = f"{is_free_kick} AND sub_type = {codes.penalty_sub_type}"
    return {
        "free_kicks": is_free_kick,
        "effective_free_kicks": f"{is_free_kick} AND {_has_tags_sql(codes.accurate_tag)}",
        "penalties_scored": f"{is_penalty} AND {_has_tags_sql(codes.goal_tag)}",
    }


def shot_flags(codes: Codes) -> dict[str, str]:
    """Return predicates for shots, shots on target and on-target shots that scored."""
    is_shot = f"event_type = {codes.shot_type}"
    return {
        "shots": is_shot,
        "shots_scored": f"{is_shot} AND {_has_tags_sql(codes.accurate_tag, codes.goal_tag)}",
        "shots_on_target": f"{is_shot} AND {_has_tags_sql(codes.accurate_tag)}",
    }


def foul_flags(codes: Codes) -> dict[str, str]:
    """Return the predicate for fouls."""
    return {"fouls": f"event_type = {codes.foul_type}"}


def goal_flags(codes: Codes) -> dict[str, str]:
    """Return goal and own-goal predicates for counted types only; failed saves have a goal tag too."""
    is_counted = f"event_type IN {codes.counted_types}"
    return {
        "own_goals": f"{is_counted} AND {_has_tags_sql(codes.own_goal_tag)}",
        "goals": f"{is_counted} AND {_has_tags_sql(codes.goal_tag)}",
    }


def event_flags(codes: Codes) -> dict[str, str]:
    """Return the predicates for all counters, in ``COUNTERS`` order."""
    builders = (
        pass_flags,
        duel_flags,
        free_kick_flags,
        shot_flags,
        foul_flags,
        goal_flags,
    )
    return {
        name: predicate
        for builder in builders
        for name, predicate in builder(codes).items()
    }
