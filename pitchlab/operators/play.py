"""Event-sequence metrics that complement ratings and chemistry: passing, possession and goals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.events import goal_flags, pass_flags
from pitchlab.operators.matches import sendings_off, substitution_minutes
from pitchlab.operators.standings import SEASON_KEY
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import compute_skew_stats
from pitchlab.plans.timelines import Timeline, apply_over_timelines, running_last, total
from pitchlab.rules import CLASSIC, FULL_TIME, UNIDENTIFIED_PLAYER, Rules

HALF_TIME = FULL_TIME // 2
PERIOD_KEY = ["match_id", "match_period"]
PLAY_ORDER = ["event_sec", "event_no"]


def passing_links(events: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Count accurate passes per passer and receiver, taking the receiver from the next event.

    The two must be distinct, identified teammates, with both events in the same match period.
    A duplicate event sorts directly after its original, so it does not affect the counts.
    """
    flags = pass_flags(rules.codes)
    actions = events.filter("match_id IS NOT NULL").selectExpr(
        "match_id",
        "event_no",
        f"""struct(
            nullif(player_id, {UNIDENTIFIED_PLAYER}) AS player_id, team_id, match_period,
            {flags["accurate_passes"]} AS accurate_pass, {flags["key_passes"]} AS key_pass
        ) AS action""",
    )
    with_previous_action = apply_over_timelines(
        actions,
        compute_skew_stats(actions, ["match_id"]),
        lambda df, timeline: timeline.earlier(
            df, ["event_no"], before=running_last("action")
        ),
    )
    return (
        with_previous_action.filter(
            """before.accurate_pass AND before.player_id <> action.player_id
            AND before.team_id = action.team_id AND before.match_period = action.match_period"""
        )
        .groupBy(
            "match_id",
            *alias_columns(
                passer_id="before.player_id", receiver_id="action.player_id"
            ),
        )
        .agg(*alias_columns(passes="count(*)", key_passes="count_if(before.key_pass)"))
        .groupBy("passer_id", "receiver_id")
        .agg(
            *alias_columns(
                matches="count(*)", passes="sum(passes)", key_passes="sum(key_passes)"
            )
        )
    )


def ball_actions(events: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Select free kicks, touches, passes and shots, setting ``ending`` if they end a possession.

    Events without a match, team, period or finite time are dropped.
    """
    codes = rules.codes
    ball_event_types = (
        codes.free_kick_type,
        codes.touch_type,
        codes.pass_type,
        codes.shot_type,
    )
    ending_sql = f"""CASE
        WHEN array_contains(tags, {codes.own_goal_tag}) THEN 'own_goal'
        WHEN array_contains(tags, {codes.goal_tag}) THEN 'goal'
        WHEN event_type = {codes.shot_type} THEN 'shot' END"""
    return (
        events.filter(
            f"event_type IN {ball_event_types} AND abs(event_sec) < double('Infinity')"
        )
        .filter(
            "match_id IS NOT NULL AND match_period IS NOT NULL AND team_id IS NOT NULL"
        )
        .select(
            *PERIOD_KEY,
            *PLAY_ORDER,
            "team_id",
            "player_id",
            "event_type",
            "sub_type",
            "tags",
        )
        .withColumn("ending", F.expr(ending_sql))
    )


def flag_possession_starts(
    actions: DataFrame, timeline: Timeline, *extra_columns: str
) -> DataFrame:
    """Add the previous action (``before``) and a possession-start flag (``opens``) to ``ball_actions``.

    A duplicate event sorts directly after its original, so deduplication needs no extra shuffle.
    """
    previous_action = running_last(
        F.struct("event_no", "team_id", "ending", *extra_columns)
    )
    starts_possession = (
        "before IS NULL OR before.team_id <> team_id OR before.ending IS NOT NULL"
    )
    return (
        timeline.earlier(actions, PLAY_ORDER, before=previous_action)
        .filter("before.event_no IS DISTINCT FROM event_no")
        .withColumn("opens", F.expr(f"int({starts_possession})"))
    )


def _build_possessions(actions: DataFrame, timeline: Timeline) -> DataFrame:
    flagged_actions = flag_possession_starts(actions, timeline).drop("before")
    possessions = (
        timeline.earlier(flagged_actions, PLAY_ORDER, opened=total("opens"))
        .groupBy(
            *PERIOD_KEY,
            *alias_columns(possession="coalesce(opened, 0) + opens"),
            "team_id",
        )
        .agg(
            *alias_columns(
                start_sec="min(event_sec)",
                end_sec="max(event_sec)",
                event_count="count(*)",
                passes="count_if(is_pass)",
                player_count="count(DISTINCT player_id)",
                ending="max_by(ending, struct(event_sec, event_no))",
            )
        )
        .withColumn("backwards", -F.col("possession"))
    )
    return (
        timeline.earlier(possessions, ["backwards"], later=total("1"))
        .withColumn(
            "ending",
            F.expr("coalesce(ending, if(later IS NULL, 'period_end', 'lost'))"),
        )
        .drop("backwards", "later")
    )


def possession_chains(events: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Sessionize each period's free kicks, touches, passes and shots into possessions.

    A possession's ``ending`` is ``own_goal``, ``goal``, ``shot``, ``period_end``, or ``lost``
    (a turnover to another team).
    """
    actions = ball_actions(events, rules).select(
        *PERIOD_KEY,
        *PLAY_ORDER,
        "team_id",
        "ending",
        *alias_columns(
            player_id=f"nullif(player_id, {UNIDENTIFIED_PLAYER})",
            is_pass=f"event_type = {rules.codes.pass_type}",
        ),
    )
    return apply_over_timelines(
        actions, compute_skew_stats(events, PERIOD_KEY), _build_possessions
    )


def _goals_by_minute(events: DataFrame, rules: Rules) -> DataFrame:
    """Count each team's goals and own goals per minute, ignoring duplicate events.

    First-half stoppage time counts as the half's last minute, before any half-time substitution.
    """
    flags = goal_flags(rules.codes)
    elapsed_minutes_sql = "int(least(greatest(event_sec / 60, 0), 1e9))"
    minute_sql = f"""CASE match_period
        WHEN '1H' THEN least({elapsed_minutes_sql}, {HALF_TIME - 1})
        WHEN '2H' THEN {HALF_TIME} + {elapsed_minutes_sql} END"""
    return (
        events.filter(
            f"event_sec IS NOT NULL AND ({flags['goals']} OR {flags['own_goals']})"
        )
        .select(
            "event_no",
            "match_id",
            "team_id",
            *alias_columns(minute=minute_sql, **flags),
        )
        .distinct()
        .groupBy("match_id", "team_id", "minute")
        .agg(*alias_columns(**{name: f"count_if({name})" for name in flags}))
        .dropna()
    )


def _on_pitch_intervals(matches: DataFrame) -> DataFrame:
    """Return each participant's on-pitch interval; ``off_minute`` is null if they never went off."""
    return (
        substitution_minutes(matches)
        .join(sendings_off(matches), ["match_id", "player_id"], "left")
        .selectExpr(
            "*",
            "if(starter, 0, minute_in) AS on_minute",
            "least(minute_out, sent_off) AS off_minute",
            f"greatest(bigint(coalesce(off_minute, {FULL_TIME})) - on_minute, 0) AS minutes",
        )
        .filter("team_id IS NOT NULL AND on_minute IS NOT NULL")
        .filter("off_minute IS NULL OR off_minute > on_minute")
    )


def goals_on_pitch(
    matches: DataFrame, events: DataFrame, rules: Rules = CLASSIC
) -> DataFrame:
    """Count goals for and against each player's team while they were on the pitch, per season.

    An interval ends at a substitution or red card. Otherwise it extends through stoppage time,
    which adds no ``minutes``. ``balance_per_90`` is null when ``minutes`` is zero. Goals are
    pre-aggregated per minute, so each interval joins to two small arrays at any event volume.
    """
    goals = materialize(_goals_by_minute(events, rules))
    goal_list_sql = "collect_list(struct(minute, goals, own_goals))"
    team_goals = goals.groupBy("match_id", "team_id").agg(
        *alias_columns(of_team=goal_list_sql)
    )
    match_goals = (
        goals.groupBy("match_id", "minute")
        .agg(*alias_columns(goals="sum(goals)", own_goals="sum(own_goals)"))
        .groupBy("match_id")
        .agg(*alias_columns(of_match=goal_list_sql))
    )

    def sum_on_pitch_sql(array_column: str, value_sql: str) -> str:
        is_on_pitch = (
            "g.minute >= on_minute AND (off_minute IS NULL OR g.minute < off_minute)"
        )
        filtered_sql = f"filter({array_column}, g -> {is_on_pitch})"
        return f"sum(coalesce(aggregate({filtered_sql}, 0L, (sum, g) -> sum + {value_sql}), 0))"

    # A team is credited with its own players' goals and with all other teams' own goals.
    team_net_goals_sql = sum_on_pitch_sql("of_team", "g.goals - g.own_goals")
    balance_sql = f"try_divide({FULL_TIME} * (goals_for - goals_against), minutes)"
    return (
        _on_pitch_intervals(matches)
        .join(match_goals, "match_id", "left")
        .join(team_goals, ["match_id", "team_id"], "left")
        .groupBy(*SEASON_KEY, "player_id")
        .agg(
            *alias_columns(
                minutes="sum(minutes)",
                goals_for=f"{sum_on_pitch_sql('of_match', 'g.own_goals')} + {team_net_goals_sql}",
                goals_against=f"{sum_on_pitch_sql('of_match', 'g.goals')} - {team_net_goals_sql}",
            )
        )
        .select("*", *alias_columns(balance_per_90=balance_sql))
    )
