"""Expected goal value of each action type, and the value added by each player.

Possessions are modelled as paths through a single Markov chain. A state is an action type, and
its value is the expected possession outcome: 1 for a goal, -1 for an own goal and 0 otherwise.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.operators.play import PERIOD_KEY, ball_actions, flag_possession_starts
from pitchlab.plans.scratch import materialize, release
from pitchlab.plans.skew import lookup_join, compute_skew_stats
from pitchlab.plans.timelines import apply_over_timelines
from pitchlab.rules import CLASSIC, Rules

# Maximum number of states to collect and solve exactly on the driver. Real feeds have a few dozen.
MAX_DENSE_STATES = 1_000
# Error tolerance of the iterative solver used for larger state spaces.
TOLERANCE = 1e-7


def count_transitions(events: DataFrame, rules: Rules = CLASSIC) -> DataFrame:
    """Count each player's ``actions`` per transition from ``previous`` to ``state``.

    ``previous`` is null at the start of a possession. ``reward`` is goals minus own goals.
    """
    is_accurate = f"array_contains(tags, {rules.codes.accurate_tag}) IS TRUE"
    state = F.struct("event_type", "sub_type", *alias_columns(accurate=is_accurate))
    actions = ball_actions(events, rules).withColumn("state", state).drop("tags")
    flagged_actions = apply_over_timelines(
        actions,
        compute_skew_stats(events, PERIOD_KEY),
        lambda df, timeline: flag_possession_starts(df, timeline, "state"),
    )
    reward = "count_if(ending = 'goal') - count_if(ending = 'own_goal')"
    group_cols = (
        "player_id",
        "state",
        *alias_columns(previous="if(opens = 1, NULL, before.state)"),
    )
    return materialize(
        flagged_actions.groupBy(*group_cols).agg(
            *alias_columns(actions="count(*)", reward=reward)
        )
    )


def _solve_exactly(states: DataFrame, transitions: DataFrame) -> DataFrame:
    table = states.orderBy("state").toArrow()
    state_index = {
        tuple(state.values()): i for i, state in enumerate(table["state"].to_pylist())
    }
    coefficients = np.diag(table["event_count"].to_numpy().astype(float))
    for state, next_state, count in transitions.take(MAX_DENSE_STATES**2):
        coefficients[state_index[tuple(state)], state_index[tuple(next_state)]] -= count
    values = np.linalg.solve(coefficients, table["reward"].to_numpy().astype(float))
    return states.sparkSession.createDataFrame(
        table.append_column("value", pa.array(values))
    )


def _solve_iteratively(states: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run value iteration until the error bound (non-absorption probability) is within tolerance."""
    self_loops = transitions.filter("state = following").selectExpr(
        "state", "times AS stays"
    )
    exit_counts = states.join(self_loops, "state", "left").selectExpr(
        "*", "event_count - coalesce(stays, 0) AS exits"
    )
    outgoing_transitions = transitions.filter("state <> following")
    values = states.selectExpr("*", "0D AS value", "1D AS running")
    while values.agg(F.max("running")).first()[0] > TOLERANCE:
        successor_values = values.selectExpr("state AS following", "value", "running")
        sums = (
            lookup_join(outgoing_transitions, successor_values, ["following"], "inner")
            .groupBy("state")
            .agg(
                *alias_columns(
                    gained="sum(times * value)", unfinished="sum(times * running)"
                )
            )
        )
        updated_cols = alias_columns(
            value="(reward + coalesce(gained, 0)) / exits",
            running="coalesce(unfinished, 0) / exits",
        )
        previous_values = values
        values = materialize(
            exit_counts.join(sums, "state", "left").select(
                *states.columns, *updated_cols
            )
        )
        release(previous_values)
    return values


def compute_state_values(
    transitions: DataFrame, dense_states: int = MAX_DENSE_STATES
) -> DataFrame:
    """Compute ``event_count`` and ``value`` for each ``state`` from ``count_transitions``."""
    states = materialize(
        transitions.groupBy("state").agg(
            *alias_columns(event_count="sum(actions)", reward="sum(reward)")
        )
    )
    state_transitions = (
        transitions.filter("previous IS NOT NULL")
        .selectExpr("previous AS state", "state AS following", "actions")
        .groupBy("state", "following")
        .agg(*alias_columns(times="sum(actions)"))
    )
    if states.count() <= min(dense_states, MAX_DENSE_STATES):
        values = _solve_exactly(states, state_transitions)
    else:
        values = _solve_iteratively(states, materialize(state_transitions))
    return values.select("state", "event_count", "value")


def value_added(
    events: DataFrame,
    transitions: DataFrame,
    state_values: DataFrame,
    rules: Rules = CLASSIC,
) -> DataFrame:
    """Sum the change in state value over each player's actions, and count their ``matches``."""
    player_transitions = transitions.filter("player_id IS NOT NULL")
    for name in "state", "previous":
        value_lookup = state_values.selectExpr(
            f"state AS {name}", f"value AS {name}_value"
        )
        player_transitions = lookup_join(
            player_transitions, value_lookup, [name], count_on=transitions
        )
    value_added = "sum(actions * (state_value - coalesce(previous_value, 0)))"
    match_counts = (
        ball_actions(events, rules)
        .groupBy("player_id")
        .agg(*alias_columns(matches="count(DISTINCT match_id)"))
    )
    totals = player_transitions.groupBy("player_id").agg(
        *alias_columns(actions="sum(actions)", value_added=value_added)
    )
    return match_counts.join(totals, "player_id")
