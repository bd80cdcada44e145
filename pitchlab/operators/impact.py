"""Adjusted plus-minus: a single ridge regression of goal margins on players' time on the pitch.

MLlib stores all coefficients in one vector, which does not scale to one per player. Here they stay
in a DataFrame and are solved by preconditioned conjugate gradient. Players mostly face others in
their own competition, so the preconditioner solves each competition separately, in bounded blocks.
Appearances are packed into blocks once, so each iteration joins and sorts only the player rows.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.ridge import block_pulls, solve_block
from pitchlab.operators.matches import goal_margins, time_on_pitch
from pitchlab.plans.blocks import PlayerMatrix, pack_blocks
from pitchlab.plans.groups import split_by_cumulative_size
from pitchlab.plans.scratch import materialize, release
from pitchlab.plans.skew import lookup_join
from pitchlab.rules import CORRECTED, FULL_TIME

RIDGE_PENALTY = 10.0
# The solver stops once the L2 error of the impact vector is guaranteed to be within this bound.
TOLERANCE = 2e-4
MAX_ITERATIONS = 500
# Target block size. Each task holds fewer than twice this many appearances.
ROWS_PER_BLOCK = 500_000


def _assign_blocks(
    df: DataFrame, order_by: list[str], size_col: str, block_rows: int
) -> DataFrame:
    """Add a ``block`` id that splits each competition into chunks of about ``block_rows`` appearances."""
    chunks = split_by_cumulative_size(
        df, "competition_id", order_by, size_col, block_rows
    )
    return chunks.withColumn("block", F.xxhash64("competition_id", "part")).drop("part")


def _build_share_matrix(shares: DataFrame, block_rows: int) -> PlayerMatrix:
    """Build the design matrix of playing-time shares, keeping each match within one block."""
    match_aggs = alias_columns(competition_id="min(competition_id)", players="count(*)")
    match_sizes = materialize(shares.groupBy("match_id").agg(*match_aggs))
    block_ids = _assign_blocks(match_sizes, ["match_id"], "players", block_rows).select(
        "match_id", "block"
    )
    matrix = PlayerMatrix(
        lookup_join(shares, block_ids, ["match_id"], "inner"), "match_id", "share"
    )
    release(match_sizes)
    return matrix


def _collect_sums(df: DataFrame, *exprs: str) -> tuple[float, ...]:
    return tuple(
        df.selectExpr(*(f"coalesce(sum({expr}), 0D)" for expr in exprs)).first()
    )


def _solve(
    players: DataFrame,
    shares: DataFrame,
    match_count: float,
    penalty: float,
    block_rows: int,
) -> DataFrame:
    """Solve for each player's ``impact``, iterating until ``residual`` is within tolerance.

    The intercept (home advantage) equals the mean error, so centring the margins eliminates it.
    """
    with_blocks = _assign_blocks(
        players, ["team_id", "player_id"], "matches", block_rows
    )
    state = checkpoint = materialize(
        with_blocks.drop("competition_id", "team_id").select(
            "*", *alias_columns(impact="0D", direction="0D")
        )
    )
    # Exclude a player's appearances from the preconditioner if they exceed the block size.
    block_ids = state.filter(f"matches <= {block_rows}").select("player_id", "block")
    blocks = pack_blocks(
        lookup_join(shares, block_ids, ["player_id"], "inner"), "match_id", "share"
    )
    share_matrix = _build_share_matrix(shares, block_rows)
    schema = state.selectExpr("*", "double(NULL) AS step").schema
    prev_rho = math.inf
    for _ in range(MAX_ITERATIONS):
        cogrouped = state.groupBy("block").cogroup(blocks.groupBy("block"))
        preconditioned = materialize(
            cogrouped.applyInArrow(lambda a, b: solve_block(a, b, penalty), schema)
        )
        release(checkpoint)
        residual_norm_sq, rho = _collect_sums(
            preconditioned, "residual * residual", "residual * step"
        )
        # Every eigenvalue of the system is at least the penalty, which bounds the error.
        if math.sqrt(residual_norm_sq) <= TOLERANCE * penalty:
            release(blocks)
            share_matrix.release()
            return preconditioned
        with_direction = preconditioned.withColumn(
            "direction", F.col("step") + F.col("direction") * (rho / prev_rho)
        )
        directions = with_direction.select("player_id", "direction")
        partial_products = share_matrix.apply(
            directions, block_pulls, "player_id bigint, pull double"
        )
        products = partial_products.groupBy("player_id").agg(
            *alias_columns(pull="sum(pull)")
        )
        checkpoint = materialize(with_direction.join(products, "player_id"))
        release(preconditioned)
        matvec_sql = f"pull + {penalty}D * direction"
        curvature, balance_dot = _collect_sums(
            checkpoint, f"direction * ({matvec_sql})", "direction * balance"
        )
        step_size = rho / (curvature - balance_dot**2 / match_count)
        centred_matvec = F.expr(matvec_sql) - F.col("balance") * (
            balance_dot / match_count
        )
        state = checkpoint.withColumns(
            {
                "impact": F.col("impact") + F.col("direction") * step_size,
                "residual": F.col("residual") - centred_matvec * step_size,
            }
        ).drop("step", "pull")
        prev_rho = rho
    raise RuntimeError(
        f"the player impacts did not converge in {MAX_ITERATIONS} passes"
    )


def player_impact(
    matches: DataFrame, penalty: float = RIDGE_PENALTY, block_rows: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Estimate each player's contribution to their team's goal margin per full match.

    A decided match's margin is modelled as the home advantage (``home_edge``) plus the home
    players' impacts minus the away players', each weighted by corrected minutes played.
    Players with no minutes are omitted.

    Args:
        penalty: L2 regularization strength. Must be positive.
        block_rows: Target appearances per block. Trades task memory against iteration count
            without affecting the solution.
    """
    matches = materialize(matches)
    results = materialize(goal_margins(matches))
    id_cols = "competition_id", "match_id", "team_id", "player_id"
    share_sql = f"if(team_id = home_id, minutes, -minutes) / {FULL_TIME} AS share"
    appearances = materialize(
        time_on_pitch(matches, CORRECTED)
        .filter("minutes > 0")
        .join(results.select("match_id", "home_id", "margin"), "match_id")
        .selectExpr(*id_cols, "minutes", "margin", share_sql)
    )
    match_count, margin_sum = _collect_sums(results, "1", "margin")
    mean_margin = margin_sum / max(match_count, 1)
    players = appearances.groupBy("player_id").agg(
        *alias_columns(
            competition_id="mode(competition_id, true)",
            team_id="mode(team_id, true)",
            matches="count(*)",
            minutes="sum(minutes)",
            balance="sum(share)",
            squares="sum(share * share)",
            residual=F.sum(F.col("share") * (F.col("margin") - mean_margin)),
        )
    )
    shares = appearances.select("competition_id", "match_id", "player_id", "share")
    solution = _solve(materialize(players), shares, match_count, penalty, block_rows)
    release(matches, results, appearances)
    (explained_margin,) = _collect_sums(solution, "impact * balance")
    home_edge = F.lit(mean_margin - explained_margin / max(match_count, 1))
    return solution.select(
        "player_id", "matches", "minutes", "impact", *alias_columns(home_edge=home_edge)
    )
