"""Solve the ridge regression equations for one bounded block of players within a task."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from pitchlab.functions.blocks import unpack_block

# Serialize this module with the tasks so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Block solves only precondition the global solver, which has its own convergence check.
SHRINKAGE = 1e-20
MAX_ITERATIONS = 2_000


def block_pulls(players: pa.Table, shares: pa.Table) -> pa.Table:
    """Compute each player's ``pull`` as ``X.T @ X @ direction``, where X is the share matrix.

    Args:
        shares: Packed shares for a set of complete matches involving exactly these players.
    """
    _, player_ids, rows, columns, values = unpack_block(shares)
    direction = players.sort_by("player_id")["direction"].to_numpy()
    margins = np.bincount(rows, values * direction[columns])
    return pa.table(
        {"player_id": player_ids, "pull": np.bincount(columns, values * margins[rows])}
    )


def solve_block(players: pa.Table, shares: pa.Table, penalty: float) -> pa.Table:
    """Append the ``step`` that zeroes the block's ``residual`` with all other players held fixed.

    Uses the conjugate gradient method with a Jacobi preconditioner.

    Args:
        shares: The players' packed share matrix, with one matrix row per match.
    """
    players = players.sort_by("player_id")
    _, player_ids, rows, columns, values = unpack_block(shares)
    player_idx = np.searchsorted(players["player_id"].to_numpy(), player_ids)[columns]
    rows = rows.astype(np.intp)
    diagonal = players["squares"].to_numpy() + penalty
    # Players whose shares were omitted are solved using only their diagonal entry.
    diag_shift = diagonal - np.bincount(player_idx, values**2, len(players))

    step = np.zeros(len(players))
    residual = players["residual"].to_numpy()
    direction = residual / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(MAX_ITERATIONS):
        if norm_sq <= SHRINKAGE * initial_norm_sq:
            break
        margins = np.bincount(rows, values * direction[player_idx])
        matvec = (
            np.bincount(player_idx, values * margins[rows], len(players))
            + diag_shift * direction
        )
        step_size = norm_sq / (direction @ matvec)
        step = step + step_size * direction
        residual = residual - step_size * matvec
        previous_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / previous_norm_sq * direction
    return players.append_column("step", pa.array(step))
