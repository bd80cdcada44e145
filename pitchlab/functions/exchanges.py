"""Swap-based local search for a strong lineup within one team's shortlist."""

import math
import sys
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column

from pitchlab.rules import LINEUP_SIZE, ROLE_MINIMUMS, START_CHEMISTRY

# Serialize this module with the tasks so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Number = TypeVar("Number", float, np.ndarray, Column)

# ``ratings`` and ``chemistries`` are lineup totals. Per player, ``bonds`` is their total
# chemistry with the other ten, and ``spare`` is true if their role is above its minimum count.
LINEUP_SCHEMA = pa.schema(
    {
        "team_id": pa.int64(),
        "first_rating": pa.float64(),
        "ratings": pa.float64(),
        "chemistries": pa.float64(),
        "eleven": pa.list_(
            pa.struct(
                {
                    "id": pa.int64(),
                    "role": pa.int32(),
                    "rating": pa.float64(),
                    "bonds": pa.float64(),
                    "spare": pa.bool_(),
                }
            )
        ),
    }
)

# Roles are numbered from 1; 0 represents any role without a minimum.
_MIN_PLAYERS_PER_ROLE = np.array([0, *ROLE_MINIMUMS.values()])


def lineup_strength(rating_sum: Number, chemistry_sum: Number) -> Number:
    """Return a lineup's mean rating multiplied by its mean pairwise chemistry."""
    return rating_sum / LINEUP_SIZE * (chemistry_sum / math.comb(LINEUP_SIZE, 2))


def min_swap_gain(magnitude: Number) -> Number:
    """Return the gain a swap must exceed to rule out floating-point noise at this magnitude."""
    return 1e-10 + 1e-13 * magnitude


def _select_top_rated_lineup(roles: np.ndarray) -> np.ndarray | None:
    """Return a mask of the first valid lineup among players sorted by rating, or None."""
    selected = np.zeros(len(roles), dtype=bool)
    for role, minimum in enumerate(_MIN_PLAYERS_PER_ROLE):
        selected[np.flatnonzero(roles == role)[:minimum]] = True
    if selected.sum() < _MIN_PLAYERS_PER_ROLE.sum() or len(roles) < LINEUP_SIZE:
        return None
    selected[np.flatnonzero(~selected)[: LINEUP_SIZE - selected.sum()]] = True
    return selected


def _chemistry_matrix(player_ids: pa.ChunkedArray, pairs: pa.Table) -> np.ndarray:
    matrix = np.full((len(player_ids), len(player_ids)), START_CHEMISTRY)
    a, b = (
        pc.index_in(pairs[name], player_ids).to_numpy()
        for name in ("player_a", "player_b")
    )
    matrix[a, b] = matrix[b, a] = pairs["chemistry"].to_numpy()
    np.fill_diagonal(matrix, 0)
    return matrix


def improve_eleven(shortlist: pa.Table, pairs: pa.Table) -> pa.Table:
    """Apply the best single-player swap until a local optimum; return a ``LINEUP_SCHEMA`` row.

    Starts from the players marked ``chosen``, falling back to the top-rated valid lineup.
    """
    shortlist = shortlist.sort_by(
        [("rating", "descending"), ("player_id", "ascending")]
    )
    player_ids, roles, ratings, selected = (
        np.array(shortlist[name]) for name in ("player_id", "role", "rating", "chosen")
    )
    if not selected.any() and (selected := _select_top_rated_lineup(roles)) is None:
        return LINEUP_SCHEMA.empty_table()
    initial_rating = ratings[selected].mean()

    chemistry = _chemistry_matrix(shortlist["player_id"], pairs)
    while True:
        lineup, bench = np.flatnonzero(selected), np.flatnonzero(~selected)
        player_chem = chemistry[:, lineup].sum(axis=1)
        rating_sum = ratings[lineup].sum()
        chemistry_sum = player_chem[lineup].sum() / 2
        is_spare = (
            np.bincount(roles[lineup], minlength=len(_MIN_PLAYERS_PER_ROLE))
            > _MIN_PLAYERS_PER_ROLE
        )[roles]
        out_idx, in_idx = np.ix_(lineup, bench)
        current_strength = lineup_strength(rating_sum, chemistry_sum)
        swap_strengths = lineup_strength(
            rating_sum - ratings[out_idx] + ratings[in_idx],
            chemistry_sum
            - player_chem[out_idx]
            + player_chem[in_idx]
            - chemistry[out_idx, in_idx],
        )
        is_valid_swap = is_spare[out_idx] | (roles[out_idx] == roles[in_idx])
        gains = np.where(is_valid_swap, swap_strengths - current_strength, 0).round(13)
        if gains.max(initial=0) <= min_swap_gain(abs(current_strength)):
            break
        best_out, best_in = np.unravel_index(gains.argmax(), gains.shape)
        selected[lineup[best_out]], selected[bench[best_in]] = False, True

    fields = (
        array[lineup].tolist()
        for array in (player_ids, roles, ratings, player_chem, is_spare)
    )
    members = list(zip(*fields, strict=True))
    row = (
        shortlist["team_id"][0].as_py(),
        initial_rating,
        rating_sum,
        chemistry_sum,
        members,
    )
    return pa.table([[value] for value in row], schema=LINEUP_SCHEMA)
