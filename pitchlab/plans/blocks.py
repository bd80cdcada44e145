"""Sparse matrices packed once into bounded-size blocks for reuse across iterations."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from pitchlab.functions.blocks import PACKED_BLOCK_SCHEMA, pack
from pitchlab.plans.scratch import materialize, release
from pitchlab.plans.skew import lookup_join, compute_skew_stats


def pack_blocks(entries: DataFrame, row: str, value: str) -> DataFrame:
    """Materialize matrix entries as one row per ``block``, with ``player_id`` as the column id."""
    blocks = entries.select("block", row, "player_id", value).groupBy("block")
    return materialize(blocks.applyInArrow(pack, PACKED_BLOCK_SCHEMA))


class PlayerMatrix:
    """A sparse block matrix built with ``pack_blocks``.

    Each iteration shuffles a player's state once per block rather than once per entry.
    """

    def __init__(self, entries: DataFrame, row: str, value: str):
        self._blocks = pack_blocks(entries, row, value)
        self._members = materialize(
            self._blocks.selectExpr("block", "explode(column_ids) AS player_id")
        )
        self._census = compute_skew_stats(self._members, ["player_id"])

    def apply(
        self,
        state: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its players' state and apply ``func(state, block)``."""
        block_state = lookup_join(
            self._members, state, ["player_id"], "inner", count_on=self._census
        )
        cogrouped = block_state.groupBy("block").cogroup(self._blocks.groupBy("block"))
        return cogrouped.applyInArrow(func, schema)

    def release(self) -> None:
        """Delete the matrix's scratch files."""
        release(self._blocks, self._members)
