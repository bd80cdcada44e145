"""Mine units (players who often start together) as closed frequent itemsets of a team's line-ups.

Each line-up is replicated for each of its frequent players, and one task mines the units whose
lowest id is that player's (Li et al., "PFP: parallel FP-growth for query recommendation", 2008).
A prefix with too many distinct line-ups for one task is split recursively by appending a player.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.operators.chemistry import PAIR_KEY
from pitchlab.operators.matches import decided_matches, listed_ids_sql, sheet_ids_sql
from pitchlab.operators.standings import POINTS_FOR_DRAW, POINTS_FOR_WIN
from pitchlab.plans.groups import explode_member_pairs
from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import get_shuffle_partitions
from pitchlab.plans.skew import SkewStats, lookup_join
from pitchlab.rules import START_CHEMISTRY

MIN_MATCHES = 5
MIN_PLAYERS = 3
# Maximum number of distinct line-ups mined by one task.
MAX_LINEUPS_PER_TASK = 20_000
# Approximate number of a team's units per block when averaging chemistry.
UNITS_PER_BLOCK = 20_000

_RESULT_COLUMNS = ("matches", "points", "goal_difference")
_RESULT_AGGREGATES = {name: f"sum({name})" for name in _RESULT_COLUMNS}
_SEARCH_KEY = ["team_id", "prefix"]
_UNITS_SCHEMA = f"team_id bigint, player_ids array<bigint>, {', '.join(f'{n} bigint' for n in _RESULT_COLUMNS)}"


def _aggregate_lineups(matches: DataFrame) -> DataFrame:
    """Aggregate match results by team and distinct, sorted starting line-up."""
    excluded_ids_sql = (
        f"array_append({sheet_ids_sql('slice(teams_data, 1, index)')}, NULL)"
    )
    return (
        decided_matches(matches)
        .selectExpr("teams_data", "posexplode(teams_data) AS (index, team)")
        .selectExpr(
            "team.team_id",
            f"sort_array(array_except({listed_ids_sql('team', 'lineup')}, {excluded_ids_sql})) AS lineup",
            "1L AS matches",
            "bigint(team.score) - teams_data[1 - index].score AS goal_difference",
            f"""CASE signum(goal_difference)
                WHEN 1 THEN {POINTS_FOR_WIN} WHEN 0 THEN {POINTS_FOR_DRAW} ELSE 0 END AS points""",
        )
        .groupBy("team_id", "lineup")
        .agg(*alias_columns(**_RESULT_AGGREGATES))
    )


def _mine_closed_itemsets(prefixed_lineups: DataFrame, min_matches: int) -> DataFrame:
    """Mine the closed itemsets that start with each ``prefix`` from the line-ups containing it.

    An itemset is extended with one higher player id and then replaced by its closure: the players
    in every supporting line-up. If the closure adds a lower id, it is skipped because another
    branch reaches it (Uno et al., "LCM ver. 2", 2004). Each unit is therefore emitted exactly
    once, without tracking visited itemsets.
    """

    def mine_prefix(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows, (team_id, prefix) = pa.concat_batches(list(batches)), (
            scalar.as_py() for scalar in key
        )
        player_ids, column_indices = np.unique_inverse(
            rows["lineup"].flatten().to_numpy()
        )
        incidence = np.zeros((len(rows), len(player_ids)), bool)
        incidence[rows["lineup"].value_parent_indices(), column_indices] = True
        metrics = np.column_stack([rows[name] for name in _RESULT_COLUMNS])
        itemsets = []
        stack = [
            (
                np.arange(len(rows)),
                np.searchsorted(player_ids, prefix[-1]),
                len(prefix) - 1,
            )
        ]
        while stack:
            lineup_indices, last_item, num_preceding = stack.pop()
            projected = incidence[lineup_indices]
            totals = metrics[lineup_indices].sum(axis=0)
            support = metrics[lineup_indices, 0] @ projected
            in_closure = support == totals[0]
            if np.count_nonzero(in_closure[:last_item]) == num_preceding:
                itemsets.append((team_id, player_ids[in_closure], *totals))
                for item in np.flatnonzero((support >= min_matches) & ~in_closure):
                    if item > last_item:
                        next_num_preceding = np.count_nonzero(in_closure[:item])
                        stack.append(
                            (
                                lineup_indices[projected[:, item]],
                                item,
                                next_num_preceding,
                            )
                        )
            if len(itemsets) >= 10_000 or itemsets and not stack:
                arrays = [pa.array(values) for values in zip(*itemsets)]
                yield pa.record_batch(
                    arrays, ["team_id", "player_ids", *_RESULT_COLUMNS]
                )
                itemsets = []

    # Pin the partition count because this small input expands into many units.
    repartitioned = prefixed_lineups.repartition(
        get_shuffle_partitions(prefixed_lineups.sparkSession), *_SEARCH_KEY
    )
    return repartitioned.groupBy(*_SEARCH_KEY).applyInArrow(mine_prefix, _UNITS_SCHEMA)


def _closed_prefixes(prefixed_lineups: DataFrame) -> DataFrame:
    """Return the prefixes that are closed itemsets: no other player is in all their line-ups."""
    starters = prefixed_lineups.select(
        *_SEARCH_KEY, *_RESULT_COLUMNS, *alias_columns(player_id="explode(lineup)")
    )
    in_prefix = "array_contains(prefix, player_id)"
    return (
        starters.groupBy(*_SEARCH_KEY, "player_id")
        .agg(*alias_columns(**_RESULT_AGGREGATES))
        .groupBy(*_SEARCH_KEY)
        .agg(
            *alias_columns(
                **{
                    name: f"max({name}) FILTER (WHERE {in_prefix})"
                    for name in _RESULT_COLUMNS
                }
            ),
            *alias_columns(
                others=f"coalesce(max(matches) FILTER (WHERE NOT {in_prefix}), 0)"
            ),
        )
        .filter("others < matches")
        .selectExpr("team_id", "prefix AS player_ids", *_RESULT_COLUMNS)
    )


def starting_units(
    matches: DataFrame,
    min_matches: int = MIN_MATCHES,
    task_lineups: int = MAX_LINEUPS_PER_TASK,
) -> DataFrame:
    """Find each team's sets of three or more ``player_ids`` who frequently started together.

    A set needs at least ``min_matches`` shared starts and must be closed: adding any player would
    lower that count. ``matches``, ``points`` and ``goal_difference`` are totals over the decided
    matches that all its players started.
    """
    prefixed_lineups = _aggregate_lineups(matches).selectExpr(
        "*", "cast(array() AS array<bigint>) AS prefix"
    )
    higher_ids_sql = (
        "filter(lineup, player -> (player <= array_max(prefix)) IS NOT TRUE)"
    )
    extended_prefix_sql = (
        f"explode(transform({higher_ids_sql}, player -> array_append(prefix, player)))"
    )
    results = []
    while True:
        prefixed_lineups = materialize(
            prefixed_lineups.withColumn("prefix", F.expr(extended_prefix_sql))
        )
        prefix_stats = prefixed_lineups.groupBy(*_SEARCH_KEY).agg(
            *alias_columns(size="count(*)", together="sum(matches)")
        )
        frequent_prefixes = materialize(
            prefix_stats.filter(f"together >= {min_matches}")
        )
        small_prefixes = frequent_prefixes.filter(f"size <= {task_lineups}").select(
            _SEARCH_KEY
        )
        hot_prefixes = frequent_prefixes.filter(f"size > {task_lineups}").select(
            _SEARCH_KEY
        )
        results.append(
            _mine_closed_itemsets(
                lookup_join(prefixed_lineups, small_prefixes, _SEARCH_KEY, "left_semi"),
                min_matches,
            )
        )
        if hot_prefixes.isEmpty():
            return reduce(DataFrame.unionByName, results).filter(
                f"size(player_ids) >= {MIN_PLAYERS}"
            )
        prefixed_lineups = lookup_join(
            prefixed_lineups, hot_prefixes, _SEARCH_KEY, "left_semi"
        )
        results.append(_closed_prefixes(prefixed_lineups))


def with_mean_chemistry(
    units: DataFrame, chemistry: DataFrame, block_units: int = UNITS_PER_BLOCK
) -> DataFrame:
    """Add the mean pairwise chemistry of each unit. Both inputs should be materialized.

    A team's units share most of their pairs, so pairs are deduplicated per block before the join.
    """

    def compute_block_means(block: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by([(name, "ascending") for name in PAIR_KEY])
        player_ids, pair_indices = np.unique_inverse(
            np.stack([pairs[name].to_numpy() for name in PAIR_KEY])
        )
        pair_codes = pair_indices[0] * len(player_ids) + pair_indices[1]
        scores = pairs["chemistry"].to_numpy()
        member_lists = block["player_ids"].combine_chunks()
        member_indices = np.searchsorted(player_ids, member_lists.flatten().to_numpy())
        sizes = member_lists.value_lengths().to_numpy()
        means = np.zeros(len(block))
        offsets = np.cumsum(sizes) - sizes
        for size in map(int, np.unique(sizes)):
            unit_indices = np.flatnonzero(sizes == size)
            members = member_indices[offsets[unit_indices, None] + np.arange(size)]
            for i in range(size - 1):
                lookup_codes = (
                    members[:, i, None] * len(player_ids) + members[:, i + 1 :]
                )
                means[unit_indices] += scores[
                    np.searchsorted(pair_codes, lookup_codes)
                ].sum(axis=1)
            means[unit_indices] /= size * (size - 1) // 2
        return block.drop_columns("block").append_column(
            "mean_chemistry", pa.array(means)
        )

    keyed_units = units.filter("size(player_ids) > 1").withColumn(
        "team", F.xxhash64("team_id")
    )
    block_counts = keyed_units.groupBy("team").agg(
        *alias_columns(parts=f"ceil(count(*) / {block_units})")
    )
    blocks = materialize(
        lookup_join(keyed_units, materialize(block_counts), ["team"]).select(
            *units.columns,
            *alias_columns(block="xxhash64(team, pmod(hash(player_ids), parts))"),
        )
    )
    # Pin the partition count because this small input expands into many pairs.
    repartitioned = blocks.repartition(
        get_shuffle_partitions(units.sparkSession), "block"
    )
    pairs = explode_member_pairs(
        repartitioned.selectExpr("block", "player_ids AS members"), distinct=True
    )
    distinct_pairs = pairs.distinct().withColumnsRenamed(
        {"a": "player_a", "b": "player_b"}
    )
    # Each pair occurs at most once per block, so the join has no hot keys.
    scored_pairs = lookup_join(
        distinct_pairs,
        chemistry.select(*PAIR_KEY, "chemistry"),
        PAIR_KEY,
        count_on=SkewStats(tuple(PAIR_KEY)),
    )
    scored_pairs = scored_pairs.withColumn(
        "chemistry", F.expr(f"coalesce(chemistry, {START_CHEMISTRY}D)")
    )
    cogrouped = blocks.groupBy("block").cogroup(
        scored_pairs.withColumnRenamed("block", "asker").groupBy("asker")
    )
    schema = units.selectExpr("*", "double(NULL) AS mean_chemistry").schema
    return cogrouped.applyInArrow(compute_block_means, schema)


def unit_pairing_groups(units: DataFrame) -> DataFrame:
    """Build the ``among`` argument of ``pair_chemistry`` that covers the pairs in these units."""
    return units.selectExpr("explode(player_ids) AS player_id", "team_id AS circle")
