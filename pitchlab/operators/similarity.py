"""Exact k-nearest-neighbour search over player form vectors, without an all-pairs comparison.

Candidates are indexed in a tree of cells with bounding boxes. A best-first search expands the
nearest cells and prunes any that are farther away than the current k-th neighbour. As a result,
even an outlier is compared with only a few hundred other players.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.scores import RATIOS
from pitchlab.plans.groups import top_per_key
from pitchlab.plans.scratch import materialize, release
from pitchlab.plans.skew import lookup_join
from pitchlab.rules import ESTABLISHED_MATCHES

# Cells above this size are split at the mean of every axis.
MAX_CANDIDATES_PER_CELL = 32

_POINT_KEY = ["role", *RATIOS]
_CELL_KEY = ["role", "cell"]
_BOUNDING_BOX_COLUMNS = [
    f"{bound}_{axis}" for axis in RATIOS for bound in ("min", "max")
]
_AXIS_DISTANCES = [
    f"greatest(e.min_{axis} - {axis}, {axis} - e.max_{axis}, 0D)" for axis in RATIOS
]
_DISTANCE_TO_BOX = f"sqrt({' + '.join(f'{dist} * {dist}' for dist in _AXIS_DISTANCES)})"


def _iter_index_levels(candidates: DataFrame) -> Iterator[DataFrame]:
    """Yield index entries level by level.

    Each entry is the bounding box of a child cell (``part``) or, in a leaf ``cell``, of a
    candidate. A cell's id is its path from the root, one hexadecimal digit per split.
    """
    axis_stats = {
        f"{agg}_{axis}": f"{agg}({axis})"
        for axis in RATIOS
        for agg in ("min", "max", "avg")
    }
    has_extent = " OR ".join(f"min_{axis} < max_{axis}" for axis in RATIOS)
    # The min and max go to different children even if rounding puts the mean outside their range.
    child_index_sql = " + ".join(
        f"{2**bit} * int({axis} > min_{axis} AND {axis} >= least(avg_{axis}, max_{axis}))"
        for bit, axis in enumerate(RATIOS)
    )
    point_bounds = [
        f"{name.partition('_')[2]} AS {name}" for name in _BOUNDING_BOX_COLUMNS
    ]
    unindexed = materialize(candidates.withColumn("cell", F.lit("")))
    while not unindexed.isEmpty():
        cells = materialize(
            unindexed.groupBy(*_CELL_KEY)
            .agg(*alias_columns(size="count(*)", **axis_stats))
            .withColumn(
                "crowded",
                F.expr(f"size > {MAX_CANDIDATES_PER_CELL} AND ({has_extent})"),
            )
        )
        child_cells = cells.filter("cell <> ''")
        yield child_cells.selectExpr(
            "role",
            "left(cell, length(cell) - 1) cell",
            "cell part",
            *_BOUNDING_BOX_COLUMNS,
        )
        flagged_points = lookup_join(
            unindexed, cells.select(*_CELL_KEY, "crowded"), _CELL_KEY
        )
        yield flagged_points.filter("NOT crowded").selectExpr(
            *_CELL_KEY, "similar_id", *point_bounds
        )
        points_to_split = lookup_join(
            unindexed, cells.filter("crowded"), _CELL_KEY, "inner"
        )
        unindexed = materialize(
            points_to_split.selectExpr(
                *_POINT_KEY, "similar_id", f"cell || hex({child_index_sql}) cell"
            )
        )


def _build_index(candidates: DataFrame) -> DataFrame:
    """Materialize the spatial index as one row per cell with an array of its ``entries``."""
    base_schema = "role string, cell string, part string, similar_id bigint"
    schema = ", ".join(
        [base_schema, *(f"{name} double" for name in _BOUNDING_BOX_COLUMNS)]
    )
    index_rows = candidates.sparkSession.createDataFrame([], schema).limit(0)
    for level_rows in _iter_index_levels(candidates):
        index_rows = index_rows.unionByName(level_rows, allowMissingColumns=True)
    entries = F.collect_list(F.struct("part", "similar_id", *_BOUNDING_BOX_COLUMNS))
    return materialize(
        index_rows.groupBy(*_CELL_KEY).agg(*alias_columns(entries=entries))
    )


def _advance_searches(
    searches: DataFrame, index: DataFrame, k: int, width: int
) -> DataFrame:
    """Expand each search's ``width`` nearest ``pending`` cells, then update its top k and prune."""
    cells_to_expand = searches.selectExpr(
        *_POINT_KEY, f"explode(slice(pending.part, 1, {width})) AS cell"
    )

    def entry_distances_sql(field: str) -> str:
        entries = f"filter(entries, e -> e.{field} IS NOT NULL)"
        return f"transform({entries}, e -> struct({_DISTANCE_TO_BOX} AS distance, e.{field} {field}))"

    expanded = lookup_join(cells_to_expand, index, _CELL_KEY, "inner").selectExpr(
        *_POINT_KEY,
        entry_distances_sql("similar_id"),
        entry_distances_sql("part"),
        "size(entries)",
    )
    deferred = searches.withColumn(
        "pending", F.expr(f"slice(pending, {width + 1}, size(pending))")
    )
    exceeds_bound = f"cell.distance > get(nearest, {k - 1}).distance"
    return materialize(
        deferred.union(expanded)
        .groupBy(*_POINT_KEY)
        .agg(
            *alias_columns(
                nearest=f"slice(sort_array(flatten(collect_list(nearest))), 1, {k})",
                pending="sort_array(flatten(collect_list(pending)))",
                compared="sum(compared)",
            )
        )
        .withColumn(
            "pending", F.expr(f"filter(pending, cell -> ({exceeds_bound}) IS NOT TRUE)")
        )
    )


def find_nearest_candidates(
    query_points: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Find the k ``nearest`` same-role candidates for each distinct query point, nearest first.

    ``compared`` counts the distances computed, to both candidates and bounding boxes.
    """
    index = _build_index(candidates)
    searches = query_points.selectExpr(
        *_POINT_KEY,
        "cast(array() AS array<struct<distance: double, similar_id: bigint>>) AS nearest",
        "array(struct(0D AS distance, '' AS part)) AS pending",
        "0L AS compared",
    )
    completed = []
    for iteration in count():
        # Start narrow to find a tight bound cheaply, then widen to finish in few iterations.
        updated = _advance_searches(searches, index, k, width=2**iteration)
        completed.append(updated.filter("size(pending) = 0").drop("pending"))
        searches = updated.filter("size(pending) > 0")
        if searches.isEmpty():
            release(index)
            return reduce(DataFrame.union, completed)


def find_similar_players(state: DataFrame, forms: DataFrame, k: int = 5) -> DataFrame:
    """For each player with few matches, find the k established same-role players nearest in form.

    Identical form vectors are deduplicated before the search. Among identical candidates only
    the k lowest ids are kept, since ties are broken by id.

    Args:
        state: The result of ``player_state``.
        forms: The result of ``current_form``.
    """
    players = materialize(
        state.filter("matches_played > 0 AND role IS NOT NULL")
        .selectExpr(
            "player_id",
            "role",
            f"matches_played >= {ESTABLISHED_MATCHES} AS established",
        )
        .join(forms.select("player_id", *RATIOS), "player_id")
    )
    query_players = players.filter("NOT established")
    established = players.filter("established").selectExpr(
        *_POINT_KEY, "player_id AS similar_id"
    )
    candidates = top_per_key(established, _POINT_KEY, ["similar_id"], k).drop("place")
    nearest = find_nearest_candidates(
        query_players.select(*_POINT_KEY).distinct(), candidates, k
    )
    return (
        lookup_join(query_players, nearest, _POINT_KEY, "inner")
        .selectExpr("player_id", "role", "posexplode(nearest) AS (index, found)")
        .selectExpr(
            "player_id",
            "index + 1 AS place",
            "role",
            "found.similar_id",
            "found.distance",
        )
    )
