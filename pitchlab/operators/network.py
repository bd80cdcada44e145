"""Connected components, PageRank and community detection on the graph of regular team-mates.

Each iteration is a join and an aggregation over the edges or edge blocks. Lineage is truncated
by checkpointing to shared storage, so losing an executor recomputes at most a few iterations.
"""

from collections.abc import Callable, Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.functions.blocks import LABEL_CHOICES_SCHEMA, choose_labels
from pitchlab.operators.chemistry import symmetrize_pairs
from pitchlab.plans.blocks import PlayerMatrix
from pitchlab.plans.components import connected_components
from pitchlab.plans.groups import split_by_cumulative_size, with_group_totals
from pitchlab.plans.scratch import materialize, release
from pitchlab.plans.sizes import get_shuffle_partitions
from pitchlab.plans.skew import SkewStats, lookup_join, salted_join, compute_skew_stats
from pitchlab.rules import ESTABLISHED_MATCHES, START_CHEMISTRY

# PageRank base score and damping factor.
BASE_INFLUENCE = 0.15
DAMPING = 0.85
# Steps between checkpoints, and a step limit of about ten times what convergence needs.
CHECKPOINT_INTERVAL = 6
MAX_STEPS = 300
# Fast parallel label propagation steps, run before the phase that is guaranteed to converge.
PARALLEL_STEPS = 2 * CHECKPOINT_INTERVAL
# During the parallel steps, a task holds fewer than twice this many edges.
BLOCK_TIES = 250_000

_IS_SELF_LOOP = "player_id = partner_id"
# Round weights to whole millionths, so floating-point summation order cannot affect label choice.
_SCALED_WEIGHT_SQL = "rint(weight * 1e6)"


def build_team_mate_edges(team_mates: DataFrame) -> DataFrame:
    """Materialize the edges between regular team-mates, in both directions.

    ``weight`` is the change from the initial chemistry; an edge is ``good`` if that is positive.

    Args:
        team_mates: The result of ``team_mate_chemistry``.
    """
    return materialize(
        symmetrize_pairs(
            team_mates.filter(f"matches_together >= {ESTABLISHED_MATCHES}")
        ).selectExpr(
            "player_id",
            "partner_id",
            f"chemistry - {START_CHEMISTRY}D AS weight",
            f"round(chemistry, 6) > {START_CHEMISTRY}D AS good",
        )
    )


def _assign_components(players: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """Return the id (lowest player id) and size of each player's connected component."""
    components = connected_components(links.select("player_id", "partner_id"))
    labelled = materialize(
        players.join(components, F.expr("player_id = node"), "left").selectExpr(
            "player_id", "coalesce(leader, player_id) AS leader"
        )
    )
    aggregates = {f"{name}_id": "min(player_id)", f"{name}_size": "count(*)"}
    return with_group_totals(labelled, ["leader"], **aggregates).drop("leader")


def chemistry_groups(players: DataFrame, ties: DataFrame) -> DataFrame:
    """Group ``players`` into connected components over the positive edges."""
    positive_edges = ties.filter("good")
    degrees = positive_edges.groupBy("player_id").agg(*alias_columns(links="count(*)"))
    return (
        _assign_components(players, positive_edges, "group")
        .join(degrees, "player_id", "left")
        .selectExpr(
            "player_id", "coalesce(links, 0) AS links", "group_id", "group_size"
        )
    )


def _iterate_with_checkpoints(
    state: DataFrame, update_fn: Callable[[DataFrame, int], DataFrame], num_steps: int
) -> Iterator[DataFrame]:
    """Update ``state`` iteratively, yielding periodic checkpoints and releasing each previous one."""
    checkpoint = state
    for step in range(1, num_steps + 1):
        state = update_fn(state, step)
        if step % CHECKPOINT_INTERVAL == 0:
            state = materialize(state)
            release(checkpoint)
            checkpoint = state
            yield state


def _add_self_loops(ties: DataFrame) -> tuple[DataFrame, SkewStats]:
    """Add a zero-weight self-loop for each player, and return the edges and their skew stats.

    The self-loop carries a player's own state forward, so each step reads the state only once.
    """
    players = ties.select("player_id").distinct()
    self_loops = players.selectExpr(
        "player_id", "player_id AS partner_id", "0D AS weight"
    )
    edges = materialize(ties.select(self_loops.columns).union(self_loops))
    return edges, compute_skew_stats(edges, ["player_id"])


def _chebyshev_factor(step: int) -> float:
    """Return the Chebyshev over-relaxation factor for ``step``."""
    factor = 1.0
    for prior_step in range(1, step):
        factor = 1 / (1 - DAMPING**2 * (2 if prior_step == 1 else factor) / 4)
    return factor


def chemistry_influence(
    players: DataFrame, ties: DataFrame, tolerance: float = 5e-4
) -> DataFrame:
    """Compute weighted PageRank over the positive edges, scaled to average 1 in each component.

    The graph is undirected, which allows Chebyshev acceleration: about a third of the steps
    of power iteration. Iteration stops once no residual exceeds ``tolerance`` times the base
    influence, which bounds every player's relative error by ``tolerance``.
    """
    positive_edges = ties.filter("good")
    weight_totals = positive_edges.groupBy("player_id").agg(
        *alias_columns(link_weight="sum(weight)")
    )
    weight_share = F.expr("weight / link_weight")
    transitions, skew_stats = _add_self_loops(
        lookup_join(positive_edges, weight_totals, ["player_id"]).withColumn(
            "weight", weight_share
        )
    )
    aggregates = alias_columns(
        received=f"{BASE_INFLUENCE}D + {DAMPING}D * sum(weight * influence)",
        influence=f"max(influence) FILTER (WHERE {_IS_SELF_LOOP})",
        previous=f"max(previous) FILTER (WHERE {_IS_SELF_LOOP})",
    )

    def update_ranks(state: DataFrame, step: int) -> DataFrame:
        return (
            salted_join(transitions, state, skew_stats, "inner")
            .groupBy("partner_id")
            .agg(*aggregates)
            .selectExpr(
                "partner_id AS player_id",
                "abs(received - influence) AS residual",
                "influence AS previous",
                f"previous + {_chebyshev_factor(step)}D * (received - previous) AS influence",
            )
        )

    initial_ranks = weight_totals.selectExpr(
        "player_id", "1D AS influence", "1D AS previous"
    )
    for ranks in _iterate_with_checkpoints(initial_ranks, update_ranks, MAX_STEPS):
        if ranks.filter(F.col("residual") > tolerance * BASE_INFLUENCE).isEmpty():
            break
    else:
        raise RuntimeError(f"the influence has not settled after {MAX_STEPS} steps")
    release(transitions)
    # Return ``previous``: the residuals bound the error of the values before the last step.
    return (
        players.join(weight_totals, "player_id", "left")
        .join(ranks, "player_id", "left")
        .selectExpr("player_id", "link_weight", "previous AS influence")
        .fillna({"link_weight": 0.0, "influence": BASE_INFLUENCE})
    )


def _select_preferred_labels(choices: DataFrame, step: int) -> DataFrame:
    proposal_sql = f"""CASE
        WHEN greatest(best_pull, 0) <= own_pull THEN NULL
        WHEN best_pull > 0 THEN best_label
        ELSE xxhash64(partner_id, {step}) END"""
    return choices.selectExpr(
        "partner_id AS player_id", "label", f"{proposal_sql} AS wish"
    )


def _propose_labels(
    edges: DataFrame, skew_stats: SkewStats, labels: DataFrame, step: int
) -> DataFrame:
    """Return the current ``label`` and proposed label (``wish``) of each partner in ``edges``.

    The proposal is the label with the highest total edge weight, or a new label if no total is
    positive. It is null unless it improves on the current label.
    """
    messages = salted_join(
        edges, labels.select("player_id", "label"), skew_stats, "inner"
    )
    if not skew_stats.hot_hashes:
        # With no hot keys that need partial aggregation, one shuffle serves both aggregations.
        messages = messages.repartition("partner_id")
    weight_aggs = alias_columns(
        pull=f"sum({_SCALED_WEIGHT_SQL})", own=f"bool_or({_IS_SELF_LOOP})"
    )
    choice_aggs = alias_columns(
        label="max(label) FILTER (WHERE own)",
        own_pull="max(pull) FILTER (WHERE own)",
        best="max(struct(pull, label))",
    )
    choices = (
        messages.groupBy("partner_id", "label")
        .agg(*weight_aggs)
        .groupBy("partner_id")
        .agg(*choice_aggs)
    )
    best_columns = alias_columns(best_pull="best.pull", best_label="best.label")
    return _select_preferred_labels(choices.select("*", *best_columns), step)


def _build_edge_blocks(edges: DataFrame, skew_stats: SkewStats) -> PlayerMatrix | None:
    """Partition edges into blocks by partner, or return ``None`` if a degree exceeds ``BLOCK_TIES``.

    Players with the same lowest neighbour id are co-located, as they tend to share other neighbours.
    """
    bucket_sql = (
        f"pmod(hash(min(partner_id)), {get_shuffle_partitions(edges.sparkSession)})"
    )
    aggregates = alias_columns(
        ties="count(*)", anchor="min(partner_id)", lane=bucket_sql
    )
    players = materialize(edges.groupBy("player_id").agg(*aggregates))
    if not players.filter(f"ties > {BLOCK_TIES}").isEmpty():
        return None
    chunks = split_by_cumulative_size(
        players, "lane", ["anchor", "player_id"], "ties", BLOCK_TIES
    )
    player_blocks = materialize(
        chunks.selectExpr("player_id", "xxhash64(lane, part) AS block")
    )
    inbound = lookup_join(
        edges, player_blocks, ["player_id"], "inner", count_on=skew_stats
    ).selectExpr(
        "block",
        "player_id AS partner_id",
        "partner_id AS player_id",
        f"{_SCALED_WEIGHT_SQL} AS pull",
    )
    blocks = PlayerMatrix(inbound, "partner_id", "pull")
    release(players, player_blocks)
    return blocks


def _run_parallel_label_steps(edges: DataFrame, skew_stats: SkewStats) -> DataFrame:
    """Run the parallel label propagation steps and materialize the labels and last proposals."""

    def apply_proposals(proposals: DataFrame, step: int) -> DataFrame:
        label_sql = (
            f"if(xxhash64(player_id, {step}) % 4 = 0, label, coalesce(wish, label))"
        )
        return proposals.withColumn("label", F.expr(label_sql))

    def update_with_joins(labels: DataFrame, step: int) -> DataFrame:
        return apply_proposals(_propose_labels(edges, skew_stats, labels, step), step)

    labels = edges.filter(_IS_SELF_LOOP).selectExpr(
        "player_id", "xxhash64(player_id, 0) AS label"
    )
    blocks = _build_edge_blocks(edges, skew_stats)
    if blocks is None:
        *_, labels = _iterate_with_checkpoints(
            labels, update_with_joins, PARALLEL_STEPS
        )
        return labels
    for step in range(1, PARALLEL_STEPS + 1):
        choices = blocks.apply(
            labels.select("player_id", "label"), choose_labels, LABEL_CHOICES_SCHEMA
        )
        previous_labels, labels = labels, materialize(
            apply_proposals(_select_preferred_labels(choices, step), step)
        )
        release(previous_labels)
    blocks.release()
    return labels


def _select_independent_set(
    proposals: DataFrame, edges: DataFrame, step: int
) -> DataFrame:
    """Keep the proposals of players whose hash is lower than that of every neighbour with one."""
    priority_edges = edges.filter(
        f"xxhash64(player_id, {step}) < xxhash64(partner_id, {step})"
    )
    deferred_players = priority_edges.selectExpr("partner_id AS player_id").distinct()
    return proposals.join(deferred_players, "player_id", "left_anti").select(
        "player_id", "wish"
    )


def _propagate_labels(ties: DataFrame) -> DataFrame:
    """Run signed label propagation until convergence.

    The first phase applies about three in four proposals at once, which is fast but can oscillate.
    The second never updates two neighbours together, so each step increases the total weight within
    labels, which guarantees convergence. It only re-evaluates players next to a proposed change.
    """
    edges, skew_stats = _add_self_loops(ties)

    def get_outgoing_edges(players: DataFrame) -> DataFrame:
        return lookup_join(
            edges,
            players.select("player_id"),
            ["player_id"],
            "left_semi",
            count_on=skew_stats,
        )

    labels = _run_parallel_label_steps(edges, skew_stats)
    active_edges = get_outgoing_edges(labels.filter("wish IS NOT NULL"))
    for step in count(PARALLEL_STEPS + 1):
        frontier = materialize(
            active_edges.selectExpr("partner_id AS player_id").distinct()
        )
        inbound = get_outgoing_edges(frontier).selectExpr(
            "partner_id player_id", "player_id partner_id", "weight"
        )
        proposals = materialize(
            _propose_labels(inbound, skew_stats, labels, step).filter(
                "wish IS NOT NULL"
            )
        )
        release(active_edges, frontier)
        if proposals.isEmpty():
            release(edges, proposals)
            return labels
        active_edges = materialize(get_outgoing_edges(proposals))
        updates = labels.drop("wish").join(
            _select_independent_set(proposals, active_edges, step), "player_id", "left"
        )
        updated_labels = materialize(
            updates.selectExpr("player_id", "coalesce(wish, label) AS label")
        )
        release(labels, proposals)
        labels = updated_labels


def _flag_internal_edges(ties: DataFrame, players: DataFrame, name: str) -> DataFrame:
    """Add ``inside``: whether both endpoints of an edge have the same value in column ``name``."""
    src = players.select("player_id", name)
    dst = players.selectExpr("player_id AS partner_id", f"{name} AS _far")
    joined = lookup_join(
        lookup_join(ties, src, ["player_id"]), dst, ["partner_id"], count_on=ties
    )
    return joined.select(*ties.columns, *alias_columns(inside=f"{name} = _far"))


def chemistry_communities(players: DataFrame, ties: DataFrame) -> DataFrame:
    """Detect communities by label propagation over positive and negative edges.

    Every community is connected by positive edges, so it lies within one ``chemistry_groups``
    component. ``inside_weight`` and ``outside_weight`` sum a player's signed edge weights
    within and outside their community.
    """
    internal_edges = _flag_internal_edges(
        ties.filter("good"), _propagate_labels(ties), "label"
    ).filter("inside")
    communities = materialize(
        _assign_components(players, materialize(internal_edges), "community")
    )
    weights = (
        _flag_internal_edges(ties, communities, "community_id")
        .groupBy("player_id")
        .agg(
            *alias_columns(
                inside_weight="sum(weight) FILTER (WHERE inside)",
                outside_weight="sum(weight) FILTER (WHERE NOT inside)",
            )
        )
    )
    return communities.join(weights, "player_id", "left").fillna(
        {"inside_weight": 0.0, "outside_weight": 0.0}
    )
