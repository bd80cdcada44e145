"""Distributed connected components for graphs too large for a single machine."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.plans.scratch import materialize, release
from pitchlab.plans.skew import lookup_join


def _relabel_nodes(
    rows: DataFrame, node_col: str, leaders: DataFrame, **join_options
) -> DataFrame:
    """Replace each node in ``node_col`` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.selectExpr(f"node AS {node_col}", "leader AS _leader")
    joined = lookup_join(rows, lookup, [node_col], **join_options)
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with the ``leader`` of its connected component.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours.
    The graph shrinks by a constant factor on average, so even a chain takes O(log n) iterations.

    Args:
        edges: A two-column edge list, with every edge listed in both directions.
    """
    edges = edges.toDF("node", "neighbour")
    contractions = []
    for iteration in count():
        node_hash = f"xxhash64(node, {iteration})"
        neighbour_hash = f"xxhash64(neighbour, {iteration})"
        leader_sql = f"if({node_hash} < min({neighbour_hash}), node, min_by(neighbour, {neighbour_hash}))"
        contractions.append(
            materialize(edges.groupBy("node").agg(*alias_columns(leader=leader_sql)))
        )
        contracted = edges
        for endpoint_col in edges.columns:
            contracted = _relabel_nodes(
                contracted, endpoint_col, contractions[-1], count_on=edges
            )
        contracted = materialize(contracted.filter("node <> neighbour").distinct())
        release(edges)
        edges = contracted
        if edges.isEmpty():
            break
    # Propagate labels in reverse, so each join is only as large as the graph at that iteration.
    components = contractions.pop()
    for leaders in reversed(contractions):
        relabelled = materialize(_relabel_nodes(leaders, "leader", components))
        release(leaders, components)
        components = relabelled
    return components
