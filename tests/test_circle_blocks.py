"""Tests that block-based and join-based community detection give the same results."""

import random
from itertools import combinations

from pitchlab.operators import network
from tests.compare import assert_rows_equal, collect_rows
from tests.costs import shuffled
from tests.test_searches import make_graph


def test_edge_blocks_avoid_shuffling_every_edge_per_iteration(spark, monkeypatch):
    rng = random.Random(5)
    edges = [
        (a, b, rng.choice([0.5, 1.0] if a // 12 == b // 12 else [-1.0, -0.5, 0.5]))
        for a, b in combinations(range(-12, 36), 2)
    ]
    with shuffled(spark) as shuffle_metrics:
        communities = collect_rows(
            network.chemistry_communities(*make_graph(spark, edges))
        )
    assert shuffle_metrics["rows"] < network.PARALLEL_STEPS * len(edges)
    # A size of 100 gives several blocks; 10 gives none, as every player's degree is too high for a block.
    for block_size in 100, 10:
        monkeypatch.setattr(network, "BLOCK_TIES", block_size)
        assert_rows_equal(
            network.chemistry_communities(*make_graph(spark, edges)), communities
        )
