"""Edge-case tests for graph algorithms, nearest-neighbour search and line-up search."""

import math
import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from pitchlab.functions.scores import RATIOS
from pitchlab.operators import network
from pitchlab.operators.lineups import search_lineups
from pitchlab.operators.similarity import find_nearest_candidates, find_similar_players
from tests.builders import make_df
from tests.compare import assert_rows_equal, index_by_key, collect_rows

PAIRS_SCHEMA = "player_a bigint, player_b bigint, chemistry double"


def make_graph(spark, edges, loners=()):
    """Build vertex and edge DataFrames from (player, partner, weight) tuples."""
    ids = {id_ for edge in edges for id_ in edge[:2]} | set(loners)
    pairs_df = make_df(
        spark, PAIRS_SCHEMA, [(a, b, 0.5 + weight) for a, b, weight in edges]
    )
    edges_df = network.build_team_mate_edges(
        pairs_df.selectExpr("*", "5 AS matches_together")
    )
    return make_df(spark, "player_id bigint", [(id_,) for id_ in ids]), edges_df


def test_long_chain_is_one_connected_component(spark):
    chain = random.Random(3).sample(range(10, 400), 200)
    edges = [(a, b, 0.1) for a, b in pairwise(chain)] + [
        (1, 2, 0.1),
        (2, chain[0], 1e-8),
    ]
    rows = collect_rows(network.chemistry_groups(*make_graph(spark, edges, loners=[5])))
    components = {(row["group_id"], row["group_size"]) for row in rows}
    assert components == {(min(chain), 200), (1, 2), (5, 1)}


def test_influence_matches_pagerank_on_star_graph(strained):
    num_leaves = 300
    edges = [(0, leaf, 0.2) for leaf in range(1, num_leaves + 1)]
    rows = collect_rows(
        network.chemistry_influence(*make_graph(strained, edges, loners=[-1]))
    )
    influence = {row["player_id"]: row["influence"] for row in rows}
    hub_rank = (1 + 0.85 * num_leaves) / 1.85
    expected = [0.15, hub_rank, 0.15 + 0.85 * hub_rank / num_leaves]
    assert [influence[id_] for id_ in (-1, 0, 1)] == pytest.approx(expected, rel=1e-3)


def test_recovers_planted_communities_in_one_connected_component(spark):
    rng = random.Random(4)
    edges = [
        (a, b, rng.uniform(0.2, 1) if a // 10 == b // 10 else rng.uniform(-1, 0.3))
        for a, b in combinations(range(40), 2)
    ]
    edges += [(99, 0, 0.1), (99, 1, -0.5)]
    rows = collect_rows(network.chemistry_communities(*make_graph(spark, edges)))
    communities = {row["player_id"]: row["community_id"] for row in rows}
    assert communities == {n: n - n % 10 for n in range(40)} | {99: 99}


def test_community_assignments_are_locally_optimal_on_large_graph(spark):
    num_squads, size = 5000, 10
    weights = np.triu(
        np.random.default_rng(6).uniform(-0.8, 1, (num_squads, size, size)), 1
    )
    edges = [
        (q * size + a, q * size + b, weights[q, a, b])
        for q, a, b in np.argwhere(weights)
    ]
    result = (
        network.chemistry_communities(*make_graph(spark, edges))
        .toArrow()
        .sort_by("player_id")
    )
    labels = result["community_id"].to_numpy().reshape(num_squads, size)
    community_weights = (weights + weights.transpose(0, 2, 1)) @ (
        labels[:, :, None] == labels[:, None, :]
    )
    assigned_weights = community_weights.diagonal(axis1=1, axis2=2)
    assert (
        assigned_weights >= np.maximum(community_weights.max(axis=2), 0) - 1e-5
    ).all()


def test_comparisons_per_query_grow_sublinearly_with_candidate_count(spark):
    rng = np.random.default_rng(7)
    schema = f"role string, {' double, '.join(RATIOS)} double"
    # Form vectors start at 0, so players with few matches tend to lie outside the main cluster.
    queries = rng.uniform(0, 0.5, (300, len(RATIOS)))
    queries_df = make_df(spark, schema, [("MD", *query) for query in queries])
    comparison_counts = []
    for size in 5_000, 50_000:
        candidates = rng.normal(0.5, 0.1, (size, len(RATIOS)))
        rows = [("MD", *point, n) for n, point in enumerate(candidates)]
        results = collect_rows(
            find_nearest_candidates(
                queries_df, make_df(spark, f"{schema}, similar_id bigint", rows), 5
            )
        )
        assert len(results) == len(queries)
        for row in results:
            distances = np.linalg.norm(
                candidates - [row[feature] for feature in RATIOS], axis=1
            )
            assert [hit["similar_id"] for hit in row["nearest"]] == list(
                distances.argsort()[:5]
            )
        comparison_counts.append(sum(row["compared"] for row in results))
    assert comparison_counts[1] < 1.5 * comparison_counts[0]


def test_similarity_search_is_exact_with_clusters_duplicates_and_outliers(spark):
    rng = random.Random(5)

    def make_vector():
        spread = rng.choice([0, 1e-7, 0.01, 0.3, 0.3])
        return [0.3 + rng.uniform(-spread, spread) for _ in RATIOS]

    roles = ["MD", "MD", "GK"]
    players = [
        (n, rng.choice(roles), rng.choice([2, 5, 9]), make_vector()) for n in range(900)
    ]
    players += [
        (900, "MD", 1, [1.0, 0.0, 2.0, 1.0]),
        (901, "MD", 0, make_vector()),
        (902, None, 1, make_vector()),
    ]
    players += [
        (903, "FW", 4, make_vector()),
        (904, "FW", 5, make_vector()),
        (905, "DF", 1, make_vector()),
    ]
    schema = f"player_id bigint, role string, matches_played int, {' double, '.join(RATIOS)} double"
    players_df = make_df(
        spark, schema, [(*player[:3], *player[3]) for player in players]
    )
    expected = []
    for id_, role, _, vector in (p for p in players if 0 < p[2] < 5 and p[1]):
        candidates = (p for p in players if p[1] == role and p[2] >= 5)
        nearest = sorted((math.dist(vector, p[3]), p[0]) for p in candidates)
        expected += [
            {
                "player_id": id_,
                "place": rank,
                "role": role,
                "similar_id": similar_id,
                "distance": distance,
            }
            for rank, (distance, similar_id) in enumerate(nearest[:5], 1)
        ]
    assert_rows_equal(
        find_similar_players(players_df.drop(*RATIOS), players_df), expected
    )


def test_lineup_search_finds_players_outside_initial_shortlist(spark):
    roles = ["GK", "DF", "DF", "DF", "FW"] + ["MD"] * 300
    pool = [(1, n, role, 1 - n / 1000) for n, role in enumerate(roles)]
    pool += [(2, 1000 + n, "MD", 1.0) for n in range(20)] + [(3, 2000, "GK", 1.0)]
    # The lowest-rated player (304) has high chemistry with the goalkeeper; 303 has it only with 304.
    pairs_df = make_df(
        spark, PAIRS_SCHEMA, [(0, 304, 9.0), (303, 304, 9.0), (0, 1000, 99.0)]
    )
    schema = "team_id bigint, player_id bigint, role string, rating double"
    lineups = index_by_key(
        collect_rows(search_lineups(make_df(spark, schema, pool), pairs_df)), "team_id"
    )
    assert list(lineups) == [1]
    assert lineups[1]["player_ids"] == [*range(9), 303, 304]
    assert (lineups[1]["pool_size"], lineups[1]["best_mean_rating"]) == (
        305,
        pytest.approx(0.995),
    )
