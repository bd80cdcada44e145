"""The age model, the clusters and the winning chances on hand-made and degenerate input."""

from itertools import combinations_with_replacement

import pytest

from pitchlab import CLASSIC, CORRECTED
from pitchlab.operators.age_model import (
    AgeModel,
    fit_age_models_by_role,
    evaluate_age_model,
    train_age_model,
)
from pitchlab.operators.clustering import cluster_players, evaluate_clusters
from pitchlab.operators.metrics import METRICS
from pitchlab.operators.prediction import chemistry_terms, rate_sides, team_strength
from pitchlab.operators.requests import (
    read_requests,
    explode_request_squads,
    validate_squads,
)
from pitchlab.plans.scratch import materialize
from pitchlab.sources.league import CHEMISTRY, PROFILES
from tests.builders import make_df, make_player, requests, make_win_request
from tests.compare import index_by_key, collect_rows

POINTS_SCHEMA = "player_id bigint, match_id bigint, age int, rating double"
ROLES = ["GK", "DF", "DF", "DF", "MD", "MD", "FW", "GK", "MD", "FW", "coach"]
FIRST = list(range(11))
SECOND = list(range(11, 22))


def test_age_model_is_fitted_on_train_split_and_evaluated_per_split(spark):
    rows = [(0, n, 20 + n, 3 - 0.1 * (20 + n) + (n >= 7)) for n in range(10)]
    points_df = make_df(spark, POINTS_SCHEMA, rows)
    model = train_age_model(points_df)
    assert (model.slope, model.intercept) == pytest.approx((-0.1, 3))
    metrics = {
        row[0]: row[1:] for row in evaluate_age_model(points_df, model).collect()
    }
    assert metrics["train"] == pytest.approx((7, 0, 0, 1))
    assert metrics["test"] == pytest.approx((3, 1, 1, -149))


def test_age_model_has_zero_slope_for_single_age_and_is_null_without_training_rows(
    spark,
):
    single_age_df = make_df(
        spark, POINTS_SCHEMA, [(0, 1, 25, 1.0), (0, 2, 25, 2.0), (0, 9, 30, 7.0)]
    )
    assert train_age_model(single_age_df) == AgeModel(0, 1.5)
    test_only_df = single_age_df.filter("match_id = 9")
    model = train_age_model(test_only_df)
    assert model == AgeModel(None, None)
    assert sorted(evaluate_age_model(test_only_df, model).collect()) == [
        ("test", 1, None, None, None),
        ("train", 0, None, None, None),
    ]


@pytest.mark.parametrize("rows_per_task", [5, 11, 49])
def test_constant_age_has_zero_slope_after_merging_partial_aggregates(
    spark, rows_per_task
):
    points_df = spark.range(0, 3 * 60 * rows_per_task, 1, 3).selectExpr(
        "0L AS player_id",
        "id % 60 AS competition_id",
        "'MD' AS role",
        "sqrt(id) AS rating",
    )
    models_df = fit_age_models_by_role(
        points_df.selectExpr("*", "int(competition_id) AS age")
    )
    assert {row["slope"] for row in models_df.collect()} == {0}


def make_states_df(spark, ratings):
    schema = f"matches_played bigint, {PROFILES.schema}"
    defaults = dict.fromkeys(["matches_played", *METRICS], 0)
    rows = [
        defaults | {"player_id": n, "rating": rating}
        for n, rating in enumerate(ratings)
    ]
    return make_df(spark, schema, rows)


@pytest.mark.parametrize(
    ("ratings", "sizes", "silhouette"),
    [([], [], None), ([0.5] * 3, [3], None), ([0.1, 0.2, 0.2, 7.0], [1, 2], 2 / 3)],
)
def test_few_distinct_vectors_each_form_a_cluster(spark, ratings, sizes, silhouette):
    rows = (
        evaluate_clusters(cluster_players(make_states_df(spark, ratings)))
        .orderBy("cluster")
        .collect()
    )
    assert [row["members"] for row in rows] == sizes
    assert all(row["silhouette"] == pytest.approx(silhouette) for row in rows)


def test_well_separated_clusters_are_found_regardless_of_partitioning(spark):
    states_df = make_states_df(spark, [n % 5 + n / 10_000 for n in range(100)])
    for num_partitions in 1, 7:
        rows = cluster_players(states_df.repartition(num_partitions)).collect()
        assert {row["player_id"]: row["cluster"] for row in rows} == {
            n: n % 5 for n in range(100)
        }


@pytest.fixture(scope="module")
def sides(spark):
    players_df = make_df(
        spark, "players", [make_player(n, ROLES[n % 11]) for n in FIRST + SECOND]
    )
    bodies = [
        make_win_request(FIRST, SECOND),
        make_win_request(SECOND, FIRST),
        make_win_request(FIRST, SECOND, date="next week"),
        make_win_request(FIRST[:10] + [0], SECOND, date="next week"),
        make_win_request(FIRST[:10], SECOND[:10] + [99]),
    ]
    parsed_df = read_requests(make_df(spark, "requests", requests(bodies)))
    return materialize(validate_squads(explode_request_squads(parsed_df, players_df)))


@pytest.mark.parametrize(("rating", "status"), [(0.19, "retired_player"), (0.2, "ok")])
def test_request_gets_first_applicable_status(sides, rating, status):
    rated_rows = (
        rate_sides(sides, AgeModel(0.0, rating)).orderBy("request_id").collect()
    )
    expected = [status, status, "no_model", "invalid_team", "unknown_player"]
    assert [row["status"] for row in rated_rows] == [
        value for value in expected for _ in (1, 2)
    ]


@pytest.mark.parametrize(
    ("rules", "first", "swapped"),
    [
        (CLASSIC, (0.24, 0.16, 54, 46), (0.08, 0.12, 48, 52)),
        (CORRECTED, (0.48, 0.16, 66, 34), (0.16, 0.48, 34, 66)),
    ],
)
def test_win_chances_for_teams_with_match_history(spark, sides, rules, first, swapped):
    appearances = [
        {"player_id": n, "seq": seq, "played": True}
        for n in FIRST + SECOND
        for seq in range(5)
    ]
    pairs = [
        {"player_a": a, "player_b": b, "chemistry": value}
        for squad, value in ((FIRST, 0.8), (SECOND, 0.4))
        for a, b in combinations_with_replacement(squad, 2)
    ]
    rated_df = rate_sides(sides, AgeModel(0.0, 1.0)).drop("rating")
    rated_df = rated_df.selectExpr(
        "*", "if(members[0].player_id = 0, 0.6D, 0.4D) AS rating"
    )
    profiles_df = make_df(spark, PROFILES.schema, appearances)
    chemistry_df = make_df(spark, CHEMISTRY.schema, pairs)
    predictions_df = team_strength(
        rated_df, chemistry_terms(rated_df, profiles_df, chemistry_df, rules), rules
    )
    actual = index_by_key(collect_rows(predictions_df), "request_id")
    for request_id, expected in (1, first), (2, swapped):
        columns = "strength1", "strength2", "chance1", "chance2"
        assert [actual[request_id][column] for column in columns] == pytest.approx(
            expected
        )
