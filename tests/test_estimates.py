"""Tests for sketch-based estimates on groups too large for the sketches' exact modes."""

import pytest

from pitchlab.operators.estimates import approx_active_players, approx_rating_quantiles
from pitchlab.operators.matches import match_store
from tests.builders import make_df, make_match_record
from tests.compare import index_by_key, collect_rows


def test_approx_active_players_ignores_order_and_duplicates(spark):
    events = spark.range(60_000).selectExpr(
        "id % 2 * 50 AS match_id", "id % 20001 AS player_id"
    )
    matches = match_store(
        make_df(spark, "match_records", [make_match_record(0), make_match_record(50)])
    )
    baseline, with_duplicates = (
        index_by_key(
            collect_rows(approx_active_players(df, matches)), "competition_id", "month"
        )
        for df in (events.coalesce(1), events.union(events).repartition(5))
    )
    assert len(baseline) == 6
    for key, row in baseline.items():
        assert row["active_players"] == pytest.approx(20_001, rel=0.03)
        assert row["active_players"] == with_duplicates[key]["active_players"]
        assert 2 * row["event_count"] == with_duplicates[key]["event_count"]


def test_approx_quantiles_are_within_tolerance_for_large_group(spark):
    ratings = spark.range(200_000).selectExpr(
        "'MD' AS role", "25 AS age", "double(id * 7919 % 200000) AS rating"
    )
    row = approx_rating_quantiles(ratings).first()
    assert (row["lowest"], row["highest"]) == (0, 199_999)
    assert [row["p10"], row["p50"], row["p90"]] == pytest.approx(
        [2e4, 1e5, 1.8e5], abs=2000
    )
