"""Regression tests for the physical plans of the main queries."""

import re

import pytest

from pitchlab.queries.catalog import QUERIES
from tests.compare import get_executed_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_events", 0),
        ("read_requests", 0),
        ("player_match_metrics", 1),
        ("time_on_pitch", 1),
        ("rating_history", 3),
        ("chemistry_deltas", 1),
        ("pair_chemistry", 2),
    ],
)
def test_each_table_is_scanned_once_and_execution_stays_in_jvm(
    spark, data_root, name, shuffles
):
    plan = get_executed_plan(QUERIES[name](spark, f"{data_root}/sf0.001"))
    scans = re.findall(r"ReadSchema: (\w+<\w+)", plan)
    assert len(scans) == len(set(scans))
    assert len(re.findall(r"\bExchange", plan)) == shuffles
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_metrics_query_prunes_columns_and_pushes_down_filters(spark, data_root):
    plan = get_executed_plan(
        QUERIES["player_match_metrics"](spark, f"{data_root}/sf0.001")
    )
    assert "PushedFilters: [IsNotNull(match_id), IsNotNull(player_id)]" in plan
    assert not re.search("event_no|feed_id|team_id|match_period|event_sec", plan)


def test_rating_history_prunes_nested_goal_and_card_fields(spark, data_root, capsys):
    QUERIES["rating_history"](spark, f"{data_root}/sf0.001").explain("formatted")
    read_schemas = " ".join(re.findall("ReadSchema: .*", capsys.readouterr().out))
    assert (
        "lineup:array<struct<player_id:bigint>>" in read_schemas
        and "yellow_cards" not in read_schemas
    )


def test_name_enrichment_shuffles_events_once_without_broadcast(strained, data_root):
    plan = get_executed_plan(QUERIES["named_events"](strained, f"{data_root}/sf0.001"))
    assert "Broadcast" not in plan
    assert plan.split("match_events")[0].count("Exchange") == 1
