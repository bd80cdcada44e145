"""Tests for merges that affect most player careers in a bucketed store."""

from pitchlab.jobs import league, revisions
from pitchlab.operators.ratings import resumed_history
from pitchlab.plans import narrowing
from pitchlab.sources.league import CAREERS, CHEMISTRY, PROFILES
from tests.builders import feed, make_df, write_tables
from tests.compare import assert_rows_equal, get_executed_plan
from tests.costs import bucketing_session, make_repeated_matches


def test_appearances_are_not_deduplicated_again_when_resuming_history(
    spark, tmp_path, monkeypatch
):
    plans = []

    def resumed_history_spy(scored, *args):
        plans.append(get_executed_plan(scored))
        return resumed_history(scored, *args)

    monkeypatch.setattr(narrowing, "MAX_FILTER_IDS", 2)
    monkeypatch.setattr(revisions, "resumed_history", resumed_history_spy)
    session = bucketing_session(spark, 4000)
    tables = make_repeated_matches(3, 10)
    records = tables["match_records"]
    events = tables["match_events"]
    data_dir = write_tables(
        tmp_path / "data", match_records=records[1:], match_events=events[::3]
    )
    location = league.backfill(session, data_dir, f"{tmp_path}/store").location
    for first_id, items in (1, records[:1] + events[1::3]), (100, events[2::3]):
        store = league.merge_feed(
            make_df(session, "feed_lines", feed(items, first_id)), location
        )

    assert len(plans) == 2 and not any("_version" in plan for plan in plans)
    expected_store = league.backfill(
        spark, write_tables(tmp_path / "all", **tables), f"{tmp_path}/at_once"
    )
    for table in PROFILES, CAREERS, CHEMISTRY:
        assert_rows_equal(store.read(table), expected_store.read(table))
