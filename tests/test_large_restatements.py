"""Check that a bucketed store is backfilled and restated without repeatedly shuffling player pairs."""

import pytest

from pitchlab import CLASSIC, CORRECTED
from pitchlab.jobs import league, restatement
from pitchlab.plans import narrowing
from pitchlab.sources.league import CAREERS, CHEMISTRY, PROFILES
from tests.builders import write_tables
from tests.compare import assert_rows_equal
from tests.costs import bucketing_session, make_repeated_matches, shuffled

PAIR_COUNT = 60 * 61 // 2


@pytest.mark.parametrize("rules", [CLASSIC, CORRECTED])
def test_stored_pairs_are_not_reshuffled(spark, tmp_path, monkeypatch, rules):
    monkeypatch.setattr(narrowing, "MAX_FILTER_IDS", 2)
    session = bucketing_session(spark, 4000)
    clean_tables = make_repeated_matches(2, 30)
    # The restatement drops player 0 from the amended lineup and a duplicate pass for most others.
    records = clean_tables["match_records"]
    events = clean_tables["match_events"]
    inaccurate_passes = [
        row | {"event_no": -row["event_no"], "tags": []} for row in events[:45]
    ]
    amended = make_repeated_matches(1, 30)["match_records"][0] | {"record_no": 999}
    del amended["teams_data"][0]["formation"]["lineup"][0]
    data_dir = write_tables(
        tmp_path / "data",
        match_records=[*records, amended],
        match_events=events + 2 * inaccurate_passes,
    )
    with shuffled(session) as backfill_shuffle:
        location = league.backfill(
            session, data_dir, f"{tmp_path}/store", rules
        ).location
    assert backfill_shuffle["rows"] < 1.5 * PAIR_COUNT

    store = restatement.restate(session, data_dir, location)
    with shuffled(session) as read_shuffle:
        league.summarize_stored_partners(store)
    assert read_shuffle["rows"] < 1.5 * PAIR_COUNT
    corrected_dir = write_tables(
        tmp_path / "right",
        match_records=[amended, records[1]],
        match_events=events + inaccurate_passes,
    )
    expected_store = league.backfill(
        spark, corrected_dir, f"{tmp_path}/backfilled", rules
    )
    for table in PROFILES, CAREERS, CHEMISTRY:
        assert_rows_equal(store.read(table), expected_store.read(table))
