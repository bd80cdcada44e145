"""Tests for the summary metrics used to validate a recovery drill."""

from pitchlab.jobs import league
from pitchlab.queries import streams
from tests.builders import write_tables
from tests.costs import make_repeated_matches, shuffled


def test_pairs_are_not_counted_without_hot_player_key(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    data_dir = write_tables(tmp_path / "data", **make_repeated_matches(2, 30))
    store = league.backfill(session, data_dir, f"{tmp_path}/store")
    with shuffled(session) as shuffle_metrics:
        summary_df = streams._summarize_stored_matches(store)
    assert shuffle_metrics["rows"] < 60 * 59 // 2
    assert (
        summary_df.select("copies", "rated_players", "passes").collect()
        == [(1, 60, 60)] * 2
    )
