"""Tests for saving monthly chemistry snapshots."""

from pitchlab.history import History
from pitchlab.jobs import monthly
from pitchlab.operators.chemistry import PAIR_KEY, pair_chemistry
from tests.builders import write_tables
from tests.compare import assert_rows_equal
from tests.costs import make_repeated_matches, shuffled


def test_save_chemistry_shuffles_pairs_once_for_all_months(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **make_repeated_matches(3, 15))
    location = f"{tmp_path}/months"
    profiles = History(spark, data_dir).saved_profiles("kickoff")
    delta_count = 3 * 30 * 31 // 2
    with shuffled(spark) as shuffle_metrics:
        monthly.save_chemistry(profiles, location)
    assert delta_count <= shuffle_metrics["rows"] < 1.5 * delta_count
    assert_rows_equal(
        monthly.load_chemistry(spark, location).select(
            *PAIR_KEY, "chemistry", "versions"
        ),
        pair_chemistry(profiles).selectExpr(*PAIR_KEY, "chemistry", "3L AS versions"),
    )
