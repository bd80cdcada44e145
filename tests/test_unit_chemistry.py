"""Test mean chemistry for many units with overlapping players."""

from itertools import combinations
from statistics import fmean

from pitchlab.operators.units import with_mean_chemistry
from pitchlab.plans.scratch import materialize
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_rows
from tests.costs import shuffled


def test_deduplicates_pair_lookups_across_units(strained):
    chemistry_by_pair = {
        (a, b): (a * 7 + b) % 11 / 10
        for a, b in combinations(range(-2, 8), 2)
        if b != a + 3
    }
    player_groups = [
        list(ids) for size in (3, 6, 10) for ids in combinations(range(-2, 8), size)
    ]
    unit_rows = [
        {"team_id": team_id, "player_ids": ids}
        for team_id in (1, None)
        for ids in player_groups
    ]
    units_df = materialize(
        make_df(strained, "team_id bigint, player_ids array<bigint>", unit_rows)
    )
    chemistry_rows = [(*pair, value) for pair, value in chemistry_by_pair.items()]
    chemistry_df = make_df(
        strained, "player_a bigint, player_b bigint, chemistry double", chemistry_rows
    )
    for row in unit_rows:
        unit_pairs = combinations(row["player_ids"], 2)
        row["mean_chemistry"] = fmean(
            chemistry_by_pair.get(pair, 0.5) for pair in unit_pairs
        )

    with shuffled(strained) as shuffle_metrics:
        actual = collect_rows(with_mean_chemistry(units_df, chemistry_df))
    assert_rows_equal(actual, unit_rows)
    assert shuffle_metrics["rows"] < 4 * len(unit_rows)
    assert_rows_equal(
        with_mean_chemistry(units_df, chemistry_df, block_units=40), unit_rows
    )
