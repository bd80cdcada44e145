"""Tests for the shuffle cost of the impact regression's iterations."""

import random

from pitchlab.operators import impact
from pitchlab.operators.matches import match_store
from tests.builders import make_df, make_match_record, make_team
from tests.compare import index_by_key, collect_rows
from tests.costs import shuffled
from tests.test_forecasts import assert_ridge_solution


def test_appearance_rows_are_not_shuffled_in_every_iteration(spark):
    rng = random.Random(2)
    records = []
    margins = {}
    shares = {}
    for n in range(300):
        player_ids, margins[n] = rng.sample(range(30), 22), rng.randint(0, 3)
        teams = make_team(1, player_ids[:11], score=margins[n]), make_team(
            2, player_ids[11:], side="away"
        )
        records.append(make_match_record(n, *teams, competition_id=n % 2))
        shares |= {
            (n, id_): 1 if index < 11 else -1 for index, id_ in enumerate(player_ids)
        }
    with shuffled(spark) as shuffle_metrics:
        actual = collect_rows(
            impact.player_impact(match_store(make_df(spark, "match_records", records)))
        )
    assert_ridge_solution(index_by_key(actual, "player_id"), margins, shares)
    assert shuffle_metrics["rows"] < 3 * len(shares)
