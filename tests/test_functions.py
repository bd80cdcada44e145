"""Tests for column expressions and per-row k-means."""

import csv
import io
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlab import CLASSIC, CORRECTED
from pitchlab.functions import scores, text
from pitchlab.functions.dates import age_on
from pitchlab.functions.kmeans import cluster_point_sets
from tests.builders import make_df
from tests.laws import assert_is_kmeans


def evaluate_expression(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


@pytest.mark.parametrize(
    ("reader", "good", "bad", "fallback"),
    [
        (
            text.to_number,
            {"007": 7},
            ["", " 7", "7\n", "-7", "7.0", "٧", str(2**63), None],
            None,
        ),
        (
            text.to_count,
            {"2": 2, "9" * 9: 999_999_999},
            ["null", "", "1" * 10, None],
            0,
        ),
        (
            text.to_day,
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2023-02-29",
                "2024-2-9",
                "2024-02-29 10:00:00",
                "0000-01-01",
                "TBD",
                None,
            ],
            None,
        ),
        (
            text.to_moment,
            {"2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30)},
            [
                "2023-03-12",
                "2023-02-30 15:00:00",
                "2023-03-12 24:00:00",
                "2023-03-12T02:30:00",
            ],
            None,
        ),
    ],
)
def test_strings_are_parsed_strictly(strained, reader, good, bad, fallback):
    actual = evaluate_expression(
        strained, reader("value"), "value string", [*good, *bad]
    )
    assert actual == [*good.values(), *[fallback] * len(bad)]


def test_split_csv_line_round_trips_csv_writer_output(spark):
    rows = [
        ["a", "", " b "],
        ['say "hi", twice', '"', ","],
        ["", ""],
        ['x"y,' * 20_000, "end"],
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate_expression(spark, text.split_csv_line("line"), "line string", lines)
        == rows
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    days = [
        "2018-02-28",
        "2018-03-01",
        "2020-02-28",
        "2020-02-29",
        "1992-02-28",
        "1990-03-01",
    ]
    rows = [(date.fromisoformat(day), date(1992, 2, 29)) for day in days] + [
        (None, None)
    ]
    ages = evaluate_expression(
        spark, age_on("day", "born"), "day date, born date", rows
    )
    assert ages == [25, 26, 27, 28, -1, -2, None]


def test_chemistry_rises_for_teammates_with_same_sign_changes_and_opponents_otherwise(
    spark,
):
    changes = [
        (0.02, 0.06),
        (-0.02, -0.06),
        (0.07, -0.03),
        (0.0, 0.04),
        (1e-200, 1e-200),
    ]
    rows = [(same_team, *pair) for same_team in (True, False) for pair in changes]
    delta = scores.chemistry_delta("same", "a", "b")
    actual = evaluate_expression(spark, delta, "same boolean, a double, b double", rows)
    teammate_deltas = [0.04, 0.04, -0.02, -0.02, 1e-200]
    assert actual == pytest.approx(
        teammate_deltas + [-value for value in teammate_deltas], rel=1e-12, abs=0
    )


def test_win_chance_rounds_half_to_even_and_is_clamped_only_by_corrected_rules(spark):
    rows = [(0.48, 0.16), (0.25, 0.0), (0.0, 0.25), (3.0, 0.0), (0.0, 3.0), (None, 1.0)]
    expected_by_rules = {
        CLASSIC: [66, 62, 38, 200, -100, None],
        CORRECTED: [66, 62, 38, 100, 0, None],
    }
    for rules, expected in expected_by_rules.items():
        chance = scores.win_chance("a", "b", rules)
        assert (
            evaluate_expression(spark, chance, "a double, b double", rows) == expected
        )


POINT_SETS = st.lists(
    st.tuples(
        st.sampled_from([0.0, 0.25, 1.0, 50.0, 300.0]), st.integers(0, 6).map(float)
    ),
    max_size=22,
).map(sorted)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(POINT_SETS, min_size=1, max_size=8))
def test_kmeans_converges_independently_for_each_point_set(point_sets):
    flattened = pd.Series([np.ravel(points) for points in point_sets], dtype=object)
    batch_result = cluster_point_sets(flattened, 2, 22, 5, 1)
    for index, points in enumerate(point_sets):
        assert_is_kmeans(np.array(points), batch_result[index])
        single_result = cluster_point_sets(flattened[index : index + 1], 2, 22, 5, 1)
        assert list(single_result[0]) == list(batch_result[index])
