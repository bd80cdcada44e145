"""Check that skew-resistant plans match their naive equivalents and keep tasks balanced."""

import random
from collections import Counter
from itertools import accumulate
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitchlab.plans.actions import run_concurrently
from pitchlab.plans.groups import first_per_key, count_rows_below
from pitchlab.plans.narrowing import (
    MAX_FILTER_IDS,
    MAX_LISTED_IDS,
    KeyFilter,
    KeyHistoryFilter,
    covering_ranges,
)
from pitchlab.plans.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from pitchlab.plans.skew import SkewStats, lookup_join, compute_skew_stats
from pitchlab.plans.timelines import (
    CHUNK_SIZE,
    SPAN,
    apply_over_timelines,
    running_max,
    running_last,
    total,
)
from tests.builders import make_df, stress_session
from tests.compare import (
    assert_rows_equal,
    index_by_key,
    get_executed_plan,
    collect_rows,
)


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def get_largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_aggregates_match_reference_loop(session):
    rng = random.Random(1)
    keys = ["hot"] * 300 + [None] * 100 + ["a", "a", "b"]
    rows = [
        (key, n, rng.choice([None, None, rng.randrange(-9, 99)]))
        for n, key in enumerate(keys)
    ]
    df = make_df(
        session, "key string, n int, value bigint", rng.sample(rows, len(rows))
    )
    aggregates = {
        "sum": total("value"),
        "max": running_max("value"),
        "last": running_last("value"),
    }
    actual_df = apply_over_timelines(
        df,
        compute_skew_stats(df, ["key"]),
        lambda part_df, timeline: timeline.numbered(part_df, ["n"], **aggregates),
    )
    expected = []
    for key, n, value in rows:
        preceding = [v for k, _, v in rows[:n] if k == key]
        non_null = [v for v in preceding if v is not None]
        aggregate_values = (
            (sum(non_null), max(non_null), non_null[-1]) if non_null else (None,) * 3
        )
        expected.append({"key": key, "n": n, "value": value, "seq": len(preceding) + 1})
        expected[-1] |= zip(aggregates, aggregate_values, strict=True)
    assert_rows_equal(actual_df, expected)


@pytest.mark.parametrize("length", [CHUNK_SIZE, SPAN * CHUNK_SIZE + 3000])
def test_exponential_moving_average_matches_recurrence_for_any_history_length(
    session, length
):
    rng = random.Random(2)
    values = [rng.uniform(-1, 40) for _ in range(length)]
    # A long run of zeros crosses a chunk boundary, so only much older values keep the mean above 0.
    zero_range = range(SPAN * CHUNK_SIZE - 700, min(SPAN * CHUNK_SIZE + 250, length))
    values = [0.0 if n in zero_range else value for n, value in enumerate(values)]
    df = make_df(
        session,
        "key int, n int, value double",
        [(1, *row) for row in enumerate(values)],
    )
    actual_df = apply_over_timelines(
        df,
        compute_skew_stats(df, ["key"]),
        lambda part_df, timeline: timeline.halving_means(
            timeline.numbered(part_df, ["n"]), {"mean": "value"}, 0.5
        ),
    )
    means = [
        row["mean"] for row in sorted(collect_rows(actual_df), key=lambda row: row["n"])
    ]
    assert means == list(
        accumulate(values[:-1], lambda mean, v: (v + mean) / 2, initial=0.5)
    )


def test_duplicate_rows_are_numbered_across_multiple_tasks(strained):
    duplicates_df = strained.range(0, 6000, 1, 1).selectExpr("1 AS key", "7 AS n")
    numbered_df = apply_over_timelines(
        duplicates_df,
        compute_skew_stats(duplicates_df, ["key"]),
        lambda part_df, timeline: timeline.numbered(part_df, ["n"]),
    )
    assert sorted(row["seq"] for row in collect_rows(numbered_df)) == list(
        range(1, 6001)
    )
    range_counts_df = (
        strained.read.parquet(*numbered_df.inputFiles()).groupBy("_range").count()
    )
    assert max(row["count"] for row in range_counts_df.collect()) <= 1000


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(strained, how):
    key_expr = "CASE WHEN id % 10 < 4 THEN 1 WHEN id % 10 < 8 THEN NULL ELSE id % 700 END AS key"
    df = strained.range(0, 6000, 1, 24).selectExpr("id", key_expr)
    lookup_df = strained.range(400).selectExpr("id AS key", "-id AS value")
    actual_df = lookup_join(df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_executed_plan(
        actual_df
    ) and "_salt" in get_executed_plan(actual_df)
    assert_rows_equal(actual_df, df.join(lookup_df, "key", how))


def test_hot_key_is_spread_across_tasks(spark):
    session = stress_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(0, 6400, 1, 1).selectExpr("id", "1L AS key")
    lookup_df = session.range(9).selectExpr("id AS key", "-id AS value")
    assert get_largest_task_share(lookup_join(df, lookup_df, ["key"])) <= 0.25


def test_skew_stats_rank_hot_keys_and_bound_other_key_counts(strained):
    key_counts = {1: 200, 2: 500, None: 300, 3: 60, 4: 7}
    df = make_df(
        strained, "key bigint", [(key,) for key in Counter(key_counts).elements()]
    )
    skew_stats = compute_skew_stats(df, ["key"])
    keys_by_hash = dict(df.select(F.xxhash64("key"), "key").distinct().collect())
    assert [keys_by_hash[key_hash] for key_hash in skew_stats.hot_hashes] == [
        2,
        None,
        1,
    ]
    assert skew_stats.largest_ordinary == 60


def test_salt_replication_is_bounded_for_many_hot_keys_on_large_cluster(spark):
    num_tasks, keys_df = 2000, spark.range(1, 8001)
    hashes = [row[0] for row in keys_df.select(F.xxhash64("id")).collect()]
    skew_stats = SkewStats(("id",), hot_hashes=tuple(hashes[:-1]))
    salt_counts = dict(keys_df.select("id", skew_stats.parts(num_tasks)).collect())
    assert all(rank * count >= num_tasks for rank, count in salt_counts.items())
    assert salt_counts[8000] == 1 and sum(salt_counts.values()) < 60 * num_tasks


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    df = spark.range(10).selectExpr("id AS key")
    for size, is_broadcast in (100, True), (10**9, False):
        lookup_df = spark.range(size).selectExpr("id AS key", "id AS value")
        assert (
            "Broadcast" in get_executed_plan(lookup_join(df, lookup_df, ["key"]))
        ) == is_broadcast


@pytest.mark.parametrize("ids", [0, 3, MAX_FILTER_IDS + 1, MAX_LISTED_IDS + 1])
def test_key_filter_keeps_requested_keys_for_any_key_count(session, ids, monkeypatch):
    monkeypatch.setattr("pitchlab.plans.narrowing.fits_one_task", lambda df: False)
    stored_df = materialize(session.range(-5, 2 * ids + 50).toDF("other"))
    filtered_df = KeyFilter(
        session.range(2 * ids).selectExpr("id div 2 * 2 - 1 AS id"), "id"
    )(stored_df, "other")
    assert sorted(row["other"] for row in collect_rows(filtered_df)) == list(
        range(-1, 2 * ids - 1, 2)
    )
    assert ("PushedFilters: [Or(" in get_executed_plan(filtered_df)) == (
        0 < ids <= MAX_LISTED_IDS
    )


def test_covering_ranges_exclude_widest_gaps():
    assert covering_ranges([1, 2, 5, 90, 92, 200], 3) == [(1, 5), (90, 92), (200, 200)]
    assert covering_ranges([1, 2, 3], 3) == [(1, 3)]


@pytest.mark.parametrize("ids", [0, 100, MAX_LISTED_IDS + 1])
def test_history_filter_keeps_rows_from_per_key_start_date(spark, ids):
    start_date = "date_from_unix_date(CASE id WHEN 3 THEN NULL WHEN 5 THEN 10 ELSE 990 + id % 7 END)"
    history_filter = KeyHistoryFilter(spark.range(ids), "id", start_date)
    day_expr = "date_from_unix_date(nullif(id % 1000, 0)) AS day"
    history_df = spark.range(100_000).selectExpr("id div 1000 AS id", day_expr)
    required_df = history_df.filter(f"id < {ids} AND (id = 3 OR day >= {start_date})")
    filtered_df = history_df.filter(history_filter.is_recent("day"))
    assert required_df.subtract(filtered_df).isEmpty()
    assert ids > MAX_LISTED_IDS or filtered_df.count() <= 1.2 * required_df.count()


def test_underestimated_skew_stats_raise_error(spark):
    means_df = apply_over_timelines(
        spark.range(CHUNK_SIZE + 1).selectExpr("1 AS key", "id", "1D AS value"),
        SkewStats(("key",), largest_ordinary=10),
        lambda part_df, timeline: timeline.halving_means(
            timeline.numbered(part_df, ["id"]), {"mean": "value"}, 0.5
        ),
    )
    with pytest.raises(PySparkException, match="census"):
        means_df.collect()


def test_only_scratch_tables_are_released(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/own")
    external_df = spark.read.parquet(f"{tmp_path}/own")
    scratch_df = materialize(spark.range(5))
    scratch_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
    release(external_df, scratch_df)
    assert external_df.count() == 5 and not scratch_file.exists()


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    first_rows_df = first_per_key(
        spark.range(100).selectExpr("id % 3 AS key", "id"), ["key"], ["id"]
    )
    pre_shuffle_plan = get_executed_plan(first_rows_df).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan
    assert sorted(row["id"] for row in first_rows_df.collect()) == [0, 1, 2]


def test_count_rows_below_counts_strictly_lower_values(session):
    df = session.range(300).selectExpr("0 AS key", "id div 3 AS value")
    actual = index_by_key(collect_rows(count_rows_below(df, ["key"], "value")), "value")
    assert {value: row["below"] for value, row in actual.items()} == {
        v: 3 * v for v in range(100)
    }


def test_tables_are_materialized_in_shared_folder(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in files
    )


def test_scratch_scope_removes_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(5))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert materialize(outer_df).count() == 5


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    barrier, results = Barrier(2, timeout=30), []

    def failing_action():
        barrier.wait()
        raise InterruptedError

    def slow_action():
        barrier.wait()
        results.append(spark.range(5).count())

    with pytest.raises(InterruptedError):
        run_concurrently(spark, failing_action, slow_action)
    assert results == [5]


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
