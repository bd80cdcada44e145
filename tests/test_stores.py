"""Tests for store versioning, upserts and monthly snapshots."""

import re
from itertools import chain

import pytest

from pitchlab.history import History
from pitchlab.jobs import monthly
from pitchlab.plans import narrowing
from pitchlab.plans.narrowing import KeyFilter
from pitchlab.plans.sizes import BUCKET_BYTES_SETTING
from pitchlab.sources import store as store_module
from pitchlab.sources.snapshots import load_batches, save_batches
from pitchlab.sources.store import RETRACTED, Store, Table
from tests.builders import make_df, stress_session
from tests.compare import (
    assert_rows_equal,
    get_executed_plan,
    rows_scanned,
    scan_metric,
)

SCHEMA = "id bigint, value string"
LOG_TABLE = Table("log", SCHEMA)
LATEST_TABLE = Table("latest", SCHEMA, key=("id",))


def write_rows(store, rows, replace=False):
    with store.update(replace) as draft:
        for table in LOG_TABLE, LATEST_TABLE:
            draft.write(table, make_df(store.spark, SCHEMA, rows))


def read_sorted_rows(store, table):
    return sorted(map(tuple, Store(store.spark, store.location).read(table).collect()))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_keyed_tables_upsert_and_unkeyed_tables_append(store):
    assert read_sorted_rows(store, LATEST_TABLE) == []
    write_rows(store, [(1, "a"), (2, "a")])
    first_version = store.current
    write_rows(store, [(2, "b"), (3, "b")])
    assert read_sorted_rows(store, LATEST_TABLE) == [(1, "a"), (2, "b"), (3, "b")]
    assert read_sorted_rows(store, LOG_TABLE) == [
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "b"),
    ]
    assert first_version.read(LATEST_TABLE).count() == 2


def test_interrupted_update_is_not_committed(store):
    write_rows(store, [(1, "a")])
    with pytest.raises(InterruptedError), store.update() as draft:
        draft.write(LOG_TABLE, make_df(store.spark, SCHEMA, [(2, "lost")]))
        draft.notes["half"] = True
        raise InterruptedError
    write_rows(store, [(2, "b")])
    assert read_sorted_rows(store, LOG_TABLE) == [(1, "a"), (2, "b")]
    assert store.current.notes == {}
    assert len(store.unused_folders()) == 1


def test_overwrite_does_not_delete_files(store, tmp_path):
    write_rows(store, [(1, "a")])
    files = set(tmp_path.rglob("*"))
    write_rows(store, [(2, "b")], replace=True)
    assert (
        read_sorted_rows(store, LOG_TABLE)
        == read_sorted_rows(store, LATEST_TABLE)
        == [(2, "b")]
    )
    assert files <= set(tmp_path.rglob("*"))


def test_reader_is_pinned_to_version_until_refresh(store):
    write_rows(store, [(1, "a")])
    reader = Store(store.spark, store.location)
    write_rows(store, [(1, "b")])
    write_rows(store, [(1, "c")])
    assert reader.read(LATEST_TABLE).collect() == [(1, "a")]
    assert reader.refresh().read(LATEST_TABLE).collect() == [(1, "c")]


def test_conflicting_write_is_rejected(store):
    stale_writer = Store(store.spark, store.location)
    write_rows(store, [(1, "a")])
    with pytest.raises(FileExistsError):
        write_rows(stale_writer, [(1, "b")])
    assert read_sorted_rows(store, LATEST_TABLE) == [(1, "a")]


def test_auto_and_full_compaction_preserve_data(store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDED_TOGETHER", 2)
    rows = [(0, "a"), (1, "b"), (0, "c"), (1, "d"), (2, "e")]
    for row in rows:
        write_rows(store, [row])
        assert len(store.current.folders["log"]) <= 3
    with store.update() as draft:
        draft.compact(LATEST_TABLE)
    assert len(store.current.folders["latest"]) == 1
    assert read_sorted_rows(store, LOG_TABLE) == sorted(rows)
    assert read_sorted_rows(store, LATEST_TABLE) == rows[2:]


def test_auto_compaction_skips_older_and_larger_folders(store, monkeypatch, tmp_path):
    monkeypatch.setattr(store_module, "FOLDED_TOGETHER", 3)
    for row_id in range(13):
        with store.update() as draft:
            draft.write(LOG_TABLE, make_df(store.spark, SCHEMA, [(row_id, "a")]))
    assert read_sorted_rows(store, LOG_TABLE) == [(row_id, "a") for row_id in range(13)]
    assert len(store.current.folders["log"]) == 3
    all_writes_df = store.spark.read.parquet(*map(str, tmp_path.glob("store/log/*")))
    write_counts = all_writes_df.groupBy("id").count().orderBy("id").collect()
    assert [row["count"] for row in write_counts] == [1] + [3] * 9 + [2] * 3


def test_compaction_range_partitions_by_id_and_splits_hot_key(spark, tmp_path):
    session = stress_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = Table("sorted", SCHEMA, sought_by="id")
    store = Store(session, str(tmp_path))
    skewed_df = session.range(3000).selectExpr(
        "id % 2 * (id % 100) AS id", "string(id) AS value"
    )
    with store.update() as draft:
        draft.write(table, skewed_df)
        draft.compact(table)
    assert_rows_equal(store.read(table), skewed_df)
    file_dfs = (
        session.read.parquet(path) for path in sorted(store.read(table).inputFiles())
    )
    ids_by_file = [[row["id"] for row in file_df.collect()] for file_df in file_dfs]
    assert list(chain(*ids_by_file)) == sorted(chain(*ids_by_file))
    assert sum(0 in ids for ids in ids_by_file) == 2


def test_tombstone_survives_auto_compaction_until_key_is_reinserted(store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDED_TOGETHER", 2)
    write_rows(store, [(1, "a"), (2, "a")])
    with store.update() as draft:
        draft.write(
            LATEST_TABLE,
            make_df(store.spark, f"{SCHEMA}, {RETRACTED} boolean", [(1, None, True)]),
        )
    write_rows(store, [(3, "b")])
    assert read_sorted_rows(store, LATEST_TABLE) == [(2, "a"), (3, "b")]
    write_rows(store, [(1, "c")])
    assert read_sorted_rows(store, LATEST_TABLE)[0] == (1, "c")


def test_key_lookup_scan_stays_bounded_as_store_grows(spark, tmp_path):
    session = spark.newSession()
    # Scale down the size settings so that small partitions simulate large ones.
    session.conf.set(BUCKET_BYTES_SETTING, "200000")
    session.conf.set("spark.sql.files.openCostInBytes", "100000")
    table = Table("large", SCHEMA, key=("id",), sought_by="id")
    for size in 100_000, 1_000_000:
        store = Store(session, f"{tmp_path}/{size}")
        with store.update() as draft:
            draft.size_like(session.range(size))
            draft.write(
                table,
                session.range(size).selectExpr(
                    f"id * 7919 % {size} id", "hex(id) value"
                ),
            )
        result_df = store.current.read(
            table, KeyFilter(session.range(5, size, size // 3 + 1), "id")
        )
        assert len(result_df.collect()) == 3
        assert re.search(
            r"PartitionFilters: \[bucket#\d+ IN", get_executed_plan(result_df)
        )
        assert scan_metric(result_df, "numFiles") <= 3
        assert rows_scanned(result_df) <= 9_000


def test_large_key_filter_uses_dynamic_partition_pruning(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(narrowing, "MAX_LISTED_IDS", 2)
    session = stress_session(spark)
    table = Table("large", SCHEMA, sought_by="id")
    store = Store(session, str(tmp_path))
    input_df = session.range(60_000).selectExpr("id", "hex(id) AS value")
    with store.update() as draft:
        draft.size_like(input_df)
        draft.write(table, input_df)
    assert len(list(tmp_path.glob("large/*/bucket=*"))) == 24
    session.conf.set("spark.sql.adaptive.enabled", "false")
    result_df = store.current.read(table, KeyFilter(session.range(3), "id"))
    assert sorted(row["id"] for row in result_df.collect()) == [0, 1, 2]
    assert "dynamicpruningexpression(bucket" in get_executed_plan(result_df)
    assert rows_scanned(result_df) < 9_000


def test_key_lookup_handles_empty_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_SETTING, "100")
    table = Table("sparse", SCHEMA, sought_by="id")
    store = Store(session, str(tmp_path))
    with store.update() as draft:
        draft.size_like(session.range(100))
        draft.write(table, make_df(session, SCHEMA, [(-7, "a"), (None, "b")]))
    assert store.current.read(
        table, KeyFilter(session.range(-9, 9), "id")
    ).collect() == [(-7, "a")]
    assert store.read(table).count() == 2 and store.unused_folders() == []


def test_resaving_batch_overwrites_only_that_batch(spark, tmp_path):
    schema = "id bigint, batch string"
    location = str(tmp_path)
    assert load_batches(spark, location, schema).isEmpty()
    initial_df = make_df(
        spark, schema, [(1, "0000-00"), (2, "2023-01"), (3, "2023-01")]
    )
    save_batches(initial_df, location, ["id"])
    uncommitted_df = make_df(spark, schema, [(9, "0000-00")])
    uncommitted_df.write.partitionBy("batch").parquet(f"{location}/save=000002")
    save_batches(make_df(spark, schema, [(4, "2023-01")]), location, ["id"])
    loaded_df = load_batches(spark, location, schema)
    assert sorted(map(tuple, loaded_df.collect())) == [(1, "0000-00"), (4, "2023-01")]


def test_reloading_snapshots_does_not_shuffle_history(strained, data_root, tmp_path):
    profiles_df = History(strained, f"{data_root}/sf0.001").profiles
    monthly.save_profiles(profiles_df, f"{tmp_path}/it's saved")
    loaded_df = monthly.load_profiles(strained, f"{tmp_path}/it's saved")
    match_counts_df = profiles_df.groupBy("player_id").count()
    assert_rows_equal(
        loaded_df.selectExpr("player_id", "bigint(size(match_ids)) AS count"),
        match_counts_df,
    )
    assert not re.search("Exchange|Sort .*match_ids", get_executed_plan(loaded_df))
    assert (
        "ReadSchema: struct<player_id:bigint,saved_batch:string>"
        in get_executed_plan(loaded_df)
    )
    assert strained.catalog.listTables() == []
