"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from pitchlab.session import settings_for_now
from pitchlab.sources.folders import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
BULK_COMPRESSION = "zstd"

_run_folders: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_table_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if context.master.partition("[")[0] == "local":
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def _get_run_folder(spark: SparkSession) -> str:
    shared_path = get_shared_folder(spark)
    run_folders = _run_folders.setdefault(spark.sparkContext, {})
    if shared_path not in run_folders:
        folder = OwnedFolder(spark, shared_path, "pitchlab")
        folder.keep_until_exit()
        run_folders[shared_path] = folder.full_path
    return run_folders[shared_path]


def _new_scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    return OwnedFolder(spark, _scope_folder.get() or _get_run_folder(spark), purpose)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    return _new_scratch_folder(spark, purpose).location


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block when it exits, rather than at application exit."""
    folder = _new_scratch_folder(spark, "scope")
    token = _scope_folder.set(folder.location)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating the lineage.

    Unlike a cache, the table survives executor loss, uses no memory, supports column
    pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = _new_scratch_folder(spark, "table")
    rows.write.parquet(folder.location, compression=compression)
    table = spark.read.schema(rows.schema).parquet(folder.location)
    _table_folders[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files of ``materialize`` results, which must not be read again.

    Other DataFrames are ignored.
    """
    for table in tables:
        if folder := _table_folders.pop(table, None):
            folder.remove()


def materialize_bulk(rows: DataFrame) -> DataFrame:
    """Materialize a disk-heavy step with stronger compression and shuffle file cleanup."""
    with settings_for_now(rows.sparkSession, {SHUFFLE_CLEANUP_SETTING: "true"}):
        return materialize(rows, BULK_COMPRESSION)


@contextmanager
def passing_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, and drop the table on exit.

    Bucketing requires a catalog table. A DataFrame read from it keeps the bucket spec, and
    dropping an external table leaves its files in place.
    """
    table_name = f"scratch_{uuid.uuid4().hex}"
    try:
        with settings_for_now(spark, {MAX_BUCKETS_SETTING: str(2**31 - 1)}):
            yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize_bucketed(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Like ``materialize_bulk``, but bucketed so a join on ``key`` shuffles only the other side."""
    spark = rows.sparkSession
    with passing_table(spark) as table_name, settings_for_now(
        spark, {SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        rows.write.bucketBy(buckets, key).saveAsTable(
            table_name,
            "parquet",
            path=new_scratch_path(spark, "table"),
            compression=BULK_COMPRESSION,
        )
        return spark.table(table_name)
