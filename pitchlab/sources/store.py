"""A versioned store with atomic multi-table updates for batch and streaming jobs.

Every write goes to a new folder, and a version is committed by publishing a small JSON manifest
of its folders. Readers never see a partial update, an interrupted update is safe to retry,
and committed data is never overwritten or deleted. The store assumes a single writer.

Rows are sorted by their lookup key (``sought_by``), and large folders are partitioned by its
hash. Looking up a few keys therefore opens only a few partitions and decodes a few pages of each.

Rows already hash-partitioned by the lookup key are written without a shuffle, as the shards of a
Spark bucketed table. Large updates and reads can then avoid shuffling the stored rows.
"""

import json
import logging
import re
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchlab.functions.text import KEEP_NULLS_OPTIONS
from pitchlab.plans.groups import first_per_key
from pitchlab.plans.narrowing import KeyFilter, bucket_sql
from pitchlab.plans.scratch import BULK_COMPRESSION, passing_table
from pitchlab.plans.sizes import get_bucket_count, input_bytes
from pitchlab.session import COPARTITIONED_JOIN_SETTINGS, settings_for_now
from pitchlab.sources.folders import Folder, OwnedFolder

# Tiered compaction: this many delta folders of one level are merged into one of the next level.
# Folder count and write amplification therefore grow logarithmically with the number of updates.
FOLDED_TOGETHER = 8
# Tasks per bucket, since a bucket's output is many times larger than its input.
SHARDS_PER_BUCKET = 8
# A table larger than this multiple of its base (first) folder has outgrown its shard count.
MAX_GROWTH = 4
VERSIONS_FOLDER = "_versions"
# Keep pages small, since a single-key lookup decodes at least one full page.
_WRITE_OPTIONS = {"parquet.page.row.count.limit": "1000", **KEEP_NULLS_OPTIONS}
# Tombstone column: in writes to a keyed table, it marks rows that delete their key.
RETRACTED = "retracted"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        key: The columns to upsert on. A table without a key is append-only.
        sought_by: The lookup key, i.e. the id column that updates use to find rows.
        bucketed: Whether to partition by a hash of the lookup key. Unsuitable for range scans.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    sought_by: str | None = None
    bucketed: bool = True
    format: str = "parquet"

    @property
    def write_options(self) -> dict[str, str]:
        """The writer options. Parquet is heavily compressed because folders are never deleted."""
        compression = (
            {"compression": BULK_COMPRESSION} if self.format == "parquet" else {}
        )
        return _WRITE_OPTIONS | compression

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition rows for evenly sized files and Parquet data skipping on the lookup key."""
        if not self.sought_by:
            return rows.hint("rebalance")
        # Adding the table key or a row hash lets a hot lookup key span several files.
        return rows.repartitionByRange(
            self.sought_by, *(self.key or [F.xxhash64(*rows.columns)])
        )


@dataclass
class Version:
    """A point-in-time view of a store, with job metadata in ``notes``."""

    spark: SparkSession
    location: str
    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def read(self, table: Table, only: KeyFilter | None = None) -> DataFrame:
        """Read a table as of this version, excluding superseded and retracted rows.

        Args:
            only: A filter on ``sought_by``, applied before deduplication.
        """
        folders = self.folders.get(table.name, [])
        num_shards = self.shares_of(table, only)
        if not num_shards and (only or not table.key or len(folders) < 2):
            rows = self._read(table, folders, only)
        else:
            rows = base = self._read(table, folders[:1], only, num_shards)
            if len(folders) > 1:
                # The base folder is by far the largest, so anti-join it instead of ranking it.
                deltas = self._read(table, folders[1:], only)
                conditions = {
                    name: base[name].eqNullSafe(deltas[name]) for name in table.key
                }
                if num_shards:
                    # A bucketed join requires plain equality rather than null-safe equality.
                    conditions[table.sought_by] = (
                        base[table.sought_by] == deltas[table.sought_by]
                    )
                rows = deltas.unionByName(
                    base.join(deltas, list(conditions.values()), "left_anti")
                )
        return rows.filter(f"{RETRACTED} IS NOT TRUE").drop(RETRACTED)

    def shares_of(self, table: Table, only: KeyFilter | None = None) -> int | None:
        """Return the base folder's shard count if ``read`` scans it by shard, else ``None``."""
        folders = self.folders.get(table.name, [])
        match = (
            folders
            and table.sought_by in table.key
            and re.search(r"-(\d+)shares-", folders[0])
        )
        num_shards = int(match[1]) if match else None
        if (
            not num_shards
            or only
            and not only.are_many(num_shards // SHARDS_PER_BUCKET)
        ):
            return None
        paths = (f"{self.location}/{table.name}/{folder}" for folder in folders)
        sizes = [input_bytes(_scan(self.spark, table, path)) for path in paths]
        return num_shards if sum(sizes) <= MAX_GROWTH * sizes[0] else None

    def changes_since(self, older: "Version", table: Table) -> DataFrame | None:
        """Return a superset of the rows written or retracted since ``older``.

        Returns ``None`` if the entire table was written after that version.
        """
        previous, current = (
            version.folders.get(table.name, []) for version in (older, self)
        )
        if not previous or previous[:1] != current[:1]:
            return None
        return self._read(
            table, [folder for folder in current if folder not in previous]
        )

    def _read(
        self,
        table: Table,
        folders: list[str],
        only: KeyFilter | None = None,
        shares: int | None = None,
    ) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame(
                [], f"{table.schema}, {RETRACTED} boolean"
            ).limit(0)
        dfs = []
        unbucketed_paths = []
        root = f"{self.location}/{table.name}"
        for folder in folders:
            if shares:
                dfs.append(_scan_shards(self.spark, table, f"{root}/{folder}", shares))
            elif bucket_match := re.search(r"-(\d+)buckets-", folder):
                df = _scan(self.spark, table, f"{root}/{folder}")
                dfs.append(only.in_buckets(df, int(bucket_match[1])) if only else df)
            else:
                unbucketed_paths.append(f"{root}/{folder}")
        if unbucketed_paths:
            dfs.append(_scan(self.spark, table, *unbucketed_paths))
        rows = reduce(DataFrame.unionByName, (df.drop("bucket") for df in dfs))
        if only:
            rows = only(rows, table.sought_by)
        if table.key and len(folders) > 1:
            rows = first_per_key(rows, table.key, [F.desc("_version")], ties=True)
        return rows.drop("_version")


@lru_cache(maxsize=256)
def _scan(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read immutable folders, caching the file listing so streams do not repeat it every batch."""
    schema = f"{table.schema}, {RETRACTED} boolean, _version bigint, bucket int"
    return spark.read.load(list(paths), table.format, schema)


@lru_cache(maxsize=256)
def _scan_shards(
    spark: SparkSession, table: Table, path: str, shares: int
) -> DataFrame:
    """Read a sharded folder as a bucketed table, with one task per shard."""
    escaped_path = re.sub(r"['\\]", r"\\\g<0>", Folder(spark, path).full_path)
    with passing_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({table.schema}, {RETRACTED} boolean, _version bigint)
            USING {table.format} OPTIONS (recursiveFileLookup 'true')
            CLUSTERED BY ({table.sought_by}) INTO {shares} BUCKETS LOCATION '{escaped_path}'"""
        )
        return spark.table(table_name)


def _write_shards(table: Table, rows: DataFrame, folder: Folder, shares: int) -> None:
    spark = rows.sparkSession
    lookup_key = table.sought_by
    bucketed = rows.withColumn(
        "bucket", F.expr(bucket_sql(lookup_key, shares // SHARDS_PER_BUCKET))
    )
    writer = bucketed.write.bucketBy(shares, lookup_key).sortBy(
        *dict.fromkeys([lookup_key, *table.key])
    )
    with passing_table(spark) as table_name, settings_for_now(
        spark, COPARTITIONED_JOIN_SETTINGS
    ):
        writer.saveAsTable(
            table_name,
            table.format,
            partitionBy="bucket",
            path=folder.full_path,
            **table.write_options,
        )


class Draft(Version):
    """The next, uncommitted version of a store. Reads include the transaction's own writes."""

    _expected_bytes = 0

    def size_like(self, *inputs: DataFrame) -> None:
        """Use the total size of ``inputs`` to choose the partitioning of subsequent writes."""
        self._expected_bytes = sum(map(input_bytes, inputs))

    @property
    def shares(self) -> int | None:
        """The shard count for subsequent writes, or ``None`` if they are too small to bucket."""
        num_buckets = get_bucket_count(self.spark, self._expected_bytes)
        return num_buckets * SHARDS_PER_BUCKET if num_buckets > 1 else None

    def write(
        self, table: Table, rows: DataFrame, shares: int | None = None
    ) -> DataFrame:
        """Upsert or append rows and return them as written. Call once per table and version.

        Args:
            shares: The shard count from ``shares`` or ``shares_of``, to avoid another shuffle.
                The rows must derive from that many partitions on a non-null ``sought_by``.
        """
        new_folder = self._save(table, rows, shares=shares)
        base, *deltas = [*self.folders.get(table.name, []), new_folder]
        for level in count():
            candidates = [folder for folder in deltas if folder.endswith(f"-{level}")]
            if len(candidates) < FOLDED_TOGETHER:
                break
            deltas[-len(candidates) :] = [
                self._save(table, self._read(table, candidates), True, level + 1)
            ]
        self.folders[table.name] = [base, *deltas]
        written_rows = self._read(table, [new_folder])
        return (
            written_rows if RETRACTED in rows.columns else written_rows.drop(RETRACTED)
        )

    def so_far(self) -> Version:
        """Return a snapshot of the transaction that is unaffected by later writes."""
        return Version(
            self.spark, self.location, self.number, dict(self.folders), dict(self.notes)
        )

    def compact(self, table: Table) -> None:
        """Rewrite a table as a single sorted folder, dropping superseded rows."""
        if table.name in self.folders:
            self.folders[table.name] = [
                self._save(table, self.read(table), stored=True)
            ]

    def _save(
        self,
        table: Table,
        rows: DataFrame,
        stored: bool = False,
        level: int = 0,
        shares: int | None = None,
    ) -> str:
        """Write rows to a new folder and return its name. Set ``stored`` when compacting."""
        size_bytes = input_bytes(rows) if stored else self._expected_bytes
        num_buckets = (
            get_bucket_count(self.spark, size_bytes)
            if table.sought_by and table.bucketed
            else 1
        )
        suffix = f"-{num_buckets}buckets-{level}" if num_buckets > 1 else f"-{level}"
        if shares:
            suffix = f"-{shares}shares-{shares // SHARDS_PER_BUCKET}buckets-{level}"
        folder = OwnedFolder(
            self.spark, f"{self.location}/{table.name}", f"{self.number:010d}", suffix
        )
        columns = StructType.fromDDL(table.schema).names + [RETRACTED] * (
            RETRACTED in rows.columns
        )
        rows = rows.selectExpr(*columns, f"{self.number}L AS _version")
        partition_cols = []
        if shares:
            _write_shards(table, rows, folder, shares)
            return folder.name
        if num_buckets > 1:
            # Rebalancing splits a skewed bucket across several tasks.
            rows = rows.withColumn(
                "bucket", F.expr(bucket_sql(table.sought_by, num_buckets))
            )
            rows = rows.hint("rebalance", "bucket")
            partition_cols = ["bucket"]
        elif stored:
            rows = table.arranged(rows)
        if table.sought_by:
            rows = rows.sortWithinPartitions(
                *partition_cols, table.sought_by, *table.key
            )
        writer = rows.write.options(**table.write_options)
        writer.save(folder.location, table.format, partitionBy=partition_cols)
        return folder.name


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


class Store:
    """A versioned store whose location need not exist yet. ``current`` is its latest version."""

    draft_type = Draft

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._versions = Folder(spark, f"{location}/{VERSIONS_FOLDER}")
        latest_file = self._versions.find_last("*.json")
        self.current = (
            self.version(int(latest_file[:10]))
            if latest_file
            else Version(spark, location)
        )

    def version(self, number: int) -> Version:
        """Load a committed version by number."""
        manifest = json.loads(self._versions.read_text(_version_file_name(number)))
        return Version(self.spark, self.location, **manifest)

    def refresh(self) -> Version:
        """Advance to the latest version from another writer without listing older versions."""
        while self._versions.is_file(_version_file_name(self.current.number + 1)):
            self.current = self.version(self.current.number + 1)
        return self.current

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the current version."""
        return self.current.read(table)

    @contextmanager
    def update(self, replace: bool = False) -> Iterator[Draft]:
        """Open a transaction and commit it as the next version if the block exits without error.

        Args:
            replace: Start from an empty store instead of the current version.
        """
        start = time.monotonic()
        txn = self.draft_type(self.spark, self.location, self.current.number + 1)
        if not replace:
            txn.folders.update(self.current.folders)
            txn.notes.update(self.current.notes)
        yield txn
        manifest = {"number": txn.number, "folders": txn.folders, "notes": txn.notes}
        self._versions.publish_text(
            _version_file_name(txn.number), json.dumps(manifest)
        )
        self.current = Version(self.spark, self.location, **manifest)
        elapsed = time.monotonic() - start
        log.info(
            "published version %d of %s in %.1f s", txn.number, self.location, elapsed
        )

    def unused_folders(self) -> list[str]:
        """List folders left by older versions or interrupted updates that are no longer in use."""
        referenced = {
            (name, folder)
            for name, folders in self.current.folders.items()
            for folder in folders
        }
        paths = Folder(self.spark, self.location).find("[^_]*/[0-9]*-*")
        return [path for path in paths if tuple(path.split("/")[-2:]) not in referenced]
