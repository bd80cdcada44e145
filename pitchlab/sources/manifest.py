"""Distributed listing and reading of many small files, regardless of name or content.

Spark's built-in readers skip empty files and names that start with a dot or ``_``, and keep
the entire listing on the driver. This module builds a manifest and reads its files on executors.
Local files are accessed through the operating system, which supports names in any encoding;
all other files are accessed through PyArrow.
"""

import os
import re
import stat
import sys
import zlib
from collections.abc import Iterator
from fnmatch import translate

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from pitchlab.plans.scratch import materialize
from pitchlab.plans.sizes import get_shuffle_partitions
from pitchlab.sources.folders import Folder

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Listing tasks per folder. Each task scans all names but only inspects those in its own shard.
LISTING_SHARDS = 8
BATCH_ROWS = 10_000
BATCH_BYTES = 8 << 20
LOCAL_SCHEME = b"file:"

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.binary(),
        "is_folder": pa.bool_(),
        "bytes": pa.int64(),
        "modified_ns": pa.int64(),
    }
)
_CONTENT_SCHEMA = pa.schema(
    {"path": pa.binary(), "file": pa.string(), "content": pa.string()}
)
_WILDCARD = re.compile(r"[*?\[{]")


def _stat_local_path(path: bytes) -> tuple[bool, int | None, int | None]:
    try:
        status = os.stat(path)
    except OSError:
        return False, None, None
    return stat.S_ISDIR(status.st_mode), status.st_size, status.st_mtime_ns


class _FileSystemClient:
    """Executor-side client for listing and reading fully qualified paths."""

    def __init__(self):
        self._systems: dict[str, tuple[FileSystem, str]] = {}

    def _remote(self, path: bytes) -> tuple[FileSystem, str]:
        base_uri, subpath = re.fullmatch(
            r"(?s)([^/]*(?://[^/]*)?)(.*)", path.decode()
        ).groups()
        if base_uri not in self._systems:
            self._systems[base_uri] = FileSystem.from_uri(
                f"{base_uri.replace('s3a:', 's3:')}/"
            )
        fs, root = self._systems[base_uri]
        return fs, root.rstrip("/") + subpath

    def entries(self, folder: bytes, shard: int) -> Iterator[tuple]:
        """Yield ``(name, is_folder, size, mtime_ns)`` for each entry in one shard of a folder."""
        if folder.startswith(LOCAL_SCHEME):
            with os.scandir(folder.removeprefix(LOCAL_SCHEME) + b"/") as dir_entries:
                for entry in dir_entries:
                    if zlib.crc32(entry.name) % LISTING_SHARDS == shard:
                        yield entry.name, *_stat_local_path(entry.path)
            return
        fs, path = self._remote(folder)
        for entry in fs.get_file_info(FileSelector(path)):
            if zlib.crc32(name := entry.base_name.encode()) % LISTING_SHARDS == shard:
                yield name, not entry.is_file, entry.size, entry.mtime_ns

    def text(self, path: bytes) -> str | None:
        """Return a file's text, or ``None`` if it is missing, inaccessible or not a regular file."""
        try:
            if not path.startswith(LOCAL_SCHEME):
                fs, remote_path = self._remote(path)
                stream = fs.open_input_stream(remote_path, compression=None)
            elif os.path.isfile(local_path := path.removeprefix(LOCAL_SCHEME)):
                stream = open(local_path, "rb")
            else:
                return None
        except (FileNotFoundError, PermissionError):
            return None
        with stream:
            return stream.read().decode(errors="replace")


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(buffer) == BATCH_ROWS or size >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def _expand_braces(pattern: str) -> list[str]:
    """Expand ``{a,b}`` alternatives into a list of glob patterns."""
    match = re.search(r"\{([^{}]*)\}", pattern)
    if not match:
        return [pattern]
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    return [
        glob
        for part in match[1].split(",")
        for glob in _expand_braces(prefix + part + suffix)
    ]


def _list_matching_children(entries: DataFrame, pattern: str) -> DataFrame:
    """List the folders in ``entries`` and materialize the children whose names match a glob."""
    name_regex = re.compile(
        "|".join([re.escape(pattern), *map(translate, _expand_braces(pattern))])
    )

    def list_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = _FileSystemClient()
        children = (
            (task["path"] + b"/" + name, *metadata)
            for batch in batches
            for task in batch.to_pylist()
            for name, *metadata in client.entries(task["path"], task["share"])
            if name_regex.fullmatch(name.decode(errors="surrogateescape"))
        )
        return _to_record_batches(children, _ENTRY_SCHEMA)

    spark = entries.sparkSession
    return materialize(
        entries.where("is_folder")
        .selectExpr("path", f"explode(sequence(0, {LISTING_SHARDS - 1})) AS share")
        .repartition(max(LISTING_SHARDS, spark.sparkContext.defaultParallelism))
        .mapInArrow(list_shards, from_arrow_schema(_ENTRY_SCHEMA))
    )


def _folder_entry(spark: SparkSession, full_path: str) -> DataFrame:
    entry = {"path": full_path.encode(), "is_folder": True}
    return spark.createDataFrame(pa.Table.from_pylist([entry], _ENTRY_SCHEMA))


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return a manifest with the fully qualified ``path``, as bytes, of each file at a location.

    Args:
        location: A file, a folder, or a glob for either using ``*``, ``?``, ``[a-z]`` or
            ``{a,b}``. Folders are listed non-recursively.
    """
    root = Folder(spark, location).full_path
    segments = []
    while not Folder(spark, f"{root}/").exists():
        root, segment = root.rsplit("/", 1)
        segments.insert(0, segment)
    if segments and not (
        _WILDCARD.search(segments[0]) or Folder(spark, root).is_file(segments[0])
    ):
        raise FileNotFoundError(f"there is nothing at {location}")
    entries = _folder_entry(spark, root)
    for segment in segments:
        entries = _list_matching_children(entries, segment)
    return (
        entries.union(_list_matching_children(entries, "*"))
        .where("NOT is_folder")
        .select("path")
    )


def walk_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list a folder's files as a manifest of ``path``, ``bytes`` and ``modified``.

    Runs one listing job per level. Timestamps are truncated to milliseconds to match Spark's.
    """
    folder = Folder(spark, location)
    if not folder.exists():
        raise FileNotFoundError(f"there is no folder at {location}")
    entries = level = _list_matching_children(
        _folder_entry(spark, folder.full_path.rstrip("/")), "*"
    )
    while not level.where("is_folder").isEmpty():
        level = _list_matching_children(level, "*")
        entries = entries.union(level)
    modified_sql = "timestamp_millis(modified_ns div 1000000) AS modified"
    return entries.where("NOT is_folder").selectExpr("path", "bytes", modified_sql)


def read_files(manifest: DataFrame) -> DataFrame:
    """Read each file in a manifest into ``path``, ``file`` (the decoded path) and ``content``.

    Invalid UTF-8 bytes are escaped in file names (e.g. ``\\xe9``) and replaced in the content.
    The content is null if the file no longer exists or permission is denied.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = _FileSystemClient()
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        rows = (
            (path, path.decode(errors="backslashreplace"), client.text(path))
            for path in paths
        )
        return _to_record_batches(rows, _CONTENT_SCHEMA)

    repartitioned = manifest.select("path").repartition(
        get_shuffle_partitions(manifest.sparkSession), "path"
    )
    return repartitioned.mapInArrow(read_partition, from_arrow_schema(_CONTENT_SCHEMA))
