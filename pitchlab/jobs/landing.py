"""Reconcile the feed's landing directory with the league store.

A file stream reads each path once, and silently skips later writes and hidden files. The store
records each file's size and modification time at ingestion, so comparing it with the directory
shows which files are safe to remove and which contain lines that have not been ingested.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.sources.folders import Folder
from pitchlab.sources.league import LINES
from pitchlab.sources.manifest import walk_files
from pitchlab.sources.store import Store

# Relative paths that Spark's readers skip, and the subset of those that hold only metadata.
HIDDEN_FILE_PATTERN = r"/\.|/_[^/=]*(/|$)|\._COPYING_$"
METADATA_FILE_PATTERN = r"/(_SUCCESS|\.[^/]*\.crc)$|/_spark_metadata/"


def get_merged_files(store: Store) -> DataFrame:
    """Return the merged feed files, each with its size and modification time at ingestion."""
    aggregations = alias_columns(
        lines="count(*)",
        first_line_id="min(line_id)",
        last_line_id="max(line_id)",
        file_bytes="max_by(file_bytes, file_modified)",
        file_modified="max(file_modified)",
    )
    return (
        store.read(LINES).filter("file IS NOT NULL").groupBy("file").agg(*aggregations)
    )


def _normalize_uri(uri: Column) -> Column:
    """Normalize a file URI to the manifest format: percent-decoded and without an empty host."""
    stripped_uri = F.regexp_replace(uri, "^([^/]*:)///", "$1/")
    return F.url_decode(F.replace(stripped_uri, F.lit("+"), F.lit("%2B"))).cast(
        "binary"
    )


def audit_landing(store: Store, landing_dir: str) -> DataFrame:
    """Return one row per ``file`` that is in the landing directory or was merged from it.

    No feed file is opened, and neither listing is collected to the driver. ``status`` is one of:

    - ``merged``: unchanged since ingestion. Only these files are safe to remove.
    - ``changed``: modified since ingestion. Redeliver its new lines under another file name.
    - ``retired``: merged and since removed.
    - ``hidden``: will not be ingested until it is renamed.
    - ``empty``: zero bytes. Content added after the stream discovers it is not ingested.
    - ``unmerged``: no lines merged. It is new, was empty when discovered, or holds only duplicates.
    """
    root = Folder(store.spark, landing_dir).full_path.rstrip("/").encode()
    merged_files = (
        get_merged_files(store)
        .withColumn("path", _normalize_uri(F.col("file")))
        .drop("file")
    )
    relative_path = F.make_valid_utf8(
        F.substr("path", F.lit(len(root) + 1)).cast("string")
    )
    status = (
        F.when(F.isnull("present"), "retired")
        .when(F.expr("bytes = file_bytes AND modified = file_modified"), "merged")
        .when(F.isnotnull("lines"), "changed")
        .when(relative_path.rlike(HIDDEN_FILE_PATTERN), "hidden")
        .when(F.col("bytes") == 0, "empty")
        .otherwise("unmerged")
    )
    return (
        walk_files(store.spark, landing_dir)
        .filter(~relative_path.rlike(METADATA_FILE_PATTERN))
        .withColumn("present", F.lit(True))
        .join(
            merged_files.filter(F.startswith("path", F.lit(root + b"/"))),
            "path",
            "full",
        )
        .select(
            *alias_columns(file="make_valid_utf8(string(path))", status=status),
            "bytes",
            "modified",
            *alias_columns(
                merged_bytes="file_bytes", merged_lines="coalesce(lines, 0)"
            ),
        )
    )
