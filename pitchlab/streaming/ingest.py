"""Streaming ingestion of feed lines into the match, profile and chemistry tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlab import schemas
from pitchlab.functions import alias_columns
from pitchlab.jobs.league import merge_lines
from pitchlab.plans.scratch import materialize
from pitchlab.plans.skew import lookup_join, compute_skew_stats
from pitchlab.plans.timelines import apply_over_timelines
from pitchlab.rules import Rules
from pitchlab.sources.store import Draft, Store
from pitchlab.sources.streams import file_stream
from pitchlab.streaming.sink import BATCH_SECONDS, Sink

FEED_FORMATS = ("parquet", "text", "socket")

_FEED_ID_FROM_PATH = (
    "try_cast(regexp_extract(_metadata.file_path, '/feed_id=(-?[0-9]+)/') AS bigint)"
)
_FILE_METADATA_COLUMNS = {
    "file": "_metadata.file_path",
    "file_bytes": "_metadata.file_size",
    "file_modified": "_metadata.file_modification_time",
}


def read_feed(
    spark: SparkSession,
    feed: str,
    feed_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read the feed as a stream of text lines with their source ``file``, regardless of file age.

    Args:
        feed: A landing directory, scanned recursively, or ``host:port`` for a socket. Lines
            without a feed ID take it from a partition directory such as ``feed_id=7``; other raw
            lines default to feed 0. Files and subdirectories whose names start with a dot or
            ``_`` are treated as still being written.
        feed_format: ``parquet`` for lines that already have IDs, ``text`` for raw JSON lines,
            or ``socket``. A socket is not replayable, so a failure may lose lines.
        batch_bytes: See ``file_stream``.
    """
    reader = file_stream(spark, batch_bytes).option("recursiveFileLookup", True)
    if feed_format == "parquet":
        lines = reader.schema(schemas.FEED_LINES).parquet(feed)
        lines = lines.withColumn(
            "feed_id", F.expr(f"coalesce(feed_id, {_FEED_ID_FROM_PATH})")
        )
        return lines.select("*", *alias_columns(**_FILE_METADATA_COLUMNS))
    if feed_format == "text":
        lines = reader.text(feed)
        metadata_cols = _FILE_METADATA_COLUMNS
        feed_id = f"coalesce({_FEED_ID_FROM_PATH}, 0)"
        received_at = metadata_cols["file_modified"]
        origin = "struct(_metadata.file_path, _metadata.file_block_start)"
    elif feed_format == "socket":
        host, port = feed.rsplit(":", 1)
        lines = spark.readStream.load(
            format="socket", host=host, port=port, includeTimestamp=True
        )
        feed_id = "0L"
        received_at = "timestamp"
        origin = "0"
        metadata_cols = {}
    else:
        raise ValueError(
            f"the feed format must be one of {FEED_FORMATS}, not {feed_format!r}"
        )
    sent_at = f"convert_timezone('UTC', {received_at})"
    columns = alias_columns(
        feed_id=feed_id, sent_at=sent_at, origin=origin, line="value", **metadata_cols
    )
    return lines.select(*columns)


def _with_line_ids(lines: DataFrame, last_id: int) -> DataFrame:
    """Assign sequential IDs after ``last_id`` to raw lines, ordered by feed and then by arrival."""
    output_cols = lines.drop("origin").columns
    lines = materialize(lines.withColumn("row", F.monotonically_increasing_id()))
    skew_stats = compute_skew_stats(lines, ["feed_id"])
    numbered = apply_over_timelines(
        lines,
        skew_stats,
        lambda df, timeline: timeline.numbered(df, ["sent_at", "origin", "row"]),
    )
    feed_counts = lines.groupBy("feed_id").count()
    offset = F.sum("count").over(Window.orderBy("feed_id")) - F.col("count")
    with_offsets = lookup_join(
        numbered,
        feed_counts.withColumn("start", offset),
        ["feed_id"],
        count_on=skew_stats,
    )
    line_id = f"{last_id} + start + seq AS line_id"
    return materialize(with_offsets.selectExpr(line_id, *output_cols))


def ingest(
    lines: DataFrame,
    sink: Sink,
    rules: Rules | None = None,
    chemistry_apart: bool = False,
) -> StreamingQuery:
    """Merge a stream of ``read_feed`` lines into the league store.

    The feed has no end-of-match marker, so ratings are provisional: a late line
    updates the ratings and chemistry from its match onwards.

    Args:
        chemistry_apart: If true, a new store publishes signed deltas per player pair for
            ``stream_chemistry`` to aggregate, instead of storing chemistry itself.
    """

    def merge_batch(txn: Draft, batch: DataFrame) -> None:
        if "line_id" not in batch.columns:
            batch = _with_line_ids(batch, txn.notes.get("last_line_id", 0))
        merge_lines(txn, batch, rules, chemistry_apart)

    return sink.start(lines, merge_batch)


def ingest_feed(
    spark: SparkSession,
    feed: str,
    location: str,
    checkpoint: str,
    feed_format: str = "parquet",
    batch_seconds: float | None = BATCH_SECONDS,
    rules: Rules | None = None,
    batch_bytes: int | None = None,
    chemistry_apart: bool = False,
) -> StreamingQuery:
    """Start or resume ``ingest`` for the given feed, store and checkpoint locations."""
    sink = Sink(Store(spark, location), checkpoint, batch_seconds)
    return ingest(
        read_feed(spark, feed, feed_format, batch_bytes), sink, rules, chemistry_apart
    )
