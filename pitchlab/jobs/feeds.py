"""Split an incoming feed by line kind, or export recorded history in feed format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.functions import alias_columns
from pitchlab.operators.feed import ARRIVAL_COLUMNS, route_feed, sequence_feed

# Each exported line starts with a lineage key that feed readers ignore.
# It holds the line's position, kind, match ID and record or event number.
_ORIGIN_START, _ORIGIN_END = '{"origin":[', "],"
# Uncompressed, a feed would be thirty times the size of its Parquet tables.
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def split_feed(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the lines partitioned by kind (match, event or reject) and read them back."""
    routed = route_feed(lines).select(*ARRIVAL_COLUMNS, "line", "reason", "kind")
    routed.write.partitionBy("kind").parquet(output_dir)
    return lines.sparkSession.read.schema(routed.schema).parquet(output_dir)


def export_feeds(
    recorded_events: DataFrame, matches: DataFrame, output_dir: str
) -> None:
    """Write ingest-ready gzipped JSON Lines, partitioned by ``feed_id``."""
    origin = F.expr(
        """concat(position, ',"', kind, '",', nvl(string(match_id), 'null'), ',', source_no)"""
    )
    line = F.concat(
        F.lit(_ORIGIN_START), origin, F.lit(_ORIGIN_END), F.expr("substr(line, 2)")
    )
    lines = sequence_feed(recorded_events, matches).select(
        "feed_id", *alias_columns(line=line)
    )
    lines.write.partitionBy("feed_id").options(**_FAST_GZIP_OPTIONS).text(output_dir)


def read_exported_feeds(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read an export back as ``sequence_feed`` rows, parsing only each line's origin prefix."""
    lines = spark.read.text(output_dir)
    # An export with no events has no partition directory to infer this column from.
    feed_id = F.col("feed_id") if "feed_id" in lines.columns else F.lit(None)
    prefix = F.substring_index("value", _ORIGIN_END, 1)
    return lines.withColumn(
        "origin", F.split(F.substring_index(prefix, "[", -1), ",")
    ).select(
        *alias_columns(
            feed_id=feed_id.cast("bigint"),
            position="bigint(origin[0])",
            kind="""btrim(origin[1], '"')""",
            match_id="bigint(nullif(origin[2], 'null'))",
            source_no="bigint(origin[3])",
            line=F.overlay("value", F.lit("{"), 1, F.length(prefix) + len(_ORIGIN_END)),
        )
    )
