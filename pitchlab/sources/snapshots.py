"""Snapshot storage partitioned by batch, with one folder per batch.

All batches use the same bucketing on the row key, so all versions of a key are
co-located on load without a shuffle.
"""

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchlab.plans.scratch import passing_table
from pitchlab.plans.sizes import get_bucket_count, input_bytes
from pitchlab.sources.folders import Folder

_COMPLETE_MARKER = "_complete"


def _list_complete_snapshots(spark: SparkSession, location: str) -> list[Folder]:
    markers = Folder(spark, location).find(f"save=*/{_COMPLETE_MARKER}")
    return [Folder(spark, marker.removesuffix(_COMPLETE_MARKER)) for marker in markers]


def save_batches(
    df: DataFrame,
    location: str,
    key: Sequence[str],
    per_key_transform: Callable[[DataFrame], DataFrame] | None = None,
    expansion_factor: int = 1,
) -> None:
    """Write a snapshot partitioned by ``batch``, superseding only the batches it contains.

    The first snapshot fixes the bucket count, based on the size of its input data.

    Args:
        per_key_transform: A final transformation that groups or sorts each key's rows. It runs
            within the buckets, so it needs no additional shuffle.
        expansion_factor: The ratio of output size to input size.
    """
    spark = df.sparkSession
    if snapshots := _list_complete_snapshots(spark, location):
        num_buckets = json.loads(snapshots[0].read_text(_COMPLETE_MARKER))["buckets"]
    else:
        min_buckets = get_bucket_count(spark, input_bytes(df) * expansion_factor)
        num_buckets = max(min_buckets, spark.sparkContext.defaultParallelism)
    latest = Folder(spark, location).find_last("save=*")
    path = (
        f"{location}/save={int(latest.removeprefix('save=')) + 1 if latest else 1:06d}"
    )
    if per_key_transform:
        repartitioned = per_key_transform(df.repartition(num_buckets, *key))
    else:
        repartitioned = df.repartition("batch", F.pmod(F.hash(*key), num_buckets))
    output_df = repartitioned.withColumn("saved_batch", F.col("batch"))
    with passing_table(spark) as table_name:
        writer = output_df.write.partitionBy("batch").bucketBy(num_buckets, *key)
        writer.saveAsTable(table_name, "parquet", path=Folder(spark, path).full_path)
    Folder(spark, path).publish_text(
        _COMPLETE_MARKER, json.dumps({"key": list(key), "buckets": num_buckets})
    )


def load_batches(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read each batch from the latest complete snapshot that contains it."""
    snapshots = _list_complete_snapshots(spark, location)
    root = Folder(spark, location).full_path
    partitions = (
        path.rsplit("/", 2)[1:]
        for snapshot in snapshots
        for path in snapshot.find("batch=*")
    )
    latest_paths = {batch: f"{snapshot}/{batch}" for snapshot, batch in partitions}
    if not latest_paths:
        return spark.createDataFrame([], schema).limit(0)
    bucket_spec = json.loads(snapshots[0].read_text(_COMPLETE_MARKER))
    data_schema = StructType(
        [field for field in StructType.fromDDL(schema) if field.name != "batch"]
    )
    escaped_glob = re.sub(
        r"['\\]", r"\\\g<0>", f"{root}/{{{','.join(latest_paths.values())}}}"
    )
    with passing_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({data_schema.toDDL()}, saved_batch string) USING parquet
            CLUSTERED BY ({", ".join(bucket_spec["key"])}) INTO {bucket_spec["buckets"]} BUCKETS
            LOCATION '{escaped_glob}'"""
        )
        return spark.table(table_name).withColumnRenamed("saved_batch", "batch")
