"""Size estimates from query plan statistics, available without running a job."""

from pyspark.sql import Column, DataFrame, SparkSession

# Parsing this much stored text takes longer than launching a task.
PARSED_BYTES_PER_TASK = 256 * 1024
UNKNOWN_BYTES = 1 << 56
BUCKET_BYTES_SETTING = "spark.pitchlab.bucketBytes"
DEFAULT_BUCKET_BYTES = 128 << 20
# Spark lists every bucket of a table, so cap the count and let the buckets grow instead.
MAX_BUCKETS = 1 << 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_hash(
    rows: DataFrame, num_partitions: int | None, key: str
) -> DataFrame:
    """Hash-partition by ``key``, or return the input unchanged if no partition count is given."""
    return rows.repartition(num_partitions, key) if num_partitions else rows


def get_bucket_count(spark: SparkSession, size: int) -> int:
    """Return the bucket count for a table of ``size`` bytes, or 1 if the size is unknown."""
    bucket_size = int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))
    return (
        min(size // bucket_size, MAX_BUCKETS)
        if bucket_size <= size < UNKNOWN_BYTES
        else 1
    )


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def _estimate_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    size = _estimate_size_bytes(df._jdf.queryExecution().optimizedPlan())
    return size <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of all source tables; at least ``UNKNOWN_BYTES`` if unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the total input size is within Spark's minimum scan split size."""
    return input_bytes(rows) <= _get_sql_conf(rows).filesOpenCostInBytes()


def repartition_for_parsing(rows: DataFrame, key: Column) -> DataFrame:
    """Repartition text input too small for its scan to use every core, such as a micro-batch.

    Larger tables and streaming DataFrames are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    size = input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    parse_tasks = min(cores, size // PARSED_BYTES_PER_TASK)
    scan_tasks = size // max(_get_sql_conf(rows).filesOpenCostInBytes(), 1) + 1
    return rows.repartition(parse_tasks, key) if parse_tasks >= 2 * scan_tasks else rows
