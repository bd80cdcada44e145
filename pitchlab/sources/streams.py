"""Shared reader configuration for all of the library's file streams."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default Spark skips files over a week older than the latest, such as moved or restored files.
UNLIMITED_FILE_AGE = "365000d"


def file_stream(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes every file exactly once, regardless of its age.

    The checkpoint tracks processed paths indefinitely, so each delivery needs a new file name.

    Args:
        batch_bytes: The input size limit per micro-batch, so that a backlog is processed
            incrementally, oldest first. By default a batch includes all available files.
    """
    reader = spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
