"""Helpers for streaming from a landing directory. Files must arrive atomically, e.g. by rename."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Cap the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
BATCH_BYTES = 256 * 2**30

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def get_small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that pack many small files into each streaming task.

    By default, Spark assumes a 4 MB open cost per file and lists each new file in its own task.
    """
    listing_parallelism = 4 * spark.sparkContext.defaultParallelism
    return {
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
    }


def build_stream_reader(
    spark: SparkSession, schema: StructType | str, batch_bytes: int
) -> DataStreamReader:
    """Build a stream reader that processes each new file once, however late it arrives."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
