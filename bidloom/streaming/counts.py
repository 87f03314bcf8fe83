"""Streaming jobs over a folder of incoming CSV bid files.

Each line is one record, unless ``multi_line`` allows line breaks in quoted fields.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bidloom.operators.relational import null_safe_join
from bidloom.sources.csv_files import stream_csv
from bidloom.streaming.sinks import append_to_parquet, print_complete, publish_complete


def count_records_per_exchange(typed_df: DataFrame) -> DataFrame:
    """Return the ``count`` of records (not bids) per exchange."""
    return typed_df.groupBy("exchange").count()


def start_running_count(
    spark: SparkSession,
    source_folder: str,
    path: str | None = None,
    *,
    multi_line: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Count the records per exchange in a watched folder, emitting all counts after each batch.

    Counts go to the versioned table at ``path`` and survive a restart, or to the console if
    ``path`` is omitted.
    """
    counts_df = count_records_per_exchange(
        stream_csv(spark, source_folder, multi_line=multi_line)
    )
    if path is None:
        return print_complete(counts_df, every=every)
    return publish_complete(counts_df, path, every=every)


def compare_counts_since_stop(
    at_stop_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Join the current counts to those saved when the stream last stopped, to verify a restart."""
    previous_df = at_stop_df.withColumnRenamed("count", "count_at_stop")
    joined_df = null_safe_join(current_df, previous_df, ["exchange"], "left").fillna(
        {"count_at_stop": 0}
    )
    return joined_df.select("exchange", "count_at_stop", "count")


def start_landing(
    spark: SparkSession,
    source_folder: str,
    path: str,
    *,
    multi_line: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each record from a watched folder into a typed Parquet table exactly once."""
    return append_to_parquet(
        stream_csv(spark, source_folder, multi_line=multi_line), path, every=every
    )
