"""Streaming deduplication of feed records that senders deliver more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidloom.schema import TYPED_FIELDS
from bidloom.sources.versioned import VersionedTable
from bidloom.streaming.sinks import commit_batches
from bidloom.streaming.state import large_state


def start_deduplication(
    feed_df: DataFrame, path: str, *, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each distinct typed record to a versioned table.

    Duplicates are detected however late they arrive, so every distinct record stays in state.
    ``dropDuplicates`` would shuffle all duplicates of a record to one task, whereas an aggregation
    combines them before the shuffle. A record is new if its first and last batch times are equal.
    """
    new_records_df = (
        feed_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*TYPED_FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    table = VersionedTable(feed_df.sparkSession, path)
    return commit_batches(
        new_records_df,
        table,
        table.append,
        mode="update",
        state=large_state,
        every=every,
    )
