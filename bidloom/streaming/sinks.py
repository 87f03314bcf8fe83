"""Table and console sinks, and helpers to start and stop streaming queries.

Each query checkpoints to ``_checkpoint`` inside its table's folder, so the two cannot be separated
by accident and restarting on the same folder resumes the query. ``every`` sets a processing-time
trigger (such as ``"1 minute"``) that runs until stopped; without it, the query processes all
available data and terminates.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bidloom.session import session_settings
from bidloom.sources.versioned import VersionedTable
from bidloom.storage import make_scratch_path, scratch_scope
from bidloom.streaming.state import small_state

BatchTransform = Callable[[DataFrame], DataFrame]
StateSettings = Callable[[SparkSession], Mapping[str, str]]

# Number of superseded commits to retain so that in-flight reads can finish.
_GRACE_COMMITS = 32


def print_complete(df: DataFrame, *, every: str | None = None) -> StreamingQuery:
    """Print the full result of a streaming aggregation after every batch."""
    spark = df.sparkSession
    writer = df.writeStream.outputMode("complete").format("console")
    writer = writer.options(truncate=False, numRows=2**31 - 2)
    with session_settings(spark, small_state(spark)):
        return _start_query(writer, make_scratch_path(spark, "console"), every)


def append_to_parquet(
    df: DataFrame, path: str, *, every: str | None = None
) -> StreamingQuery:
    """Append each row exactly once to a Parquet folder."""
    return _start_query(
        df.writeStream.format("parquet").option("path", path), path, every
    )


def publish_complete(
    df: DataFrame,
    path: str,
    *,
    prepare: BatchTransform = lambda batch_df: batch_df,
    state: StateSettings = small_state,
    every: str | None = None,
) -> StreamingQuery:
    """After every batch, apply ``prepare`` to the full result and overwrite a versioned table."""
    table = VersionedTable(df.sparkSession, path)
    return commit_batches(
        df,
        table,
        lambda batch_df, label: table.replace(prepare(batch_df), label),
        mode="complete",
        state=state,
        every=every,
    )


def upsert_changes(
    df: DataFrame, path: str, keys: Sequence[str], *, every: str | None = None
) -> StreamingQuery:
    """After every batch, upsert only the changed groups into a versioned table."""
    table = VersionedTable(df.sparkSession, path, keys)
    return commit_batches(
        df, table, table.upsert, mode="update", state=small_state, every=every
    )


def commit_batches(
    df: DataFrame,
    table: VersionedTable,
    commit_fn: Callable[[DataFrame, str], None],
    *,
    mode: str = "append",
    state: StateSettings | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Commit each batch to ``table`` exactly once via ``commit_fn``, labelled by batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if table.latest().label == label:
            # Replayed after a crash: already committed, but must run to rebuild Spark's state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(table.spark):
                commit_fn(batch_df, label)
            table.expire(_GRACE_COMMITS)

    spark = df.sparkSession
    with session_settings(spark, state(spark) if state else {}):
        return _start_query(
            df.writeStream.outputMode(mode).foreachBatch(process_batch),
            table.path,
            every,
        )


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Keep a query running during a ``with`` block, then process all available data and stop it."""
    try:
        yield query
        # The first call may return based on a directory listing taken before the last file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()


def get_checkpoint_path(path: str) -> str:
    """Return the checkpoint location of the query that writes to the table at ``path``."""
    return f"{path}/_checkpoint"


def _start_query(
    writer: DataStreamWriter, path: str, every: str | None
) -> StreamingQuery:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        writer.option("checkpointLocation", get_checkpoint_path(path))
        .trigger(**trigger)
        .start()
    )
