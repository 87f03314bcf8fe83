"""Streaming jobs exposed by the CLI. Each resumes from its output table's last checkpoint."""

import signal
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bidloom.schema import FEED_SCHEMA
from bidloom.sources.parquet_files import read_parquet, stream_parquet
from bidloom.streaming import counts, deduplication, measures, monitors, sessions

_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)
_POLL_SECONDS = 0.2


def running_count(
    spark: SparkSession,
    csv_folder: str,
    path: str | None = None,
    multi_line: bool = False,
    every: str | None = None,
) -> None:
    """Count records per exchange in incoming CSV files, writing to the console or a table."""
    query = counts.start_running_count(
        spark, csv_folder, path, multi_line=multi_line, every=every
    )
    _await_streams(query)


def land(
    spark: SparkSession,
    csv_folder: str,
    path: str,
    multi_line: bool = False,
    every: str | None = None,
) -> None:
    """Ingest incoming CSV files into a typed Parquet landing table."""
    _await_streams(
        counts.start_landing(
            spark, csv_folder, path, multi_line=multi_line, every=every
        )
    )


def live_summary(
    spark: SparkSession, feed: str, path: str, every: str | None = None
) -> None:
    """Incrementally update the daily summary from the feed."""
    _await_streams(
        measures.start_summary(_read_feed_stream(spark, feed), path, every=every)
    )


def hourly_totals(
    spark: SparkSession, feed: str, path: str, set_aside: str, every: str | None = None
) -> None:
    """Aggregate the feed into hourly totals with a two-hour watermark."""
    _await_streams(
        *measures.start_hourly_totals(
            _read_feed_stream(spark, feed), path, set_aside, every=every
        )
    )


def sliding_load(
    spark: SparkSession, feed: str, path: str, every: str | None = None
) -> None:
    """Compute each exchange's load over a one-hour window that slides every 15 minutes."""
    _await_streams(
        measures.start_sliding_load(_read_feed_stream(spark, feed), path, every=every)
    )


def deduplicate(
    spark: SparkSession, feed: str, path: str, every: str | None = None
) -> None:
    """Deduplicate the records in the feed."""
    _await_streams(
        deduplication.start_deduplication(
            _read_feed_stream(spark, feed), path, every=every
        )
    )


def trader_sessions(
    spark: SparkSession, feed: str, path: str, every: str | None = None
) -> None:
    """Sessionize each trader's activity, splitting on gaps longer than 30 minutes."""
    _await_streams(
        sessions.start_sessions(_read_feed_stream(spark, feed), path, every=every)
    )


def timeout_alerts(
    spark: SparkSession, feed: str, records: str, path: str, every: str | None = None
) -> None:
    """Publish alerts when an exchange's hourly timeout rate far exceeds its historical baseline."""
    baselines = monitors.compute_timeout_baselines(read_parquet(spark, records))
    _await_streams(
        monitors.start_timeout_alerts(
            _read_feed_stream(spark, feed), baselines, path, every=every
        )
    )


def leaderboard(
    spark: SparkSession, feed: str, path: str, limit: int = 10, every: str | None = None
) -> None:
    """Publish the traders with the most bids in the feed."""
    _await_streams(
        monitors.start_leaderboard(
            _read_feed_stream(spark, feed), path, limit, every=every
        )
    )


def _read_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_parquet(spark, folder, FEED_SCHEMA)


def _await_streams(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. Stop them all if one fails or on SIGINT or SIGTERM."""
    stop_requested = threading.Event()
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_requested.set())
        for sig in _STOP_SIGNALS
    }
    try:
        while any(query.isActive for query in queries):
            if stop_requested.wait(_POLL_SECONDS) or any(
                query.exception() for query in queries
            ):
                break
    finally:
        for query in queries:
            query.stop()
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)
    for query in queries:
        if (error := query.exception()) and not stop_requested.is_set():
            raise error


JOBS = {
    "running-count": running_count,
    "land": land,
    "live-summary": live_summary,
    "hourly-totals": hourly_totals,
    "sliding-load": sliding_load,
    "deduplicate": deduplicate,
    "sessions": trader_sessions,
    "timeout-alerts": timeout_alerts,
    "leaderboard": leaderboard,
}
