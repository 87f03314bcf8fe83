"""Streaming aggregations of the bid feed by period, each written to a versioned table.

None of them uses a watermark, which would drop records depending on micro-batch boundaries. Their
state is one row per period and group, regardless of the number of records.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidloom.functions.periods import SECONDS_PER_HOUR, add_seconds, period_start
from bidloom.operators.summary import DAILY_SUMMARY, SummarySpec, summarize
from bidloom.streaming.sinks import append_to_parquet, upsert_changes


def start_summary(
    feed_df: DataFrame,
    path: str,
    spec: SummarySpec = DAILY_SUMMARY,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a running summary of typed records. Late records are always included."""
    summary_df = summarize(feed_df.withColumnRenamed("avgtime", "avg_time"), spec)
    return upsert_changes(summary_df, path, spec.keys, every=every)


def start_hourly_totals(
    feed_df: DataFrame,
    path: str,
    late_records_path: str,
    allowed_lateness: timedelta = timedelta(hours=2),
    *,
    every: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Maintain hourly totals per exchange, finalized ``allowed_lateness`` after each hour ends.

    Records that arrive later or lack a timestamp go to a Parquet table at ``late_records_path``.
    Lateness is based on each record's own ``arrived_at``, so replays are deterministic.
    """
    hour_start = period_start(F.col("datetime"), "hour")
    cutoff_time = add_seconds(
        hour_start, SECONDS_PER_HOUR + allowed_lateness.total_seconds()
    )
    is_on_time = (F.col("arrived_at") <= cutoff_time).eqNullSafe(True)
    totals_df = (
        feed_df.filter(is_on_time)
        .groupBy(hour_start.alias("hour_start"), "exchange")
        .agg(*_build_aggregations("requests", "bids", "timeouts", "revenue"))
    )
    return (
        upsert_changes(totals_df, path, ["hour_start", "exchange"], every=every),
        append_to_parquet(feed_df.filter(~is_on_time), late_records_path, every=every),
    )


def start_sliding_load(
    feed_df: DataFrame,
    path: str,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate load per exchange in ``window_duration`` windows sliding by ``slide_duration``."""
    load_df = (
        feed_df.withColumn(
            "window_start",
            F.window("datetime", window_duration, slide_duration)["start"],
        )
        .groupBy("window_start", "exchange")
        .agg(*_build_aggregations("requests", "bids", "timeouts"))
    )
    return upsert_changes(load_df, path, ["window_start", "exchange"], every=every)


def _build_aggregations(*measures: str) -> list[Column]:
    return [
        F.count("*").alias("records"),
        *(F.sum(name).alias(name) for name in measures),
    ]
