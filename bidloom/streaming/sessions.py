"""Streaming sessionization of each trader's activity by inactivity gap.

Late records are always included and may merge two existing sessions. Without a watermark, Spark's
built-in session windows only support complete output mode, so the stored table serves as the state
instead. It is partitioned by session end date: each batch reads only the affected time ranges,
writes only the changed sessions, and leaves all other partitions untouched.
"""

from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidloom.functions.periods import add_seconds, day_label, utc_date
from bidloom.sources.versioned import DELETED_COLUMN, VersionedTable
from bidloom.storage import scratch_table
from bidloom.streaming.sinks import commit_batches

# Timestamps lead the sort key, so old sessions are clustered in files that a batch can skip.
_KEYS = ("first_seen", "last_seen", "traderid")
_SUM_COLUMNS = ("records", "bids", "revenue")

# Maximum number of time ranges used to cover a batch, to keep the filter predicate small.
_TIME_RANGES = 32


def start_sessions(
    feed_df: DataFrame,
    path: str,
    gap: timedelta = timedelta(minutes=30),
    *,
    every: str | None = None
) -> StreamingQuery:
    """Maintain a versioned table of sessions; inactivity longer than ``gap`` starts a new one."""
    table = VersionedTable(
        feed_df.sparkSession, path, _KEYS, section=day_label(F.col("last_seen"))
    )

    def upsert_sessions(batch_df: DataFrame, label: str) -> None:
        spans_df = _aggregate_into_spans(batch_df, gap).withColumn(
            "stored", F.lit(False)
        )
        if table.latest().number:
            spans_df = scratch_table(spans_df, "spans")
            affected_df = _find_sessions_within_gap(table, spans_df, gap)
            spans_df = spans_df.unionByName(
                affected_df.withColumn("stored", F.lit(True))
            )
        table.upsert(_compute_session_changes(spans_df, gap), label)

    return commit_batches(feed_df, table, upsert_sessions, every=every)


def _aggregate_into_spans(records_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate records into one row per trader and time bucket of length ``gap``.

    Records in the same bucket always share a session. This limits skew: a trader's row count is
    bounded by elapsed time, regardless of how many records it sends.
    """
    gap_micros = F.lit(gap // timedelta(microseconds=1))
    bucket_start = F.unix_micros("datetime") - F.pmod(
        F.unix_micros("datetime"), gap_micros
    )
    return (
        records_df.dropna(subset=["traderid", "datetime"])
        .groupBy("traderid", bucket_start.alias("slot"))
        .agg(
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
            F.count("*").alias("records"),
            F.sum("bids").alias("bids"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("slot")
    )


def _find_sessions_within_gap(
    table: VersionedTable, spans_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return stored sessions that overlap or are within ``gap`` of a span for the same trader."""
    ranges_df = spans_df.select(
        F.col("traderid").alias("reach_of"),
        add_seconds(F.col("first_seen"), -gap.total_seconds()).alias("reach_from"),
        add_seconds(F.col("last_seen"), gap.total_seconds()).alias("reach_to"),
    )
    join_conditions = [
        F.col("traderid") == F.col("reach_of"),
        F.col("last_seen") >= F.col("reach_from"),
        F.col("first_seen") <= F.col("reach_to"),
    ]
    return _filter_by_time_ranges(table, ranges_df).join(
        ranges_df, join_conditions, "left_semi"
    )


def _filter_by_time_ranges(table: VersionedTable, ranges_df: DataFrame) -> DataFrame:
    """Prefilter all traders' sessions by time range, using partition pruning and file skipping."""
    bounds = (F.unix_micros(F.min("reach_from")), F.unix_micros(F.max("reach_to")))
    day_ranges = sorted(
        ranges_df.groupBy(utc_date(F.col("reach_from"))).agg(*bounds).collect()
    )
    largest_gap_indices = sorted(
        range(1, len(day_ranges)), key=lambda i: day_ranges[i - 1][2] - day_ranges[i][1]
    )
    split_indices = sorted(
        {0, *largest_gap_indices[: _TIME_RANGES - 1], len(day_ranges)}
    )
    overlap_predicates = (
        (F.col("last_seen") >= F.timestamp_micros(F.lit(day_ranges[start][1])))
        & (
            F.col("first_seen")
            <= F.timestamp_micros(F.lit(max(day[2] for day in day_ranges[start:end])))
        )
        for start, end in pairwise(split_indices)
    )
    pruned_df = table.read(from_section=str(day_ranges[0][0]) if day_ranges else "")
    return pruned_df.filter(reduce(Column.__or__, overlap_predicates, F.lit(False)))


def _compute_session_changes(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge spans into sessions, adding a tombstone for each stored session whose bounds grew."""
    trader_window = Window.partitionBy("traderid").orderBy("first_seen", "stored")
    previous_end = F.max("last_seen").over(
        trader_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("first_seen") <= add_seconds(
        previous_end, gap.total_seconds()
    )
    session_start = F.max(F.when(F.col("opens"), F.col("first_seen"))).over(
        trader_window
    )
    session_window = Window.partitionBy("traderid", "session_start")
    is_superseded = F.col("stored") & F.expr(
        "first_seen > session_start OR last_seen < session_end"
    )

    def build_change(condition: Column, end_column: str, deleted: bool) -> Column:
        row = F.struct(
            F.col(end_column).alias("last_seen"), F.lit(deleted).alias(DELETED_COLUMN)
        )
        return F.when(condition, row)

    changes = F.array(
        build_change(F.col("opens"), "session_end", deleted=False),
        build_change(is_superseded, "last_seen", deleted=True),
    )
    return (
        spans_df.withColumn("opens", ~is_within_gap.eqNullSafe(True))
        .withColumn("session_start", session_start)
        .withColumn("session_end", F.max("last_seen").over(session_window))
        .withColumns({name: F.sum(name).over(session_window) for name in _SUM_COLUMNS})
        .select(
            "traderid", "first_seen", F.inline(F.array_compact(changes)), *_SUM_COLUMNS
        )
    )
