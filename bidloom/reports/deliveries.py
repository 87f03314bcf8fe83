"""Reports on the volume, schema, integrity and timeliness of delivered data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.json_text import json_shape, shape_fields
from bidloom.functions.periods import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    add_seconds,
    period_start,
    utc_date,
)
from bidloom.operators.relational import union_by_name, where_parsed
from bidloom.schema import SOURCE_FIELDS


def count_records_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the record count for each named source, including empty sources."""
    counts = (
        records.agg(F.lit(name).alias("source"), F.count("*").alias("records"))
        for name, records in sources.items()
    )
    return union_by_name(counts)


def compute_control_totals(bids: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute each group's record count, total bids and total revenue for load reconciliation."""
    return bids.groupBy(*keys).agg(
        F.count("*").alias("records"),
        F.sum("bids").alias("bids"),
        F.sum("revenue").alias("revenue"),
    )


def profile_json_fields(lines: DataFrame, column: str) -> DataFrame:
    """Profile the JSON fields and value types in ``column``, with counts and first/last seen times.

    ``expected`` indicates whether the field is in the bid record schema. Lines that are not JSON
    objects are ignored.
    """
    shape_stats = lines.groupBy(json_shape(F.col(column)).alias("shape")).agg(
        F.count("*").alias("records"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    return (
        shape_stats.select("*", F.inline(shape_fields(F.col("shape"))))
        .groupBy("field", "kind")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("expected", F.col("field").isin(*SOURCE_FIELDS))
    )


def find_problem_files(inspected: DataFrame, column: str) -> DataFrame:
    """Find files that are malformed or duplicated, or have no records or unparseable records.

    The readers silently skip malformed files and double-count redelivered ones, so use this report
    to detect them. ``inspected`` is a landing table with each file's text in ``column``, as returned
    by a reader's ``inspect_`` function. Returns one row per file name and content hash.
    """
    status = (
        F.when(F.col(column).rlike(r"\A\s*+\z"), "empty")
        .when(~F.col("whole"), "broken")
        .when(F.col("unreadable") > 0, "unreadable_records")
        .when(F.col("records") == 0, "no_records")
        .otherwise("intact")
    )
    content_hash = F.sha2(column, 256).alias("content")
    return (
        inspected.groupBy("file_name", content_hash, status.alias("status"), "records")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter((F.col("status") != "intact") | (F.col("deliveries") > 1))
        .drop("content")
    )


def completeness(records: DataFrame, wait_minutes: Sequence[int]) -> DataFrame:
    """Compute the fraction of each exchange's records that arrive within each grace period.

    Each value in ``wait_minutes`` is measured from the end of the record's hour. The result shows
    how complete the hourly totals would be if they were finalized at that point.
    """
    hour_end = add_seconds(period_start(F.col("datetime"), "hour"), SECONDS_PER_HOUR)

    def count_arrivals_within(minutes: int) -> Column:
        is_on_time = F.col("arrived_at") <= add_seconds(hour_end, 60 * minutes)
        return F.struct(
            F.lit(minutes).alias("wait_minutes"),
            F.count_if(is_on_time).alias("arrived"),
        )

    return (
        where_parsed(records, F.col("datetime").isNotNull())
        .groupBy("exchange")
        .agg(
            F.array(*map(count_arrivals_within, wait_minutes)).alias("waits"),
            F.count("*").alias("records"),
        )
        .select("exchange", F.inline("waits"), "records")
        .withColumn("completeness", F.col("arrived") / F.col("records"))
    )


def find_restatements(bids: DataFrame) -> DataFrame:
    """Find daily totals per exchange that changed after midnight due to late-arriving records."""
    event_time = F.col("datetime")
    is_late = F.col("arrived_at") > add_seconds(
        period_start(event_time, "day"), SECONDS_PER_DAY
    )
    return (
        where_parsed(bids, event_time.isNotNull())
        .groupBy(utc_date(event_time).alias("day"), "exchange")
        .agg(
            F.count_if(is_late).alias("late_records"),
            F.zeroifnull(F.sum(F.when(~is_late, F.col("bids")))).alias(
                "published_bids"
            ),
            F.zeroifnull(F.sum("bids")).alias("final_bids"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter(F.col("late_records") > 0)
        .withColumn("day", F.col("day").cast("string"))
    )
