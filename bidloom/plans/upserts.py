"""Incremental upserts of clean records into summary tables.

Merges are idempotent by increment name: merging the same name again is a no-op. An interrupted
merge commits nothing, so it is safe to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.operators.relational import where_parsed
from bidloom.operators.summary import (
    DAILY_SUMMARY,
    SummarySpec,
    added_up,
    finish,
    subtotals,
)
from bidloom.reports.traders import latest_name_sort_key
from bidloom.sources.versioned import VersionedTable, read_versioned, make_short_label


def merge_into_summary(
    records: DataFrame,
    path: str,
    increment_name: str,
    spec: SummarySpec = DAILY_SUMMARY,
) -> None:
    """Upsert new and late-arriving records into the summary at ``path``, creating it if needed."""
    table = VersionedTable(records.sparkSession, path, spec.keys)
    if table.has(label := make_short_label(increment_name)):
        return
    merge_no = F.lit(_count_merges(table) + 1)
    totals = subtotals(records, spec).withColumns(
        {"first_merge": merge_no, "last_merge": merge_no}
    )
    audit_aggs = [
        F.min("first_merge").alias("first_merge"),
        F.max("last_merge").alias("last_merge"),
    ]
    table.accumulate(totals, [*added_up(spec), *audit_aggs], label)


def read_summary(
    spark: SparkSession, path: str, spec: SummarySpec = DAILY_SUMMARY
) -> DataFrame:
    """Read the summary with each row's ``status`` in the latest merge: inserted, updated or kept."""
    table = VersionedTable(spark, path)
    latest_merge = _count_merges(table)
    status = (
        F.when(F.col("first_merge") == latest_merge, "inserted")
        .when(F.col("last_merge") == latest_merge, "updated")
        .otherwise("kept")
    )
    return (
        finish(table.read(), spec)
        .withColumn("status", status)
        .drop("first_merge", "last_merge")
    )


def merge_into_directory(records: DataFrame, path: str, increment_name: str) -> None:
    """Upsert records into the trader directory at ``path``, creating it if needed.

    Names are stored with their last-seen time, so a late-arriving older record cannot overwrite a
    newer name. Timestamp ties are broken by taking the first name in code point order.
    """
    valid_df = where_parsed(
        records.filter(F.col("traderid").isNotNull()), F.isnotnull("datetime")
    )
    name_stats = valid_df.groupBy("traderid", "trader").agg(
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
        F.count("*").alias("records"),
    )
    merge_aggs = [
        F.min("name").alias("name"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("records").alias("records"),
    ]
    candidates = name_stats.withColumn(
        "name", F.when(F.col("trader") != "", latest_name_sort_key("last_seen"))
    )
    table = VersionedTable(records.sparkSession, path, ["traderid"])
    if not table.has(label := make_short_label(increment_name)):
        table.accumulate(
            candidates.groupBy("traderid").agg(*merge_aggs), merge_aggs, label
        )


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """Return the current name, first and last activity, and record count for each trader ID."""
    df = read_versioned(spark, path)
    return df.select("traderid", "name.trader", "first_seen", "last_seen", "records")


def _count_merges(table: VersionedTable) -> int:
    return len(set(table.labels()))
