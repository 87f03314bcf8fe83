"""Scheduled incremental load of new JSON files into a warehouse directory.

The warehouse has three versioned tables: ``quarantine`` for raw records without a valid timestamp,
``bids`` for deduplicated clean records, and their daily ``summary``. A streaming checkpoint tracks
processed files. Each table records its last committed batch, so a run interrupted between table
commits resumes where it left off.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.periods import utc_date
from bidloom.operators.cleaning import clean
from bidloom.operators.relational import null_safe_join
from bidloom.operators.summary import DAILY_SUMMARY, added_up, finish, subtotals
from bidloom.schema import RAW_FIELDS
from bidloom.session import session_settings
from bidloom.sources.inbox import (
    BATCH_BYTES,
    get_small_file_settings,
    build_stream_reader,
)
from bidloom.sources.json_files import raw_json_records
from bidloom.sources.versioned import VersionedTable
from bidloom.storage import scratch_table
from bidloom.streaming.sinks import commit_batches


def load_new_deliveries(
    spark: SparkSession, json_dir: str, warehouse: str
) -> DataFrame:
    """Load all unprocessed files and return the updated daily summary.

    Alongside the measures, ``records`` holds each group's total record count and ``added`` holds
    the number inserted by this run.
    """
    quarantine, bids = (
        VersionedTable(spark, f"{warehouse}/{n}") for n in ("quarantine", "bids")
    )
    summary = VersionedTable(spark, f"{warehouse}/summary", DAILY_SUMMARY.keys)

    def process_batch(raw_df: DataFrame, label: str) -> None:
        missing_timestamp = F.col("datetime").isNull()
        parsed = clean(raw_df.withColumn("raw", F.struct(*RAW_FIELDS)))
        parsed = scratch_table(
            parsed.withColumn("raw", F.when(missing_timestamp, F.col("raw"))), "parsed"
        )
        if quarantine.latest().label != label:
            quarantine.append(parsed.filter(missing_timestamp).select("raw.*"), label)
        if bids.latest().label != label:
            new_records = _filter_new_records(
                parsed.filter(~missing_timestamp).drop("raw"), bids
            )
            bids.append(new_records.withColumn("batch", F.lit(label)), label)
        merge_aggs = [*added_up(DAILY_SUMMARY), F.sum("records").alias("records")]
        summary.accumulate(
            _aggregate_daily_totals(bids.read().filter(F.col("batch") == label)),
            merge_aggs,
            label,
        )

    documents = build_stream_reader(spark, "value string", BATCH_BYTES).text(
        json_dir, wholetext=True
    )
    raw_stream = raw_json_records(documents, "value")
    if not summary.latest().number:
        summary.replace(
            _aggregate_daily_totals(
                clean(spark.createDataFrame([], raw_stream.schema).limit(0))
            )
        )
    previous_counts = summary.read().select(
        *summary.keys, F.col("records").alias("earlier")
    )
    with session_settings(spark, get_small_file_settings(spark)):
        commit_batches(raw_stream, summary, process_batch).awaitTermination()

    updated = null_safe_join(
        finish(summary.read(), DAILY_SUMMARY), previous_counts, summary.keys, "left"
    )
    added = (F.col("records") - F.zeroifnull("earlier")).alias("added")
    return updated.select(*summary.keys, "records", added, *DAILY_SUMMARY.measures)


def _aggregate_daily_totals(records: DataFrame) -> DataFrame:
    return subtotals(records, DAILY_SUMMARY, F.count("*").alias("records"))


def _filter_new_records(records: DataFrame, bids: VersionedTable) -> DataFrame:
    """Deduplicate the records and drop those already in ``bids``.

    Files are sorted by ``date``, so data skipping limits the scan to the dates in this batch.
    """
    records = records.withColumn("date", utc_date(F.col("datetime")))
    new_records = records.distinct()
    if bids.latest().number:
        dates = [row.date for row in records.select("date").distinct().collect()]
        existing = bids.read().filter(F.col("date").isin(dates)).select(*RAW_FIELDS)
        new_records = null_safe_join(new_records, existing, RAW_FIELDS, "left_anti")
    return new_records.hint("rebalance", F.col("date")).sortWithinPartitions("date")
