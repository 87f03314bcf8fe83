"""Predefined queries that run the batch jobs on the tables in a data directory.

Each query writes its output to a scratch directory and reads the result back. Incremental jobs are
replayed in two steps: an initial load as of a cutoff time, then a load of the later arrivals.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.operators.relational import union_by_name
from bidloom.plans import bid_star, daily_table, ingest, marts, upserts, validation
from bidloom.reports.deliveries import compute_control_totals
from bidloom.reports.reach import estimate_rolling_reach
from bidloom.sources.csv_files import parse_csv_lines
from bidloom.sources.xml_files import parse_xml_documents
from bidloom.storage import make_scratch_path
from bidloom.tables import load_clean_bids, load_star, load_table, get_table_path

DEFAULT_FIRST_LOAD = datetime(2025, 3, 17, tzinfo=UTC)


def migrate_bid_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy archive to typed records; return the new table."""
    archive_path = get_table_path(data_dir, "bid_archive")
    return ingest.migrate_archive(
        spark, archive_path, make_scratch_path(spark, "migrated")
    )


def quarantine_invalid_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw records into clean and quarantine tables; return the quarantine table."""
    output_dir = make_scratch_path(spark, "validated")
    raw_df = load_table(spark, data_dir, "bid_records")
    return validation.validate(
        raw_df, f"{output_dir}/clean", f"{output_dir}/quarantine"
    )


def brand_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write brand revenue and growth for every category and region; return the table."""
    return marts.write_brand_revenue(
        load_star(spark, data_dir), make_scratch_path(spark, "mart")
    )


def summary_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly, daily and monthly summaries; return the union of the daily and monthly ones."""
    output_dir = make_scratch_path(spark, "summaries")
    summaries = marts.write_summary_rollups(
        load_clean_bids(spark, data_dir), output_dir
    )
    rollups = (
        summaries[grain]
        .withColumnRenamed(grain, "period")
        .select(F.lit(grain).alias("grain"), "*")
        for grain in ("day", "month")
    )
    return union_by_name(rollups)


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily trader sketches and estimate each exchange's weekly reach from them alone."""
    path = make_scratch_path(spark, "sketches")
    return estimate_rolling_reach(
        marts.write_trader_sketches(load_clean_bids(spark, data_dir), path)
    )


def daily_summary_upsert(
    spark: SparkSession, data_dir: str, first_load: datetime = DEFAULT_FIRST_LOAD
) -> DataFrame:
    """Build the daily summary as of ``first_load``, upsert all later arrivals and return it."""
    path = make_scratch_path(spark, "summary")
    for name, records in _split_into_increments(spark, data_dir, first_load).items():
        upserts.merge_into_summary(records, path, name)
    return upserts.read_summary(spark, path)


def trader_directory_upsert(
    spark: SparkSession, data_dir: str, first_load: datetime = DEFAULT_FIRST_LOAD
) -> DataFrame:
    """Build the trader directory as of ``first_load``, upsert all later arrivals and return it."""
    path = make_scratch_path(spark, "directory")
    for name, records in _split_into_increments(spark, data_dir, first_load).items():
        upserts.merge_into_directory(records, path, name)
    return upserts.read_directory(spark, path)


def build_bid_star(
    spark: SparkSession, data_dir: str, first_load: datetime = DEFAULT_FIRST_LOAD
) -> DataFrame:
    """Build the bid star schema as of ``first_load``, append all later arrivals and return it."""
    output_dir = make_scratch_path(spark, "star")
    for name, records in _split_into_increments(spark, data_dir, first_load).items():
        bid_star.load_bid_star(records.drop("arrived_at"), output_dir, name)
    return bid_star.read_bid_star(spark, output_dir)


def backfill_bid_days(
    spark: SparkSession,
    data_dir: str,
    first_load: datetime = datetime(2025, 3, 14, tzinfo=UTC),
    first_day: date = date(2025, 3, 12),
    last_day: date = date(2025, 3, 16),
) -> DataFrame:
    """Write daily partitions as of ``first_load``, backfill a date range and return daily totals."""
    path = make_scratch_path(spark, "days")
    records = load_clean_bids(spark, data_dir)
    daily_table.store_by_day(records.filter(F.col("arrived_at") < first_load), path)
    daily_table.backfill(records, path, first_day, last_day)
    return compute_control_totals(daily_table.read_daily_table(spark, path), "day")


def _split_into_increments(
    spark: SparkSession, data_dir: str, first_load: datetime
) -> dict[str, DataFrame]:
    records = load_clean_bids(spark, data_dir)
    before_cutoff = F.col("arrived_at") < first_load
    return {
        "first load": records.filter(before_cutoff),
        "later arrivals": records.filter(~before_cutoff),
    }
