"""Write, read and backfill a table of clean bid records partitioned by UTC day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.periods import day_label, utc_date
from bidloom.storage import Folder

_NULL_DAY_PARTITION = "day=__HIVE_DEFAULT_PARTITION__"


def store_by_day(records: DataFrame, path: str) -> None:
    """Write a new table partitioned by day. Records with no timestamp go to the null partition."""
    _rebalance_by_day(records).write.partitionBy("day").parquet(path)
    if not _list_day_partitions(records.sparkSession, path):
        # Write an empty file: a table with no files has no schema and cannot be read.
        records.limit(0).write.parquet(f"{path}/{_NULL_DAY_PARTITION}")


def read_daily_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table with ``day`` as a string. Filtering on ``day`` enables partition pruning."""
    return spark.read.parquet(path).withColumn("day", F.col("day").cast("string"))


def backfill(records: DataFrame, path: str, first_day: date, last_day: date) -> None:
    """Overwrite the partitions from ``first_day`` to ``last_day`` with the matching ``records``.

    The backfill is idempotent and leaves all other partitions untouched.
    """
    if last_day < first_day:
        raise ValueError(
            f"the last day, {last_day}, lies before the first, {first_day}"
        )
    spark = records.sparkSession
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    existing_partitions = {f"day={day}" for day in days}.intersection(
        _list_day_partitions(spark, path)
    )
    files_before = {
        name: Folder(spark, f"{path}/{name}").names() for name in existing_partitions
    }

    backfill_df = _rebalance_by_day(
        records.filter(utc_date(F.col("datetime")).isin(days))
    )
    writer = backfill_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("day").parquet(path)

    # Dynamic partition overwrite skips partitions with no input rows, so truncate those explicitly.
    for name, files in files_before.items():
        if Folder(spark, f"{path}/{name}").names() == files:
            backfill_df.drop("day").limit(0).write.mode("overwrite").parquet(
                f"{path}/{name}"
            )


def _list_day_partitions(spark: SparkSession, path: str) -> list[str]:
    return [name for name in Folder(spark, path).names() if name.startswith("day=")]


def _rebalance_by_day(records: DataFrame) -> DataFrame:
    """Add ``day`` and rebalance on it to avoid small files. Large days still span multiple tasks."""
    return records.withColumn("day", day_label(F.col("datetime"))).hint(
        "rebalance", F.col("day")
    )
