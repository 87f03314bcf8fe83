"""Built-in queries that show each record's raw text alongside its parsed value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.parsing import parse_currency, parse_number, parse_timestamp
from bidloom.functions.periods import day_label
from bidloom.tables import load_table


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw datetime and its parsed timestamp."""
    return _load_raw_field(spark, data_dir, "datetime").withColumn(
        "value", parse_timestamp(F.col("text"))
    )


def parsed_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw revenue and its parsed numeric value."""
    return _load_raw_field(spark, data_dir, "revenue").withColumn(
        "value", parse_currency(F.col("text"))
    )


def parsed_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw response time and its parsed numeric value."""
    return _load_raw_field(spark, data_dir, "avg_time").withColumn(
        "value", parse_number(F.col("text"))
    )


def day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw datetime and the UTC day that summaries group it by."""
    day = day_label(parse_timestamp(F.col("text")))
    return _load_raw_field(spark, data_dir, "datetime").withColumn("day", day)


def _load_raw_field(spark: SparkSession, data_dir: str, field: str) -> DataFrame:
    return load_table(spark, data_dir, "bid_records").select(F.col(field).alias("text"))
