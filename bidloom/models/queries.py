"""Predefined queries that train models on the bid records in a data directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.models.forecast import forecast_week
from bidloom.models.revenue import fit_revenue
from bidloom.models.segments import segment_traders
from bidloom.models.timeout_risk import fit_timeout_risk, filter_valid_records
from bidloom.operators.relational import where_parsed
from bidloom.tables import load_clean_bids


def trader_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster traders into four segments by bid, timeout and revenue rates."""
    return segment_traders(load_clean_bids(spark, data_dir), segments=4, seed=seed)


def revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress record revenue on requests, bids and timeouts for each exchange."""
    return fit_revenue(load_clean_bids(spark, data_dir))


def timeout_risk(
    spark: SparkSession,
    data_dir: str,
    train_cutoff: datetime = datetime(2025, 3, 17, tzinfo=UTC),
) -> DataFrame:
    """Train a timeout model on records before ``train_cutoff`` and score those at or after it."""
    records = filter_valid_records(load_clean_bids(spark, data_dir)).select(
        "datetime", "exchange", "device", "avg_time", "requests", "timeouts"
    )
    is_train = F.col("datetime") < train_cutoff
    model = fit_timeout_risk(where_parsed(records, is_train))
    return model.score(where_parsed(records, ~is_train))


def daily_bids_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 2, 3),
    last_day: date = date(2025, 3, 23),
) -> DataFrame:
    """Return forecast and actual daily bids per exchange for the week after the given history."""
    return forecast_week(load_clean_bids(spark, data_dir), first_day, last_day)
