"""Predefined queries that clean, summarise and sample the bid records in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators.cleaning import clean, conform_to_schema
from bidloom.operators.deduplication import deduplicate_records
from bidloom.operators.ranking import descending_order
from bidloom.operators.relational import query_view
from bidloom.operators.sampling import stratified_sample
from bidloom.tables import load_bid_history, load_clean_bids, load_table

DEVICE_ACTIVITY_QUERY = """
    SELECT device, count(*) AS records, sum(bids) AS bids, sum(revenue) AS revenue,
           min(datetime) AS first_seen, max(datetime) AS last_seen
    FROM bids
    GROUP BY device
"""


def clean_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records with their timestamp, revenue and response time parsed."""
    return clean(load_table(spark, data_dir, "bid_records"))


def typed_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records in the twelve-field schema shared by streams and typed reports."""
    return conform_to_schema(load_clean_bids(spark, data_dir))


def dedupe_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery of each distinct raw record, with its number of copies."""
    return deduplicate_records(load_table(spark, data_dir, "bid_records"))


def device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the clean records as the ``bids`` view and aggregate activity per device in SQL."""
    return query_view(load_clean_bids(spark, data_dir), "bids", DEVICE_ACTIVITY_QUERY)


def stratified_bid_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Return a weighted sample of ``size`` raw records per exchange, so small ones are covered."""
    return stratified_sample(
        load_table(spark, data_dir, "bid_records"), ["exchange"], size, seed
    )
