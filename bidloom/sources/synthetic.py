"""Synthetic typed bid records for load tests."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.schema import BID_SCHEMA

# Fields are sampled from a time range, lists of strings and inclusive numeric ranges.
START_TIME = datetime(2017, 1, 1, 0, 5, tzinfo=UTC)
TIME_SPAN = timedelta(hours=23)
TEXT_CHOICES = {
    "exchange": ("NASDAQ", "NYSE", "BSE", "LSE", "TSX"),
    "trader": ("ABC", "BCD", "CDE", "DEF", "EFG"),
    "domain": (".UK", ".US", ".LV", ".DE", ".FR"),
    "country": ("UK", "US", "Latvia", "Germany", "France"),
    "device": ("Desktop", "Mobile", "Tablet"),
}
NUMBER_RANGES = {
    "traderid": (1000, 1010),
    "requests": (20, 40),
    "bids": (10, 20),
    "timeouts": (5, 10),
    "revenue": (10, 200),
    "avgtime": (100, 1000),
}

_ROWS_PER_TASK = 2_000_000


def generate_synthetic_bids(
    spark: SparkSession, num_rows: int, seed: int = 0, partitions: int | None = None
) -> DataFrame:
    """Generate records with independent, uniformly sampled fields and a 1-based ``record_no``.

    Each value is derived from a hash of the seed, field name and record number. Unlike ``rand``,
    this is deterministic regardless of partitioning or task retries.
    """

    def sample_index(field: str, num_choices: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{seed}:{field}"), "record_no"), num_choices)

    offset_ms = sample_index("datetime", TIME_SPAN // timedelta(milliseconds=1) + 1)
    exprs = {
        "datetime": F.timestamp_millis(F.unix_millis(F.lit(START_TIME)) + offset_ms)
    }
    for field, choices in TEXT_CHOICES.items():
        exprs[field] = F.get(
            F.lit(list(choices)), sample_index(field, len(choices)).cast("int")
        )
    for field, (low, high) in NUMBER_RANGES.items():
        exprs[field] = low + sample_index(field, high - low + 1)

    num_partitions = partitions or max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    range_df = spark.range(1, num_rows + 1, numPartitions=num_partitions).toDF(
        "record_no"
    )
    return range_df.select(
        "*", *(exprs[f.name].cast(f.dataType).alias(f.name) for f in BID_SCHEMA)
    )
