"""Reports on response times, including the tail latency that the summary's mean hides."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.functions.parsing import is_finite
from bidloom.functions.periods import utc_date
from bidloom.operators.relational import where_parsed
from bidloom.operators.statistics import exact_percentiles, sigma_clip

PERCENTILES = (50, 95, 99)
_GROUP_KEYS = ("exchange", "device")


def percentiles(bids: DataFrame) -> DataFrame:
    """Compute exact median and tail response times per exchange and device."""
    return exact_percentiles(bids, _GROUP_KEYS, "avg_time", PERCENTILES)


def estimate_daily_quantiles(bids: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate median and tail response times per day and exchange in a single pass.

    Each estimate is a value whose rank is off by at most ``rank_error`` times the group's size.
    """
    quantiles = F.percentile_approx(
        "avg_time", [p / 100 for p in PERCENTILES], round(1 / rank_error)
    )
    return (
        where_parsed(bids, F.col("datetime").isNotNull() & is_finite(F.col("avg_time")))
        .groupBy(utc_date(F.col("datetime")).alias("day"), "exchange")
        .agg(F.count("*").alias("records"), quantiles.alias("quantiles"))
        .select(
            F.col("day").cast("string"),
            "exchange",
            "records",
            *(F.col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)),
        )
    )


def compute_clipped_baseline(
    bids: DataFrame, sigmas: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Compute the baseline response time per exchange and device after sigma-clipping outliers."""
    clipped = sigma_clip(bids, _GROUP_KEYS, "avg_time", sigmas, max_passes)
    return clipped.withColumnsRenamed(
        {"passes": "rounds", "mean": "mean_time", "stddev": "stddev_time"}
    )
