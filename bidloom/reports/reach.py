"""Approximate distinct trader counts and heavy hitters, computed from fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.periods import DAYS_PER_WEEK, utc_date
from bidloom.operators.frequent import frequent_values

# 2^14 registers: at most about 8 kB per sketch, and a standard error below 1%.
_HLL_PRECISION = 14


def build_daily_trader_sketches(bids: DataFrame) -> DataFrame:
    """Count ``records`` and build a HyperLogLog ``sketch`` of traders per UTC day and exchange."""
    return bids.groupBy(utc_date(F.col("datetime")).alias("day"), "exchange").agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg("traderid", _HLL_PRECISION).alias("sketch"),
    )


def estimate_daily_reach(bids: DataFrame) -> DataFrame:
    """Return the exact record count and estimated distinct trader count per day and exchange."""
    return build_daily_trader_sketches(bids).select(
        F.col("day").cast("string"),
        "exchange",
        "records",
        _estimate_distinct_count(F.col("sketch")).alias("traders"),
    )


def estimate_rolling_reach(
    sketches_df: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Estimate distinct traders per exchange over a window of ``days`` ending on each active day.

    Only the output of ``build_daily_trader_sketches`` is needed, because a union of sketches
    counts a returning trader once.
    """
    window_ends = F.explode(
        F.sequence(F.unix_date("day"), F.unix_date("day") + days - 1)
    )
    return (
        sketches_df.withColumn("window_end", window_ends)
        .groupBy("exchange", "window_end")
        .agg(
            F.max("day").alias("day"),
            F.count("*").cast("int").alias("days_with_data"),
            _estimate_distinct_count(F.hll_union_agg("sketch")).alias(
                f"traders_{days}d"
            ),
        )
        .filter(F.unix_date("day") == F.col("window_end"))
        .select(
            "exchange",
            F.col("day").cast("string"),
            "days_with_data",
            f"traders_{days}d",
        )
    )


def find_heavy_hitters(
    bids: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find traders that account for at least ``min_share`` of the records, with estimated counts.

    Traders with a share below ``min_share - error`` are never reported. Each count is off by less
    than ``error`` times the number of records with a non-null trader ID.
    """
    return frequent_values(bids, "traderid", min_share, error)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate a sketch's distinct count independently of input order.

    A sketch that has never been merged uses an order-dependent estimator. A union with itself
    switches to the order-independent estimator without adding any values.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
