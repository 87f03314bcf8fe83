"""Approximate frequent values (heavy hitters) of a column, using a fixed-size sketch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sketch's error is at most 3.5 / slots of the row count; this keeps it below error / 2.
_SLOTS_PER_ERROR = 8
_MERGE_BUCKETS = 256


def frequent_values(
    df: DataFrame, column: str, min_share: float, error: float = 0.001
) -> DataFrame:
    """Return the values found in at least ``min_share`` of the rows where ``column`` is not null.

    Values with a share below ``min_share - error`` are never returned, which bounds the result
    size. ``estimated_records`` is off by less than ``error * total_records``; ``total_records`` is
    exact. Only sketches are shuffled, and a two-level merge limits how many reach the final task.
    """
    if not 0 < error < min_share:
        raise ValueError("error must be positive and below min_share")
    slots = round(_SLOTS_PER_ERROR / error)
    cutoff = min_share - error / 2
    sketches_df = (
        df.select(F.col(column).alias("value"))
        .dropna()
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {slots})").alias("sketch"),
            F.count("*").alias("records"),
        )
    )
    max_items = min(int(1 / (min_share - error)) + 1, slots)
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {slots}), {max_items})"
    )
    # Group by a constant so that empty input yields no rows instead of merging zero sketches.
    return (
        sketches_df.groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("records").alias("total_records"))
        .select(F.inline("top").alias(column, "estimated_records"), "total_records")
        .filter(F.col("estimated_records") >= cutoff * F.col("total_records"))
    )
