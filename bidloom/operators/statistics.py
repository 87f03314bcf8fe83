"""Exact order statistics and outlier clipping for groups of any size.

Both operate on per-group value frequencies, which map-side aggregation makes far smaller than the
input. Null, NaN and infinite values are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.parsing import is_finite
from bidloom.operators.relational import null_safe_join, union_by_name, where_parsed
from bidloom.operators.skew import with_running_totals
from bidloom.storage import scratch_table

# Keep values exactly on a clipping bound, even if floating-point error puts them just outside.
_LIMIT_TOLERANCE = 1 + 1e-10


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``records`` count and nearest-rank percentiles as ``p<percent>`` columns.

    Spark's built-in ``percentile`` holds an entire group in one task's memory. This function splits
    large groups into sorted ranges and derives each value's rank from a running total.
    """
    ranked = with_running_totals(
        _value_frequencies(df, keys, column),
        keys,
        [F.col("value")],
        {"records": F.col("frequency")},
    )
    scaled_rank = F.col("running_records") * 100
    return ranked.groupBy(*keys).agg(
        F.max("overall_records").alias("records"),
        *(
            F.min(
                F.when(scaled_rank >= F.col("overall_records") * p, F.col("value"))
            ).alias(f"p{p}")
            for p in percentiles
        ),
    )


def sigma_clip(
    df: DataFrame, keys: Sequence[str], column: str, sigmas: float, max_passes: int
) -> DataFrame:
    """Iteratively remove values more than ``sigmas`` standard deviations from their group's mean.

    Returns, per group, the input count (``records``), the retained count (``kept``), the number of
    ``passes`` that removed values, and the ``mean`` and population ``stddev`` of the retained
    values. Retained values always form a contiguous range, so only two bounds per group are carried
    between passes. A group has converged and is skipped once no value lies outside its bounds.
    """
    frequencies = scratch_table(_value_frequencies(df, keys, column), "values")
    moments, bounds = _moments(), _clip_bounds(sigmas)
    has_outliers = (F.col("low") > F.col("smallest")) | (
        F.col("high") < F.col("largest")
    )
    within_bounds = F.col("value").between(F.col("low"), F.col("high"))
    # Centre on the point in the range closest to zero, so subtracting it loses no precision.
    centre = F.greatest("low", F.least("high", F.lit(0.0))).alias("centre")

    def compute_stats(retained: DataFrame) -> DataFrame:
        return scratch_table(
            retained.groupBy(*keys).agg(*moments).withColumns(bounds), "moments"
        )

    pass_stats = [compute_stats(frequencies.withColumn("centre", F.lit(0.0)))]
    for _ in range(max_passes):
        unconverged = pass_stats[-1].filter(has_outliers)
        if unconverged.isEmpty():
            break
        ranges = unconverged.select(*keys, "low", "high", centre)
        pass_stats.append(
            compute_stats(
                null_safe_join(frequencies, ranges, keys).filter(within_bounds)
            )
        )

    numbered_stats = (
        stats.withColumn("passes", F.lit(passes))
        for passes, stats in enumerate(pass_stats)
    )
    final_stats = F.max(F.struct("passes", "kept", "mean", "stddev"))
    return (
        union_by_name(numbered_stats)
        .groupBy(*keys)
        .agg(F.max("kept").alias("records"), final_stats.alias("final"))
        .select(
            *keys, "records", "final.kept", "final.passes", "final.mean", "final.stddev"
        )
    )


def _value_frequencies(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return (
        where_parsed(df, is_finite(F.col(column)))
        .groupBy(*keys, F.col(column).alias("value"))
        .agg(F.count("*").alias("frequency"))
    )


def _moments() -> list[Column]:
    """Build summary statistics weighted by ``frequency``, using offsets from a nearby ``centre``."""
    value = F.col("value")
    frequency = F.col("frequency")
    offset = value - F.col("centre")
    total_count = F.sum(frequency)
    # Derive the weighted sum of squared deviations from Spark's online covariances of the offsets.
    # The naive E[x^2] - E[x]^2 formula would lose precision to catastrophic cancellation.
    mean_offset = F.sum(offset * frequency) / total_count
    scaled_variance = F.covar_pop(
        offset * frequency, offset
    ) - mean_offset * F.covar_pop(frequency, offset)
    variance = F.greatest(scaled_variance * F.count("*") / total_count, F.lit(0.0))
    return [
        total_count.alias("kept"),
        (F.sum(value * frequency) / total_count).alias("mean"),
        F.sqrt(variance).alias("stddev"),
        F.min(value).alias("smallest"),
        F.max(value).alias("largest"),
    ]


def _clip_bounds(sigmas: float) -> dict[str, Column]:
    """Build the clipping bounds. They never widen, so removed values stay excluded."""
    max_deviation = F.col("stddev") * (sigmas * _LIMIT_TOLERANCE)
    return {
        "low": F.greatest(
            "smallest", F.least(F.col("mean") - max_deviation, "largest")
        ),
        "high": F.least(
            "largest", F.greatest(F.col("mean") + max_deviation, "smallest")
        ),
    }
