"""Column expressions for ratios of aggregated values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIGINT_DECIMAL_TYPE = "decimal(19,0)"


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(denominator > 0, numerator / denominator)


def rate_exceeds(
    events: Column,
    trials: Column,
    baseline_events: Column,
    baseline_trials: Column,
    factor: int,
) -> Column:
    """Check whether ``events / trials`` is strictly above ``factor`` times the baseline rate.

    Both trial counts must be positive. The counts are cross-multiplied as decimals, because
    rounding errors in division can misclassify a rate that is exactly at the threshold.
    """
    observed = events.cast(_BIGINT_DECIMAL_TYPE) * baseline_trials.cast(
        _BIGINT_DECIMAL_TYPE
    )
    expected = baseline_events.cast(_BIGINT_DECIMAL_TYPE) * trials.cast(
        _BIGINT_DECIMAL_TYPE
    )
    return observed > expected * factor
