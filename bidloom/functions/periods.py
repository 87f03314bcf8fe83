"""Calendar periods in UTC.

Periods are computed from epoch time, so they are independent of the session time zone. Jobs can
group by a numeric value and format labels only for the few rows left after aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
DAYS_PER_WEEK = 7

# Label format for each grain. A week is labelled with its Monday.
GRAIN_LABELS = {
    "hour": "yyyy-MM-dd HH:00",
    "day": "yyyy-MM-dd",
    "week": "yyyy-MM-dd",
    "month": "yyyy-MM",
    "year": "yyyy",
}


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def day_label(timestamp: Column) -> Column:
    """Format the UTC date of a timestamp as ``yyyy-MM-dd``."""
    return utc_date(timestamp).cast("string")


def period_start(timestamp: Column, grain: str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour, day, week, month or year."""
    if grain == "hour":
        epoch_hours = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)
        return F.timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)
    start_date = (
        utc_date(timestamp) if grain == "day" else F.trunc(utc_date(timestamp), grain)
    )
    return F.timestamp_seconds(F.unix_date(start_date).cast("bigint") * SECONDS_PER_DAY)


def period_label(start: Column, grain: str) -> Column:
    """Format the label of the period that begins at ``start``; see ``GRAIN_LABELS``."""
    hour = F.floor(F.pmod(F.unix_seconds(start), SECONDS_PER_DAY) / SECONDS_PER_HOUR)
    full_label = F.concat(day_label(start), F.format_string(" %02d:00", hour))
    return F.substring(full_label, 1, len(GRAIN_LABELS[grain]))


def add_seconds(timestamp: Column, seconds: float) -> Column:
    """Add elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + round(seconds * 1_000_000))
