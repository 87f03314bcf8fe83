"""Spark sessions. Every function of the library also works on a session made elsewhere."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 default, this type has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep this many sketches per task in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unattended jobs should not serve the Spark UI unless it is explicitly enabled.
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "bidloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources are left to ``spark-submit``."""
    merged_settings = {**_DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
