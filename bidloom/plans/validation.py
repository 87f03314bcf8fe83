"""Validate raw bid records and split them into clean and quarantine tables."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.parsing import is_finite
from bidloom.operators.cleaning import clean
from bidloom.operators.relational import where_parsed
from bidloom.storage import Folder

# Marker file in the clean table that holds the name of the quarantine's staging directory.
_QUARANTINE_DRAFT_MARKER = "_QUARANTINE_DRAFT"


def failure_reasons() -> Column:
    """Return the comma-separated rules a cleaned record fails, or an empty string if it is valid."""
    requests = F.col("requests")
    bids = F.col("bids")
    timeouts = F.col("timeouts")

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    failures = {
        "bad_time": F.col("datetime").isNull(),
        "bad_revenue": is_false_or_null(is_finite(F.col("revenue"))),
        "bad_avg_time": is_false_or_null(is_finite(F.col("avg_time"))),
        "no_exchange": is_false_or_null(F.col("exchange") != ""),
        "bad_count": is_false_or_null((requests >= 0) & (bids >= 0) & (timeouts >= 0)),
        "over_requests": (bids > requests) | (timeouts > requests),
    }
    return F.concat_ws(
        ",", *(F.when(failed, reason) for reason, failed in failures.items())
    )


def validate(raw_df: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid records to the clean table, quarantine the rest and return the quarantine table.

    Quarantined records keep their raw values and gain a ``reasons`` column. Both tables are written
    to hidden staging directories and then renamed into place, so an interrupted run is safe to
    retry. Reusing the paths of a completed run raises ``FileExistsError``. The input is scanned
    once per output, which is cheaper than caching a large table.
    """
    spark = raw_df.sparkSession
    clean_parent, clean_name = _split_path(spark, clean_path)
    quarantine_parent, quarantine_name = _split_path(spark, quarantine_path)
    if quarantine_parent.has(quarantine_name):
        raise FileExistsError(f"{quarantine_path} already exists")

    raw_columns = {f"_raw_{name}": F.col(name) for name in raw_df.columns}
    checked_df = clean(raw_df.withColumns(raw_columns)).withColumn(
        "reasons", failure_reasons()
    )
    is_valid = F.col("reasons") == ""
    valid_df = where_parsed(checked_df, is_valid).select(*raw_df.columns)
    invalid_df = where_parsed(checked_df, ~is_valid).select(*raw_columns, "reasons")
    invalid_df = invalid_df.toDF(*raw_df.columns, "reasons")

    if not clean_parent.has(clean_name):
        clean_staging = clean_parent.new_name("_draft")
        quarantine_staging = quarantine_parent.new_name("_draft")
        valid_df.write.parquet(f"{clean_parent.path}/{clean_staging}")
        invalid_df.write.parquet(f"{quarantine_parent.path}/{quarantine_staging}")
        clean_parent.publish(
            f"{clean_staging}/{_QUARANTINE_DRAFT_MARKER}", quarantine_staging
        )
        clean_parent.rename(clean_staging, clean_name)
    marker = f"{clean_name}/{_QUARANTINE_DRAFT_MARKER}"
    if not (
        clean_parent.has(marker)
        and quarantine_parent.has(quarantine_staging := clean_parent.read_text(marker))
    ):
        raise FileExistsError(f"{clean_path} already exists")
    quarantine_parent.rename(quarantine_staging, quarantine_name)
    return spark.read.schema(invalid_df.schema).parquet(quarantine_path)


def _split_path(spark: SparkSession, path: str) -> tuple[Folder, str]:
    """Split a path into its parent directory and base name."""
    parent, name = posixpath.split(path.rstrip("/"))
    return Folder(spark, posixpath.join(parent, ".")), name
