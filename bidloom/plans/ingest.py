"""Jobs that ingest delivered files and legacy archives into bid tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.functions.periods import utc_date
from bidloom.operators.cleaning import conform_to_schema
from bidloom.operators.relational import union_by_name
from bidloom.reports.deliveries import compute_control_totals
from bidloom.sources.extra_fields import ExtraField, with_extra_fields
from bidloom.sources.json_files import read_json_documents, read_json_lines
from bidloom.sources.parquet_files import read_parquet, write_parquet
from bidloom.sources.xml_files import read_xml_documents

_READERS_WITH_EXTRAS = {
    "json": read_json_documents,
    "jsonl": read_json_lines,
    "xml": read_xml_documents,
}


def ingest(sources: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Union the named sources and write them to a new typed table with a ``source`` column.

    Malformed rows, which readers flag in ``corrupt_record``, are dropped. Returns control totals
    per source and day, computed from the written table.
    """
    if not sources:
        raise ValueError("at least one source is needed")
    typed_dfs = (
        conform_to_schema(_drop_corrupt_records(records)).withColumn(
            "source", F.lit(name)
        )
        for name, records in sources.items()
    )
    table = write_parquet(union_by_name(typed_dfs), target)
    totals = compute_control_totals(
        table, "source", utc_date(F.col("datetime")).alias("day")
    )
    return totals.withColumn("day", F.col("day").cast("string"))


def read_with_extra_fields(
    spark: SparkSession,
    source_dirs: Mapping[str, str],
    fields: Mapping[str, ExtraField],
) -> DataFrame:
    """Read ``json``, ``jsonl`` and ``xml`` source directories, preserving unknown fields.

    Each clean record has its ``source``, all its unknown fields in ``extras``, and a typed column
    for each entry in ``fields``.
    """
    if not source_dirs:
        raise ValueError("at least one folder is needed")
    source_dfs = (
        _drop_corrupt_records(
            _READERS_WITH_EXTRAS[source](spark, source_dir, extras=True)
        ).select(F.lit(source).alias("source"), "*")
        for source, source_dir in source_dirs.items()
    )
    return with_extra_fields(union_by_name(source_dfs), fields)


def migrate_archive(spark: SparkSession, archive: str, target: str) -> DataFrame:
    """Migrate a legacy Parquet archive to a new table of typed records.

    Binary strings are decoded and fields missing from the archive get the schema defaults. Returns
    the new table.
    """
    return write_parquet(conform_to_schema(read_parquet(spark, archive)), target)


def _drop_corrupt_records(records: DataFrame) -> DataFrame:
    if "corrupt_record" not in records.columns:
        return records
    return records.filter(F.col("corrupt_record").isNull()).drop("corrupt_record")
