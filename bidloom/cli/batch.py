"""Batch jobs exposed by the CLI."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bidloom.catalog import discover_queries
from bidloom.operators.cleaning import clean, conform_to_schema
from bidloom.operators.summary import DAILY_SUMMARY, SummarySpec, summarize
from bidloom.plans import (
    bid_star,
    compaction,
    daily_table,
    etl,
    extract,
    ingest,
    marts,
    nightly,
    upserts,
    validation,
)
from bidloom.sources.csv_files import publish_csv, read_csv
from bidloom.sources.extra_fields import ExtraField
from bidloom.sources.jdbc import Database, write_table
from bidloom.sources.jdbc_slices import read_in_slices
from bidloom.sources.json_files import read_json_documents, read_json_lines
from bidloom.sources.parquet_files import read_parquet, write_parquet
from bidloom.sources.synthetic import generate_synthetic_bids
from bidloom.sources.versioned import VersionedTable, read_versioned
from bidloom.sources.xml_files import read_xml_documents
from bidloom.tables import load_star

_DEFAULT_SHOW_ROWS = 50
_ALL_ROWS = 2**31 - 2


def ingest_deliveries(
    spark: SparkSession,
    target: str,
    json_folder: str | None = None,
    jsonl_folder: str | None = None,
    xml_folder: str | None = None,
    csv_folder: str | None = None,
    totals: str | None = None,
) -> None:
    """Ingest source folders into one typed table and show or write all its control totals."""
    source_configs = {
        "json": (read_json_documents, json_folder),
        "jsonl": (read_json_lines, jsonl_folder),
        "xml": (read_xml_documents, xml_folder),
        "csv": (read_csv, csv_folder),
    }
    sources = {
        name: read(spark, folder)
        for name, (read, folder) in source_configs.items()
        if folder
    }
    _show_or_write(
        ingest.ingest(sources, target).orderBy("day", "source"), totals, _ALL_ROWS
    )


def ingest_extra_fields(
    spark: SparkSession,
    target: str,
    json_folder: str | None = None,
    jsonl_folder: str | None = None,
    xml_folder: str | None = None,
    fields: dict[str, ExtraField] | None = None,
) -> None:
    """Ingest source folders into one table, preserving extra fields added upstream."""
    folders_by_source = {"json": json_folder, "jsonl": jsonl_folder, "xml": xml_folder}
    folders = {source: folder for source, folder in folders_by_source.items() if folder}
    write_parquet(ingest.read_with_extra_fields(spark, folders, fields or {}), target)


def nightly_load(
    spark: SparkSession, json_folder: str, warehouse: str, target: str | None = None
) -> None:
    """Load new JSON files into a warehouse and show or write the changed summary rows."""
    summary_df = nightly.load_new_deliveries(spark, json_folder, warehouse)
    _show_or_write(summary_df.filter("added > 0"), target)


def load_star_of_bids(spark: SparkSession, records: str, path: str) -> None:
    """Load records into the bid star schema. Idempotent per input path."""
    bid_star.load_bid_star(clean(_records(spark, records)), path, records.rstrip("/"))


def compact(
    spark: SparkSession,
    path: str,
    first_day: date,
    last_day: date,
    target_bytes: int = compaction.TARGET_BYTES,
) -> None:
    """Compact small files for a date range in a table partitioned by day."""
    compaction.compact_daily_partitions(
        spark, path, first_day, last_day, target_bytes
    ).show(_ALL_ROWS)


def validate(spark: SparkSession, records: str, target: str, quarantine: str) -> None:
    """Split records into a clean table and a quarantine table with rejection reasons."""
    validation.validate(_records(spark, records), target, quarantine)


def summarize_records(
    spark: SparkSession,
    records: str,
    spec: SummarySpec = DAILY_SUMMARY,
    target: str | None = None,
) -> None:
    """Aggregate records using a summary spec (default: by day, exchange and device)."""
    _show_or_write(summarize(clean(_records(spark, records)), spec), target)


def store_by_day(spark: SparkSession, records: str, target: str) -> None:
    """Clean records and write them partitioned by day."""
    daily_table.store_by_day(clean(_records(spark, records)), target)


def backfill(
    spark: SparkSession, records: str, path: str, first_day: date, last_day: date
) -> None:
    """Backfill a date range in a table partitioned by day."""
    daily_table.backfill(clean(_records(spark, records)), path, first_day, last_day)


def merge_summary(
    spark: SparkSession, records: str, path: str, target: str | None = None
) -> None:
    """Upsert records into the daily summary. Idempotent per input path."""
    upserts.merge_into_summary(
        clean(_records(spark, records)), path, records.rstrip("/")
    )
    _show_or_write(upserts.read_summary(spark, path), target)


def merge_directory(
    spark: SparkSession, records: str, path: str, target: str | None = None
) -> None:
    """Upsert records into the trader directory. Idempotent per input path."""
    upserts.merge_into_directory(
        clean(_records(spark, records)), path, records.rstrip("/")
    )
    _show_or_write(upserts.read_directory(spark, path), target)


def summary_cascade(spark: SparkSession, records: str, path: str) -> None:
    """Rebuild the hourly summary and roll it up to daily, then monthly, summaries."""
    marts.write_summary_rollups(clean(_records(spark, records)), path)


def trader_sketches(spark: SparkSession, records: str, path: str) -> None:
    """Rebuild the daily sketches used to estimate distinct traders over any date range."""
    marts.write_trader_sketches(clean(_records(spark, records)), path)


def revenue_mart(spark: SparkSession, data_dir: str, path: str) -> None:
    """Rebuild the table of yearly brand revenue and growth."""
    marts.write_brand_revenue(load_star(spark, data_dir), path)


def copy_table(
    spark: SparkSession,
    database: Database,
    table: str,
    column: str,
    target: str,
    slices: int = 8,
) -> None:
    """Copy a full database table to Parquet, partitioning the read on an integer column."""
    write_parquet(read_in_slices(spark, database, table, column, slices), target)


def load_database(
    spark: SparkSession,
    records: str,
    database: Database,
    table: str,
    mode: str = "overwrite",
) -> None:
    """Load Parquet files into a database table without transformation."""
    write_table(read_parquet(spark, records), database, table, mode)


def publish(
    spark: SparkSession,
    records: str,
    csv_folder: str,
    files: int = 10,
    multi_line: bool = False,
) -> None:
    """Publish typed records as CSV files to a folder that a stream may be watching."""
    publish_csv(
        conform_to_schema(clean(_records(spark, records))),
        csv_folder,
        files,
        multi_line=multi_line,
    )


def generate(
    spark: SparkSession, csv_folder: str, rows: int, files: int = 10, seed: int = 0
) -> None:
    """Publish synthetic records as CSV files to a folder for load testing."""
    publish_csv(generate_synthetic_bids(spark, rows, seed), csv_folder, files)


def run_query(
    spark: SparkSession, name: str, data_dir: str, target: str | None = None
) -> None:
    """Run a built-in query and show its first rows or write the result as Parquet."""
    _show_or_write(discover_queries()[name](spark, data_dir), target)


def show_table(spark: SparkSession, path: str, target: str | None = None) -> None:
    """Show the first rows of a versioned table, or copy it to plain Parquet."""
    _show_or_write(read_versioned(spark, path), target)


def list_superseded(spark: SparkSession, path: str) -> None:
    """List the superseded folders of a versioned table for retention cleanup."""
    for folder in VersionedTable(spark, path).superseded():
        print(folder)


def _records(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path).withColumnRenamed("avgtime", "avg_time")


def _show_or_write(
    df: DataFrame, target: str | None, num_rows: int = _DEFAULT_SHOW_ROWS
) -> None:
    if target is None:
        df.show(num_rows, truncate=40)
    else:
        write_parquet(df, target)


JOBS = {
    "top-exchanges": etl.report_top_exchanges,
    "summary-to-parquet": etl.summary_to_parquet,
    "summary-to-database": etl.summary_to_database,
    "query-to-table": etl.query_to_table,
    "copy-table": copy_table,
    "extract": extract.extract_new_rows,
    "load-database": load_database,
    "ingest": ingest_deliveries,
    "ingest-extra-fields": ingest_extra_fields,
    "nightly-load": nightly_load,
    "load-star": load_star_of_bids,
    "migrate": ingest.migrate_archive,
    "validate": validate,
    "store-by-day": store_by_day,
    "backfill": backfill,
    "compact": compact,
    "summarize": summarize_records,
    "merge-summary": merge_summary,
    "merge-directory": merge_directory,
    "summary-cascade": summary_cascade,
    "trader-sketches": trader_sketches,
    "revenue-mart": revenue_mart,
    "publish": publish,
    "generate": generate,
    "query": run_query,
    "show": show_table,
    "superseded": list_superseded,
}
