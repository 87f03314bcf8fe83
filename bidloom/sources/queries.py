"""Predefined queries that read, write and generate files from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bidloom.sources.csv_files import publish_csv, read_csv
from bidloom.sources.parquet_files import read_parquet, write_parquet
from bidloom.sources.synthetic import generate_synthetic_bids
from bidloom.storage import make_scratch_path
from bidloom.tables import load_clean_bids, load_table, get_table_path


def archive_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy archive, decoding the string columns that its writer stored as binary."""
    return read_parquet(spark, get_table_path(data_dir, "bid_archive"))


def archive_and_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the legacy archive and the current feed, keeping the columns of both."""
    paths = (get_table_path(data_dir, name) for name in ("bid_feed", "bid_archive"))
    merged_df = read_parquet(spark, *paths)
    return merged_df.select(*merged_df.drop("avgtime").columns, "avgtime")


def stored_clean_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean records to a new Parquet directory and read them back."""
    return write_parquet(
        load_clean_bids(spark, data_dir), make_scratch_path(spark, "clean_bids")
    )


def published_feed(spark: SparkSession, data_dir: str, files: int = 10) -> DataFrame:
    """Publish the feed's typed records as CSV files and read them back."""
    output_dir = make_scratch_path(spark, "published")
    publish_csv(
        load_table(spark, data_dir, "bid_feed"), output_dir, files, multi_line=True
    )
    return read_csv(spark, output_dir, multi_line=True)


def generate_synthetic_feed(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Generate as many synthetic records as the feed has, to load-test a cluster at real volume."""
    return generate_synthetic_bids(
        spark, load_table(spark, data_dir, "bid_feed").count(), seed
    )
