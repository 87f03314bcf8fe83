"""Table loaders for a data folder, which holds one ``<table>.parquet`` file or folder per table."""

from pyspark.sql import DataFrame, SparkSession

from bidloom.operators.cleaning import clean
from bidloom.operators.relational import union_by_name
from bidloom.operators.star import StarSchema
from bidloom.schema import FEED_SCHEMA, RAW_SCHEMA
from bidloom.sources.parquet_files import read_parquet

_LANDING_FILES_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp, file_text string"
)
_LANDING_LINES_SCHEMA = (
    "file_id bigint, line_no bigint, arrived_at timestamp, line_text string"
)

# Explicit schemas pin the types that queries rely on and avoid a schema inference job per read.
# The legacy ``bid_archive`` has none: its schema is inferred from its files.
TABLE_SCHEMAS = {
    "bid_records": RAW_SCHEMA,
    "bid_feed": FEED_SCHEMA,
    "bid_json_files": _LANDING_FILES_SCHEMA,
    "bid_xml_files": _LANDING_FILES_SCHEMA,
    "bid_json_lines": _LANDING_LINES_SCHEMA,
    "bid_csv_lines": _LANDING_LINES_SCHEMA,
    "lineorder": (
        "lo_orderkey bigint, lo_linenumber int, lo_orderdate bigint, lo_partkey bigint, "
        "lo_suppkey bigint, lo_quantity int, lo_revenue bigint"
    ),
    "dwdate": "d_datekey bigint, d_date date, d_year int",
    "star_part": "p_partkey bigint, p_name string, p_category string, p_brand1 string",
    "star_supplier": "s_suppkey bigint, s_name string, s_region string",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data folder using its schema in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def load_clean_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the raw ``bid_records`` table. Unused fields are never read or parsed."""
    return clean(load_table(spark, data_dir, "bid_records"))


def load_bid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archive, the loaded records and the feed into one DataFrame of cleaned records.

    Columns missing from a source are filled with nulls.
    """
    source_dfs = (
        load_clean_bids(spark, data_dir),
        read_parquet(spark, get_table_path(data_dir, "bid_archive")),
        load_table(spark, data_dir, "bid_feed").withColumnRenamed(
            "avgtime", "avg_time"
        ),
    )
    return union_by_name(source_dfs)


def load_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Load the fact and dimension tables of the orders star schema from a data folder."""
    table_names = ("lineorder", "dwdate", "star_part", "star_supplier")
    return StarSchema(*(load_table(spark, data_dir, name) for name in table_names))
